"""Tables shared by the jobs, stored under one root folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.files import HadoopFileSystem
from tickloom.scratch import new_scratch_path
from tickloom.sources.counter_files import parse_counter_files
from tickloom.sources.inputs import read_table_or_empty, get_table_location
from tickloom.sources.journal import Journal
from tickloom.sources.ledger import FileClaimLedger
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable

SERVING_SCHEMA = "sensor_id string, ts timestamp, price double, ema_mean double, ema_variance double, event_date date"
OVERFLOW_SCHEMA = (
    "seq bigint, received_at timestamp, sensor_id string, ts timestamp, price double"
)
LIVE_COUNTS_SCHEMA = "report_at timestamp, tested bigint, pre bigint, post bigint, buffered bigint, overflow bigint"


def with_event_date(ticks: DataFrame) -> DataFrame:
    """Add ``event_date``, the partition column for tick tables."""
    return ticks.withColumn("event_date", F.to_date("ts"))


class Warehouse:
    """The model, daily table, archive, counters and serving table under ``root``.

    ``adopt`` is a folder of existing input tables to bootstrap a new warehouse from. They are never modified,
    and any may be missing. The path is persisted, so it only needs to be passed once.
    """

    def __init__(
        self, spark: SparkSession, root: str, adopt: str | None = None
    ) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        fs = HadoopFileSystem(spark, root)
        journal = Journal(spark, f"{self.root}/adopted")
        self._adopt = journal.latest_text()
        if (
            adopt
            and (adopt_path := HadoopFileSystem(spark, adopt).absolute(adopt))
            != self._adopt
        ):
            if fs.find(f"{self.root}/*"):
                raise ValueError(
                    f"the warehouse at {root} is already in use and cannot start from {adopt}"
                )
            journal.publish_text("tables", adopt_path)
            self._adopt = adopt_path

    def _adopted(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame | None:
        return (
            transform(read_table_or_empty(self.spark, self._adopt, name))
            if self._adopt
            else None
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's progress and state."""
        return f"{self.root}/progress/{job_name}"

    @cached_property
    def models(self) -> ModelStore:
        """The baseline model store."""
        entries_path = (
            get_table_location(self._adopt, "model_entries") if self._adopt else None
        )
        return ModelStore(self.spark, f"{self.root}/model", entries_path)

    @cached_property
    def daily(self) -> StoredTable:
        """One summary per series and event date. ``runs`` counts this warehouse's runs that added ticks to it."""
        adopted = self._adopted(
            "stored_summaries", lambda df: df.withColumn("runs", F.lit(0))
        )
        schema = f"{schemas.STORED_SUMMARIES}, runs bigint"
        return StoredTable(
            self.spark,
            f"{self.root}/daily",
            schema,
            date_column="summary_date",
            adopted=adopted,
        )

    @cached_property
    def archive(self) -> StoredTable:
        """All ticks accepted by batch runs, partitioned by run date."""
        path = f"{self.root}/archive"
        adopted = self._adopted("archived_ticks")
        return StoredTable(
            self.spark,
            path,
            schemas.ARCHIVED_TICKS,
            date_column="archive_date",
            adopted=adopted,
        )

    @cached_property
    def counters(self) -> StoredTable:
        """The clean, discarded and processed totals per date."""
        path = f"{self.root}/counters"
        adopted = self._adopted("counter_files", parse_counter_files)
        return StoredTable(
            self.spark,
            path,
            schemas.DAILY_COUNTERS,
            date_column="stats_date",
            adopted=adopted,
        )

    @cached_property
    def serving(self) -> StoredTable:
        """One price per series and millisecond. Rows from the live job include the updated EMA mean and variance."""
        path = f"{self.root}/serving"
        adopted = self._adopted("served_ticks", with_event_date)
        key = ["sensor_id", "ts"]
        return StoredTable(
            self.spark,
            path,
            SERVING_SCHEMA,
            date_column="event_date",
            key=key,
            adopted=adopted,
        )

    @cached_property
    def overflow(self) -> StoredTable:
        """Ticks that overflowed the live job's buffer while their series had no model."""
        return StoredTable(self.spark, f"{self.root}/overflow", OVERFLOW_SCHEMA)

    @cached_property
    def live_counts(self) -> StoredTable:
        """The live job's counter increments per micro-batch; ``routing.build_status_reports`` sums them."""
        return StoredTable(self.spark, f"{self.root}/live_counts", LIVE_COUNTS_SCHEMA)

    def tallies(self, group_col: str) -> StoredTable:
        """Return the table of outcome counts by the string column ``group_col``, for batch runs that requested them."""
        schema = (
            f"{group_col} string, accepted bigint, rejected bigint, incomplete bigint"
        )
        return StoredTable(self.spark, f"{self.root}/tallies/{group_col}", schema)

    @cached_property
    def ledger(self) -> FileClaimLedger:
        """The ledger of landing files claimed by batch runs."""
        return FileClaimLedger(self.spark, f"{self.root}/ledger")


def create_scratch_warehouse(
    spark: SparkSession, adopt: str | None = None
) -> Warehouse:
    """Create a warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), adopt)
