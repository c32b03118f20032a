"""Streaming state, persisted as one plain Parquet snapshot per micro-batch."""

from __future__ import annotations

import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.files import HadoopFileSystem
from tickloom.operators.spans import ARRIVAL_ORDER, SERIES_KEY, get_last_rows
from tickloom.sources.inputs import create_empty_df
from tickloom.streaming.runs import parse_batch_id

RETAINED_SNAPSHOTS = 3


class SnapshotStore:
    """A state store in which each micro-batch reads the previous snapshot, so a replay starts from the same state.

    An instance only expires old snapshots that it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._empty = create_empty_df(spark, schema)
        self._files = HadoopFileSystem(spark, path)
        self._written: deque[str] = deque()

    def before(self, run_id: str) -> DataFrame:
        """Return the state at the start of the given micro-batch."""
        batch_id = parse_batch_id(run_id)
        return self._read(self._folder(batch_id - 1) if batch_id else None)

    def latest(self) -> DataFrame:
        """Return the most recently saved state."""
        return self._read(self._files.find_last(f"{self._path}/batch-*"))

    def store(self, rows: DataFrame, run_id: str) -> None:
        """Save ``rows`` as the full state after a micro-batch, unless its snapshot already exists."""
        snapshot_path = self._folder(parse_batch_id(run_id))
        staging_path = f"{self._path}/_draft-{uuid.uuid4().hex}"
        if self._files.exists(snapshot_path):
            return
        rows.to(self._empty.schema).write.parquet(staging_path)
        self._files.rename(staging_path, snapshot_path)
        self._written.append(snapshot_path)
        if len(self._written) > RETAINED_SNAPSHOTS:
            self._files.remove(self._written.popleft())

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id:010d}"

    def _read(self, snapshot_path: str | None) -> DataFrame:
        return (
            self._spark.read.schema(self._empty.schema).parquet(snapshot_path)
            if snapshot_path
            else self._empty
        )


class RecentRowsState:
    """Retains the last ``rows`` rows of each series, ordered by ``seq``, with the columns in ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, rows: int) -> None:
        self._snapshots = SnapshotStore(spark, path, f"sensor_id string, {schema}")
        self._rows = rows

    def prepend_to(self, batch_df: DataFrame, run_id: str) -> DataFrame:
        """Union ``batch_df`` with the stored rows of its series, flagging the stored rows with ``is_remembered``."""
        history_df = self._snapshots.before(run_id).join(
            batch_df.select("sensor_id").distinct(), "sensor_id", "left_semi"
        )
        flagged_history_df = history_df.withColumn("is_remembered", F.lit(True))
        return batch_df.withColumn("is_remembered", F.lit(False)).unionByName(
            flagged_history_df, allowMissingColumns=True
        )

    def remember(self, batch_df: DataFrame, run_id: str) -> None:
        """Add ``batch_df`` to the state, retaining only the most recent rows of each series."""
        history_df = self._snapshots.before(run_id)
        combined_df = history_df.unionByName(batch_df.select(*history_df.columns))
        self._snapshots.store(
            get_last_rows(combined_df, SERIES_KEY, ARRIVAL_ORDER, self._rows), run_id
        )
