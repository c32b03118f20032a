"""Parquet tables with atomic, idempotent writes that tolerate crashes and retries.

Each write goes to new ``<date column>=<date>/write=<id>/`` folders and is committed once a small manifest
lists them as current. Superseded folders are retained for in-flight readers.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.files import HadoopFileSystem
from tickloom.functions.times import is_in_dates, is_in_time_ranges
from tickloom.schemas import column_names
from tickloom.sources.inputs import create_empty_df
from tickloom.sources.journal import MICRO_BATCH_PREFIX, Journal

# Compact a date partition once it has this many write folders, or has been idle for this many consecutive writes.
FOLD_AFTER_WRITES = 256
# Number of recent manifests a running stream retains. Spark only ever replays its last micro-batch.
KEPT_MANIFESTS = 16
_UNDATED_PARTITION = "all"


@dataclass
class _Manifest:
    """The current write IDs per date partition, oldest first, and the dates whose adopted rows were overwritten."""

    writes: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the sorted distinct dates in ``df``, for reading or overwriting only those partitions of a table."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


class StoredTable:
    """A table at ``path``, optionally partitioned by ``date_column`` and optionally unique on ``key``.

    ``adopted`` holds external rows that serve as the table's initial contents. They are read in place,
    so bootstrapping from a large table copies no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        date_column: str | None = None,
        key: Sequence[str] = (),
        adopted: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = column_names(schema)
        self._date_column = date_column
        self._key = list(key)
        self._adopted = adopted
        self._files = HadoopFileSystem(spark, path)
        self._manifests = Journal(spark, f"{self.path}/_manifests")
        self._streamed: deque[tuple[str, str]] = deque()

    def with_column(self, column_ddl: str) -> StoredTable:
        """Return this table with an extra column, given as name and type. It is null in rows written without it."""
        options = {
            "date_column": self._date_column,
            "key": self._key,
            "adopted": self._adopted,
        }
        return StoredTable(
            self.spark, self.path, f"{self.schema}, {column_ddl}", **options
        )

    def has(self, run_id: str) -> bool:
        """Return whether the run's write is committed."""
        return self._manifests.has(run_id)

    def runs(self) -> list[str]:
        """Return the IDs of the runs whose manifests are retained, oldest first."""
        return self._manifests.runs()

    def read(
        self, dates: Iterable[date | str] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``dates``. With ``before``, read the snapshot preceding that run."""
        manifest = self._manifest(before)
        days = None if dates is None else sorted(map(str, dates))
        writes = {
            day: ids
            for day, ids in manifest.writes.items()
            if days is None or day in days
        }
        rows = self._scan(writes)
        dedup_days = {day for day, ids in writes.items() if len(ids) > 1}
        if self._adopted is not None:
            adopted = self._adopted.filter(~self._is_on(manifest.replaced))
            adopted = adopted if days is None else adopted.filter(self._is_on(days))
            rows = rows.unionByName(
                adopted.withColumn("write", F.lit("0")), allowMissingColumns=True
            )
            dedup_days |= writes.keys() - manifest.replaced
        if not (self._key and dedup_days):
            return rows.select(*self.columns)
        needs_dedup = self._is_on(sorted(dedup_days))
        return (
            rows.filter(~needs_dedup)
            .select(*self.columns)
            .unionByName(self._newest(rows.filter(needs_dedup)))
        )

    def read_near(self, rows: DataFrame, time_column: str | None = None) -> DataFrame:
        """Read stored rows matching the series, dates and (optionally) per-date time ranges of ``rows``."""
        if self._adopted is None and self._manifests.latest() is None:
            return self.read()
        epoch_micros = F.unix_micros(time_column) if time_column else F.lit(0)
        ranges = (
            rows.groupBy(self._date_column)
            .agg(F.min(epoch_micros), F.max(epoch_micros))
            .collect()
        )
        stored_df = self.read(day for day, _, _ in ranges)
        if time_column:
            stored_df = stored_df.filter(
                is_in_time_ranges(
                    time_column, [(start, end) for _, start, end in ranges]
                )
            )
        return stored_df.join(
            rows.select("sensor_id").distinct(), "sensor_id", "left_semi"
        )

    def replace(self, rows: DataFrame, run_id: str) -> None:
        """Overwrite the date partitions present in ``rows``, or the whole table if it is unpartitioned."""
        if self.has(run_id):
            return
        with self._next_manifest(run_id) as manifest:
            new_writes = self._write(rows)
            manifest.writes.update(new_writes)
            manifest.replaced = sorted({*manifest.replaced, *new_writes})

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Append ``rows`` to the table."""
        if self.has(run_id):
            return
        with self._next_manifest(run_id) as manifest:
            for day, write_ids in self._write(rows).items():
                manifest.writes.setdefault(day, []).extend(write_ids)

    def upsert(self, rows: DataFrame, run_id: str) -> None:
        """Upsert ``rows``, which must be unique on the table's key.

        Uses merge-on-read: only ``rows`` are written, so a micro-batch does not rewrite a whole partition.
        Until the partition is compacted, readers select the latest row per key.
        """
        if not self._key:
            raise ValueError(f"the table at {self.path} has no key")
        self.append(rows, run_id)
        self.fold(run_id)

    def fold(self, run_id: str) -> None:
        """Compact each idle or heavily fragmented date partition into a single folder."""
        manifest = self._manifest()
        idle_cutoff = int(self._manifests.next_number()) - FOLD_AFTER_WRITES
        days_to_compact = [
            day
            for day, ids in manifest.writes.items()
            if len(ids) > 1
            or (self._adopted is not None and day not in manifest.replaced)
            if len(ids) >= FOLD_AFTER_WRITES
            or int(ids[-1].partition("-")[0]) < idle_cutoff
        ]
        if days_to_compact:
            self.replace(self.read(days_to_compact), f"{run_id}.fold")

    def superseded(self) -> list[str]:
        """List the folders of overwritten and failed writes, for a retention job to delete once no run needs them."""
        active = {
            (day, write_id)
            for day, ids in self._manifest().writes.items()
            for write_id in ids
        }
        next_version = self._manifests.next_number()
        paths = {
            self._origin(path): path
            for path in self._files.find(self._folder("*", "*"))
        }
        return [
            path
            for (day, write_id), path in paths.items()
            if write_id < next_version and (day, write_id) not in active
        ]

    def _scan(self, writes: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            self._folder(day, write_id)
            for day, ids in writes.items()
            for write_id in ids
        ]
        schema = f"{self.schema}, write string"
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self._key:
            return rows
        # Each key belongs to one date. Grouping by the date too allows partition pruning on a reader's date filter.
        group_cols = [
            name for name in self.columns if name in (*self._key, self._date_column)
        ]
        agg_exprs = [
            F.max_by(name, "write_number").alias(name)
            for name in self.columns
            if name not in group_cols
        ]
        versioned_df = rows.withColumn(
            "write_number", F.substring_index("write", "-", 1).cast("bigint")
        )
        return versioned_df.groupBy(*group_cols).agg(*agg_exprs).select(*self.columns)

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write ``rows`` to uncommitted folders and return the write IDs by partition, in manifest format."""
        write_id = f"{self._manifests.next_number()}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*self.columns).to(
            create_empty_df(self.spark, self.schema).schema
        )
        if self._date_column:
            rows.withColumn("write", F.lit(write_id)).write.parquet(
                self.path, "append", [self._date_column, "write"]
            )
        else:
            rows.write.parquet(self._folder(_UNDATED_PARTITION, write_id))
        return {
            self._origin(path)[0]: [write_id]
            for path in self._files.find(self._folder("*", write_id))
        }

    def _manifest(self, before: str | None = None) -> _Manifest:
        manifest_path = self._manifests.latest(before)
        return (
            _Manifest(**json.loads(self._files.read_text(manifest_path)))
            if manifest_path
            else _Manifest()
        )

    @contextmanager
    def _next_manifest(self, run_id: str) -> Iterator[_Manifest]:
        """Yield the run's base manifest for modification, and commit it if the block succeeds."""
        version = self._manifests.next_number()
        manifest = self._manifest(before=run_id)
        yield manifest
        self._manifests.publish_text(run_id, json.dumps(asdict(manifest)), version)
        if run_id.startswith(MICRO_BATCH_PREFIX):
            self._streamed.append((version, run_id))
            self._prune_manifests()

    def _prune_manifests(self) -> None:
        """Delete this stream's oldest manifest once over the retention limit, unless another job's builds on it."""
        if len(self._streamed) > KEPT_MANIFESTS:
            version, run_id = self._streamed.popleft()
            if int(self._streamed[0][0]) == int(version) + 1:
                self._files.remove(self._manifests.entry_path(version, run_id))

    def _folder(self, day: str, write_id: str) -> str:
        partition_path = (
            f"{self.path}/{self._date_column}={day}" if self._date_column else self.path
        )
        return f"{partition_path}/write={write_id}"

    def _origin(self, path: str) -> tuple[str, str]:
        """Parse the partition date and write ID from a folder path."""
        day, write_id = (segment.partition("=")[2] for segment in path.split("/")[-2:])
        return day if self._date_column else _UNDATED_PARTITION, write_id

    def _is_on(self, days: list[str]) -> Column:
        return (
            is_in_dates(self._date_column, days)
            if self._date_column
            else F.lit(_UNDATED_PARTITION in days)
        )
