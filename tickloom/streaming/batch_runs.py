"""Run the batch job from a stream, either once per landing-time period or once per trigger."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import collect_timestamp, floor_time, from_micros
from tickloom.jobs.batch import (
    BatchSettings,
    BatchRun,
    is_finished,
    execute_runs,
    select_required_columns,
    get_output_stores,
)
from tickloom.operators.ticks import with_event_time
from tickloom.scratch import materialize, materialize_ticks, tidy_step
from tickloom.sources.journal import REVISION_SEPARATOR
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runs import start_foreach_batch

# The polling interval for the landing area, and the span of landing time that one run covers.
TRIGGER_INTERVAL = timedelta(seconds=30)
RUN_PERIOD = timedelta(hours=12)

_PERIOD_RUN_PREFIX = "period-after-"
_FILE_SEGMENTS_SCHEMA = "file_name string, period bigint, first_landed timestamp, last_landed timestamp, arrival bigint"


class _PlannedRun(NamedTuple):
    """A run over the file segments of one ``period`` with ``arrival > sealed``. Times are epoch microseconds."""

    id: str
    period: int
    sealed: int
    as_of: int


class _PeriodRunCoordinator:
    """Ensures the output stores contain exactly one run per period, regardless of how its files arrive.

    A *segment* is the part of a file that falls in one period; segments from the same micro-batch share an
    ``arrival`` number. A run ID encodes the preceding run, the run's own period and the latest arrival that affects
    it. A new segment therefore changes the IDs from its period onward: the first affected run revises the existing
    one, and the later runs are recomputed.

    Recomputing would roll back anything another job wrote in between, such as a retrained model. Such a write
    therefore *seals* the preceding runs against revision, and segments that arrive later get a separate run.
    """

    def __init__(
        self,
        landing: LandingArea,
        warehouse: Warehouse,
        settings: BatchSettings,
        period: timedelta,
    ) -> None:
        self._landing = landing
        self._warehouse = warehouse
        self._settings = settings
        self._period = period
        self._ledger = warehouse.ledger
        self._pieces = StoredTable(
            warehouse.spark, f"{warehouse.root}/ledger/pieces", _FILE_SEGMENTS_SCHEMA
        )

    def resume(self) -> None:
        """Complete any runs interrupted by a failure."""
        if (self._ledger.open_claim() or "").startswith(_PERIOD_RUN_PREFIX):
            self._carry_out(
                [
                    _PlannedRun(*fields)
                    for fields in json.loads(self._ledger.latest_note())
                ]
            )

    def take(self, batch_df: DataFrame, batch_id: str) -> None:
        """Register a micro-batch's new files and process every closed period, meaning all but the latest."""
        known_segments = self._pieces.read()
        arrival = (known_segments.agg(F.max("arrival")).first()[0] or 0) + 1
        period = F.unix_micros(floor_time("landed_at", self._period)).alias("period")
        segments = batch_df.groupBy("file_name", period).agg(
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        new_segments = self._ledger.unclaimed(segments).join(
            known_segments, "file_name", "left_anti"
        )
        self._pieces.append(
            new_segments.withColumn("arrival", F.lit(arrival)), batch_id
        )
        self.store(with_open_period=False)

    def store(self, with_open_period: bool) -> None:
        """Plan and execute the runs that are missing from the output stores."""
        period_stats = (
            self._pieces.read()
            .groupBy("period")
            .agg(F.max("arrival"), F.unix_micros(F.max("last_landed")))
        )
        periods = sorted(period_stats.collect())
        seals = self._seals()
        plan, previous_revision, version = [], "start", 0
        for period, arrival, as_of in periods if with_open_period else periods[:-1]:
            sealed_arrival = max(
                (
                    last_arrival
                    for last_period, last_arrival in seals
                    if last_period >= period
                ),
                default=0,
            )
            if arrival > sealed_arrival:
                version = max(version, arrival)
                revision = f"{period}.{version}"
                plan.append(
                    _PlannedRun(
                        f"{_PERIOD_RUN_PREFIX}{len(seals)}.{previous_revision}{REVISION_SEPARATOR}{revision}",
                        period,
                        sealed_arrival,
                        as_of,
                    )
                )
                previous_revision = revision
        missing_runs = list(
            takewhile(
                lambda run: not is_finished(run.id, self._warehouse), reversed(plan)
            )
        )
        if missing_runs:
            self._carry_out(missing_runs[::-1])

    def _seals(self) -> set[tuple[int, ...]]:
        """Return the period and last arrival number of each run that was followed by another job's write."""
        return {
            tuple(map(int, run_id.partition(REVISION_SEPARATOR)[2].split(".")))
            for output in get_output_stores(self._warehouse)
            for run_id, next_id in pairwise(output.runs())
            if run_id.startswith(_PERIOD_RUN_PREFIX)
            and not next_id.startswith(_PERIOD_RUN_PREFIX)
        }

    def _carry_out(self, plan: list[_PlannedRun]) -> None:
        sealed_by_period = F.create_map(
            *(
                F.lit(value).cast("bigint")
                for run in plan
                for value in (run.period, run.sealed)
            )
        )
        is_claimable = F.coalesce(
            F.col("claim").startswith(_PERIOD_RUN_PREFIX), F.lit(True)
        )
        unsealed_segments = self._pieces.read().filter(
            F.col("arrival") > sealed_by_period[F.col("period")]
        )
        claim_id = plan[-1].id.replace(REVISION_SEPARATOR, "-")
        with tidy_step(self._warehouse.spark):
            # Materialize the segments so Spark knows they are small and joins without shuffling the ticks by file.
            segments = materialize(
                self._ledger.with_claim(unsealed_segments).filter(is_claimable)
            )
            self._ledger.open(segments, claim_id, json.dumps(plan))
            landed_df = self._landing.read(segments)
            matched_df = landed_df.join(segments, "file_name").filter(
                "landed_at BETWEEN first_landed AND last_landed"
            )
            projected_df = select_required_columns(
                matched_df.select(*landed_df.columns, "period"), self._settings
            )
            ticks = materialize_ticks(
                with_event_time(projected_df), partition_by="period"
            )
            period = F.col("period")
            runs = [
                BatchRun(
                    run.id,
                    ticks.filter(period == run.period).drop(period),
                    from_micros(run.as_of),
                )
                for run in plan
            ]
            execute_runs(runs, self._warehouse, self._settings)
        self._ledger.close(claim_id)


def run_by_period(
    landing: LandingArea,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    *,
    settings: BatchSettings = BatchSettings(),
    period: timedelta = RUN_PERIOD,
    max_files: int | None = None,
) -> None:
    """Stream the landing area with one batch run per ``period`` of landing time. Blocks until the stream ends.

    A period is written once a later one has begun. When the stream ends, the open period is written too, and files
    that arrive for it later revise the same run. Results are therefore independent of triggers, restarts and
    failures. A run's ``as_of`` is its latest landing time. Files must stay readable while their period can be revised.
    """
    coordinator = _PeriodRunCoordinator(landing, warehouse, settings, period)
    coordinator.resume()
    start_foreach_batch(
        landing.stream(max_files), coordinator.take, checkpoint, every
    ).awaitTermination()
    coordinator.store(with_open_period=True)


def start_run_per_trigger(
    landing: LandingArea,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    before_run: Callable[[BatchRun], BatchRun] = lambda run: run,
) -> StreamingQuery:
    """Run the batch job on newly landed files at each trigger. Results are fresh, but depend on trigger timing.

    The ``before_run`` hook may publish a starting model for the run, and returns the run to execute.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        pending_df = materialize(
            with_event_time(warehouse.ledger.due(batch_df, run_id))
        )
        if as_of := collect_timestamp(pending_df, F.max("landed_at")):
            warehouse.ledger.open(pending_df, run_id)
            execute_runs([before_run(BatchRun(run_id, pending_df, as_of))], warehouse)
            warehouse.ledger.close(run_id)

    return start_foreach_batch(landing.stream(), process_batch, checkpoint, every)
