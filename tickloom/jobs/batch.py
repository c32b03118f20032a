"""Batch runs that clean landed ticks, then update the daily table, the archive, the counters and the model.

A run reads each table's snapshot from before the run, and writes are idempotent per run ID. Retrying
an interrupted run therefore computes the same outputs and writes only the missing ones.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal, utc_date
from tickloom.jobs.daily import merge_into_daily
from tickloom.jobs.training import calibrate
from tickloom.operators.adaptive import (
    ACCEPTED,
    CHUNK_SIZE,
    INCOMPLETE,
    REJECTED,
    is_accepted,
    run_filter,
)
from tickloom.operators.quality import count_daily_verdicts, compute_updated_counters
from tickloom.operators.sigma import SigmaRule
from tickloom.operators.summaries import summarise_days
from tickloom.operators.ticks import is_calibration, get_valid_ticks, with_event_time
from tickloom.scratch import pin, tidy_step
from tickloom.session import run_concurrently
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable, collect_distinct_dates
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BACKLOG_RUN_PREFIX = "backlog-"


@dataclass(frozen=True)
class BatchSettings:
    """Filter settings and optional outputs for a batch run.

    If ``tally_by`` is set, verdict counts grouped by that column are written to ``Warehouse.tallies``. A series
    with an empty ID gets no daily summary, unless ``summarise_unnamed`` is set.
    """

    rule: SigmaRule = SigmaRule()
    chunk_size: int = CHUNK_SIZE
    tally_by: Literal["sensor_id", "file_name"] | None = None
    summarise_unnamed: bool = False


@dataclass(frozen=True)
class BatchRun:
    """A batch of landed ``rows`` with event times, to be processed as of a given time. The rows are read twice.

    An optional ``is_learnt`` column flags rows that the model was already trained on. These rows
    are filtered as usual, but are not merged into the model again.
    """

    id: str
    rows: DataFrame
    as_of: datetime


def archive_accepted(
    verdicts: DataFrame, warehouse: Warehouse, run_id: str, as_of: datetime
) -> None:
    """Append the accepted rows, including calibration ticks, to the archive partition for the run date."""
    warehouse.archive.append(
        verdicts.filter(is_accepted()).withColumn(
            "archive_date", F.lit(utc_date(as_of))
        ),
        run_id,
    )


def update_counters(
    verdicts: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Update and return the counters for the dates affected by the run."""
    daily_counts = pin(count_daily_verdicts(verdicts))
    dates = collect_distinct_dates(daily_counts, "stats_date")
    summaries = warehouse.daily.read(dates, before=run_id)
    counters = warehouse.counters.read(dates, before=run_id)
    warehouse.counters.replace(
        compute_updated_counters(daily_counts, summaries, counters), run_id
    )
    return warehouse.counters.read(dates)


def get_output_stores(warehouse: Warehouse) -> tuple[StoredTable | ModelStore, ...]:
    """Return the stores that every run writes to."""
    return warehouse.daily, warehouse.counters, warehouse.archive, warehouse.models


def is_finished(run_id: str, warehouse: Warehouse) -> bool:
    """Check whether all of a run's outputs have been written."""
    return all(output.has(run_id) for output in get_output_stores(warehouse))


def select_required_columns(df: DataFrame, settings: BatchSettings) -> DataFrame:
    """Drop ``file_name`` from landed rows, unless the run groups its verdict counts by that column."""
    return df if settings.tally_by == "file_name" else df.drop("file_name")


def _filter_and_learn(
    run: BatchRun, warehouse: Warehouse, settings: BatchSettings
) -> DataFrame:
    """Filter the run's rows, publish the updated model, and return the verdicts."""
    result = run_filter(
        select_required_columns(run.rows, settings),
        warehouse.models.current(before=run.id),
        rule=settings.rule,
        chunk_size=settings.chunk_size,
        learn_from=~F.col("is_learnt") if "is_learnt" in run.rows.columns else None,
    )
    verdicts, _ = run_concurrently(
        warehouse.spark,
        result.reusable_verdicts,
        lambda: warehouse.models.publish(result.model, run.id, run.as_of),
    )
    return verdicts


def _write_run_outputs(
    verdicts: DataFrame, run: BatchRun, warehouse: Warehouse, settings: BatchSettings
) -> None:
    if settings.tally_by:
        counts = (
            F.count_if(F.col("status") == status).alias(status)
            for status in (ACCEPTED, REJECTED, INCOMPLETE)
        )
        warehouse.tallies(settings.tally_by).append(
            verdicts.groupBy(settings.tally_by).agg(*counts), run.id
        )
    market_ticks = verdicts.filter(is_accepted() & ~is_calibration())
    daily_table = warehouse.daily
    run_concurrently(
        warehouse.spark,
        lambda: merge_into_daily(
            summarise_days(market_ticks),
            daily_table,
            run.id,
            run.as_of,
            settings.summarise_unnamed,
        ),
        lambda: update_counters(verdicts, warehouse, run.id),
        lambda: archive_accepted(verdicts, warehouse, run.id, run.as_of),
    )
    log.info("batch run %s is stored", run.id)


def execute_runs(
    runs: Iterable[BatchRun],
    warehouse: Warehouse,
    settings: BatchSettings = BatchSettings(),
) -> None:
    """Execute consecutive runs in order, skipping those that have already finished.

    Filtering depends only on the previous run's model, so it runs concurrently with that run's table writes.
    """
    with tidy_step(warehouse.spark):
        pending_writes = []
        for run in runs:
            if not is_finished(run.id, warehouse):
                filter_task = partial(_filter_and_learn, run, warehouse, settings)
                verdicts, *_ = run_concurrently(
                    warehouse.spark, filter_task, *pending_writes
                )
                pending_writes = [
                    partial(_write_run_outputs, verdicts, run, warehouse, settings)
                ]
        for write in pending_writes:
            write()


def process_backlog(
    landing: LandingArea,
    warehouse: Warehouse,
    as_of: datetime,
    settings: BatchSettings = BatchSettings(),
    *,
    appeared_by: datetime | None = None,
    is_learnt: Column | None = None,
) -> None:
    """Process unclaimed landing files in one run, without reading any others. If there are none, nothing is written.

    Files that arrived after ``appeared_by`` are deferred to the next run. For ``is_learnt``, see ``BatchRun``. If the
    previous call was interrupted, its run is resumed first with its original files, ignoring any that arrived since.
    """
    ledger = warehouse.ledger
    interrupted_id = warehouse.ledger.open_claim() or ""
    is_within_cutoff = (
        F.col("appeared_at") <= timestamp_literal(appeared_by) if appeared_by else None
    )
    resumed_ids = (
        [interrupted_id] if interrupted_id.startswith(_BACKLOG_RUN_PREFIX) else []
    )
    for run_id in [*resumed_ids, f"{_BACKLOG_RUN_PREFIX}{uuid.uuid4().hex}"]:
        files = pin(ledger.due(landing.files(), run_id, is_within_cutoff))
        if run_id not in resumed_ids and files.isEmpty():
            log.info("no new landing files")
            return
        ledger.open(files, run_id)
        rows = with_event_time(landing.read(files))
        flagged_rows = (
            rows if is_learnt is None else rows.withColumn("is_learnt", is_learnt)
        )
        execute_runs([BatchRun(run_id, flagged_rows, as_of)], warehouse, settings)
        ledger.close(run_id)


def cold_start(
    landing: LandingArea,
    warehouse: Warehouse,
    as_of: datetime,
    settings: BatchSettings = BatchSettings(),
) -> None:
    """Train an initial model on the calibration ticks if none exists, then process the backlog with it.

    If the calibration period is too short, the initial model is empty and every series starts as unknown. The
    initial daily table includes every series, even one with an empty ID.
    """
    if not calibrate(
        get_valid_ticks(landing.read().filter(is_calibration())),
        warehouse.models,
        as_of,
    ):
        warehouse.models.publish(warehouse.models.current(), "uncalibrated", as_of)
    process_backlog(
        landing,
        warehouse,
        as_of,
        replace(settings, summarise_unnamed=True),
        is_learnt=is_calibration(),
    )


def retire_landed(
    landing: LandingArea, warehouse: Warehouse, started_at: datetime
) -> DataFrame:
    """Process and retire the files that arrived by ``started_at``, and return a per-file reconciliation report.

    A file is marked as retired in the ledger once all its outputs are written. Later runs skip it, and a retention
    job may delete it; this library never deletes input. The report has each file's ``state`` (``retired`` or
    ``waiting``), the number of lines these runs have ``archived`` and ``discarded``, and the number ``remaining``.
    """
    process_backlog(
        landing,
        warehouse,
        started_at,
        BatchSettings(tally_by="file_name"),
        appeared_by=started_at,
    )
    counts = warehouse.tallies("file_name").read()
    retired = warehouse.ledger.retired().join(counts, "file_name", "left")
    pending = (
        landing.read(pin(warehouse.ledger.unclaimed(landing.files())))
        .groupBy("file_name")
        .count()
    )
    discarded = (F.col(REJECTED) + F.col(INCOMPLETE)).alias("discarded")
    return (
        retired.select(
            "file_name",
            F.lit("retired").alias("state"),
            F.col(ACCEPTED).alias("archived"),
            discarded,
        )
        .unionByName(
            pending.withColumnRenamed("count", "remaining"), allowMissingColumns=True
        )
        .fillna({"state": "waiting", "archived": 0, "discarded": 0, "remaining": 0})
    )
