"""CLI commands for batch jobs."""

from __future__ import annotations

import inspect
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.options import resolve_as_of
from tickloom.jobs import daily, training
from tickloom.jobs import archive as archiving
from tickloom.jobs import batch as runs
from tickloom.jobs import messages as loads
from tickloom.jobs.dashboard import refresh_dashboard
from tickloom.operators.adaptive import CHUNK_SIZE, MIN_STREAK
from tickloom.operators.routing import build_status_reports
from tickloom.operators.sigma import SigmaRule
from tickloom.operators.summaries import merge_served_ticks
from tickloom.operators.training import LOOKBACK, MIN_COVERAGE
from tickloom.plans.catalog import discover_queries
from tickloom.scratch import pin
from tickloom.sources.inputs import read_input, read_optional
from tickloom.sources.journal import make_run_id
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.topic import open_topic
from tickloom.sources.warehouse import Warehouse


def _read_history(
    store: Warehouse, landing: str, archive: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the landed rows not yet claimed by a batch run, and the archive of rows retained by earlier runs."""
    landing_area = LandingArea(store.spark, landing)
    landed_df = landing_area.read(pin(store.ledger.unclaimed(landing_area.files())))
    return landed_df, (
        read_optional(store.spark, "archived_ticks", archive)
        if archive
        else store.archive.read()
    )


def _filter_by_series(df: DataFrame, series: str | None) -> DataFrame:
    if series is None:
        return df
    if "sensor_id" not in df.columns:
        raise SystemExit("this result is not by series")
    return df.filter(df["sensor_id"] == series)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def query(
    spark: SparkSession,
    *,
    name: str,
    tables: str,
    series: str | None = None,
    output: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Run a predefined query and show its first rows or write the result to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    accepts_as_of = "as_of" in inspect.signature(queries[name]).parameters
    result_df = queries[name](
        spark, tables, **({"as_of": resolve_as_of(as_of)} if accepts_as_of else {})
    )
    _write_or_show(_filter_by_series(result_df, series), output)


def adopt(spark: SparkSession, *, tables: str, warehouse: str) -> None:
    """Initialize a warehouse from existing tables, which are read in place and never modified."""
    Warehouse(spark, warehouse, adopt=tables)


def train(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    archive: str | None = None,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    coverage: timedelta = MIN_COVERAGE,
) -> None:
    """Replace the model with one trained on recent landed and archived ticks."""
    store = Warehouse(spark, warehouse)
    training.train_model(
        *_read_history(store, landing, archive),
        store.models,
        resolve_as_of(as_of),
        lookback,
        coverage,
    )


def train_new_series(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    archive: str | None = None,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    coverage: timedelta = MIN_COVERAGE,
) -> None:
    """Add baselines for landed series that are missing from the model."""
    store = Warehouse(spark, warehouse)
    training.train_new_series(
        *_read_history(store, landing, archive),
        store.models,
        resolve_as_of(as_of),
        lookback,
        coverage,
    )


def retrain(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    archive: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Replace the model with one trained on the full history."""
    store = Warehouse(spark, warehouse)
    training.retrain_from_history(
        *_read_history(store, landing, archive), store.models, resolve_as_of(as_of)
    )


def retrain_locked_out(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    as_of: datetime | None = None,
    min_streak: int = MIN_STREAK,
) -> None:
    """Retrain baselines for series whose latest landed prices are all rejected by the adaptive filter."""
    landed_df = read_optional(spark, "landed_ticks", landing)
    model_store = Warehouse(spark, warehouse).models
    training.retrain_locked_out(
        landed_df, model_store, resolve_as_of(as_of), min_streak
    )


def export_model(spark: SparkSession, *, warehouse: str) -> None:
    """Export the current model as JSON."""
    Warehouse(spark, warehouse).models.export(
        make_run_id("export", resolve_as_of(None))
    )


def import_models(
    spark: SparkSession, *, documents: str, output: str, run_id: str
) -> None:
    """Load JSON model documents into a table and list those that cannot be parsed."""
    training.import_model_documents(
        read_input(spark, "model_files", documents), output, run_id
    )


def batch(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    as_of: datetime | None = None,
    chunk_size: int = CHUNK_SIZE,
    threshold: float = SigmaRule.threshold,
) -> None:
    """Clean the ticks in new landing files and update the daily table, archive, counters and model."""
    store = Warehouse(spark, warehouse)
    landing_area = LandingArea(spark, landing)
    runs.process_backlog(
        landing_area,
        store,
        resolve_as_of(as_of),
        runs.BatchSettings(SigmaRule(threshold), chunk_size),
    )


def cold_start(
    spark: SparkSession, *, landing: str, warehouse: str, as_of: datetime | None = None
) -> None:
    """Train an initial model on the warm-up ticks, then process the landing backlog."""
    runs.cold_start(
        LandingArea(spark, landing), Warehouse(spark, warehouse), resolve_as_of(as_of)
    )


def retire_landing(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Store and retire the landing files received so far, and report the status of each file."""
    _write_or_show(
        runs.retire_landed(
            LandingArea(spark, landing),
            Warehouse(spark, warehouse),
            resolve_as_of(as_of),
        ),
        output,
    )


def live_daily(
    spark: SparkSession,
    *,
    warehouse: str,
    series: str | None = None,
    output: str | None = None,
) -> None:
    """Output the daily summaries merged with the ticks served since the last batch run."""
    store = Warehouse(spark, warehouse)
    _write_or_show(
        merge_served_ticks(
            _filter_by_series(store.daily.read(), series),
            _filter_by_series(store.serving.read(), series),
        ),
        output,
    )


def live_counters(
    spark: SparkSession, *, warehouse: str, output: str | None = None
) -> None:
    """Output the counters logged by the live job, newest first."""
    reports_df = build_status_reports(Warehouse(spark, warehouse).live_counts.read())
    _write_or_show(reports_df.orderBy("report_at", ascending=False), output)


def rebuild_daily(
    spark: SparkSession, *, warehouse: str, as_of: datetime | None = None
) -> None:
    """Recompute daily summaries from the archive for the dates affected by the day's runs."""
    daily.rebuild_daily_summaries(Warehouse(spark, warehouse), resolve_as_of(as_of))


def backfill(
    spark: SparkSession,
    *,
    payloads: str,
    symbols: str,
    warehouse: str,
    as_of: datetime | None = None,
) -> None:
    """Build daily summaries and a model directly from raw feed payloads."""
    inputs = read_input(spark, "feed_payloads", payloads), read_input(
        spark, "feed_symbols", symbols
    )
    daily.backfill(*inputs, Warehouse(spark, warehouse), resolve_as_of(as_of))


def compact_archive(spark: SparkSession, *, warehouse: str, output: str) -> None:
    """Deduplicate the archived ticks and write them partitioned by event date."""
    archived_df = Warehouse(spark, warehouse).archive.read()
    archiving.compact_archive(
        archived_df, output, make_run_id("compact", resolve_as_of(None))
    )


def republish(
    spark: SparkSession,
    *,
    warehouse: str,
    topic: str,
    roster: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Republish the archive to a topic as tick messages."""
    archived_df = Warehouse(spark, warehouse).archive.read()
    roster_df = read_optional(spark, "series_roster", roster)
    archiving.republish(
        archived_df, roster_df, open_topic(spark, topic), resolve_as_of(as_of)
    )


def quarantine(spark: SparkSession, *, messages: str, output: str, run_id: str) -> None:
    """Quarantine recorded messages that are not valid ticks."""
    loads.quarantine(read_input(spark, "tick_messages", messages), output, run_id)


def load_serving(
    spark: SparkSession, *, messages: str, warehouse: str, run_id: str
) -> None:
    """Load recorded messages into the serving table without filtering."""
    loads.load_serving(
        read_input(spark, "tick_messages", messages),
        Warehouse(spark, warehouse).serving,
        run_id,
    )


def dashboard(
    spark: SparkSession,
    *,
    roster: str,
    warehouse: str,
    output: str,
    stats: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Refresh the dashboard's status, trend, metrics and resource views."""
    roster_df = read_optional(spark, "series_roster", roster)
    stats_df = read_optional(spark, "container_stats", stats)
    refresh_dashboard(
        roster_df, stats_df, Warehouse(spark, warehouse), output, resolve_as_of(as_of)
    )


COMMANDS = (
    query,
    adopt,
    train,
    train_new_series,
    retrain,
    retrain_locked_out,
    export_model,
    import_models,
    batch,
    cold_start,
    retire_landing,
    rebuild_daily,
    backfill,
    compact_archive,
    republish,
    quarantine,
    load_serving,
    dashboard,
    live_daily,
    live_counters,
)
