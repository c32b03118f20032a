"""Streaming commands. They run until stopped, or with ``--once`` until all available input is processed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.cli.options import resolve_as_of
from tickloom.jobs.batch import BatchSettings
from tickloom.operators.adaptive import CHUNK_SIZE
from tickloom.operators.flushes import FlushRule
from tickloom.operators.moving_band import BandSettings
from tickloom.operators.routing import MAX_BUFFERED_TICKS, REPORT_INTERVAL
from tickloom.operators.sigma import SigmaRule
from tickloom.sources.inputs import is_parquet, read_input, read_optional, stream_input
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.topic import open_topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import aggregates, gate, live, resends
from tickloom.streaming.batch_runs import TRIGGER_INTERVAL, RUN_PERIOD, run_by_period
from tickloom.streaming.indicators import enriched_table, start_indicators
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.landing import BufferedLandingWriter, start_landing
from tickloom.streaming.system import POLL_INTERVAL, StreamingPipeline
from tickloom.streaming.warm_start import run_from_documents


def _stream_messages(
    spark: SparkSession, topic: str, max_files: int | None = None
) -> DataFrame:
    if is_parquet(topic):
        return stream_input(spark, "tick_messages", topic, max_files)
    return open_topic(spark, topic).stream(max_files)


def _read_feed_inputs(
    spark: SparkSession, payloads: str, symbols: str, roster: str | None
) -> tuple[DataFrame, ...]:
    return (
        stream_input(spark, "feed_payloads", payloads),
        read_input(spark, "feed_symbols", symbols),
        read_optional(spark, "series_roster", roster),
    )


def ingest(
    spark: SparkSession,
    *,
    payloads: str,
    symbols: str,
    topic: str,
    checkpoint: str,
    roster: str | None = None,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Parse raw feed payloads and publish them to a topic as tick messages."""
    inputs = _read_feed_inputs(spark, payloads, symbols, roster)
    return start_ingest(
        *inputs, open_topic(spark, topic), checkpoint, None if once else every
    )


def land(
    spark: SparkSession,
    *,
    topic: str,
    landing: str,
    warehouse: str,
    checkpoint: str,
    flush_rows: int = FlushRule.max_lines,
    max_files: int | None = None,
    every: timedelta = FlushRule.max_wait,
    once: bool = False,
) -> StreamingQuery:
    """Write topic messages to landing files, flagging those that arrive before the first model."""
    messages = _stream_messages(spark, topic, max_files)
    models = Warehouse(spark, warehouse).models
    return start_landing(
        messages, models, landing, checkpoint, None if once else every, flush_rows
    )


def land_in_flushes(
    spark: SparkSession,
    *,
    topic: str,
    landing: str,
    warehouse: str,
    checkpoint: str,
    flush_rows: int = FlushRule.max_lines,
    flush_after: timedelta = FlushRule.max_wait,
    max_files: int | None = None,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Like land, but flush each file based on row count or message timestamps, and log every flush."""
    writer = BufferedLandingWriter(
        spark, landing, checkpoint, FlushRule(flush_rows, flush_after)
    )
    messages = _stream_messages(spark, topic, max_files)
    models = Warehouse(spark, warehouse).models
    return writer.start(messages, models, None if once else every)


def warm_start(
    spark: SparkSession,
    *,
    documents: str,
    topic: str,
    landing: str,
    warehouse: str,
    as_of: datetime | None = None,
) -> None:
    """Start from JSON models instead of calibrating: serve the available messages, then execute a batch run."""
    inputs = (
        read_input(spark, "model_files", documents),
        _stream_messages(spark, topic),
        LandingArea(spark, landing),
    )
    run_from_documents(*inputs, Warehouse(spark, warehouse), resolve_as_of(as_of))


def batch_runs(
    spark: SparkSession,
    *,
    landing: str,
    warehouse: str,
    checkpoint: str,
    chunk_size: int = CHUNK_SIZE,
    threshold: float = SigmaRule.threshold,
    period: timedelta = RUN_PERIOD,
    max_files: int | None = None,
    every: timedelta = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Process landing files as they arrive, in one batch run per period."""
    landing_area = LandingArea(spark, landing)
    store = Warehouse(spark, warehouse)
    settings = BatchSettings(SigmaRule(threshold), chunk_size)
    interval = None if once else every
    run_by_period(
        landing_area,
        store,
        checkpoint,
        interval,
        settings=settings,
        period=period,
        max_files=max_files,
    )


def serve(
    spark: SparkSession,
    *,
    topic: str,
    warehouse: str,
    checkpoint: str,
    model: str | None = None,
    alpha: float = BandSettings.alpha,
    width: float = BandSettings.width,
    band: str = "post",
    hold_limit: int = MAX_BUFFERED_TICKS,
    report_every: timedelta = REPORT_INTERVAL,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Filter ticks with a moving band seeded from the model and write them to the warehouse's serving table."""
    store = Warehouse(spark, warehouse)
    model_entries = (
        stream_input(spark, "model_entries", model) if model else store.models.stream()
    )
    return live.start_live_serving(
        gate.union_events(_stream_messages(spark, topic), model_entries),
        store,
        checkpoint,
        None if once else every,
        settings=BandSettings(alpha, width),
        band=band,
        hold_limit=hold_limit,
        report_every=report_every,
    )


def route(
    spark: SparkSession,
    *,
    topic: str,
    warehouse: str,
    output: str,
    checkpoint: str,
    hold_limit: int = MAX_BUFFERED_TICKS,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Record whether each message is sent directly to the live filter, buffered until a model arrives, or dropped."""
    events = gate.union_events(
        _stream_messages(spark, topic), Warehouse(spark, warehouse).models.stream()
    )
    return gate.start_routing(
        events,
        gate.open_routes_table(spark, output),
        checkpoint,
        None if once else every,
        hold_limit,
    )


def alerts(
    spark: SparkSession,
    *,
    topic: str,
    warehouse: str,
    output: str,
    checkpoint: str,
    alpha: float = BandSettings.alpha,
    width: float = BandSettings.width,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Record each tick that falls outside its series' moving band."""
    models = Warehouse(spark, warehouse).models
    table = live.open_alerts_table(spark, output)
    settings = BandSettings(alpha, width)
    return live.start_alerts(
        _stream_messages(spark, topic),
        models,
        table,
        checkpoint,
        None if once else every,
        settings,
    )


def running_baseline(
    spark: SparkSession,
    *,
    topic: str,
    warehouse: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Incrementally update a copy of the warehouse's model with every tick."""
    table = aggregates.open_baseline_table(
        spark, output, Warehouse(spark, warehouse).models.current()
    )
    return aggregates.start_baseline(
        _stream_messages(spark, topic), table, checkpoint, None if once else every
    )


def resource_panel(
    spark: SparkSession,
    *,
    stats: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of the latest resource metrics for each container."""
    container_stats = stream_input(spark, "container_stats", stats)
    table = aggregates.panel_table(spark, output)
    return aggregates.start_resource_panel(
        container_stats, table, checkpoint, None if once else every
    )


def system(
    spark: SparkSession,
    *,
    payloads: str,
    symbols: str,
    warehouse: str,
    roster: str | None = None,
    hold_limit: int | None = None,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> None:
    """Run ingestion, landing, training, batch runs and live serving concurrently."""
    with StreamingPipeline(Warehouse(spark, warehouse), every, hold_limit) as pipeline:
        pipeline.start(*_read_feed_inputs(spark, payloads, symbols, roster))
        if once:
            pipeline.catch_up()
        else:
            pipeline.run_until_stopped()


def drop_resends(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Deduplicate ticks and write them to a table."""
    table = resends.distinct_ticks_table(spark, output)
    return resends.start_dropping_resends(
        _stream_messages(spark, topic), table, checkpoint, None if once else every
    )


def minute_trend(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of per-minute means for each series."""
    table = aggregates.trend_table(spark, output)
    return aggregates.start_minute_trend(
        _stream_messages(spark, topic), table, checkpoint, None if once else every
    )


def indicators(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Store each tick with its RSI, Bollinger bands and momentum."""
    return start_indicators(
        _stream_messages(spark, topic),
        enriched_table(spark, output),
        checkpoint,
        None if once else every,
    )


def latest_value(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of the latest price for each series."""
    table = aggregates.latest_table(spark, output)
    return aggregates.start_latest_value(
        _stream_messages(spark, topic), table, checkpoint, None if once else every
    )


def daily_candles(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    every: timedelta = POLL_INTERVAL,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of the daily open, close, range and volatility for each series."""
    table = aggregates.candle_table(spark, output)
    return aggregates.start_daily_candles(
        _stream_messages(spark, topic), table, checkpoint, None if once else every
    )


COMMANDS = (
    system,
    ingest,
    land,
    land_in_flushes,
    warm_start,
    batch_runs,
    serve,
    route,
    alerts,
    running_baseline,
    resource_panel,
    drop_resends,
    minute_trend,
    indicators,
    latest_value,
    daily_candles,
)
