"""Batch and streaming queries for the EMA band and the end-to-end pipeline that feeds it."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import collect_timestamp, utc_date
from tickloom.jobs.messages import load_serving
from tickloom.operators import moving_band, routing
from tickloom.plans import AS_OF
from tickloom.plans.messages.queries import decode_ticks
from tickloom.plans.models.queries import current_model
from tickloom.sources.inputs import (
    resolve_table_location,
    read_table,
    read_tables,
    stream_table,
)
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.warehouse import create_scratch_warehouse
from tickloom.streaming.gate import (
    StatefulRouter,
    union_events,
    open_routes_table,
    start_routing,
)
from tickloom.streaming.live import open_alerts_table, start_alerts, start_live_serving
from tickloom.streaming.system import StreamingPipeline
from tickloom.streaming.warm_start import run_from_documents

# Recorded feeds are fully available up front, so the streaming queries can use a short poll interval.
REPLAY_POLL_INTERVAL = timedelta(milliseconds=100)


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union tick messages and model updates into one stream."""
    return union_events(
        stream_table(spark, data_dir, "tick_messages"),
        stream_table(spark, data_dir, "model_entries"),
    )


def ema_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial EMA state for each modelled series."""
    return moving_band.get_initial_seeds(read_table(spark, data_dir, "model_entries"))


def ema_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMA mean, variance and band after each tick of a modelled series."""
    ticks = decode_ticks(spark, data_dir).select("seq", "sensor_id", "price")
    bands = moving_band.compute_moving_band(ticks, ema_seed(spark, data_dir))
    return bands.select(
        *ticks.columns, "n", "ema_mean", "ema_variance", "lower_band", "upper_band"
    )


def ema_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tick is within its series' EMA band, before and after the tick updates the band."""
    ticks = decode_ticks(spark, data_dir).select("seq", "sensor_id", "ts", "price")
    bands = moving_band.compute_moving_band(ticks, ema_seed(spark, data_dir))
    return bands.select(*ticks.columns, "pre_mean", "pre_std", "pre_ok", "post_ok")


def band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that would be rejected per series at each candidate EMA band width."""
    ticks = decode_ticks(spark, data_dir).select("seq", "sensor_id", "price")
    return moving_band.sweep_widths(
        moving_band.compute_moving_band(ticks, ema_seed(spark, data_dir))
    )


def filter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the stored baseline and the EMA band reject the same ticks."""
    ticks = decode_ticks(spark, data_dir)
    return moving_band.compare_filters(
        ticks, current_model(spark, data_dir), ema_seed(spark, data_dir)
    )


def tune_ema_alpha(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Each series' best smoothing factor on the days before today, and its error on today's ticks."""
    return moving_band.tune_alpha(
        decode_ticks(spark, data_dir), datetime.combine(utc_date(as_of), time(), UTC)
    )


def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live filter's accepted, filtered, buffered and overflow ticks, per series and overall."""
    seeds = ema_seed(spark, data_dir)
    series = seeds.withColumn("waited", F.lit(0))
    ready_at = collect_timestamp(seeds, F.min("modelled_at"))
    routed = routing.route_messages(
        read_table(spark, data_dir, "tick_messages"), series, ready_at
    )
    return routing.live_status(routed, seeds)


def hold_demand(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how long new series wait for a model and how many ticks are affected, to size the buffer limit."""
    seeds = ema_seed(spark, data_dir)
    return routing.hold_demand(
        decode_ticks(spark, data_dir),
        seeds,
        collect_timestamp(seeds, F.min("modelled_at")),
        as_of,
    )


def upsert_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the serving table unfiltered and return the table with each row's upsert outcome."""
    serving = create_scratch_warehouse(spark, adopt=data_dir).serving
    return load_serving(read_table(spark, data_dir, "tick_messages"), serving, "load")


def hold_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and model updates through the stateful router and return each message's route."""
    warehouse = create_scratch_warehouse(spark)
    routes = open_routes_table(spark, f"{warehouse.root}/routes")
    checkpoint = warehouse.checkpoint("routing")
    start_routing(
        _stream_events(spark, data_dir), routes, checkpoint
    ).awaitTermination()
    return routes.read().unionByName(
        StatefulRouter(spark, checkpoint).held().select(*routes.columns)
    )


def live_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and model updates through the live job and return the serving table."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    events = _stream_events(spark, data_dir)
    start_live_serving(
        events, warehouse, warehouse.checkpoint("live")
    ).awaitTermination()
    return warehouse.serving.read().drop("event_date")


def stream_live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job and return its logged counts and acceptance rate per 30-second interval."""
    warehouse = create_scratch_warehouse(spark)
    events = _stream_events(spark, data_dir)
    checkpoint = warehouse.checkpoint("live")
    start_live_serving(
        events, warehouse, checkpoint, report_every=routing.REPORT_INTERVAL
    ).awaitTermination()
    return routing.build_status_reports(warehouse.live_counts.read())


def warm_start_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Warm-start the live job and a batch run from JSON model documents and return their final states."""
    documents = read_table(spark, data_dir, "model_files")
    messages = stream_table(spark, data_dir, "tick_messages")
    landing = LandingArea(
        spark, resolve_table_location(spark, data_dir, "landed_ticks")
    )
    return run_from_documents(
        documents, messages, landing, create_scratch_warehouse(spark), as_of
    )


def stream_ema_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the EMA band filter and return the resulting alerts."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    table = open_alerts_table(spark, f"{warehouse.root}/alerts")
    messages = stream_table(spark, data_dir, "tick_messages")
    start_alerts(
        messages, warehouse.models, table, warehouse.checkpoint("alerts")
    ).awaitTermination()
    return table.read()


def continuous_system_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feeds through the full pipeline from a cold start and return per-series progress."""
    payloads = stream_table(spark, data_dir, "feed_payloads")
    with StreamingPipeline(
        create_scratch_warehouse(spark), REPLAY_POLL_INTERVAL
    ) as pipeline:
        pipeline.start(
            payloads, *read_tables(spark, data_dir, "feed_symbols", "series_roster")
        )
        pipeline.catch_up()
    return pipeline.overview()
