"""Route messages to the live filter based on whether their series has a model.

Every message is assigned one route:

- ``invalid``: it is not a valid tick.
- ``skipped``: it arrived before any model was written.
- ``direct``: its series had a model when it arrived.
- ``held``: it is buffered until its series has a model, and then becomes ``released``.
- ``overflow``: its series' buffer was already full.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null
from tickloom.functions.times import elapsed_millis, floor_time, timestamp_literal
from tickloom.operators.lookups import join_lookup
from tickloom.operators.messages import validate_messages
from tickloom.operators.moving_band import BandSettings, compute_moving_band
from tickloom.operators.spans import split_series
from tickloom.operators.ticks import in_warm_up
from tickloom.scratch import pin

MAX_BUFFERED_TICKS = 1000
REPORT_INTERVAL = timedelta(seconds=30)
INVALID = "invalid"
SKIPPED = "skipped"
DIRECT = "direct"
HELD = "held"
RELEASED = "released"
OVERFLOW = "overflow"
STREAM_ORDER = ("received_at", "seq")
ROUTED_COLUMNS = [
    "seq",
    "received_at",
    "sensor_id",
    "ts",
    "price",
    "route",
    "released_at",
]


def is_admitted() -> Column:
    """Return whether a routed tick is passed to the filter."""
    return F.col("route").isin(DIRECT, RELEASED)


def route_messages(
    messages: DataFrame,
    series_state: DataFrame,
    ready_at: datetime | None,
    buffer_limit: int | None = MAX_BUFFERED_TICKS,
) -> DataFrame:
    """Assign a route to each message. If ``buffer_limit`` is None, the buffer never overflows.

    ``ready_at`` is when the first model for any series was written. ``series_state`` has, per series,
    ``modelled_at``, the time of its first model entry or null, and ``waited``, the number of ticks
    previously buffered.
    """
    route = F.col("route")
    modelled_at = F.col("modelled_at")
    is_tick = F.col("reason").isNull()
    ticks = validate_messages(messages).withColumn(
        "sensor_id", F.when(is_tick, F.col("sensor_id"))
    )
    immediate_route = (
        F.when(~is_tick, INVALID)
        .when(in_warm_up(ready_at), SKIPPED)
        .when(F.col("received_at") >= modelled_at, DIRECT)
    )
    classified = pin(
        join_lookup(
            ticks, series_state.select("sensor_id", "modelled_at", "waited")
        ).select(
            "seq",
            "received_at",
            "sensor_id",
            "ts",
            "price",
            "modelled_at",
            "waited",
            immediate_route.alias("route"),
        )
    )
    buffered_route = F.when(modelled_at.isNull(), HELD).otherwise(RELEASED)
    pending = classified.filter(route.isNull())
    if buffer_limit is not None:
        pending = split_series(pending, STREAM_ORDER).with_position(pin)
        buffered_route = F.when(
            zero_if_null("waited") + F.col("position") >= buffer_limit, OVERFLOW
        ).otherwise(buffered_route)
    return (
        classified.filter(route.isNotNull())
        .unionByName(pending.withColumn("route", buffered_route).drop("position"))
        .withColumn("released_at", F.when(route == RELEASED, modelled_at))
        .select(*ROUTED_COLUMNS)
    )


def hold_demand(
    ticks: DataFrame,
    seeds: DataFrame,
    ready_at: datetime | None,
    as_of: datetime,
    buffer_limit: int = MAX_BUFFERED_TICKS,
) -> DataFrame:
    """Return the tick count, overflow count and wait time per series for ticks received before it had a model.

    For a series that still has no model, the wait is measured up to ``as_of``.
    """
    modelled_at = F.col("modelled_at")
    waiting_ticks = F.col("waiting_ticks")
    return (
        join_lookup(
            ticks.filter(~in_warm_up(ready_at)),
            seeds.select("sensor_id", "modelled_at"),
        )
        .filter(F.coalesce(F.col("received_at") < modelled_at, F.lit(True)))
        .groupBy("sensor_id", "modelled_at")
        .agg(
            F.min("received_at").alias("waiting_since"),
            F.count("*").alias("waiting_ticks"),
        )
        .withColumn("lost_ticks", F.greatest(waiting_ticks - buffer_limit, F.lit(0)))
        .withColumn(
            "waited_ms",
            elapsed_millis(
                "waiting_since", F.coalesce(modelled_at, timestamp_literal(as_of))
            ),
        )
    )


def live_status(
    routed: DataFrame, seeds: DataFrame, settings: BandSettings = BandSettings()
) -> DataFrame:
    """Return the live filter's counts and acceptance rate per series, plus overall totals with a null id.

    Results are reported for two bands: the one before each tick's own update (``pre``) and the one after (``post``).
    """
    route = F.col("route")
    admitted = routed.filter(is_admitted()).select(*STREAM_ORDER, "sensor_id", "price")
    outcomes = (
        compute_moving_band(admitted, seeds, settings, STREAM_ORDER)
        .select("sensor_id", "pre_ok", "post_ok")
        .unionByName(
            routed.filter(route.isin(HELD, OVERFLOW)).select("sensor_id", "route"),
            allowMissingColumns=True,
        )
    )
    counts = {
        "tested": F.count("pre_ok"),
        "pre": F.count_if("pre_ok"),
        "post": F.count_if("post_ok"),
        "buffered": F.count_if(route == HELD),
        "overflow": F.count_if(route == OVERFLOW),
    }
    per_series = outcomes.groupBy("sensor_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    overall = per_series.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in counts)
    )
    return _with_acceptance_rate(
        _unpivot_by_band(
            per_series.unionByName(overall, allowMissingColumns=True), "sensor_id"
        )
    )


def _unpivot_by_band(counts: DataFrame, key: str) -> DataFrame:
    bands = counts.unpivot(
        [key, "tested", "buffered", "overflow"], ["pre", "post"], "band", "accepted"
    )
    filtered = (F.col("tested") - F.col("accepted")).alias("filtered")
    return bands.select("band", key, "accepted", filtered, "buffered", "overflow")


def _with_acceptance_rate(counts: DataFrame) -> DataFrame:
    accepted = F.col("accepted")
    return counts.withColumn(
        "accept_pct", F.try_divide(100 * accepted, accepted + F.col("filtered"))
    )


def compute_status_deltas(
    arrivals: DataFrame, band_results: DataFrame, interval: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Compute each count's delta from routed ``arrivals`` and ``band_results``, per period ending at ``report_at``.

    A tick counts as buffered or overflowed when it is received. It counts as tested when it is released, or when
    it is received if it was never buffered.
    """
    route = F.col("route")
    was_released = F.col("released_at").isNotNull()
    buffer_arrivals = arrivals.filter(route.isin(HELD, RELEASED, OVERFLOW)).select(
        "received_at", "route"
    )
    tested = band_results.select("received_at", "released_at", "pre_ok", "post_ok")
    period_start = floor_time(F.coalesce("released_at", "received_at"), interval)
    report_at = period_start + F.make_dt_interval(secs=F.lit(interval.total_seconds()))
    return (
        buffer_arrivals.unionByName(tested, allowMissingColumns=True)
        .groupBy(report_at.alias("report_at"))
        .agg(
            F.count("pre_ok").alias("tested"),
            F.count_if("pre_ok").alias("pre"),
            F.count_if("post_ok").alias("post"),
            (F.count_if(route != OVERFLOW) - F.count_if(was_released)).alias(
                "buffered"
            ),
            F.count_if(route == OVERFLOW).alias("overflow"),
        )
    )


def build_status_reports(deltas: DataFrame) -> DataFrame:
    """Compute each band's running totals at every ``report_at``. Window partitions hold only one row per period."""
    count_columns = ["accepted", "filtered", "buffered", "overflow"]
    running_window = Window.partitionBy("band").orderBy("report_at")
    periods = _unpivot_by_band(deltas, "report_at").groupBy("band", "report_at")
    return _with_acceptance_rate(
        periods.agg(
            *(
                F.sum(F.sum(name)).over(running_window).alias(name)
                for name in count_columns
            )
        )
    )
