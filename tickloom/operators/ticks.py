"""Parse and validate landed and archived rows as typed ticks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import optimizer_barrier
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import timestamp_literal, parse_time

# Rows that match on these columns are duplicates of the same tick.
TICK_DEDUP_KEY = ("sensor_id", "ts", "price", "feed")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``ts``, parsed from ``time_text``. Invalid timestamps become null."""
    return df.withColumn("ts", optimizer_barrier(parse_time("time_text")))


def has_id_and_time() -> Column:
    """Return whether a row has a non-null series id and event time."""
    return F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()


def is_valid_tick() -> Column:
    """Return whether a row has a series id, an event time and a finite price."""
    return has_id_and_time() & is_finite("price")


def is_calibration() -> Column:
    """Return whether a landed row was flagged as arriving during warm-up."""
    return F.col("is_calibration").eqNullSafe("true")


def in_warm_up(ready_at: datetime | None) -> Column:
    """Return whether a message was received before the first model was written. Always true if no model exists."""
    return F.coalesce(F.col("received_at") < timestamp_literal(ready_at), F.lit(True))


def get_valid_ticks(df: DataFrame) -> DataFrame:
    """Add ``ts`` to landed or archived rows and filter to valid ticks."""
    return with_event_time(df).filter(is_valid_tick())


def get_market_ticks(landed: DataFrame) -> DataFrame:
    """Return the valid landed ticks used for indicators and summaries, excluding warm-up ticks."""
    return get_valid_ticks(landed.filter(~is_calibration())).select(
        "seq", "sensor_id", "ts", "price"
    )


def validate_landed_rows(landed: DataFrame) -> DataFrame:
    """Label each landed row with its first validation failure, or ``ok``."""
    reason = (
        F.when(F.col("sensor_id").isNull(), "no_series")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("price").isNull(), "no_price")
        .when(~is_finite("price"), "not_finite")
        .otherwise("ok")
    )
    return with_event_time(landed).select(
        "seq",
        "sensor_id",
        "ts",
        F.to_date("ts").alias("event_date"),
        is_calibration().alias("calibration"),
        reason.alias("reason"),
    )


def union_history(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Union landed and archived rows, adding ``is_archived`` to identify the source."""
    common_columns = ["sensor_id", "time_text", "price", "feed"]
    return landed.select(
        *common_columns, F.lit(False).alias("is_archived")
    ).unionByName(archived.select(*common_columns, F.lit(True).alias("is_archived")))


def count_tick_occurrences(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct valid tick in the landing area and in the archive."""
    return (
        get_valid_ticks(union_history(landed, archived))
        .groupBy(*TICK_DEDUP_KEY)
        .agg(
            F.count_if(~F.col("is_archived")).alias("landed_copies"),
            F.count_if("is_archived").alias("archived_copies"),
        )
    )
