"""Serialize, parse and validate the topic's JSON tick messages, and convert them to landing file lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import as_number, is_present, with_parsed_json
from tickloom.functions.times import format_time, parse_time
from tickloom.operators.lookups import with_display_name
from tickloom.operators.ticks import TICK_DEDUP_KEY, in_warm_up

TICK_COLUMNS = ["seq", "received_at", "sensor_id", "ts", "price", "feed"]
_TICK_JSON_SCHEMA = (
    "sensor_id string, price variant, temp variant, timestamp string, source string"
)


def encode(
    ticks_df: DataFrame, roster_df: DataFrame, published_at: Column
) -> DataFrame:
    """Serialize each tick to a JSON ``body`` column. The price is written to both ``price`` and ``temp``."""
    message = F.struct(
        "sensor_id",
        F.col("display_name").alias("crypto_name"),
        "price",
        F.col("price").alias("temp"),
        F.col("time_text").alias("timestamp"),
        F.col("feed").alias("source"),
        format_time(published_at).alias("ingestion_time"),
    )
    body = F.to_json(message, {"ignoreNullFields": "false"})
    return (
        with_display_name(ticks_df, roster_df)
        .withColumn("body", body)
        .drop("display_name")
    )


def parse_message_fields(messages_df: DataFrame) -> DataFrame:
    """Extract the seven fields of each ``body`` into columns, without validating that they form a tick."""
    document = F.col("document")
    fields = {
        "sensor_id": document["sensor_id"],
        "crypto_name": document["crypto_name"],
        "price": as_number(document["price"]),
        "temp": as_number(document["temp"]),
        "time_text": document["timestamp"],
        "source": document["source"],
        "ingestion_time": document["ingestion_time"],
    }
    parsed_df = with_parsed_json(
        messages_df,
        "body",
        f"{_TICK_JSON_SCHEMA}, crypto_name string, ingestion_time string",
    )
    return parsed_df.withColumns(fields).drop("document")


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into tick columns and add a rejection ``reason``, which is null for valid ticks."""
    document, body = F.col("document"), F.col("body")
    tick = F.struct(
        "document.sensor_id",
        parse_time("document.timestamp").alias("ts"),
        as_number(F.col("amount")).alias("price"),
        document["source"].alias("feed"),
    )
    reason = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(document.isNull(), "malformed")
        .when(F.isnull("sensor_id"), "no_series")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("price"), "bad_price")
    )
    return (
        with_parsed_json(
            messages_df.select("seq", "received_at", "body"), "body", _TICK_JSON_SCHEMA
        )
        .withColumn(
            "amount",
            F.when(is_present(document["temp"]), document["temp"]).otherwise(
                document["price"]
            ),
        )
        .select("*", F.inline(F.array(tick)))
        .select(*TICK_COLUMNS, "body", reason.alias("reason"))
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Return the valid messages as typed ticks. Supports batch and streaming DataFrames."""
    return (
        validate_messages(messages_df)
        .filter(F.col("reason").isNull())
        .select(*TICK_COLUMNS)
    )


def rejects(messages_df: DataFrame) -> DataFrame:
    """Return the messages that ``decode`` drops, with their raw body and rejection reason."""
    return (
        validate_messages(messages_df)
        .filter(F.col("reason").isNotNull())
        .select("seq", "received_at", "reason", "body")
    )


def deduplicate_ticks(ticks_df: DataFrame) -> DataFrame:
    """Deduplicate ticks on ``TICK_DEDUP_KEY``, keeping the first arrival."""
    deduplicated_df = ticks_df.groupBy(*TICK_DEDUP_KEY).agg(
        F.min("seq").alias("seq"), F.min_by("received_at", "seq").alias("received_at")
    )
    return deduplicated_df.select(*TICK_COLUMNS)


def exclude_seen_ticks(ticks_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Drop ticks already in ``seen_df``, using a null-safe anti join on ``TICK_DEDUP_KEY``."""
    join_conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"seen.{name}"))
        for name in TICK_DEDUP_KEY
    ]
    return ticks_df.alias("new").join(
        seen_df.alias("seen"), join_conditions, "left_anti"
    )


def build_landing_lines(messages_df: DataFrame, ready_at: datetime | None) -> DataFrame:
    """Build one JSON ``line`` per message whose body is a JSON object, even if it is not a valid tick.

    The original text is preserved, including unknown fields. The offset, the receipt time and, during
    warm-up, ``"is_calibration": true`` are appended to the object, so they override fields with the same name.
    """
    is_calibration = F.when(in_warm_up(ready_at), True).when(
        F.col("document.is_calibration").isNotNull(), False
    )
    metadata_json = F.to_json(
        F.struct(
            "seq",
            format_time("received_at").alias("received_at"),
            is_calibration.alias("is_calibration"),
        )
    )
    single_line_body = F.trim(F.translate("body", "\r\n\t", "   "))
    original_fields = F.nullif(
        F.trim(F.substring(single_line_body, 2, F.length(single_line_body) - 2)),
        F.lit(""),
    )
    line = F.concat(
        F.lit("{"), F.concat_ws(",", original_fields, F.substr(metadata_json, F.lit(2)))
    )
    parsed_df = with_parsed_json(messages_df, "body", "is_calibration string").filter(
        F.col("document").isNotNull()
    )
    return parsed_df.select(
        "seq",
        "received_at",
        in_warm_up(ready_at).alias("is_warm_up"),
        line.alias("line"),
    )
