"""Queries that decode, encode, land, quarantine and deduplicate tick messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.jobs.archive import republish
from tickloom.jobs.messages import quarantine
from tickloom.operators import monitoring
from tickloom.operators.messages import TICK_COLUMNS, decode, parse_message_fields
from tickloom.operators.ticks import is_calibration
from tickloom.plans import AS_OF
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import read_optional, read_table, stream_table
from tickloom.sources.topic import FolderTopic
from tickloom.sources.warehouse import create_scratch_warehouse
from tickloom.streaming.landing import BufferedLandingWriter, start_landing
from tickloom.streaming.resends import distinct_ticks_table, start_dropping_resends


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid messages into typed ticks."""
    return decode(read_table(spark, data_dir, "tick_messages"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reasons and return them."""
    return quarantine(
        read_table(spark, data_dir, "tick_messages"),
        new_scratch_path(spark, "quarantine"),
        "quarantine",
    )


def encode_ticks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the archive as tick messages and return each ``message`` with its parsed fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "republished"))
    republish(
        read_table(spark, data_dir, "archived_ticks"),
        read_table(spark, data_dir, "series_roster"),
        topic,
        as_of,
    )
    return (
        parse_message_fields(topic.read().select("body"))
        .withColumn("message", F.col("body"))
        .drop("body")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail event-to-broker latency per feed and hour."""
    return monitoring.compute_latency_percentiles(decode_ticks(spark, data_dir))


def landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into landing files and return the landed rows."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    landing_dir = f"{warehouse.root}/landing"
    messages = stream_table(spark, data_dir, "tick_messages")
    start_landing(
        messages, warehouse.models, landing_dir, warehouse.checkpoint("landing")
    ).awaitTermination()
    landed = read_optional(spark, "landed_ticks", landing_dir).drop(
        "file_name", "landed_at"
    )
    return landed.withColumns(
        {"price": finite_or_null("price"), "is_calibration": is_calibration()}
    )


def stream_landing_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into landing files, flushing at 5,000 rows or after three minutes, and return the flush log."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    writer = BufferedLandingWriter(
        spark, f"{warehouse.root}/landing", warehouse.checkpoint("landing")
    )
    writer.start(
        stream_table(spark, data_dir, "tick_messages"), warehouse.models
    ).awaitTermination()
    return writer.log()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of deduplicated ticks and return the table."""
    scratch_dir = new_scratch_path(spark, "distinct-ticks")
    table = distinct_ticks_table(spark, f"{scratch_dir}/table")
    messages = stream_table(spark, data_dir, "tick_messages")
    start_dropping_resends(
        messages, table, f"{scratch_dir}/progress"
    ).awaitTermination()
    return table.read().select(*TICK_COLUMNS)
