"""Queries for feed normalization, tick ingestion and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import feeds
from tickloom.operators.messages import parse_message_fields
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import read_table, read_tables, stream_table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.ingest import start_ingest

_TICK_COLUMNS = ["seq", "symbol", "sensor_id", "ts", "price"]


def _read_feed_inputs(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> tuple[DataFrame, DataFrame]:
    payloads = read_table(spark, data_dir, "feed_payloads")
    return payloads.filter(F.col("feed") == feed) if feed else payloads, read_table(
        spark, data_dir, "feed_symbols"
    )


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize trade events for known series into ticks, timestamped by event time."""
    return feeds.normalize_payloads(
        *_read_feed_inputs(spark, data_dir, feeds.TRADE)
    ).select(*_TICK_COLUMNS)


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize polled spot quotes into ticks, timestamped by receipt time."""
    return feeds.normalize_payloads(
        *_read_feed_inputs(spark, data_dir, feeds.QUOTE)
    ).select(*_TICK_COLUMNS)


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each price snapshot into one tick per asset."""
    return feeds.normalize_payloads(
        *_read_feed_inputs(spark, data_dir, feeds.SNAPSHOT)
    ).select(*_TICK_COLUMNS)


def drop_repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced trades, dropping any with the same timestamp as the previous trade in the series."""
    return feeds.merge_feeds(*_read_feed_inputs(spark, data_dir, feeds.TRADE)).select(
        *_TICK_COLUMNS
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine ticks from all three feeds into one typed table, tagged by source feed."""
    return feeds.merge_feeds(*_read_feed_inputs(spark, data_dir)).select(
        *_TICK_COLUMNS, "feed"
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads, malformed payloads and resulting ticks per feed and hour."""
    return feeds.feed_health(*_read_feed_inputs(spark, data_dir))


def unmapped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed symbols missing from the lookup table, whose ticks are dropped or have no series."""
    return feeds.unmapped_symbols(*_read_feed_inputs(spark, data_dir))


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the payloads and return the parsed fields of the published messages."""
    lookups = read_tables(spark, data_dir, "feed_symbols", "series_roster")
    scratch_dir = new_scratch_path(spark, "ingest")
    payloads = stream_table(spark, data_dir, "feed_payloads")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    start_ingest(
        payloads, *lookups, topic, f"{scratch_dir}/progress"
    ).awaitTermination()
    return parse_message_fields(topic.read()).drop("received_at", "body")
