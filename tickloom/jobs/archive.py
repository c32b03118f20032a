"""Jobs that compact and republish the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import timestamp_literal
from tickloom.operators.messages import encode
from tickloom.operators.ticks import (
    TICK_DEDUP_KEY,
    is_valid_tick,
    get_valid_ticks,
    with_event_time,
)
from tickloom.session import run_concurrently
from tickloom.sources.journal import make_run_id
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.topic import Topic
from tickloom.sources.warehouse import with_event_date

COMPACT_SCHEMA = "sensor_id string, ts timestamp, price double, feed string, copies bigint, moved_copies bigint, event_date date"


def compact_archive(archived: DataFrame, output_path: str, run_id: str) -> DataFrame:
    """Write deduplicated ticks to ``<output_path>/ticks``, partitioned by event date, and return per-date statistics.

    Each tick records how many ``copies`` it had and how many of them were in another date's partition. Rows with
    an invalid time or price are written to ``<output_path>/unusable``.
    """
    spark = archived.sparkSession
    compacted_table = StoredTable(
        spark, f"{output_path}/ticks", COMPACT_SCHEMA, date_column="event_date"
    )
    invalid_table = StoredTable(
        spark, f"{output_path}/unusable", schemas.ARCHIVED_TICKS
    )
    deduplicated = (
        get_valid_ticks(archived)
        .groupBy(*TICK_DEDUP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("archive_date") != F.to_date("ts")).alias("moved_copies"),
        )
    )
    # Without rebalancing, every task would write a small file to every date partition.
    rebalanced = with_event_date(deduplicated).hint("rebalance", "event_date")
    run_concurrently(
        spark,
        lambda: compacted_table.replace(
            rebalanced.sortWithinPartitions("event_date", "sensor_id", "ts"), run_id
        ),
        lambda: invalid_table.replace(
            with_event_time(archived).filter(~is_valid_tick()), run_id
        ),
    )
    return (
        compacted_table.read()
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("rows_in"),
            F.sum("moved_copies").alias("rows_moved"),
            F.count("*").alias("rows_out"),
            F.count_distinct("sensor_id").alias("series"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def republish(
    archived: DataFrame, roster: DataFrame, topic: Topic, as_of: datetime
) -> None:
    """Bulk publish all valid archived rows to a topic as tick messages, sequenced by event time."""
    ticks = get_valid_ticks(archived).withColumns(
        {"seq": F.unix_micros("ts"), "received_at": timestamp_literal(as_of)}
    )
    topic.publish(
        encode(ticks, roster, timestamp_literal(as_of)),
        make_run_id("republish", as_of),
        in_bulk=True,
    )
