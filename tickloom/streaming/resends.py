"""Deduplicate ticks that were resent to the topic by retries and replays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import decode, deduplicate_ticks, exclude_seen_ticks
from tickloom.scratch import pin
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import with_event_date
from tickloom.streaming.runs import start_foreach_batch

DEDUPLICATED_SCHEMA = "seq bigint, received_at timestamp, sensor_id string, ts timestamp, price double, feed string, event_date date"


def distinct_ticks_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table that holds the first occurrence of each tick, partitioned by event date."""
    return StoredTable(spark, path, DEDUPLICATED_SCHEMA, date_column="event_date")


def start_dropping_resends(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each tick, dropping duplicates no matter how late they arrive.

    With unbounded lateness a watermark cannot limit the state, so the output table serves as the state. A duplicate
    has the same series and event time as its original, so only those present in the micro-batch are looked up.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        deduplicated_ticks = pin(with_event_date(deduplicate_ticks(batch_df)))
        table.append(
            exclude_seen_ticks(
                deduplicated_ticks, table.read_near(deduplicated_ticks, "ts")
            ),
            run_id,
        )
        table.fold(run_id)

    return start_foreach_batch(decode(messages), process_batch, checkpoint, every)
