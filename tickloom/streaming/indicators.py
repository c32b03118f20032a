"""Enrich streaming ticks with technical indicators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.indicators import (
    STANDARD_INDICATORS,
    get_required_lookback,
    with_indicators,
)
from tickloom.operators.messages import decode
from tickloom.operators.spans import ARRIVAL_ORDER
from tickloom.scratch import pin
from tickloom.session import run_concurrently
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import RecentRowsState

ENRICHED_SCHEMA = "seq bigint, sensor_id string, price double, rsi double, upper_band double, lower_band double, momentum double"


def enriched_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of ticks enriched with RSI, Bollinger bands and momentum."""
    return StoredTable(spark, path, ENRICHED_SCHEMA)


def start_indicators(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each tick with its indicators. Window frames use arrival order and span micro-batches."""
    lookback = get_required_lookback(STANDARD_INDICATORS)
    window_state = RecentRowsState(
        table.spark, f"{checkpoint}/frames", "seq bigint, price double", lookback
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        ticks = pin(batch_df)
        ticks_with_history = window_state.prepend_to(ticks, run_id)
        enriched_ticks = with_indicators(
            ticks_with_history, order=ARRIVAL_ORDER
        ).filter(~F.col("is_remembered"))
        run_concurrently(
            table.spark,
            lambda: table.append(enriched_ticks, run_id),
            lambda: window_state.remember(ticks, run_id),
        )

    return start_foreach_batch(
        decode(messages).select("seq", "sensor_id", "price"),
        process_batch,
        checkpoint,
        every,
    )
