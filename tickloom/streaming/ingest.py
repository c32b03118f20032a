"""Ingest three raw market feeds into one topic of normalized tick messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import format_time
from tickloom.operators.feeds import drop_repeated_trades, is_trade, normalize_payloads
from tickloom.operators.messages import encode
from tickloom.scratch import pin
from tickloom.session import run_concurrently
from tickloom.sources.topic import Topic
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import RecentRowsState


def start_ingest(
    payloads: DataFrame,
    symbols: DataFrame,
    roster: DataFrame,
    topic: Topic,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish a message for every tick in a stream of payloads. Malformed payloads are skipped.

    Files added to ``symbols`` or ``roster`` take effect when the query is next started.
    """
    spark = payloads.sparkSession
    # The last trade is stored without its price, so it suppresses a duplicate and is then dropped for its null price.
    last_trade_state = RecentRowsState(
        spark,
        f"{checkpoint}/last_trades",
        "seq bigint, ts timestamp, feed string",
        rows=1,
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        ticks = pin(normalize_payloads(batch_df, symbols))
        deduplicated_ticks = drop_repeated_trades(
            last_trade_state.prepend_to(ticks, run_id)
        ).withColumn("time_text", format_time("ts"))
        run_concurrently(
            spark,
            lambda: topic.publish(
                encode(deduplicated_ticks, roster, F.current_timestamp()), run_id
            ),
            lambda: last_trade_state.remember(ticks.filter(is_trade()), run_id),
        )

    return start_foreach_batch(payloads, process_batch, checkpoint, every)
