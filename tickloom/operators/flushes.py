"""Batch an ordered message stream into files using size- and time-based flushes.

Each file boundary depends on the previous one, so the flushes form a sequential chain across all messages. The
chain can only enter a block of consecutive messages at one of its first ``max_lines`` positions. Blocks therefore
compute, in parallel, the exit position for every possible entry position. The only remaining sequential work is
one lookup per block.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, timestamp_literal
from tickloom.operators import recurrences
from tickloom.operators.routing import STREAM_ORDER
from tickloom.operators.spans import split_series
from tickloom.scratch import materialize, pin


@dataclass(frozen=True)
class FlushRule:
    """Flush when a message brings the file to ``max_lines`` or arrives at least ``max_wait`` after the last flush."""

    max_lines: int = 5000
    max_wait: timedelta = timedelta(seconds=180)

    def __post_init__(self) -> None:
        if self.max_lines < 1:
            raise ValueError("a file must hold at least one line")


def assign_flushes(
    lines_df: DataFrame, last_flush_at: datetime | None, rule: FlushRule
) -> DataFrame:
    """Add the one-based stream ``position`` and ``flush``, the position of the line that closes the file.

    ``last_flush_at`` is the time of the flush before the first line. Unflushed lines get a null ``flush``.
    """
    spans = split_series(
        pin(lines_df.withColumn("topic", F.lit(0))), STREAM_ORDER, keys=["topic"]
    )
    position = F.col("position")
    numbered_df = (
        spans.with_position(materialize)
        .withColumn("position", position + 1)
        .drop("topic")
    )
    block_size = max(spans.span_rows, 4 * rule.max_lines)
    chain = recurrences.FlushChain(
        rule.max_lines, rule.max_wait // MICROSECOND, block_size
    )

    # The flush before the first line is position 0. Each block overlaps the start of the next one.
    last_flush_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        "id", timestamp_literal(last_flush_at)
    )
    own_block = F.floor(position / block_size)
    block = F.explode(
        F.sequence(
            F.floor(F.greatest(position - rule.max_lines, F.lit(0)) / block_size),
            own_block,
        )
    )
    arrivals_df = (
        numbered_df.select("position", "received_at").union(last_flush_df).dropna()
    )
    arrivals_df = arrivals_df.select(
        "position", F.unix_micros("received_at").alias("micros"), block.alias("block")
    )

    exits_df = arrivals_df.groupBy("block").applyInArrow(
        lambda table: chain.exits(table), "block long, exits array<long>"
    )
    entries_df = (
        exits_df.repartition(1)
        .sortWithinPartitions("block")
        .mapInArrow(chain.entries, "block long, entry long")
    )
    grouped_by_block = arrivals_df.join(entries_df, "block").groupBy("block")
    flushes_df = grouped_by_block.applyInArrow(
        lambda table: chain.flushes(table), "previous long, flush long"
    )
    assigned_df = flushes_df.select(
        F.explode(F.sequence(F.col("previous") + 1, "flush")).alias("position"), "flush"
    )
    return numbered_df.join(assigned_df.hint("merge"), "position", "left")


def build_flush_log(lines_df: DataFrame, rule: FlushRule) -> DataFrame:
    """Aggregate the output of ``assign_flushes`` into one log row per file, plus one for any ``pending`` lines."""
    sort_key = F.struct(*STREAM_ORDER)
    is_flushed = F.col("flush").isNotNull()
    line_count = F.count("*")
    files_df = lines_df.groupBy("flush").agg(
        F.min_by("seq", sort_key).alias("first_seq"),
        F.max_by("seq", sort_key).alias("last_seq"),
        F.when(is_flushed, F.max("received_at")).alias("flushed_at"),
        F.when(~is_flushed, "pending")
        .when(line_count == rule.max_lines, "size")
        .otherwise("time")
        .alias("reason"),
        line_count.alias("lines"),
        F.count_if("is_warm_up").alias("calibration_lines"),
    )
    return files_df.drop("flush")
