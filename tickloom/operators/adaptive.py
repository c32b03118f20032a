"""Adaptive outlier filter for the batch pipeline.

Each series is split into chunks. A chunk is checked against the current baseline, and its accepted
prices are then merged into that baseline. Only this baseline recurrence is sequential. It is computed from
one row per chunk containing just the prices. The baselines of chunks that contain an outlier are then joined
back to the ticks, which are classified in parallel.

For a very long series, the recurrence is also split into blocks that run in parallel from estimated starting
baselines. The estimates are updated from the prices accepted by earlier blocks until they converge, at which
point the result matches a single sequential pass.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import (
    MOMENTS_TYPE,
    moments,
    aggregate_moments,
    empty_moments,
)
from tickloom.functions.numbers import finite_or_null, is_finite, zero_if_null
from tickloom.operators import recurrences
from tickloom.operators.lookups import join_lookup
from tickloom.operators.sigma import SigmaRule, with_baseline
from tickloom.operators.spans import EVENT_ORDER, SPANS_PER_PARTITION, split_series
from tickloom.operators.ticks import has_id_and_time
from tickloom.scratch import materialize, materialize_ticks, pin

CHUNK_SIZE = 200
MIN_STREAK = 10
ACCEPTED = "accepted"
REJECTED = "rejected"
INCOMPLETE = "incomplete"

MIN_BLOCK_ROWS_SETTING = "spark.tickloom.minLearningBlockRows"
MIN_BLOCK_ROWS = 500_000

# Broadcast up to this many baselines (about 100 bytes each). Above the threshold, the join shuffles the ticks.
MAX_BROADCAST_CHUNKS_SETTING = "spark.tickloom.maxBroadcastChunks"
MAX_BROADCAST_CHUNKS = 500_000

_CHUNK_KEYS = ["sensor_id", "chunk_id"]
_BLOCK_KEYS = ["sensor_id", "block"]
_MIN_MAX_COLUMNS = ["lowest", "highest"]

# Rows missing an id or timestamp go through the same sort, salted across this many synthetic series keys.
_SALT_BUCKETS = 1024


def is_accepted() -> Column:
    """Return a predicate that is true for accepted rows."""
    return F.col("status") == ACCEPTED


def _chunk_id(chunk_size: int) -> Column:
    if chunk_size < 1:
        raise ValueError("a chunk must hold at least one row")
    return F.floor(F.col("position") / chunk_size)


def compute_chunk_moments(df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Compute each chunk's size, time range and finite-price moments. Rows with no finite price count toward size."""
    return (
        split_series(df.filter(has_id_and_time()), EVENT_ORDER)
        .with_position()
        .groupBy("sensor_id", _chunk_id(chunk_size).alias("chunk_id"))
        .agg(
            F.count("*").alias("chunk_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            aggregate_moments(finite_or_null("price")).alias("prices"),
        )
        .select(*_CHUNK_KEYS, "chunk_rows", "first_ts", "last_ts", "prices.*")
    )


@dataclass(frozen=True)
class FilterResult:
    """Output of one filter run.

    ``verdicts`` is every input row with its ``chunk_id`` and ``status``. ``model`` is the full updated
    model, where ``added`` counts the prices merged into each series' baseline. ``is_shuffled`` indicates whether
    reading the verdicts may trigger a shuffle.
    """

    verdicts: DataFrame
    model: DataFrame
    is_shuffled: bool

    def reusable_verdicts(self) -> DataFrame:
        """Return the verdicts, materialized if needed so that each consumer pays only for a scan."""
        return materialize_ticks(self.verdicts) if self.is_shuffled else self.verdicts


def run_filter(
    df: DataFrame,
    model: DataFrame,
    *,
    rule: SigmaRule = SigmaRule(),
    chunk_size: int = CHUNK_SIZE,
    order: Sequence[str] = EVENT_ORDER,
    learn_from: Column | None = None,
) -> FilterResult:
    """Filter the timestamped rows of ``df``, starting from ``model``. Unknown series start with an empty baseline.

    If ``learn_from`` is given, rows that fail the predicate get a verdict but never update the baseline.
    ``df`` is scanned twice, for sampling and for row numbering. All later steps use the materialized, numbered rows.
    """
    # Rows missing an id or timestamp get negative chunk ids, which match no baseline and avoid skew in the join.
    chunk_id = F.when(has_id_and_time(), _chunk_id(chunk_size)).otherwise(
        -1 - F.col("position")
    )
    salt = F.pmod(F.xxhash64(*order), F.lit(_SALT_BUCKETS)).cast("string")
    series_key = F.when(has_id_and_time(), F.concat(F.lit("="), "sensor_id")).otherwise(
        salt
    )
    spans = split_series(df.withColumn("series", series_key), order, keys=["series"])
    chunked = spans.with_position(materialize_ticks).select(
        *df.columns, chunk_id.alias("chunk_id")
    )

    price = finite_or_null("price")
    training_price = price if learn_from is None else F.when(learn_from, price)
    # Sorting a chunk's prices makes their sum deterministic regardless of row order after a shuffle.
    chunks = (
        chunked.filter("chunk_id >= 0")
        .groupBy(*_CHUNK_KEYS)
        .agg(F.sort_array(F.collect_list(training_price)), F.min(price), F.max(price))
        .toDF(*_CHUNK_KEYS, "prices", *_MIN_MAX_COLUMNS)
    )

    conf = df.sparkSession.conf
    min_block_rows = int(conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    chunks_per_block = (
        max(SPANS_PER_PARTITION * spans.span_rows, min_block_rows, chunk_size)
        // chunk_size
    )
    if spans.longest_series > chunks_per_block * chunk_size:
        blocks = _converge_block_starts(
            pin(_partition_into_blocks(chunks, model, chunks_per_block)), rule
        )
    else:
        blocks = _partition_into_blocks(chunks, model, sys.maxsize)
    baselines = pin(
        _learn_baselines(blocks, rule).select(
            *_CHUNK_KEYS, *_MIN_MAX_COLUMNS, "before", "after"
        )
    )

    min_rejected, max_rejected = (
        rule.rejects(F.col(name), F.col("before")) for name in _MIN_MAX_COLUMNS
    )
    outlier_chunks = baselines.filter(min_rejected | max_rejected).select(
        *_CHUNK_KEYS, "before"
    )
    is_shuffled = outlier_chunks.count() > int(
        conf.get(MAX_BROADCAST_CHUNKS_SETTING, str(MAX_BROADCAST_CHUNKS))
    )
    verdicts = _compute_verdicts(
        chunked, outlier_chunks if is_shuffled else F.broadcast(outlier_chunks), rule
    )
    return FilterResult(verdicts, _update_model(model, baselines), is_shuffled)


def _partition_into_blocks(
    chunks: DataFrame, model: DataFrame, chunks_per_block: int
) -> DataFrame:
    """Partition chunks into consecutive blocks, each starting from its series' stored baseline."""
    chunk_id = F.col("chunk_id")
    return (
        with_baseline(chunks, model)
        .select(
            *_CHUNK_KEYS,
            "prices",
            *_MIN_MAX_COLUMNS,
            F.floor(chunk_id / chunks_per_block).alias("block"),
            (chunk_id % chunks_per_block == 0).alias("opens_block"),
            F.coalesce("baseline", empty_moments()).alias("start"),
        )
        .repartition(*_BLOCK_KEYS)
    )


def _learn_baselines(blocks: DataFrame, rule: SigmaRule) -> DataFrame:
    passthrough_columns = [*_BLOCK_KEYS, "chunk_id", *_MIN_MAX_COLUMNS]
    learn_fn = partial(
        recurrences.learn_from_chunks,
        kept=passthrough_columns,
        threshold=rule.threshold,
        min_ticks=rule.min_ticks,
    )
    moment_fields = ", ".join(
        f"{name} {MOMENTS_TYPE}" for name in ("before", "after", "gained")
    )
    sorted_blocks = blocks.sortWithinPartitions(*_CHUNK_KEYS)
    return sorted_blocks.mapInArrow(
        learn_fn,
        f"sensor_id string, block bigint, chunk_id bigint, lowest double, highest double, {moment_fields}",
    )


def _converge_block_starts(blocks: DataFrame, rule: SigmaRule) -> DataFrame:
    """Iterate each block's ``start`` baseline to convergence, for series with more than one block.

    Each iteration reruns the blocks whose start has changed. At least one more block per series converges each
    time, so the loop terminates; because baselines stabilize, most blocks converge together. Blocks are several
    spans long, so ``MAX_SPANS`` also bounds the one-row-per-block DataFrames broadcast here.

    Iterations read a copy of only the unconverged blocks, which is refreshed whenever their count halves.
    """
    initial_starts = blocks.filter("opens_block").select(*_BLOCK_KEYS, "start")
    multi_block_series = initial_starts.filter(F.col("block") == 1).select("sensor_id")
    starts = pin(
        initial_starts.join(
            F.broadcast(multi_block_series), "sensor_id", "left_semi"
        ).select(
            *_BLOCK_KEYS,
            F.lit(None).cast(MOMENTS_TYPE).alias("gained"),
            "start",
            F.lit(True).alias("is_stale"),
        )
    )
    schema = f"sensor_id string, block bigint, gained {MOMENTS_TYPE}, start {MOMENTS_TYPE}, is_stale boolean"
    at_or_after_stale = F.max("is_stale").over(
        Window.partitionBy("sensor_id").orderBy("block")
    )
    working_set = blocks.drop("start")
    n_working_blocks = math.inf
    while n_unconverged := (
        unconverged := starts.withColumn("is_stale", at_or_after_stale).filter(
            "is_stale"
        )
    ).count():
        if 2 * n_unconverged <= n_working_blocks:
            working_set = pin(
                working_set.join(F.broadcast(unconverged), _BLOCK_KEYS, "left_semi")
            )
            n_working_blocks = n_unconverged
        stale = starts.filter("is_stale").select(*_BLOCK_KEYS, "start")
        recomputed = (
            _learn_baselines(working_set.join(F.broadcast(stale), _BLOCK_KEYS), rule)
            .groupBy(*_BLOCK_KEYS)
            .agg(
                F.max_by("gained", "chunk_id").alias("gained"),
                F.min_by("before", "chunk_id").alias("start"),
            )
        )
        results = (
            starts.filter(~F.col("is_stale")).drop("is_stale").unionByName(recomputed)
        )
        starts = pin(
            results.groupBy("sensor_id").applyInArrow(
                recurrences.restart_blocks, schema
            )
        )
    converged = F.broadcast(
        starts.select(*_BLOCK_KEYS, F.col("start").alias("settled"))
    )
    return (
        blocks.join(converged, _BLOCK_KEYS, "left")
        .withColumn("start", F.coalesce("settled", "start"))
        .drop("settled")
    )


def _compute_verdicts(
    chunked: DataFrame, baselines: DataFrame, rule: SigmaRule
) -> DataFrame:
    status = (
        F.when((F.col("chunk_id") < 0) | ~is_finite("price"), INCOMPLETE)
        .when(rule.rejects(F.col("price"), F.col("before")), REJECTED)
        .otherwise(ACCEPTED)
    )
    verdicts = chunked.join(baselines, _CHUNK_KEYS, "left").select(
        *chunked.columns, status.alias("status")
    )
    return verdicts.withColumn(
        "chunk_id", F.when(F.col("chunk_id") >= 0, F.col("chunk_id"))
    )


def _update_model(model: DataFrame, baselines: DataFrame) -> DataFrame:
    final_baselines = baselines.groupBy("sensor_id").agg(
        F.max_by("after", "chunk_id").alias("new")
    )
    return (
        model.select("sensor_id", moments().alias("old"))
        .join(final_baselines.filter(F.col("new.n") > 0), "sensor_id", "full")
        .select(
            "sensor_id",
            F.coalesce("new", "old").alias("now"),
            zero_if_null("old.n").alias("had"),
        )
        .select("sensor_id", "now.*", (F.col("now.n") - F.col("had")).alias("added"))
    )


def find_trailing_rejections(result: FilterResult) -> DataFrame:
    """Return each series' rejected ticks after its last accepted tick, or all of them if none was accepted."""
    complete = result.verdicts.filter(F.col("status") != INCOMPLETE)
    ticks = materialize(complete.select("sensor_id", *EVENT_ORDER, "price", "status"))
    sort_key = F.struct(*EVENT_ORDER)
    last_accepted = (
        ticks.filter(is_accepted())
        .groupBy("sensor_id")
        .agg(F.max(sort_key).alias("last_kept"))
    )
    is_trailing = F.coalesce(sort_key > F.col("last_kept"), F.lit(True))
    return (
        join_lookup(ticks.filter(~is_accepted()), last_accepted)
        .filter(is_trailing)
        .drop("last_kept")
    )


def locked_out_series(result: FilterResult, min_streak: int = MIN_STREAK) -> DataFrame:
    """Return the series whose last ``min_streak`` or more prices were all rejected.

    Rejected prices never update the baseline, so after a permanent level shift a series is rejected until retrained.
    """
    return (
        find_trailing_rejections(result)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("streak_ticks"),
            F.min("ts").alias("locked_since"),
            F.avg("price").alias("streak_mean"),
        )
        .filter(F.col("streak_ticks") >= min_streak)
        .join(
            result.model.select("sensor_id", F.col("mean").alias("model_mean")),
            "sensor_id",
        )
    )
