"""A sort-merge range join that matches strings to their prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import get_shuffle_partitions

# Neither sentinel byte occurs in UTF-8, so both sort after any valid suffix.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16


def _sample_range_boundaries(positions: DataFrame, approx_count: int) -> list[bytes]:
    """Sample sorted boundaries that split ``positions`` into even ranges. They affect partitioning, not results."""
    sample_size = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(positions) * _SAMPLES_PER_RANGE
    )
    sample = positions.sample(
        min(1.0, sample_size / max(approx_count, 1)), seed=0
    ).collect()
    return sorted({bytes(position) for (position,) in sample})[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ] or [b""]


def _find_range_index(
    position_col: str, boundaries: Column, n_boundaries: int
) -> Column:
    """Count the ``boundaries`` less than or equal to ``position_col``, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(n_boundaries.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= F.col(position_col), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def with_prefix_matches(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add ``matches``, an array of the ``prefixes`` rows where ``key`` starts with ``prefix``, shortest first.

    The strings that start with a prefix form an interval, and any two such intervals are nested or disjoint. A
    sweep line processes keys and interval endpoints in sorted order. A running sum tracks the depth of the stack of
    open intervals, and the entry at each depth is the interval most recently opened at that depth.

    Events are range-partitioned and processed in parallel, with each interval replicated to every range it
    overlaps. Keys are salted with a row hash, so a hot key is spread across several ranges.
    Prefixes must be distinct and ``key`` must not be null. Both inputs are read several times.
    """
    lower_bound = F.col("prefix").cast("binary")
    intervals = prefixes.select(
        F.struct("*").alias("match"),
        lower_bound.alias("low"),
        F.concat(lower_bound, F.lit(_END_OF_INTERVAL)).alias("high"),
    )
    n_intervals, max_prefix_length = intervals.agg(
        F.count("*"), F.max(F.length("low"))
    ).first()
    truncated_key = F.substring(key.cast("binary"), 1, max_prefix_length or 0)
    salted_key = F.concat(
        truncated_key, F.lit(_END_OF_KEY), F.unhex(F.hex(F.xxhash64("*")))
    )
    probes = df.select(
        F.struct("*").alias("row"), salted_key.alias("position"), F.lit(0).alias("step")
    )

    boundaries = _sample_range_boundaries(
        probes.select("position").union(intervals.select("low")),
        df.count() + n_intervals,
    )
    boundary_args = F.array(*map(F.lit, boundaries)), len(boundaries)
    endpoints = F.array(
        F.struct(F.col("low").alias("position"), F.lit(1).alias("step")),
        F.struct(F.col("high").alias("position"), F.lit(-1).alias("step")),
    )
    replicated = intervals.withColumn(
        "range",
        F.explode(
            F.sequence(
                _find_range_index("low", *boundary_args),
                _find_range_index("high", *boundary_args),
            )
        ),
    )
    endpoint_events = replicated.select("range", "match", F.inline(endpoints))
    events = endpoint_events.unionByName(
        probes.withColumn("range", _find_range_index("position", *boundary_args)),
        allowMissingColumns=True,
    )

    window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack_depth = F.sum("step").over(window).cast("int").alias("height")
    max_depth = endpoint_events.select(stack_depth).agg(F.max("height")).first()[0] or 1
    stack = [
        F.last(
            F.when((F.col("step") == 1) & (F.col("height") == depth), F.col("match")),
            ignorenulls=True,
        ).over(window)
        for depth in range(1, max_depth + 1)
    ]
    with_matches = events.select("*", stack_depth).withColumn(
        "matches", F.slice(F.array(*stack), 1, F.col("height"))
    )
    return with_matches.filter("step = 0").select("row.*", "matches")
