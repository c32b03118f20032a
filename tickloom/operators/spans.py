"""Skew-tolerant window operations on ordered series of any length.

A window partitioned by series processes each series in a single task, and one series may hold a large
share of all rows. ``split_series`` range-partitions each oversized series into consecutive *spans*.
Windows then run per span, and each span gets the exact history it needs in one of three forms:

- a fixed number of preceding rows (``apply_bounded_window``),
- an aggregate of all preceding spans (``Spans.carry``), or
- a long warm-up for a recurrence whose dependence on older rows decays (``Spans.in_blocks``).

Span boundaries are sample quantiles, so they adapt to data that is unevenly distributed over time. Sampling
only affects partitioning: every row is processed, and the result is independent of the chosen boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null
from tickloom.scratch import pin

SERIES_KEY = ("sensor_id",)
EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

MIN_SPAN_ROWS_SETTING = "spark.tickloom.minSpanRows"
MIN_SPAN_ROWS = 20_000
# Span size scales with the input to cap the span count at roughly this value. This also bounds
# every broadcast in this module, since each holds one small row per span.
MAX_SPANS = 100_000
SPANS_PER_PARTITION = 8
SAMPLES_PER_SPAN = 32
# Fraction of a span that may be duplicated into the next one. A smaller fraction requires a larger sample.
OVERLAP_FRACTION = 0.1
# Approximate row count at which vectorized processing outweighs the startup cost of Python workers.
BULK_ROW_THRESHOLD = 200_000


@dataclass(frozen=True)
class Spans:
    """Rows with a ``span`` column: a zero-based index within a split series, or null for an unsplit series.

    ``total_rows`` and ``longest_series`` are estimates.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    span_rows: int
    total_rows: int
    longest_series: int
    is_split: bool

    @property
    def group(self) -> list[str]:
        """The partition columns that identify a span."""
        return [*self.keys, "span"] if self.is_split else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one span."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def carry(
        self, df: DataFrame, span_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add ``carried`` to ``df``: the ``span_agg`` values of all preceding spans, merged with ``combine``.

        It is null in a series' first span. ``df`` must be ``rows``, or be derived from it and retain ``group``.
        """
        if not self.is_split:
            return df.withColumn("carried", F.lit(None))
        preceding_spans = (
            Window.partitionBy(*self.keys)
            .orderBy("span")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            df.filter(F.col("span").isNotNull())
            .groupBy(*self.group)
            .agg(span_agg.alias("own"))
            .select(*self.group, combine("own").over(preceding_spans).alias("carried"))
        )
        return df.join(F.broadcast(pin(prefix_aggs)), self.group, "left").select(
            *df.columns, "carried"
        )

    def with_position(
        self, persist: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the rows with ``position``, their zero-based index within the whole series.

        ``persist`` can materialize the sorted rows to avoid rescanning and re-sorting the source.
        """
        numbered = persist(
            self.rows.withColumn("position", F.row_number().over(self.window))
        )
        position = zero_if_null("carried").cast("bigint") + F.col("position") - 1
        return (
            self.carry(numbered, F.count("*"), F.sum)
            .withColumn("position", position)
            .drop("carried", "span")
        )

    def in_blocks(self, run_up: int) -> DataFrame:
        """Repartition the rows into contiguous, sorted blocks for a single ``mapInArrow`` pass.

        Every block after a series' first starts with copies of the preceding ``run_up`` rows. Adds
        ``position``, ``opens_block`` (true on a block's first row) and ``is_context`` (true on the copies).
        """
        position = F.col("position")
        if not self.is_split:
            return (
                self.rows.drop("span")
                .repartition(*self.keys)
                .withColumn(
                    "position", F.row_number().over(self.window).cast("bigint") - 1
                )
                .withColumns({"opens_block": position == 0, "is_context": F.lit(False)})
                .sortWithinPartitions(*self.keys, *self.order)
            )
        block_size = max(self.span_rows, 2 * run_up)
        primary_block = F.floor(position / block_size)
        block = F.col("block")
        return (
            self.with_position()
            .withColumn(
                "block",
                F.explode(
                    F.sequence(primary_block, F.floor((position + run_up) / block_size))
                ),
            )
            .withColumn(
                "opens_block",
                position == F.greatest(block * block_size - run_up, F.lit(0)),
            )
            .withColumn("is_context", block != primary_block)
            .repartition(*self.keys, "block")
            .sortWithinPartitions(*self.keys, "block", "position")
            .drop("block")
        )


def split_series(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = SERIES_KEY,
    overlap: int = 0,
) -> Spans:
    """Split long series into spans by ``order``, estimating sizes and boundaries in a single sampling pass.

    With an ``overlap``, every span starts with copies of at least that many preceding rows, flagged by
    ``is_context``. If no series is long enough to cause a straggler task, nothing is split and the
    rest of the plan uses a regular window per series.
    """
    conf = rows.sparkSession.conf
    samples_per_span = max(SAMPLES_PER_SPAN, math.ceil(overlap / OVERLAP_FRACTION))
    min_rows = max(
        int(conf.get(MIN_SPAN_ROWS_SETTING, str(MIN_SPAN_ROWS))), samples_per_span
    )
    # Spark can push a hash predicate down to the scan, whereas ``sample`` runs only after any upstream joins.
    is_sampled = F.pmod(F.xxhash64(*keys, *order), F.lit(min_rows)) < samples_per_span
    sample = pin(rows.filter(is_sampled).select(*keys, F.struct(*order).alias("place")))
    counts = (
        sample.groupBy(*keys)
        .count()
        .agg(zero_if_null(F.sum("count")), zero_if_null(F.max("count")))
        .first()
    )
    total_rows, longest_series = (
        count * min_rows // samples_per_span for count in counts
    )
    target_spans = min(
        SPANS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_SPANS
    )
    span_rows = max(total_rows // target_spans, min_rows)

    is_split = longest_series > 2 * span_rows
    if is_split:
        bounds = pin(
            _compute_span_boundaries(
                sample.sample(min_rows / span_rows, seed=1),
                keys,
                samples_per_span,
                overlap,
            )
        )
        with_spans = _assign_spans(
            rows.join(F.broadcast(bounds), list(keys), "left"),
            order,
            4 * longest_series // span_rows,
        )
    else:
        with_spans = rows.withColumns(
            {"span": F.lit(None).cast("int"), "is_context": F.lit(False)}
        )
    span_columns = ["span", "is_context"] if overlap else ["span"]
    return Spans(
        with_spans.select(*rows.columns, *span_columns),
        keys,
        order,
        span_rows,
        total_rows,
        longest_series,
        is_split,
    )


def _compute_span_boundaries(
    sample: DataFrame, keys: Sequence[str], samples_per_span: int, overlap: int
) -> DataFrame:
    """Return ``marks`` for each long series: a sorted array of overlap starts and split points.

    A split point follows every ``samples_per_span`` sampled rows. Its overlap starts ``overlap`` sampled rows
    earlier, which guarantees at least that many input rows.
    """
    window = Window.partitionBy(*keys).orderBy("place")
    return (
        sample.distinct()
        .withColumns(
            {
                "before": F.row_number().over(window) - 1,
                "earlier": F.lag("place", overlap).over(window),
            }
        )
        .filter(F.col("before") >= samples_per_span)
        .groupBy(*keys, F.floor(F.col("before") / samples_per_span))
        .agg(F.min_by(F.array("earlier", "place"), "before").alias("cut"))
        .groupBy(*keys)
        .agg(F.sort_array(F.flatten(F.collect_list("cut"))).alias("marks"))
    )


def _assign_spans(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``span`` and ``is_context``, duplicating rows that fall in an overlap.

    Boundaries at or before each row are counted with a binary search, unrolled so that it runs as generated code.
    """
    index = F.col("passed")
    is_split = F.col("marks").isNotNull()
    rows = rows.withColumns(
        {"passed": F.when(is_split, 0), "sought": F.when(is_split, F.struct(*order))}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        reaches_boundary = F.get("marks", index + (2**bit - 1)) <= F.col("sought")
        rows = rows.withColumn(
            "passed", index + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    # Both columns, and whether they are null, must depend on the generator. Otherwise a filter on either is pushed
    # down through the search, doubling in size at each step. The arrays are literals to avoid per-row allocation.
    span_offsets = (
        F.when(index % 2 == 1, F.lit([0, 1]))
        .when(index % 2 == 0, F.lit([0]))
        .otherwise(F.lit([None]))
    )
    offset = F.col("spans_ahead")
    return rows.withColumn("spans_ahead", F.explode(span_offsets)).withColumns(
        {
            "span": F.shiftright(zero_if_null(index), 1) + offset,
            "is_context": offset.eqNullSafe(1),
        }
    )


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame:
    """Return the last ``rows`` rows per group. Spark applies the limit before the shuffle, so hot keys stay cheap."""
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    numbered = df.withColumn("from_end", F.row_number().over(desc_window))
    return numbered.filter(F.col("from_end") <= rows).drop("from_end")


def monotonic_position(window: WindowSpec) -> Column:
    """Return an increasing, non-consecutive position within a series, given the ordered per-span ``window``."""
    return F.shiftleft(zero_if_null("span").cast("bigint"), 32) + F.row_number().over(
        window
    )


def apply_bounded_window(
    df: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    rows: int,
    order: Sequence[str],
    keys: Sequence[str] = SERIES_KEY,
    in_bulk: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
) -> DataFrame:
    """Apply window logic that looks at most ``rows`` rows back, as if each series were one window partition.

    ``transform`` takes the rows and the ordered window, and adds columns. ``in_bulk`` is an equivalent
    implementation, used instead when the input is large or any series was split.
    """
    spans = split_series(df, order, keys, overlap=max(rows, 1))
    if in_bulk and (spans.is_split or spans.total_rows >= BULK_ROW_THRESHOLD):
        transform = in_bulk
    return (
        transform(spans.rows, spans.window)
        .filter(~F.col("is_context"))
        .drop("is_context", "span")
    )
