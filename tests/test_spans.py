"""Splitting long series into spans limits task size without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_results_equal, collect_tuples
from tickloom.operators.spans import EVENT_ORDER, apply_bounded_window, split_series

ROW_COUNT = 30_000


@pytest.fixture
def whole_series():
    return Window.partitionBy("sensor_id").orderBy(*EVENT_ORDER)


@pytest.fixture
def skewed(spark):
    """Return ticks where one series has half the rows, most of them with the same timestamp."""
    seq = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=5).select(
        seq.alias("seq"),
        F.when(seq % 2 == 0, "HOT")
        .otherwise((seq % 101).cast("string"))
        .alias("sensor_id"),
        F.timestamp_seconds(
            F.when(seq % 10 == 0, F.pmod(F.hash(seq), 1000)).otherwise(500)
        ).alias("ts"),
        F.pmod(F.hash(seq), 97).cast("double").alias("price"),
    )


def test_small_inputs_are_not_split(skewed):
    assert not split_series(skewed, EVENT_ORDER).is_split


def test_spans_stay_below_twice_target_size(skewed, short_spans):
    spans = split_series(skewed, EVENT_ORDER)
    sizes = collect_tuples(spans.rows.groupBy(*spans.group).count())
    assert sum(size for _, _, size in sizes) == ROW_COUNT
    assert max(size for _, _, size in sizes) < 2 * spans.span_rows <= ROW_COUNT / 8
    assert {sensor_id for sensor_id, span, _ in sizes if span is not None} == {"HOT"}


def test_positions_are_consecutive_across_spans(skewed, whole_series, short_spans):
    expected = skewed.withColumn(
        "position", F.row_number().over(whole_series).cast("bigint") - 1
    )
    assert_results_equal(split_series(skewed, EVENT_ORDER).with_position(), expected)


@pytest.mark.parametrize("rows", [1, 20, 150])
def test_window_frames_extend_across_span_boundaries(
    skewed, whole_series, short_spans, configure, rows
):
    configure({"spark.sql.shuffle.partitions": "200"})

    def add_rolling_sum(df, window):
        return df.withColumn("total", F.sum("price").over(window.rowsBetween(-rows, 0)))

    assert_results_equal(
        apply_bounded_window(skewed, add_rolling_sum, rows=rows, order=EVENT_ORDER),
        add_rolling_sum(skewed, whole_series),
    )


def test_blocks_are_contiguous_and_start_with_lookback_rows(skewed, short_spans):
    blocks_df = split_series(skewed, EVENT_ORDER).in_blocks(run_up=100)
    rows = collect_tuples(
        blocks_df.select("sensor_id", "position", "opens_block", "is_context")
    )
    block_starts = [index for index, row in enumerate(rows) if row[2]]
    for start, end in zip(block_starts, [*block_starts[1:], len(rows)]):
        sensor_ids, positions, _, is_context = zip(*rows[start:end])
        assert len(set(sensor_ids)) == 1
        assert positions == tuple(range(positions[0], positions[0] + end - start))
        lookback_rows = 100 if positions[0] else 0
        assert all(is_context[:lookback_rows]) and not any(is_context[lookback_rows:])
    assert len({row[:2] for row in rows if not row[3]}) == ROW_COUNT
