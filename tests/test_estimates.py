"""Check that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.by_hand import day_of, group_rows
from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    collect_dicts,
    collect_tuples,
)
from tickloom.operators.monitoring import (
    estimate_active_series,
    compute_daily_price_quantiles,
)
from tickloom.plans.history import queries as history
from tickloom.plans.messages.queries import latency_percentiles


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def assert_near_rank(estimate, quantile, sorted_values):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_latency_percentiles(spark, data_dir):
    decoded_ticks = collect_dicts(run_duckdb_query("decode_ticks", data_dir))
    ticks_by_feed_hour = group_rows(
        decoded_ticks, lambda row: (row["feed"], truncate_to_hour(row["received_at"]))
    )
    result = collect_dicts(latency_percentiles(spark, data_dir))
    assert len(result) == len(ticks_by_feed_hour)
    for row in result:
        ticks = ticks_by_feed_hour[row["feed"], row["hour_start"]]
        latencies_ms = sorted(
            max(0, (tick["received_at"] - tick["ts"]) // timedelta(milliseconds=1))
            for tick in ticks
        )
        assert (row["ticks"], row["max_ms"]) == (len(latencies_ms), latencies_ms[-1])
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert_near_rank(row[column], quantile, latencies_ms)


def test_daily_price_quantiles(spark, data_dir):
    ticks_by_series_day = group_rows(
        (
            row
            for row in collect_dicts(run_duckdb_query("timed_rows", data_dir))
            if row["usable"]
        ),
        day_of,
    )
    result = collect_dicts(history.daily_price_quantiles(spark, data_dir))
    assert len(result) == len(ticks_by_series_day)
    for row in result:
        prices = sorted(
            tick["price"]
            for tick in ticks_by_series_day[row["sensor_id"], row["event_date"]]
        )
        assert (row["ticks"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_rank(row[column], quantile, prices)


def test_quantiles_are_accurate_for_large_group_across_partitions(spark):
    ids_df = spark.range(1, 400_001, numPartitions=40)
    ticks_df = ids_df.selectExpr(
        "'A' AS sensor_id", "timestamp_seconds(0) AS ts", "id AS price"
    )
    estimates = collect_tuples(
        compute_daily_price_quantiles(ticks_df).select("p05", "p50", "p95")
    )[0]
    assert estimates == pytest.approx((20_000, 200_000, 380_000), abs=2000)


def test_active_series_estimate(spark, data_dir):
    rows = [
        row
        for row in collect_dicts(run_duckdb_query("timed_rows", data_dir))
        if row["sensor_id"] is not None and row["ts"]
    ]
    ticks_by_period = {("all", None): rows}
    ticks_by_period |= group_rows(
        rows, lambda row: ("hour", truncate_to_hour(row["ts"]))
    )
    ticks_by_period |= group_rows(
        rows, lambda row: ("day", truncate_to_hour(row["ts"]).replace(hour=0))
    )
    result = collect_dicts(history.active_series_estimate(spark, data_dir))
    assert len(result) == len(ticks_by_period)
    for row in result:
        ticks = ticks_by_period[row["scope"], row["period_start"]]
        assert row["ticks"] == len(ticks)
        assert row["series_estimate"] == pytest.approx(
            len({tick["sensor_id"] for tick in ticks}), rel=0.05, abs=2
        )


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    ids_df = spark.range(200_000, numPartitions=1).select(
        F.col("id").cast("string").alias("sensor_id")
    )
    df = ids_df.withColumn("time_text", F.lit("2024-03-06T10:00:00"))
    expected = collect_tuples(
        estimate_active_series(df).select("scope", "series_estimate")
    )
    assert [estimate for _, estimate in expected] == pytest.approx(
        [200_000] * 3, rel=0.05
    )
    assert_rows_equal(
        estimate_active_series(df.union(df).repartition(5)).select(
            "scope", "series_estimate"
        ),
        expected,
    )
