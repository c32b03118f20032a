"""Example-based tests for the serving table and the dashboard."""

from datetime import date

import pytest

from tests.builders import TICKS_SCHEMA, at, body, make_df, messages
from tests.compare import assert_rows_equal, assert_results_equal, run_duckdb_query
from tickloom import schemas
from tickloom.jobs.dashboard import read_view, refresh_dashboard
from tickloom.jobs.messages import load_serving
from tickloom.operators import serving
from tickloom.operators.resources import compute_resource_usage
from tickloom.plans import AS_OF
from tickloom.plans.dashboard import queries
from tickloom.sources.inputs import read_tables
from tickloom.sources.warehouse import Warehouse

HOUR, MB = 3600, 1024 * 1024


def served(*points):
    return make_df(
        schemas.SERVED_TICKS, [("A", at(seconds), price) for seconds, price in points]
    )


def test_keeps_latest_write_per_millisecond():
    writes_df = make_df(
        TICKS_SCHEMA,
        [
            (2, "A", at(1.0001), 2.0),
            (1, "A", at(1.0009), 1.0),
            (0, "A", at(1.001), 3.0),
        ],
    )
    assert_rows_equal(
        serving.get_latest_writes(writes_df), [("A", at(1), 2.0), ("A", at(1.001), 3.0)]
    )


def test_chart_points_skip_empty_minutes():
    chart_df = serving.with_chart_columns(
        serving.trend_points(served((0, 10), (59, 11), (120, 20.126)), at(HOUR))
    )
    expected = [(1, "2024-03-06T00:00:00Z", 10.5), (2, "2024-03-06T00:02:00Z", 20.13)]
    assert_rows_equal(chart_df.select("point_no", "x", "y"), expected)


def test_viewport_slides_once_full():
    points_df = serving.trend_points(
        served((0, 1), (HOUR, 2), (13 * HOUR, 3)), at(14 * HOUR)
    )
    assert_rows_equal(
        serving.filter_to_viewport(points_df).select("mean_price", "window_start"),
        [(2.0, at(HOUR)), (3.0, at(HOUR))],
    )


def test_gap_must_exceed_thirty_minutes():
    gaps_df = serving.find_gaps(
        served((0, 1), (1800, 1), (3600.001, 1), (9999, 1)), at(7200)
    )
    assert_rows_equal(
        gaps_df.select("gap_ms", "ongoing"), [(1_800_001, False), (3_599_999, True)]
    )


def test_computes_resource_usage_metrics():
    networks = [("eth0", MB, 0), ("eth1", 2 * MB, MB // 8)]
    stats_row = (
        1,
        "web",
        at(0),
        (100 * MB,),
        networks,
        ((1200, [0, 0]), 6000),
        ((1000,), 5000),
    )
    usage_df = compute_resource_usage(
        make_df(schemas.CONTAINER_STATS, [stats_row, stats_row])
    )
    assert_rows_equal(usage_df, [(1, "web", at(0), False, 100.0, 3.0, 0.12, 40.0)])


def test_bulk_load_upserts_and_is_idempotent(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).serving
    load_serving(
        messages([body("A", at(1), 1), body("A", at(2), 2), body("A", at(-5), 9)]),
        table,
        "first",
    )
    for run_id in ("second", "second", "third"):
        load_serving(
            messages([body("A", at(2), 5), body("B", at(2), 6)]), table, run_id
        )
    expected = [
        ("A", at(-5), 9.0),
        ("A", at(1), 1.0),
        ("A", at(2), 5.0),
        ("B", at(2), 6.0),
    ]
    assert_rows_equal(table.read().select("sensor_id", "ts", "price"), expected)


def test_dashboard_refresh_replaces_all_views(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "views")
    roster_df = make_df(schemas.SERIES_ROSTER, [("A", None, "T")])
    with pytest.raises(FileNotFoundError):
        read_view(spark, output_dir, "status")

    empty_warehouse = Warehouse(
        spark, str(tmp_path / "bare"), adopt=str(tmp_path / "missing")
    )
    refresh_dashboard(
        roster_df, make_df(schemas.CONTAINER_STATS), empty_warehouse, output_dir, AS_OF
    )
    defaults = (
        "A",
        "T",
        "NO_DATA",
        None,
        0,
        0,
        "pending",
        None,
        None,
        None,
        None,
        0,
        0,
        0,
    )
    assert_rows_equal(read_view(spark, output_dir, "status"), [defaults])
    assert_rows_equal(
        read_view(spark, output_dir, "metrics").select("summary_date", "status"),
        [(date(2024, 3, 6), "pending")],
    )
    assert (
        read_view(spark, output_dir, "trend").isEmpty()
        and read_view(spark, output_dir, "resources").isEmpty()
    )
    assert_rows_equal(read_view(spark, output_dir, "discards"), [(0,)])

    populated_warehouse = Warehouse(spark, str(tmp_path / "full"), adopt=small_dir)
    refresh_dashboard(
        *read_tables(spark, small_dir, "series_roster", "container_stats"),
        populated_warehouse,
        output_dir,
        AS_OF,
    )
    for view, query in (
        ("trend", queries.trend_with_daily_mean),
        ("metrics", queries.daily_lookup),
    ):
        expected = query(spark, small_dir)
        assert_results_equal(
            read_view(spark, output_dir, view).select(*expected.columns), expected
        )
    assert not read_view(spark, output_dir, "resources").isEmpty()
    discarded_count = sum(
        run_duckdb_query("read_counters", small_dir)["total_discarded"].to_pylist()
    )
    assert_rows_equal(read_view(spark, output_dir, "discards"), [(discarded_count,)])
