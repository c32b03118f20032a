"""Compare end-to-end batch job results with the pure-Python reference implementation."""

import json
from collections import Counter
from statistics import fmean, stdev, variance

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    run_duckdb_query,
    collect_dicts,
)
from tickloom.plans import AS_OF
from tickloom.plans.cleaning.queries import locked_out_series
from tickloom.plans.daily import queries
from tickloom.plans.live.queries import warm_start_job
from tickloom.plans.models.queries import locked_out_training_job
from tickloom.sources.inputs import get_table_location


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("short_spans")
    return request.getfixturevalue(request.param)


@pytest.fixture
def landed(data_dir):
    return [
        row
        for row in collect_dicts(run_duckdb_query("timed_rows", data_dir))
        if row["is_landed"]
    ]


@pytest.fixture
def model(data_dir):
    rows = collect_dicts(run_duckdb_query("current_model", data_dir))
    return {
        row["sensor_id"]: by_hand.Baseline(row["n"], row["mean"], row["variance"])
        for row in rows
    }


@pytest.fixture
def stored(data_dir):
    return by_hand.index_stored_summaries(
        collect_dicts(pq.read_table(get_table_location(data_dir, "stored_summaries")))
    )


def test_batch_summary_matches_reference(spark, data_dir, landed, model, stored):
    accepted, _ = by_hand.filter_rows(landed, model)
    result_df = queries.batch_summary_job(spark, data_dir)
    assert_rows_equal(
        result_df,
        by_hand.summaries_to_rows(
            by_hand.merge(stored, by_hand.summarise(accepted)), result_df.columns
        ),
    )


def test_incremental_half_day_batches_match_reference(
    spark, data_dir, landed, model, stored
):
    rows_by_period = by_hand.group_rows(
        landed, lambda row: (row["landed_at"].date(), row["landed_at"].hour // 12)
    )
    for period in sorted(rows_by_period):
        accepted, _ = by_hand.filter_rows(rows_by_period[period], model)
        stored = by_hand.merge(stored, by_hand.summarise(accepted))
    result_df = queries.incremental_batch_job(spark, data_dir)
    assert_rows_equal(result_df, by_hand.summaries_to_rows(stored, result_df.columns))


def test_cold_start_matches_reference(spark, data_dir, landed):
    calibration_rows = (row for row in landed if row["calibration"] and row["usable"])
    model = {}
    for sensor_id, rows in by_hand.group_rows(
        calibration_rows, lambda row: row["sensor_id"]
    ).items():
        prices = [row["price"] for row in rows]
        is_constant = min(prices) == max(prices)
        mean, sample_variance = (
            (prices[0], 0.0) if is_constant else (fmean(prices), variance(prices))
        )
        model[sensor_id] = by_hand.Baseline(len(prices), mean, sample_variance)
    accepted, _ = by_hand.filter_rows(
        landed, model, learns=lambda row: not row["calibration"]
    )
    result_df = queries.cold_start_job(spark, data_dir)
    assert_rows_equal(
        result_df,
        by_hand.summaries_to_rows(by_hand.summarise(accepted), result_df.columns),
    )


def test_backfill_from_feeds_matches_reference(spark, data_dir):
    accepted, rejected = by_hand.filter_rows(
        collect_dicts(run_duckdb_query("merge_feeds", data_dir)), {}
    )
    rejected_by_day = by_hand.group_rows(rejected, by_hand.day_of)
    summaries = {
        key: dict(row, rejected=len(rejected_by_day[key]))
        for key, row in by_hand.summarise(accepted).items()
    }
    result_df = queries.backfill_from_feeds(spark, data_dir)
    assert_rows_equal(
        result_df, by_hand.summaries_to_rows(summaries, result_df.columns)
    )


def test_retrains_exactly_the_locked_out_series(spark, data_dir, landed):
    rows_by_series = by_hand.group_rows(
        (row for row in landed if row["usable"]), lambda row: row["sensor_id"]
    )
    old_means = {
        row["sensor_id"]: row["mean"]
        for row in collect_dicts(run_duckdb_query("current_model", data_dir))
    }
    expected = []
    for report_row in collect_dicts(run_duckdb_query("locked_out_series", data_dir)):
        sensor_id, streak_length = report_row["sensor_id"], report_row["streak_ticks"]
        inliers = by_hand.sigma_clip(
            [
                row["price"]
                for row in by_hand.sort_ticks(rows_by_series[sensor_id])[
                    -streak_length:
                ]
            ]
        )
        expected.append(
            (
                sensor_id,
                streak_length,
                old_means.get(sensor_id),
                len(inliers),
                fmean(inliers),
                stdev(inliers),
            )
        )
    assert bool(expected) == bool(landed)
    assert_rows_equal(locked_out_training_job(spark, data_dir), expected)


def test_retraining_matches_lockout_report_on_long_series(spark, large_dir):
    columns = ["sensor_id", "streak_ticks"]
    retrained_df = locked_out_training_job(spark, large_dir)
    report_df = locked_out_series(spark, large_dir)
    assert_results_equal(retrained_df.select(*columns), report_df.select(*columns))


def test_retirement_report_accounts_for_every_input_row(spark, data_dir, landed, model):
    rows_by_file = by_hand.group_rows(landed, lambda row: row["file_name"])
    late_files = {
        row["file_name"]
        for row in landed
        if row["landed_at"] > AS_OF.replace(tzinfo=None)
    }
    accepted, _ = by_hand.filter_rows(
        (row for row in landed if row["file_name"] not in late_files), model
    )
    accepted_counts = Counter(row["file_name"] for row in accepted)
    expected = [(name, "waiting", 0, 0, len(rows_by_file[name])) for name in late_files]
    expected += [
        (
            name,
            "retired",
            accepted_counts[name],
            len(rows_by_file[name]) - accepted_counts[name],
            0,
        )
        for name in rows_by_file.keys() - late_files
    ]
    assert_rows_equal(queries.retire_landing_job(spark, data_dir), expected)


def test_warm_start_matches_reference(spark, data_dir, landed):
    json_by_file = {
        row["file_name"]: row["body"]
        for row in collect_dicts(
            pq.read_table(get_table_location(data_dir, "model_files"))
        )
    }
    ticks = sorted(
        collect_dicts(run_duckdb_query("decode_ticks", data_dir)),
        key=lambda row: row["seq"],
    )
    ticks_by_series = by_hand.group_rows(ticks, lambda row: row["sensor_id"])
    model, live_state = {}, {}
    for entry in (
        row
        for row in collect_dicts(run_duckdb_query("import_model_files", data_dir))
        if row["is_latest"]
    ):
        sensor_id, raw_entry = (
            entry["sensor_id"],
            json.loads(json_by_file[entry["file_name"]])[entry["sensor_id"]],
        )
        std_dev = raw_entry.get("std_dev")
        count = raw_entry.get("count")
        has_valid_std_dev = (
            type(std_dev) in (int, float)
            and by_hand.is_finite(std_dev)
            and std_dev != 0
        )
        band = (
            count if type(count) is int else 100,
            entry["mean"],
            float(std_dev) ** 2 if has_valid_std_dev else 1e6,
        )
        for tick in ticks_by_series[sensor_id]:
            band = by_hand.update_moving_band(*band, tick["price"])
        live_state[sensor_id] = entry["file_name"], *band
        model[sensor_id] = by_hand.Baseline(
            max(entry["n"], 0), entry["mean"], max(entry["variance"], 0.0)
        )
    rejected_counts = Counter(
        row["sensor_id"] for row in by_hand.filter_rows(landed, model)[1]
    )
    expected = [
        (
            sensor_id,
            *live_state.get(sensor_id, [None] * 4),
            *baseline.moments(),
            rejected_counts[sensor_id],
        )
        for sensor_id, baseline in model.items()
        if sensor_id in live_state or baseline.n
    ]
    assert_rows_equal(warm_start_job(spark, data_dir), expected)
