"""Tests for batch job outputs and exactly-once processing across failures and reruns."""

import gzip
import json
import os
from datetime import UTC, date, timedelta
from pathlib import Path

import pytest

from tests.builders import MODEL_SCHEMA, at, body, make_df
from tests.compare import assert_rows_equal, assert_results_equal, collect_tuples
from tests.failures import crash_before_publishing
from tickloom import schemas
from tickloom.jobs.archive import compact_archive
from tickloom.jobs.batch import cold_start, process_backlog, retire_landed
from tickloom.jobs.daily import rebuild_daily_summaries
from tickloom.jobs.training import retrain_locked_out, train_model, train_new_series
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batch_runs import run_by_period

TODAY = date(2024, 3, 6)
YESTERDAY = date(2024, 3, 5)


class LandingFolder(LandingArea):
    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.folder = folder

    def land(self, name, *lines):
        """Write a JSONL file, spacing modification times one second apart from the start of the test day."""
        self.folder.mkdir(exist_ok=True)
        path = self.folder / f"{name}.jsonl"
        modified_at = at(len(list(self.folder.iterdir()))).replace(tzinfo=UTC)
        path.write_text("\n".join(lines))
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "landing area")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def first_file(landing, warehouse):
    """Publish a model and land a file with two valid ticks, a calibration tick, an outlier and a null price."""
    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 10, 10.0, 4.0), ("IDLE", 5, 1.0, 0.0)]),
        "start",
        at(0),
    )
    payloads = [
        body("A", at(second), price)
        for second, price in enumerate([10, 12, 99, None], start=1)
    ]
    landing.land("first", body("A", at(0), 9, is_calibration=True), *payloads)


def read_warehouse_state(warehouse):
    """Return today's tick counts and counters, the archived prices and the model's sample count per series."""
    return (
        collect_tuples(warehouse.daily.read([TODAY]).select("tick_count")),
        collect_tuples(warehouse.counters.read([TODAY]).drop("stats_date")),
        sorted(
            price
            for (price,) in collect_tuples(warehouse.archive.read().select("price"))
        ),
        dict(collect_tuples(warehouse.models.current().select("sensor_id", "n"))),
    )


def test_empty_landing_area_writes_no_output(landing, warehouse, tmp_path):
    process_backlog(landing, warehouse, at(100))
    assert not (tmp_path / "store").exists()


def test_each_file_is_processed_exactly_once(landing, warehouse, first_file):
    for _ in range(2):
        process_backlog(landing, warehouse, at(100))
    assert read_warehouse_state(warehouse) == (
        [(2,)],
        [(2, 2, 4)],
        [9, 10, 12],
        {"A": 13, "IDLE": 5},
    )

    landing.land("late", body("A", at(-60), 11))
    process_backlog(landing, warehouse, at(200))
    daily_df = warehouse.daily.read().select(
        "summary_date", "tick_count", "processed_at"
    )
    assert_rows_equal(
        daily_df,
        [(TODAY, 2, "2024-03-06T00:01:40Z"), (YESTERDAY, 1, "2024-03-06T00:03:20Z")],
    )
    assert collect_tuples(
        warehouse.archive.read().select("archive_date").distinct()
    ) == [(TODAY,)]


@pytest.mark.parametrize(
    "output",
    ["store/daily", "store/archive", "store/counters", "store/model", "ledger/closed"],
)
def test_interrupted_run_completes_before_processing_new_files(
    landing, warehouse, first_file, output
):
    with crash_before_publishing(output):
        process_backlog(landing, warehouse, at(100))
    landing.land("second", body("A", at(50), 11), body("A", at(51), -99))
    process_backlog(landing, warehouse, at(200))
    assert read_warehouse_state(warehouse) == (
        [(3,)],
        [(3, 3, 6)],
        [9, 10, 11, 12],
        {"A": 14, "IDLE": 5},
    )


def test_streaming_run_resumes_after_failure(landing, warehouse, first_file):
    def run_stream():
        run_by_period(landing, warehouse, warehouse.checkpoint("runs"))

    with crash_before_publishing("store/counters"):
        run_stream()
    landing.land("second", body("A", at(50), 11), body("A", at(51), -99))
    run_stream()
    paths_before_rerun = set(Path(warehouse.root).rglob("*"))
    run_stream()
    assert set(Path(warehouse.root).rglob("*")) == paths_before_rerun
    assert read_warehouse_state(warehouse) == (
        [(3,)],
        [(3, 3, 6)],
        [9, 10, 11, 12],
        {"A": 14, "IDLE": 5},
    )
    assert collect_tuples(warehouse.daily.read().select("runs")) == [(1,)]


@pytest.mark.parametrize(
    "output", ["daily/_manifests/0000000002", "versions/0000000003"]
)
def test_multi_period_backlog_resumes_after_partial_failure(landing, warehouse, output):
    def run_stream():
        run_by_period(
            landing, warehouse, warehouse.checkpoint("runs"), period=timedelta(hours=1)
        )

    for hour, prices in enumerate([[9, 11] * 5, [13.5, 14], [14, 20]]):
        landed_at = at(3600 * hour)
        landing.land(
            hour,
            *(
                body("A", landed_at, price, received_at=landed_at.isoformat())
                for price in prices
            ),
        )
    with crash_before_publishing(output):
        run_stream()
    run_stream()
    assert read_warehouse_state(warehouse) == (
        [(12,)],
        [(12, 2, 14)],
        [9] * 5 + [11] * 5 + [13.5, 14],
        {"A": 12},
    )
    assert collect_tuples(warehouse.daily.read().select("close_price", "runs")) == [
        (14, 3)
    ]


def test_mixed_batch_and_streaming_runs_do_not_reprocess_files(
    landing, warehouse, first_file
):
    def run_stream(checkpoint_name):
        run_by_period(landing, warehouse, warehouse.checkpoint(checkpoint_name))

    process_backlog(landing, warehouse, at(100))
    landing.land("second", body("A", at(50), 11), body("A", at(51), -99))
    with crash_before_publishing("store/archive"):
        run_stream("runs")
    landing.land("third", body("A", at(52), None))
    with pytest.raises(RuntimeError, match="not finished"):
        process_backlog(landing, warehouse, at(200))

    run_stream("runs")
    run_stream("started-afresh")
    process_backlog(landing, warehouse, at(300))
    assert read_warehouse_state(warehouse) == (
        [(3,)],
        [(3, 4, 7)],
        [9, 10, 11, 12],
        {"A": 14, "IDLE": 5},
    )


def test_output_is_independent_of_micro_batch_size_and_restarts(
    spark, landing, tmp_path
):
    def land_hourly_prices(name, prices_by_hour):
        hourly_prices = prices_by_hour.items()
        ticks = [
            (at(3600 * hour + i), price)
            for hour, prices in hourly_prices
            for i, price in enumerate(prices)
        ]
        landing.land(
            name,
            *(body("A", ts, price, received_at=ts.isoformat()) for ts, price in ticks),
        )

    def run_and_read_outputs(name, **options):
        store = Warehouse(spark, str(tmp_path / name))
        run_by_period(landing, store, store.checkpoint("runs"), **options)
        return (
            store.daily.read(),
            store.counters.read(),
            store.archive.read(),
            store.models.exported(),
        )

    files = [{13: [9, 11] * 5}, {14: [10, 30], 25: [12, 99]}, {1: [10, 12, None]}]
    for name, prices_by_hour in enumerate(files):
        land_hourly_prices(name, prices_by_hour)
        restarted_dfs = run_and_read_outputs("with stops")
    bulk_dfs = run_and_read_outputs("at once")
    per_file_dfs = run_and_read_outputs("one by one", max_files=1)
    assert_rows_equal(
        bulk_dfs[0].select("tick_count", "max_price", "runs"),
        [(14, 30.0, 2), (1, 12.0, 1)],
    )
    for expected_df, *actual_dfs in zip(bulk_dfs, restarted_dfs, per_file_dfs):
        for actual_df in actual_dfs:
            assert_results_equal(actual_df, expected_df)


def test_run_revision_preserves_writes_from_other_jobs(landing, warehouse, first_file):
    run_by_period(landing, warehouse, warehouse.checkpoint("runs"))
    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 100, 50.0, 1.0)]), "retrained", at(60)
    )
    for second in (70, 80):
        landing.land(second, body("A", at(second), 50))
        run_by_period(landing, warehouse, warehouse.checkpoint("runs"))
    assert read_warehouse_state(warehouse) == (
        [(4,)],
        [(4, 2, 6)],
        [9, 10, 12, 50, 50],
        {"A": 102},
    )
    assert collect_tuples(warehouse.daily.read().select("runs")) == [(2,)]


def test_processed_files_are_not_reopened(landing, warehouse, first_file):
    gzip_path = landing.folder / "packed.jsonl.gz"
    gzip_path.write_bytes(gzip.compress(body("A", at(9), 10).encode()))
    process_backlog(landing, warehouse, at(100))
    # Corrupt the processed file so that any attempt to read it again fails.
    gzip_path.write_bytes(b"not gzip")
    landing.land("second", body("A", at(50), 11))
    process_backlog(landing, warehouse, at(200))
    assert read_warehouse_state(warehouse)[2] == [9, 10, 10, 11, 12]


def test_run_skips_summary_for_empty_sensor_id_and_exports_model(
    landing, warehouse, tmp_path
):
    landing.land("all", body("", at(1), 1), body("A", at(1), 2))
    process_backlog(landing, warehouse, at(100))
    assert collect_tuples(warehouse.daily.read().select("sensor_id")) == [("A",)]
    (model_path,) = tmp_path.glob("store/model/documents/0*")
    assert json.loads(model_path.read_text())["A"] == {
        "mean": 2,
        "std_dev": 0,
        "variance": 0,
        "count": 1,
    }


def test_files_are_retired_only_after_outputs_are_committed(
    landing, warehouse, first_file
):
    landing.land("junk", "not json")
    with crash_before_publishing("store/archive"):
        retire_landed(landing, warehouse, at(1))
    assert warehouse.ledger.retired().isEmpty()

    landing.land("meanwhile", body("A", at(50), 11), body("A", at(51), 11))
    report_df = retire_landed(landing, warehouse, at(1)).drop("file_name")
    assert_rows_equal(
        report_df, [("retired", 3, 2, 0), ("retired", 0, 1, 0), ("waiting", 0, 0, 2)]
    )
    assert read_warehouse_state(warehouse)[2:] == ([9, 10, 12], {"A": 13, "IDLE": 5})


def test_locked_out_series_is_accepted_after_retraining(landing, warehouse, first_file):
    landing.land(
        "moved",
        *(
            body("A", at(10 + i), price)
            for i, price in enumerate([49, 51] * 15 + [900])
        ),
    )
    process_backlog(landing, warehouse, at(100))
    for _ in range(2):
        retrained_df = retrain_locked_out(landing.read(), warehouse.models, at(100))
        assert_rows_equal(
            retrained_df, [("A", 32, 10.076923, 30, 50.0, 1.017095)], tolerance=1e-6
        )

    landing.land("after", body("A", at(150), 52), body("A", at(151), 10))
    process_backlog(landing, warehouse, at(200))
    assert read_warehouse_state(warehouse)[2:] == (
        [9, 10, 12, 52],
        {"A": 31, "IDLE": 5},
    )


def test_cold_start_retry_does_not_recalibrate_or_double_count_ticks(
    landing, warehouse
):
    calibration_ticks = [
        body("A", at(30 * i), 9 + 2 * (i % 2), is_calibration=True) for i in range(12)
    ]
    landing.land(
        "all", *calibration_ticks, body("A", at(400), 10), body("A", at(401), 99)
    )
    with crash_before_publishing("ledger/files"):
        cold_start(landing, warehouse, at(500))
    assert collect_tuples(warehouse.models.current().select("n")) == [(12,)]

    cold_start(landing, warehouse, at(500))
    assert read_warehouse_state(warehouse)[:2] == ([(1,)], [(1, 1, 2)])
    assert collect_tuples(
        warehouse.models.entries().orderBy("written_at").select("n")
    ) == [(12,), (13,)]
    assert warehouse.models.entries().select("written_at").distinct().count() == 2


def test_short_calibration_period_produces_empty_initial_model(landing, warehouse):
    calibration_ticks = [
        body("A", at(i), 9 + 2 * (i % 2), is_calibration=True) for i in range(12)
    ]
    landing.land("all", *calibration_ticks, body("A", at(401), 99))
    cold_start(landing, warehouse, at(500))
    assert collect_tuples(warehouse.daily.read().select("max_price")) == [(99.0,)]


def test_training_requires_coverage_and_publishes_json(
    landing, warehouse, first_file, tmp_path
):
    empty_archive_df = make_df(schemas.ARCHIVED_TICKS)
    assert train_model(
        landing.read(), empty_archive_df, warehouse.models, at(300)
    ).isEmpty()
    assert read_warehouse_state(warehouse)[3] == {"A": 10, "IDLE": 5}

    landing.land("second", body("B", at(300), 1 / 3))
    assert_rows_equal(
        train_model(landing.read(), empty_archive_df, warehouse.models, at(300)).select(
            "n"
        ),
        [(4,), (1,)],
    )
    model_path = max(tmp_path.glob("store/model/documents/0*"))
    assert json.loads(model_path.read_text())["B"] == {
        "mean": 0.3333,
        "std_dev": 0.0,
        "count": 1,
    }
    assert read_warehouse_state(warehouse)[3] == {"A": 4, "B": 1}


def test_training_new_series_preserves_existing_baselines(
    landing, warehouse, first_file
):
    def train(as_of):
        result_df = train_new_series(
            landing.read(), make_df(schemas.ARCHIVED_TICKS), warehouse.models, as_of
        )
        return dict(collect_tuples(result_df.select("sensor_id", "origin")))

    assert train(at(299)) == {"A": "kept", "IDLE": "kept"}
    landing.land("second", body("NEW", at(300), 5), body("STALE", at(-1000), 5))
    for _ in range(2):
        assert train(at(300)) == {
            "A": "kept",
            "IDLE": "kept",
            "NEW": "trained",
            "STALE": "waiting",
        }
    assert train(at(301))["NEW"] == "kept"
    assert read_warehouse_state(warehouse)[3] == {"A": 10, "IDLE": 5, "NEW": 1}
    assert warehouse.models.entries().select("written_at").distinct().count() == 2


def test_rebuild_replaces_merged_summaries_with_exact_values(landing, warehouse):
    for name, prices in (("first", {0: 10, 1: 12}), ("second", {2: 11, 3: 11, 4: 14})):
        landing.land(
            name, *(body("A", at(second), price) for second, price in prices.items())
        )
        process_backlog(landing, warehouse, at(100))
    assert_rows_equal(
        warehouse.daily.read().select("volatility"), [(1.604916,)], tolerance=1e-6
    )

    rebuilt = rebuild_daily_summaries(warehouse, at(200)).toArrow()
    assert_rows_equal(
        rebuilt.select(["volatility", "rebuilt"]), [(1.516575, True)], tolerance=1e-6
    )
    assert_results_equal(rebuild_daily_summaries(warehouse, at(300)), rebuilt)
    assert collect_tuples(
        rebuild_daily_summaries(warehouse, at(0) + timedelta(days=1)).select("rebuilt")
    ) == [(False,)]


def test_compaction_is_idempotent_and_preserves_invalid_rows(spark, tmp_path):
    late_tick = ("A", "2024-03-05T23:00:00", 1.0, None)
    invalid_row = ("A", "junk", 1.0, None, TODAY)
    archive_df = make_df(
        schemas.ARCHIVED_TICKS,
        [(*late_tick, YESTERDAY), (*late_tick, TODAY), invalid_row],
    )
    for run_id in ("one", "two"):
        assert_rows_equal(
            compact_archive(archive_df, str(tmp_path), run_id),
            [(YESTERDAY, 2, 1, 1, 1, at(-3600), at(-3600))],
        )
    assert_rows_equal(
        StoredTable(spark, str(tmp_path / "unusable"), schemas.ARCHIVED_TICKS).read(),
        [invalid_row],
    )
