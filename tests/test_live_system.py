"""Long-running streaming jobs: model updates and end-to-end pipeline behaviour."""

from datetime import timedelta
from pathlib import Path
from statistics import fmean, variance

import pytest
from pyspark.sql import functions as F

from tests.builders import MODEL_SCHEMA, StreamInputDir, at, body, make_df
from tests.by_hand import Baseline, filter_rows, group_rows
from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    collect_dicts,
    collect_tuples,
)
from tickloom.plans.live.queries import continuous_system_job
from tickloom.schemas import (
    FEED_PAYLOADS,
    FEED_SYMBOLS,
    MODEL_FILES,
    SERIES_ROSTER,
    TICK_MESSAGES,
)
from tickloom.sources.inputs import read_input, read_table
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.aggregates import start_minute_trend, trend_table
from tickloom.streaming.gate import StatefulRouter, union_events
from tickloom.streaming.landing import start_landing
from tickloom.streaming.live import start_live_serving
from tickloom.streaming.resends import distinct_ticks_table, start_dropping_resends
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import RETAINED_SNAPSHOTS
from tickloom.streaming.system import NEW_SERIES_LOOKBACK, StreamingPipeline
from tickloom.streaming.warm_start import run_from_documents

SHORT_INTERVAL = timedelta(milliseconds=100)


@pytest.fixture
def inbox(spark, tmp_path):
    yield StreamInputDir(tmp_path / "topic", TICK_MESSAGES)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


def make_tick_message(second, sensor_id, price):
    return second, at(second), body(sensor_id, at(second), price)


def test_model_update_releases_buffered_ticks_and_preserves_state(
    spark, inbox, warehouse
):
    events = union_events(inbox.stream(), warehouse.models.stream())
    checkpoint = warehouse.checkpoint("live")
    query = start_live_serving(
        events, warehouse, checkpoint, SHORT_INTERVAL, band="pre", hold_limit=2
    )

    def process_and_read_serving():
        query.processAllAvailable()
        return warehouse.serving.read().select("sensor_id", "price", "ema_mean")

    inbox.put([make_tick_message(1, "A", 10)])
    assert process_and_read_serving().isEmpty()

    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 100, 10.0, 100.0)]), "one", at(2)
    )
    query.processAllAvailable()
    inbox.put(
        [
            make_tick_message(3, "A", 20),
            make_tick_message(4, "B", 1),
            make_tick_message(5, "B", 2),
            make_tick_message(6, "B", 3),
        ]
    )
    assert_rows_equal(process_and_read_serving(), [("A", 20.0, 11.0)])
    assert_rows_equal(
        StatefulRouter(spark, checkpoint).held().select("seq"), [(4,), (5,)]
    )
    assert collect_tuples(warehouse.overflow.read()) == [(6, at(6), "B", at(6), 3.0)]

    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 100, 500.0, 1.0), ("B", 100, 0.0, 4.0)]),
        "two",
        at(7),
    )
    released = [("B", 1.0, 0.1), ("B", 2.0, 0.29)]
    assert_rows_equal(process_and_read_serving(), [("A", 20.0, 11.0), *released])
    assert StatefulRouter(spark, checkpoint).held().isEmpty()

    inbox.put([make_tick_message(8, "A", 21), make_tick_message(9, "A", 500)])
    assert_rows_equal(
        process_and_read_serving(), [("A", 20.0, 11.0), ("A", 21.0, 12.0), *released]
    )


def test_landing_stops_flagging_calibration_once_model_is_published(
    spark, inbox, warehouse, tmp_path
):
    landing_path = str(tmp_path / "landing")
    query = start_landing(
        inbox.stream(),
        warehouse.models,
        landing_path,
        warehouse.checkpoint("landing"),
        SHORT_INTERVAL,
    )
    inbox.put([make_tick_message(1, "A", 1)])
    query.processAllAvailable()
    warehouse.models.publish(make_df(MODEL_SCHEMA, [("A", 1, 1.0, 0.0)]), "one", at(3))
    inbox.put([make_tick_message(2, "A", 1), make_tick_message(3, "A", 1)])
    query.processAllAvailable()
    landed_df = read_input(spark, "landed_ticks", landing_path)
    assert_rows_equal(
        landed_df.select("seq", "is_calibration"), [(1, "true"), (2, "true"), (3, None)]
    )


def test_replaying_written_but_uncommitted_micro_batch_is_idempotent(
    spark, inbox, tmp_path, monkeypatch
):
    table = trend_table(spark, str(tmp_path / "trend"))
    checkpoint = str(tmp_path / "progress")
    inbox.put([make_tick_message(1, "A", 1), make_tick_message(2, "A", 3)])
    original_upsert = table.upsert

    def upsert_then_fail(df, run_id):
        original_upsert(df, run_id)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(table, "upsert", upsert_then_fail)
        start_minute_trend(inbox.stream(), table, checkpoint).awaitTermination()
    start_minute_trend(inbox.stream(), table, checkpoint).awaitTermination()
    assert collect_tuples(table.read().select("ticks", "mean_price")) == [(2, 2.0)]


def test_trend_includes_late_and_future_dated_ticks(spark, inbox, tmp_path):
    table = trend_table(spark, str(tmp_path / "trend"))
    for seq, (arrival_time, event_time) in enumerate(
        [(0, 0), (595, 6 * 10**7), (10**6, 59)]
    ):
        inbox.put([(seq, at(arrival_time), body("A", at(event_time), seq))])
    start_minute_trend(
        inbox.stream(), table, str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows_equal(
        table.read().select("minute_start", "ticks", "mean_price"),
        [(at(0), 2, 1.0), (at(6 * 10**7), 1, 1.0)],
    )


def test_duplicates_are_dropped_regardless_of_arrival_delay(spark, inbox, tmp_path):
    table = distinct_ticks_table(spark, str(tmp_path / "distinct"))
    for arrival_time, price in [(0, 1), (10**6, 2), (10**7, 1)]:
        inbox.put([(arrival_time, at(arrival_time), body("A", at(0), price))])
    start_dropping_resends(
        inbox.stream(), table, str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows_equal(table.read().select("seq"), [(0,), (10**6,)])


def test_state_files_read_per_micro_batch_stay_bounded(spark, inbox, warehouse):
    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 100, 10.0, 100.0)]), "one", at(0)
    )
    checkpoint = warehouse.checkpoint("gate")
    state_file_counts = []
    router = StatefulRouter(spark, checkpoint)

    def process_batch(batch_df, run_id):
        state_file_counts.append(len(router.held().inputFiles()))
        router.remember(router.route(batch_df, run_id), run_id)

    for second in range(5):
        inbox.put([make_tick_message(second, f"new {second}", 1)])
    start_foreach_batch(
        union_events(inbox.stream(), warehouse.models.stream()),
        process_batch,
        checkpoint,
    ).awaitTermination()
    assert state_file_counts == [0, 1, 1, 1, 1] and router.held().count() == 5
    assert len(list(Path(checkpoint).glob("gate/*"))) == RETAINED_SNAPSHOTS


def test_warm_start_is_idempotent_and_buffers_series_without_model_entry(
    spark, inbox, warehouse, tmp_path
):
    valid_document = "good", at(99), '{"A": {"mean": 10, "std_dev": 2, "count": 30}}'
    documents_df = make_df(MODEL_FILES, [valid_document, ("cut", at(0), "{")])
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.jsonl").write_text(
        "\n".join(body("A", at(0), price) for price in (10, 99))
    )
    inbox.put([make_tick_message(1, "A", 20), make_tick_message(2, "B", 1)])
    for _ in range(2):
        landing = LandingArea(spark, str(tmp_path / "landing"))
        series_df = run_from_documents(
            documents_df, inbox.stream(), landing, warehouse, at(100)
        )
        assert_rows_equal(
            series_df, [("A", "good", 31, 11.0, 12.6, 31, 10.0, 120 / 31, 1)]
        )
    assert collect_tuples(warehouse.serving.read().select("sensor_id")) == [("A",)]
    assert collect_tuples(
        StatefulRouter(spark, warehouse.checkpoint("warm_start"))
        .held()
        .select("sensor_id")
    ) == [("B",)]
    assert collect_tuples(warehouse.models.exported().select("n")) == [(31,)]


def count_rejected_training_ticks(ticks, since):
    """Count the ticks in a new series' training window (outliers included) that the filter later rejects."""
    prices = [row["price"] for row in ticks if row["ts"] >= since]
    if not prices:
        return 0
    model = {
        ticks[0]["sensor_id"]: Baseline(
            len(prices), fmean(prices), variance(prices) if prices[1:] else 0.0
        )
    }
    _, rejected = filter_rows(ticks, model, learns=lambda row: row["ts"] < since)
    return sum(row["ts"] >= since for row in rejected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_pipeline_tick_counts_reconcile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ticks_by_series = group_rows(
        collect_dicts(run_duckdb_query("merge_feeds", data_dir)),
        lambda row: row["sensor_id"],
    )
    arrival_times = dict(
        collect_tuples(
            read_table(spark, data_dir, "feed_payloads").select("seq", "received_at")
        )
    )
    training_start = (
        max(
            arrival_times[row["seq"]]
            for rows in ticks_by_series.values()
            for row in rows
        )
        - NEW_SERIES_LOOKBACK
    )
    overview_df = continuous_system_job(spark, data_dir)
    overview_rows = collect_dicts(overview_df)
    assert not spark.streams.active

    assert {row["sensor_id"] for row in overview_rows} == ticks_by_series.keys() - {
        None
    }
    for row in overview_rows:
        assert (
            len(ticks_by_series[row["sensor_id"]]) == row["published"] == row["landed"]
        )
        assert row["summarised"] <= row["archived"] <= row["landed"]
        rejected_count = (
            0
            if row["calibration"]
            else count_rejected_training_ticks(
                ticks_by_series[row["sensor_id"]], training_start
            )
        )
        assert row["model_n"] == row["summarised"] + row["calibration"] + rejected_count
        assert row["served"] + row["held"] <= row["published"] - row["calibration"]

    calibration, summarised, served = collect_tuples(
        overview_df.agg(*map(F.sum, ["calibration", "summarised", "served"]))
    )[0]
    assert 0 < calibration < min(summarised, served)
    assert (
        any(row["served"] and not row["calibration"] for row in overview_rows)
        or tables == "odd_dir"
    )


def test_pipeline_warm_up_lasts_five_minutes_across_restarts(warehouse, tmp_path):
    feeds = StreamInputDir(tmp_path / "feeds", FEED_PAYLOADS)
    lookups = make_df(FEED_SYMBOLS, [("A-USD", "A")]), make_df(SERIES_ROSTER)

    def run_pipeline(*seconds):
        feeds.put(
            [
                (second, at(second), "quote", "A-USD", '{"data": {"amount": "10"}}')
                for second in seconds
            ]
        )
        with StreamingPipeline(warehouse, SHORT_INTERVAL) as pipeline:
            pipeline.start(feeds.stream(), *lookups)
            pipeline.catch_up()
        return collect_tuples(
            pipeline.overview().select(
                "landed", "calibration", "summarised", "served", "model_n"
            )
        )

    assert run_pipeline(0, 299) == [(2, 2, 0, 0, 0)]
    assert run_pipeline(300) == [(3, 3, 0, 0, 3)]
    assert run_pipeline(301, 302) == [(5, 3, 2, 2, 5)]


def test_warm_up_ends_mid_batch_without_losing_buffered_ticks(warehouse, tmp_path):
    feeds = StreamInputDir(tmp_path / "feeds", FEED_PAYLOADS)
    quotes = [(second, "A-USD") for second in (0, 299, 300, 301)] + [
        (400 + step, "B-USD") for step in range(1200)
    ]
    feeds.put(
        [
            (second, at(second), "quote", symbol, '{"data": {"amount": "10"}}')
            for second, symbol in quotes
        ]
    )
    with StreamingPipeline(warehouse, SHORT_INTERVAL) as pipeline:
        pipeline.start(
            feeds.stream(),
            make_df(FEED_SYMBOLS, [("A-USD", "A"), ("B-USD", "B")]),
            make_df(SERIES_ROSTER),
        )
        pipeline.catch_up()
    overview_df = pipeline.overview().select(
        "sensor_id", "calibration", "served", "model_n"
    )
    assert_rows_equal(overview_df, [("A", 3, 1, 4), ("B", 0, 1200, 1200)])


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert continuous_system_job(spark, empty_dir).isEmpty()
