"""Tests that streaming jobs produce the expected results across micro-batch boundaries, restarts and crashes.

Each job receives its input in three chunks. It is stopped after the first. A failure is injected during the
second, after the results have been computed but before they have been committed to all of the job's stores.
"""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import StreamInputDir
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    run_duckdb_query,
    collect_dicts,
    collect_tuples,
)
from tests.failures import crash_before_publishing
from tickloom import schemas
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.flushes import FlushRule
from tickloom.operators.messages import parse_message_fields
from tickloom.operators.routing import (
    REPORT_INTERVAL,
    STREAM_ORDER,
    build_status_reports,
)
from tickloom.operators.ticks import is_calibration
from tickloom.plans.messages.queries import stream_landing_flushes
from tickloom.sources.inputs import (
    read_input,
    read_table,
    read_tables,
    get_table_location,
)
from tickloom.sources.topic import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import aggregates, gate, indicators, live, resends
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.landing import BufferedLandingWriter, start_landing


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output, odd_dir):
    return Warehouse(spark, output, adopt=odd_dir)


@pytest.fixture
def run_in_parts(spark, tmp_path, odd_dir):
    def run(source, start, crash_at="/output/"):
        if source == "events":
            events_df = gate.union_events(
                *read_tables(spark, odd_dir, "tick_messages", "model_entries")
            )
            schema = events_df.schema.toDDL()
            rows = collect_dicts(events_df.orderBy(*STREAM_ORDER))
        elif source == "messages by receipt":
            messages_df = read_table(spark, odd_dir, "tick_messages")
            schema = schemas.TICK_MESSAGES
            rows = collect_dicts(messages_df.orderBy(*STREAM_ORDER))
        else:
            arrow_table = pq.read_table(get_table_location(odd_dir, source))
            schema = schemas.INPUT_TABLES[source]
            rows = collect_dicts(arrow_table.sort_by(arrow_table.column_names[0]))
        input_dir = StreamInputDir(tmp_path / "inbox", schema)
        chunk_size = len(rows) // 3
        checkpoint = str(tmp_path / "progress")

        input_dir.put(rows[:chunk_size])
        start(input_dir.stream(), checkpoint).awaitTermination()
        input_dir.put(rows[chunk_size : 2 * chunk_size])
        with crash_before_publishing(crash_at):
            start(input_dir.stream(), checkpoint).awaitTermination()
        input_dir.put(rows[2 * chunk_size :])
        start(input_dir.stream(), checkpoint).awaitTermination()
        return checkpoint

    return run


def assert_matches_sql(result_df, query_name, data_dir, exclude_columns=()):
    expected = run_duckdb_query(query_name, data_dir).drop_columns(
        list(exclude_columns)
    )
    assert_results_equal(result_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("name", "table_at", "start", "crash_at"),
    [
        (
            "stream_minute_trend",
            aggregates.trend_table,
            aggregates.start_minute_trend,
            "/output/",
        ),
        (
            "stream_latest_value",
            aggregates.latest_table,
            aggregates.start_latest_value,
            "/output/",
        ),
        (
            "stream_daily_ohlc",
            aggregates.candle_table,
            aggregates.start_daily_candles,
            "/output/",
        ),
        (
            "stream_resource_panel",
            aggregates.panel_table,
            aggregates.start_resource_panel,
            "/output/",
        ),
        (
            "stream_drop_resends",
            resends.distinct_ticks_table,
            resends.start_dropping_resends,
            "/output/",
        ),
        (
            "stream_indicators",
            indicators.enriched_table,
            indicators.start_indicators,
            "/output/",
        ),
        (
            "stream_indicators",
            indicators.enriched_table,
            indicators.start_indicators,
            "/frames/",
        ),
    ],
)
def test_single_table_stream_recovers_from_crash(
    spark, run_in_parts, output, odd_dir, name, table_at, start, crash_at
):
    table = table_at(spark, output)
    source = "container_stats" if "resource" in name else "tick_messages"
    run_in_parts(
        source, lambda stream, checkpoint: start(stream, table, checkpoint), crash_at
    )
    assert_matches_sql(table.read(), name, odd_dir)


@pytest.mark.parametrize("crash_at", ["/output/", "/last_trades/"])
def test_ingest_recovers_from_crash(spark, run_in_parts, output, odd_dir, crash_at):
    topic = FolderTopic(spark, output)
    lookups = read_tables(spark, odd_dir, "feed_symbols", "series_roster")
    run_in_parts(
        "feed_payloads",
        lambda stream, checkpoint: start_ingest(stream, *lookups, topic, checkpoint),
        crash_at,
    )
    published_df = parse_message_fields(topic.read())
    assert_matches_sql(published_df, "published_ticks", odd_dir)
    assert all(
        datetime.fromisoformat(text)
        for (text,) in collect_tuples(published_df.select("ingestion_time").distinct())
    )


def test_landing_recovers_from_crash(spark, run_in_parts, output, warehouse, odd_dir):
    def start(stream, checkpoint):
        return start_landing(
            stream, warehouse.models, f"{output}/landing", checkpoint, flush_rows=500
        )

    run_in_parts("tick_messages", start)
    landed_df = read_input(spark, "landed_ticks", f"{output}/landing")
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(landed_df.groupBy("file_name").count())
        )
        == 500
    )
    result_df = landed_df.withColumns(
        {"price": finite_or_null("price"), "is_calibration": is_calibration()}
    )
    assert_matches_sql(result_df, "landing_job", odd_dir)


@pytest.mark.parametrize("crash_at", ["/output/", "/bands/"])
def test_alerts_recover_from_crash(
    spark, run_in_parts, output, warehouse, odd_dir, crash_at
):
    table = live.open_alerts_table(spark, f"{output}/alerts")
    model_store = warehouse.models
    run_in_parts(
        "tick_messages",
        lambda stream, checkpoint: live.start_alerts(
            stream, model_store, table, checkpoint
        ),
        crash_at,
    )
    assert_matches_sql(table.read(), "stream_ema_alerts", odd_dir)


@pytest.mark.parametrize("crash_at", ["/output/", "/gate/"])
def test_routing_recovers_from_crash(spark, run_in_parts, output, odd_dir, crash_at):
    routes = gate.open_routes_table(spark, output)
    checkpoint_dir = run_in_parts(
        "events",
        lambda stream, checkpoint: gate.start_routing(stream, routes, checkpoint),
        crash_at,
    )
    routed_df = routes.read().unionByName(
        gate.StatefulRouter(spark, checkpoint_dir).held().select(*routes.columns)
    )
    assert_matches_sql(routed_df, "hold_and_release", odd_dir)
    assert routed_df.select("route").distinct().count() == 6


@pytest.mark.parametrize("crash_at", ["/serving/", "/gate/", "/live_counts/"])
def test_live_serving_recovers_from_crash(run_in_parts, warehouse, odd_dir, crash_at):
    def start(stream, checkpoint):
        return live.start_live_serving(
            stream, warehouse, checkpoint, report_every=REPORT_INTERVAL
        )

    run_in_parts("events", start, crash_at)
    assert_matches_sql(warehouse.serving.read(), "live_serving_job", odd_dir)
    assert_matches_sql(
        build_status_reports(warehouse.live_counts.read()),
        "stream_live_counters",
        odd_dir,
    )
    expected_overflow = [
        (row["seq"],)
        for row in collect_dicts(run_duckdb_query("hold_and_release", odd_dir))
        if row["route"] == "overflow"
    ]
    assert_rows_equal(warehouse.overflow.read().select("seq"), expected_overflow)


def compute_expected_flushes(data_dir, rule):
    calibration_flags = {
        row["seq"]: row["is_calibration"]
        for row in collect_dicts(run_duckdb_query("landing_job", data_dir))
    }
    messages = collect_dicts(
        pq.read_table(get_table_location(data_dir, "tick_messages"))
    )
    arrivals = sorted(
        (row["received_at"], row["seq"])
        for row in messages
        if row["seq"] in calibration_flags
    )
    flushes = []
    buffer = []
    last_flush_at = arrivals[0][0] if arrivals else None

    def flush(flushed_at, reason):
        flushes.append(
            (
                buffer[0],
                buffer[-1],
                flushed_at,
                reason,
                len(buffer),
                sum(calibration_flags[seq] for seq in buffer),
            )
        )
        buffer.clear()

    for received_at, seq in arrivals:
        buffer.append(seq)
        if (
            len(buffer) == rule.max_lines
            or received_at - last_flush_at >= rule.max_wait
        ):
            flush(
                last_flush_at := received_at,
                "size" if len(buffer) == rule.max_lines else "time",
            )
    if buffer:
        flush(None, "pending")
    return flushes


@pytest.mark.parametrize("crash_at", ["/output/", "/pending/"])
def test_buffered_landing_recovers_from_crash(
    spark, run_in_parts, output, warehouse, odd_dir, short_spans, crash_at
):
    rule = FlushRule(max_lines=40, max_wait=timedelta(minutes=20))
    landing_dir = f"{output}/landing"

    def start(stream, checkpoint):
        return BufferedLandingWriter(spark, landing_dir, checkpoint, rule).start(
            stream, warehouse.models
        )

    flush_log = BufferedLandingWriter(
        spark, landing_dir, run_in_parts("messages by receipt", start, crash_at), rule
    ).log()
    expected = compute_expected_flushes(odd_dir, rule)
    assert {"size", "time"} <= {row[3] for row in expected}
    assert_rows_equal(flush_log, expected)
    rows_per_file = (
        read_input(spark, "landed_ticks", landing_dir).groupBy("file_name").count()
    )
    assert_rows_equal(
        rows_per_file.select("count"), [(row[4],) for row in expected if row[2]]
    )


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_landing_flushes_match_expected_for_static_input(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        stream_landing_flushes(spark, data_dir),
        compute_expected_flushes(data_dir, FlushRule()),
    )
