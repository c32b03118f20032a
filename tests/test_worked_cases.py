"""Query tests with small inputs and hand-computed expected results. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, date

import pytest

from tests.builders import at, body, write_tables
from tests.compare import assert_rows_equal
from tickloom.plans.catalog import discover_queries

QUERIES = discover_queries()
SUNDAY, MONDAY, TUESDAY, TODAY = (date(2024, 3, day) for day in (3, 4, 5, 6))


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
        )

    return run_query


def trade(symbol, second, price, event="trade"):
    epoch_ms = 1000 * int(at(second).replace(tzinfo=UTC).timestamp())
    return (
        "trade",
        None,
        json.dumps({"data": {"e": event, "E": epoch_ms, "s": symbol, "p": price}}),
    )


PAYLOADS = [
    trade("AUSD", 1, " 1.5e1 "),
    trade("ausd", 1, "16"),
    trade("AUSD", 2, "n/a"),
    trade("AUSD", 2, "17"),
    trade("AUSD", 1, -3),
    trade("ZUSD", 3, "1"),
    trade("AUSD", 4, "1", event="Trade"),
    ("trade", None, '{"data": {"e": "tra'),
    ("quote", "A-USD", '{"data": {"amount": "0"}}'),
    ("quote", "a-usd", '{"data": {"amount": 2}}'),
    ("quote", "a-usd", '{"data": {"amount": NaN}}'),
    (
        "snapshot",
        None,
        '{"a": {"usd": 1}, "z": {"usd": 2.5}, "y": {"usd": "3"}, "a": {"usd": 4}}',
    ),
    ("snapshot", None, None),
]
FEEDS = {
    "feed_payloads": [
        (seq, at(100 + seq), *payload) for seq, payload in enumerate(PAYLOADS)
    ],
    "feed_symbols": [("ausd", "A"), ("A-USD", "A"), ("a", "A")],
}
TRADES = [
    (seq, "ausd", "A", at(second), price)
    for seq, second, price in [(0, 1, 15.0), (4, 1, -3.0)]
]
DUPLICATE_TRADES = [
    (seq, "ausd", "A", at(second), price)
    for seq, second, price in [(1, 1, 16.0), (2, 2, None), (3, 2, 17.0)]
]
QUOTES = [(8, "A-USD", "A", at(108), 0.0), (9, "a-usd", None, at(109), 2.0)]
SNAPSHOTS = [(11, "a", "A", at(111), 4.0), (11, "z", None, at(111), 2.5)]
TICKS_BY_FEED = {"trade": TRADES, "quote": QUOTES, "snapshot": SNAPSHOTS}
EXPECTED_FEED_RESULTS = {
    "normalize_trades": TRADES + DUPLICATE_TRADES,
    "drop_repeated_trades": TRADES,
    "normalize_quotes": QUOTES,
    "normalize_snapshots": SNAPSHOTS,
    "merge_feeds": [
        (*row, feed) for feed, rows in TICKS_BY_FEED.items() for row in rows
    ],
    "feed_health": [
        ("trade", at(0), 8, 1, 3, 4, 1),
        ("quote", at(0), 3, 0, 2, 1, 1),
        ("snapshot", at(0), 2, 1, 0, 1, 1),
    ],
    "unmapped_symbols": [
        ("trade", "zusd", 1, at(105), at(105)),
        ("quote", "a-usd", 2, at(109), at(110)),
        ("snapshot", "z", 1, at(111), at(111)),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FEED_RESULTS)
def test_feed_queries(run, name):
    assert_rows_equal(run(name, **FEEDS), EXPECTED_FEED_RESULTS[name])


def landed(*rows):
    """Build ``landed_ticks`` rows for series A from (second, price, feed) tuples, all landed at 00:01:00."""
    return [
        (seq, "A", at(second).isoformat(), *rest, None, "file", at(60))
        for seq, (second, *rest) in enumerate(rows)
    ]


def topic(*bodies):
    return [(second, at(second), text) for second, text in enumerate(bodies)]


def day(sensor_id, summary_date, **metrics):
    return {"sensor_id": sensor_id, "summary_date": summary_date, **metrics}


def test_decode_ticks_rejects_malformed_json(run):
    json_prefix = body("A", at(0), 1)[:-1]
    extras = [
        "-Infinity",
        "NaN",
        '"+INF"',
        r'"\"-INF"',
        "+INF",
        "-INF",
        "+Infinity",
        r'["\\", +INF]',
    ]
    bodies = [f'{json_prefix}, "extra": {extra}}}' for extra in extras] + [
        json_prefix + '},{"tickloom_end_mark":0}] junk'
    ]
    assert_rows_equal(
        run("decode_ticks", tick_messages=topic(*bodies)).select("seq"),
        [(0,), (1,), (2,), (3,)],
    )


def test_price_candles_aggregate_by_minute_hour_and_day(run):
    candles_df = run(
        "price_candles",
        landed_ticks=landed((59, 4, None), (0, 2, None), (0, 9, None), (3600, 1, None)),
    )
    first = ("A", at(0), 2.0, 4.0, 2.0, 9.0, 5.0, 3)
    second = ("A", at(3600), 1.0, 1.0, 1.0, 1.0, 1.0, 1)
    expected = [
        (unit, *candle) for unit in ("minute", "hour") for candle in (first, second)
    ]
    assert_rows_equal(
        candles_df, [*expected, ("day", "A", at(0), 2.0, 1.0, 1.0, 9.0, 4.0, 4)]
    )


def test_late_tick_sets_streaming_candle_open_price(run):
    messages = topic(body("A", at(5), 4), body("A", at(9), 6), body("A", at(1), 2))
    expected = [("A", TODAY, 2.0, 6.0, 2.0, 6.0, 4.0, 2.0, 3, 4.0, 200.0)]
    assert_rows_equal(run("stream_daily_ohlc", tick_messages=messages), expected)


def test_signal_labels_top_movers_and_daily_lookup(run):
    tables = {
        "stored_summaries": [
            day(
                "b",
                TODAY,
                daily_change=0,
                avg_rsi=70,
                avg_momentum=-0.1,
                daily_change_pct=5,
            ),
            day(
                "B",
                TODAY,
                daily_change=-1,
                avg_rsi=70.01,
                avg_momentum=math.nan,
                daily_change_pct=5,
            ),
            day(
                "C", TUESDAY, daily_change=math.inf, avg_rsi=29.99, daily_change_pct=-7
            ),
            day("", TODAY, daily_change_pct=99),
        ],
        "series_roster": [("b", "Bee"), ("C", None)],
    }
    label_columns = [
        "sensor_id",
        "change_label",
        "rsi_label",
        "momentum_pct",
        "momentum_label",
    ]
    assert_rows_equal(
        run("signal_labels", **tables).select(*label_columns),
        [
            ("b", "positive", "neutral", -0.1, "negative"),
            ("B", "negative", "positive", 0.0, "positive"),
            ("C", None, "negative", 0.0, "positive"),
        ],
    )
    gains = [
        (TODAY, "gain", 1, "B", "Unknown", 5.0),
        (TODAY, "gain", 2, "b", "Bee", 5.0),
    ]
    assert_rows_equal(
        run("top_movers", **tables),
        [*gains, (TUESDAY, "loss", 1, "C", "Unknown", -7.0)],
    )
    lookup_df = run("daily_lookup", **tables).select(
        "sensor_id", "summary_date", "daily_change", "status"
    )
    assert_rows_equal(
        lookup_df, [("b", TODAY, 0.0, "ready"), ("C", TODAY, None, "pending")]
    )


def test_model_drift_is_normalized_by_previous_stddev(run):
    entries = [
        ("A", at(0), 10, 2),
        ("A", at(1), 17, 9, 1),
        ("A", at(2), 13),
        ("A", at(3), None),
        ("B", at(0), 1),
    ]
    expected_drift = [
        (1, 7.0, 3.5, False),
        (2, -4.0, -4.0, True),
        (3, -13.0, None, False),
    ]
    assert_rows_equal(
        run("model_drift", model_entries=entries),
        [("A", at(n), at(n - 1), *rest) for n, *rest in expected_drift],
    )


def test_backtest_trains_on_latest_eligible_window(run):
    training_ticks = [
        (second, price, None) for second, price in enumerate([9, 11] * 5 + [10])
    ]
    result_df = run(
        "retrain_backtest",
        landed_ticks=landed(
            *training_ticks, (300, 13, None), (301, 13.1, None), (900, 0, None)
        ),
    )
    evaluated_windows = [
        ("A", at(300), 2, at(0), 10.0, 1.0, 1),
        ("A", at(900), 1, at(0), 10.0, 1.0, 1),
    ]
    assert_rows_equal(
        result_df, [("A", at(0), 11, None, None, None, None), *evaluated_windows]
    )


def test_weekly_rollup_computes_stddev_over_all_prices(run):
    summaries = [
        day("A", SUNDAY, tick_count=1, mean_price=9),
        day(
            "A",
            MONDAY,
            tick_count=3,
            mean_price=2,
            volatility=1,
            open_price=1,
            close_price=3,
            min_price=1,
        ),
        day("A", TUESDAY, tick_count=1, mean_price=6, open_price=6, max_price=6),
        day("A", TODAY, tick_count=0, mean_price=99),
    ]
    current_week = "A", MONDAY, 2, 4, 1.0, 3.0, 1.0, 6.0, 3.0, math.sqrt(14 / 3)
    previous_week = "A", date(2024, 2, 26), 1, 1, None, None, None, None, 9.0, None
    assert_rows_equal(
        run("weekly_rollup", stored_summaries=summaries), [current_week, previous_week]
    )


def test_late_arrivals_and_feed_divergence(run):
    rows = landed(
        (10, 100, "trade"),
        (5, 102, "quote"),
        (10, 80, "trade"),
        (-0.5, 1, "quote"),
        (61, 1, None),
    )
    assert_rows_equal(
        run("late_arrivals", landed_ticks=rows),
        [
            ("trade", at(0), 2, 0, 0, 0, 50.0),
            ("quote", at(0), 2, 2, 1, 0, 60.5),
            (None, at(0), 1, 0, 0, 1, -1.0),
        ],
    )
    assert_rows_equal(
        run("feed_divergence", landed_ticks=rows),
        [("A", at(0), 80.0, 102.0, None, 22.0, 27.5)],
    )


def test_live_filter_reports(run):
    bodies = [body("A", at(0), price) for price in (999, 100, 105, 200)] + [
        body("NEW", at(0), 1)
    ] * 1002
    tables = {
        "tick_messages": topic(*bodies),
        "model_entries": [("A", at(1), 100, 2, None, 100)],
    }
    assert_rows_equal(
        run("live_status", **tables),
        [
            *((band, "NEW", 0, 0, 1000, 2, None) for band in ("pre", "post")),
            ("pre", "A", 2, 1, 0, 0, 200 / 3),
            ("pre", None, 2, 1, 1000, 2, 200 / 3),
            ("post", "A", 3, 0, 0, 0, 100.0),
            ("post", None, 3, 0, 1000, 2, 100.0),
        ],
    )
    assert_rows_equal(
        run("hold_demand", **tables),
        [("NEW", None, at(4), 1002, 2, 1000 * (18 * 3600 - 4))],
    )

    # Z-scores before and after the band update: 2.64 and 1.92 for the second price, 42 and 2.99 for the third.
    sweep_df = run(
        "band_sweep",
        tick_messages=topic(*bodies[1:4]),
        model_entries=tables["model_entries"],
    )
    rejections = [(2.0, 2, 1), (2.5, 2, 1), (2.9, 1, 1), (3.5, 1, 0), (5.0, 1, 0)]
    assert_rows_equal(sweep_df, [("A", 3, *row) for row in rejections])


def test_hourly_network_traffic_handles_counter_reset(run):
    def make_poll(poll_id, second, memory_mib, rx_bytes, tx_bytes):
        network = [{"iface": "eth0", "rx_bytes": rx_bytes, "tx_bytes": tx_bytes}]
        current_cpu = {
            "cpu_usage": {"total_usage": 10 * poll_id, "percpu_usage": [0, 0]},
            "system_cpu_usage": 100,
        }
        previous_cpu = {"cpu_usage": {"total_usage": 0}, "system_cpu_usage": 0}
        return (
            poll_id,
            "web",
            at(second),
            {"usage": memory_mib << 20},
            network,
            current_cpu,
            previous_cpu,
        )

    polls = [
        make_poll(1, 0, 3, 100, 100),
        make_poll(2, 10, 5, 130, 7),
        make_poll(2, 10, 5, 130, 7),
        (3, "web", at(20)),
    ]
    hourly_df = run(
        "resource_hourly", container_stats=[*polls, make_poll(4, 3600, 1, 20, 9)]
    )
    assert_rows_equal(
        hourly_df,
        [("web", at(0), 2, 5.0, 30.0, 30, 7), ("web", at(3600), 1, 1.0, 80.0, 20, 2)],
    )


def test_live_daily_view_merges_only_ticks_after_processed_at(run):
    metrics = {
        "open_price": 1,
        "close_price": 3,
        "min_price": 1,
        "max_price": 3,
        "mean_price": 2,
        "tick_count": 2,
    }
    summaries = [
        day("A", TODAY, **metrics, processed_at="2024-03-06T00:00:10Z"),
        day("B", TODAY, **metrics),
    ]
    served_ticks = [
        ("A", at(10), 99),
        ("A", at(11), 8),
        ("A", at(12), 0),
        ("A", at(13), None),
        ("B", at(99), 9),
    ]
    assert_rows_equal(
        run(
            "live_daily_view",
            stored_summaries=summaries,
            served_ticks=[*served_ticks, ("C", at(0), 5), ("", at(0), 5)],
        ),
        [
            ("A", TODAY, 1.0, 0.0, 0.0, 8.0, 3.0, 4, 2),
            ("B", TODAY, 1.0, 3.0, 1.0, 3.0, 2.0, 2, 0),
            ("C", TODAY, 5.0, 5.0, 5.0, 5.0, 5.0, 1, 1),
        ],
    )


def test_signal_is_evaluated_against_first_tick_five_minutes_later(run):
    rising_ticks = [(second, 1 + second, None) for second in range(16)]
    rows = landed(
        *rising_ticks, (313, 99, None), (314, 20, None), (314, 1, None), (500, 3, None)
    )
    expected = [
        ("A", indicator, "positive", 2, 1, 1, 50.0) for indicator in ("rsi", "momentum")
    ]
    assert_rows_equal(run("signal_backtest", landed_ticks=rows), expected)
