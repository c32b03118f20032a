"""Explicit schemas for the tables and file formats shared between jobs. Schema inference is never used."""

FEED_PAYLOADS = (
    "seq bigint, received_at timestamp, feed string, symbol string, payload string"
)
FEED_SYMBOLS = "symbol string, sensor_id string"
SERIES_ROSTER = "sensor_id string, display_name string, ticker string"
TICK_MESSAGES = "seq bigint, received_at timestamp, body string"

LANDING_LINE = (
    "seq bigint, sensor_id string, timestamp string, temp double, source string, is_calibration string, "
    "received_at string"
)
LANDED_TICKS = (
    "seq bigint, sensor_id string, time_text string, price double, feed string, is_calibration string, "
    "file_name string, landed_at timestamp"
)
ARCHIVED_TICKS = (
    "sensor_id string, time_text string, price double, feed string, archive_date date"
)
SERVED_TICKS = "sensor_id string, ts timestamp, price float"

MODEL_ENTRIES = "sensor_id string, written_at timestamp, mean double, std_dev double, variance double, n bigint"
MODEL_FILES = "file_name string, written_at timestamp, body string"

DAILY_SUMMARY = (
    "sensor_id string, summary_date date, open_price double, close_price double, min_price double, "
    "max_price double, mean_price double, volatility double, tick_count bigint, avg_rsi double, "
    "bollinger_upper double, bollinger_lower double, avg_momentum double, daily_change double, "
    "daily_change_pct double"
)
STORED_SUMMARIES = f"{DAILY_SUMMARY}, processed_at string"

COUNTER_FILES = "file_path string, body string"
DAILY_COUNTERS = "stats_date date, total_clean bigint, total_discarded bigint, total_processed bigint"

CONTAINER_STATS = (
    "poll_id bigint, container_name string, polled_at timestamp, memory_stats struct<usage:bigint>, "
    "networks array<struct<iface:string,rx_bytes:bigint,tx_bytes:bigint>>, "
    "cpu_stats struct<cpu_usage:struct<total_usage:bigint,percpu_usage:array<bigint>>,system_cpu_usage:bigint>, "
    "precpu_stats struct<cpu_usage:struct<total_usage:bigint>,system_cpu_usage:bigint>"
)

INPUT_TABLES = {
    "feed_payloads": FEED_PAYLOADS,
    "feed_symbols": FEED_SYMBOLS,
    "series_roster": SERIES_ROSTER,
    "tick_messages": TICK_MESSAGES,
    "landed_ticks": LANDED_TICKS,
    "archived_ticks": ARCHIVED_TICKS,
    "served_ticks": SERVED_TICKS,
    "model_entries": MODEL_ENTRIES,
    "model_files": MODEL_FILES,
    "stored_summaries": STORED_SUMMARIES,
    "counter_files": COUNTER_FILES,
    "container_stats": CONTAINER_STATS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Assumes only top-level commas are followed by a space, as above."""
    return [column.split()[0] for column in schema.split(", ")]
