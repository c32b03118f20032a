"""JSON readers and message topics. The corrupt records here are synthetic test data."""

import json
import math
from datetime import date

from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tickloom.jobs.training import UNREADABLE_SCHEMA, import_model_documents
from tickloom.sources.counter_files import parse_counter_files
from tickloom.sources.inputs import read_table_or_empty, read_input
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def test_landing_reader_keeps_parseable_fields_of_malformed_records(spark, tmp_path):
    write(
        tmp_path / "batch_1.jsonl",
        '{"sensor_id": "A", "timestamp": "2024-03-06T00:00:01", "temp": 1, "source": "trade", "is_calibration": true}',
        '{"temp": "n/a", "sensor_id": "B", "timestamp": "junk"}',
        '{"sensor_id": "C", "temp": NaN}',
        "not json",
    )
    write(tmp_path / "_draft" / "part-0", '{"sensor_id": "half-written"}')
    landed_df = read_input(spark, "landed_ticks", str(tmp_path))
    expected = [
        ("A", "2024-03-06T00:00:01", 1.0, "trade", "true"),
        ("B", "junk", None, None, None),
        ("C", None, math.nan, None, None),
        (None, None, None, None, None),
    ]
    assert_rows_equal(
        landed_df.select("sensor_id", "time_text", "price", "feed", "is_calibration"),
        expected,
    )
    assert landed_df.dropna(subset=["seq", "file_name", "landed_at"]).count() == 4


def test_date_partitioned_json_is_read_with_table_schemas(spark, tmp_path):
    tick = {
        "sensor_id": "A",
        "timestamp": "2024-03-05T23:59:59",
        "temp": 2.5,
        "source": "quote",
    }
    write(tmp_path / "archived_ticks/date=2024-03-06/part-0.json", json.dumps(tick))
    write(
        tmp_path / "stored_summaries/date=2024-03-06/part-0.json",
        '{"sensor_id": "A", "open": 1.5, "count": 7}',
    )
    write(tmp_path / "counter_files/stats_2024-03-06.json", "{", '"total_clean": 4}')
    write(
        tmp_path / "counter_files/date=2024-03-05/part-0.json",
        "",
        '{"total_discarded": 2}',
        "{}",
    )

    today = date(2024, 3, 6)
    assert_rows_equal(
        read_table_or_empty(spark, str(tmp_path), "archived_ticks"),
        [(*tick.values(), today)],
    )
    summaries_df = read_table_or_empty(spark, str(tmp_path), "stored_summaries")
    assert_rows_equal(
        summaries_df.select("summary_date", "open_price", "tick_count", "avg_rsi"),
        [(today, 1.5, 7, None)],
    )
    counters_df = parse_counter_files(
        read_table_or_empty(spark, str(tmp_path), "counter_files")
    )
    assert_rows_equal(
        counters_df, [(today, "current", 4, 0, 0), (date(2024, 3, 5), "old", 0, 2, 0)]
    )
    assert read_table_or_empty(spark, str(tmp_path), "landed_ticks").isEmpty()


def test_malformed_model_files_are_reported(spark, tmp_path):
    write(tmp_path / "in/good.json", "{", '"A": {"mean": 2, "std_dev": 3}', "}")
    write(tmp_path / "in/cut.json", '{"A": {"mean": 2')
    entries_df = import_model_documents(
        read_input(spark, "model_files", str(tmp_path / "in")),
        str(tmp_path / "out"),
        "one",
    )
    assert_rows_equal(
        entries_df.select("sensor_id", "n", "mean", "variance", "is_latest"),
        [("A", 0, 2.0, 9.0, True)],
    )
    (error_row,) = collect_dicts(
        StoredTable(spark, str(tmp_path / "out/unreadable"), UNREADABLE_SCHEMA).read()
    )
    assert (
        error_row["file_name"].endswith("cut.json")
        and error_row["reason"] == "malformed"
    )


def test_topic_type_is_inferred_from_uri(spark, tmp_path):
    assert isinstance(
        open_topic(spark, "kafka://one:9092,two:9092/prices?maxOffsetsPerTrigger=5000"),
        KafkaTopic,
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_kafka_records_are_keyed_by_series_and_tolerate_invalid_utf8():
    outgoing_df = make_df(
        "seq bigint, sensor_id string, body string",
        [(2, "A", "second"), (1, "A", "first")],
    )
    assert collect_tuples(to_kafka_records(outgoing_df)) == [
        ("A", "first"),
        ("A", "second"),
    ]
    received = [(0, at(0), "Ω".encode()), (1, at(1), b"\xff")]
    incoming_df = make_df("offset bigint, timestamp timestamp, value binary", received)
    assert_rows_equal(
        from_kafka_records(incoming_df), [(0, at(0), "Ω"), (1, at(1), None)]
    )


def test_bulk_mode_spreads_only_hot_series_across_spark_partitions(
    spark, short_spans, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    messages_df = spark.range(20_000).selectExpr(
        "id AS seq", "if(id % 100 = 0, 'A', 'HOT') AS sensor_id", "'' AS body"
    )
    key_partitions_df = (
        to_kafka_records(messages_df, in_bulk=True)
        .select("key", F.spark_partition_id())
        .distinct()
    )
    partition_counts = dict(collect_tuples(key_partitions_df.groupBy("key").count()))
    assert partition_counts["A"] == 1 and partition_counts["HOT"] > 4
