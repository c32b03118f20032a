"""Physical plan checks for scalability: shuffles, predicate pushdown, pruning and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import MODEL_SCHEMA, at, make_df, ticks, write_tables
from tests.compare import collect_tuples
from tickloom.operators.lookups import join_lookup
from tickloom.operators.spans import ARRIVAL_ORDER, split_series
from tickloom.operators.summaries import summarise_days
from tickloom.plans.catalog import discover_queries
from tickloom.sources.inputs import get_table_location
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.aggregates import TREND_SCHEMA, trend_table
from tickloom.streaming.batch_runs import run_by_period

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_summary_shuffles_once_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["daily_summary"](spark, sample_dir))
    assert plan.count("Exchange ") == 1
    assert "file_name" not in plan and "feed" not in plan


@pytest.mark.parametrize(
    "name", ["decode_ticks", "normalize_trades", "normalize_snapshots", "feed_health"]
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_time_and_series_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["minute_trend"](spark, sample_dir).where("sensor_id = 'K7'"))
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(sensor_id,K7)" in plan


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(QUERIES["top_movers"](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["rsi", "daily_summary", "band_breakouts", "late_arrivals", "resource_hourly"],
)
def test_windows_partition_hot_series_by_span(
    spark, odd_dir, short_spans, plan_of, name
):
    windows = re.findall(r"Window \[.*", plan_of(QUERIES[name](spark, odd_dir)))
    assert windows and all("span#" in window for window in windows)


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    row_id = F.col("id")
    sensor_id = F.when(row_id % 3 == 0, 0).otherwise(row_id % 997)
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("sensor_id", sensor_id)
    lookup_df = skewed_df.groupBy("sensor_id").agg(F.avg("id").alias("centre"))
    joined_df = (
        join_lookup(skewed_df, lookup_df)
        .groupBy("sensor_id")
        .agg(F.max(row_id - F.col("centre")))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_reading_one_date_scans_only_its_partition(spark, small_dir, tmp_path):
    daily_table = Warehouse(spark, str(tmp_path / "own")).daily
    daily_table.replace(
        Warehouse(spark, str(tmp_path / "other"), adopt=small_dir).daily.read(), "copy"
    )
    files = daily_table.read(["2024-03-06"]).inputFiles()
    assert files and all("summary_date=2024-03-06" in path for path in files)


def test_lookup_join_never_broadcasts_fact_side(spark, plan_of):
    fact_df = spark.range(10).toDF("sensor_id")
    lookup_df = spark.range(10**9).selectExpr("id AS sensor_id", "id AS n")
    assert "Broadcast" not in plan_of(
        join_lookup(fact_df, lookup_df, only_known=True).where("n > 0")
    )


def test_span_filter_is_not_pushed_below_span_assignment(
    spark, short_spans, configure, plan_of
):
    configure({"spark.sql.shuffle.partitions": "200"})
    spans = split_series(
        spark.range(100_000).selectExpr("id AS seq", "string(id % 2) AS sensor_id"),
        ARRIVAL_ORDER,
    )
    comparison_count = plan_of(spans.rows).count("<= sought")
    assert comparison_count > 10
    assert plan_of(spans.rows.where("span IS NOT NULL")).count("<=") == comparison_count


@pytest.fixture
def plans_run(monkeypatch, plan_of, spark):
    """Capture the plan of every DataFrame checkpointed or written to Parquet during the test."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "model_training_job",
        "training_coverage",
        "new_series_training_job",
        "rebuild_daily",
    ],
)
def test_time_text_lower_bound_is_pushed_down(
    spark, sample_dir, plan_of, plans_run, name
):
    plans_run.append(plan_of(QUERIES[name](spark, sample_dir)))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_text,", "".join(plans_run)
    )


def test_adaptive_filter_scans_twice_and_sorts_once(
    spark, odd_dir, short_spans, plan_of, plans_run
):
    plans_run.append(plan_of(QUERIES["adaptive_filter"](spark, odd_dir)))
    plans = "".join(plans_run)
    assert plans.count("landed_ticks.parquet") == 2
    assert len(re.findall(r"Sort \[.*span#.* ts#", plans)) == 1


def test_batch_run_materializes_ticks_only_to_partition_sort_and_archive(
    spark, tmp_path, plans_run
):
    landed_rows = [
        (seq, "A", at(seq).isoformat(), price, "trade", None, "one", at(9))
        for seq, price in enumerate([10, 99])
    ]
    landing = LandingArea(
        spark,
        get_table_location(
            write_tables(tmp_path, {"landed_ticks": landed_rows}), "landed_ticks"
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    warehouse.models.publish(
        make_df(MODEL_SCHEMA, [("A", 10, 10.0, 4.0)]), "start", at(0)
    )
    run_by_period(landing, warehouse, warehouse.checkpoint("runs"))
    assert collect_tuples(warehouse.archive.read().select("price")) == [(10.0,)]
    full_row_plans = [plan for plan in plans_run if "feed:string" in plan]
    assert len(full_row_plans) == 3
    assert "".join(full_row_plans).count("Exchange hashpartitioning") == 1


def test_long_series_summary_uses_one_window_and_no_sliding_frame(short_spans, plan_of):
    plan = plan_of(summarise_days(ticks(range(2000))))
    assert plan.count("Window [") == 1 and plan.count("Sort [") == 1
    assert "stddev_samp" not in plan and "SortAggregate" not in plan


def test_stream_table_read_is_pruned_to_micro_batch_series_and_time_range(
    spark, tmp_path, plan_of
):
    def make_trend_df(*keys):
        return make_df(
            TREND_SCHEMA,
            [
                (sensor_id, at(second), 1, 1.0, at(second).date())
                for sensor_id, second in keys
            ],
        )

    table = trend_table(spark, str(tmp_path))
    table.upsert(make_trend_df(("A", 0), ("A", 60), ("A", -60)), "one")
    table.upsert(make_trend_df(("A", 60), ("B", 60)), "two")
    pruned_df = table.read_near(make_trend_df(("A", 60)), "minute_start")
    assert collect_tuples(pruned_df.select("sensor_id", "minute_start")) == [
        ("A", at(60))
    ]
    assert "GreaterThanOrEqual(minute_start," in plan_of(pruned_df)
    assert not any("2024-03-05" in path for path in pruned_df.inputFiles())
