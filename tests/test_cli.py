"""End-to-end CLI tests that chain commands in typical operational workflows."""

import pytest

from tests.compare import assert_results_equal, run_duckdb_query
from tickloom.cli import main
from tickloom.jobs.dashboard import read_view
from tickloom.sources.warehouse import Warehouse


@pytest.fixture
def run(small_dir, tmp_path):
    def run_command(command):
        main(
            [
                arg.format(data=small_dir, tmp=tmp_path, now="2024-03-06T18:00")
                for arg in command.split()
            ]
        )

    return run_command


def test_pipeline_from_feeds_to_dashboard(spark, run, tmp_path):
    feeds = (
        "--payloads {data}/feed_payloads.parquet --symbols {data}/feed_symbols.parquet"
    )
    store = "--warehouse {tmp}/store"
    topic = "--topic {tmp}/topic"
    landing = "--landing {tmp}/landing"
    run(f"ingest {feeds} {topic} --checkpoint {{tmp}}/ingest --once")
    run(
        f"land {topic} {landing} {store} --checkpoint {{tmp}}/land --flush-rows 100 --once"
    )
    run(f"train {landing} {store} --as-of 2024-03-04T12:00 --lookback 21600")
    run(
        f"serve {topic} {store} --checkpoint {{tmp}}/serve --alpha 0.2 --width 4 --band pre --once"
    )
    run(
        f"batch --landing {{data}}/landed_ticks.parquet {store} --as-of {{now}} --chunk-size 50 --threshold 4"
    )
    run(
        f"dashboard --roster {{data}}/series_roster.parquet {store} --output {{tmp}}/views --as-of {{now}}"
    )

    status_df = read_view(spark, str(tmp_path / "views"), "status")
    assert not status_df.filter(
        "status = 'ONLINE' AND daily_status = 'ready' AND total_clean > 0"
    ).isEmpty()


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            "train-new-series LANDING STORE --as-of {now} --lookback 900",
            "store/model/versions",
        ),
        ("retrain LANDING STORE", "store/model/versions"),
        ("ADOPT; retrain-locked-out LANDING STORE", "store/model/versions"),
        (
            "serve TOPIC STORE --model {data}/model_entries.parquet STREAM",
            "store/serving",
        ),
        ("retire-landing LANDING STORE OUT --as-of {now}", "store/model/documents"),
        (
            "warm-start --documents {data}/model_files.parquet TOPIC LANDING STORE",
            "store/serving",
        ),
        (
            "land-in-flushes TOPIC --landing {tmp}/out STORE STREAM --flush-after 9000 --max-files 1",
            "out",
        ),
        ("ADOPT; live-daily STORE OUT --series K7", "out"),
        ("cold-start LANDING STORE", "store/daily"),
        ("batch-runs --landing {tmp}/nothing-yet STORE STREAM", "progress"),
        ("ADOPT; export-model STORE", "store/model/documents"),
        (
            "import-models --documents {data}/model_files.parquet OUT --run-id one",
            "out/entries",
        ),
        ("ADOPT; rebuild-daily STORE --as-of {now}", "store/daily"),
        ("backfill FEEDS STORE", "store/daily"),
        ("system FEEDS STORE --every 0.1 --once", "store/archive"),
        ("ADOPT; compact-archive STORE OUT", "out/ticks"),
        ("ADOPT; republish STORE --topic {tmp}/out", "out"),
        ("quarantine --messages {data}/tick_messages.parquet OUT --run-id one", "out"),
        (
            "load-serving --messages {data}/tick_messages.parquet STORE --run-id one",
            "store/serving",
        ),
        ("ADOPT; route TOPIC STORE OUT STREAM", "out"),
        ("ADOPT; alerts TOPIC STORE OUT STREAM", "out"),
        ("running-baseline TOPIC STORE OUT STREAM", "out"),
        ("resource-panel --stats {data}/container_stats.parquet OUT STREAM", "out"),
        ("minute-trend TOPIC OUT STREAM", "out"),
        ("drop-resends TOPIC OUT STREAM", "out"),
        ("indicators TOPIC OUT STREAM", "out"),
        ("latest-value TOPIC OUT STREAM", "out"),
        ("daily-candles TOPIC OUT STREAM", "out"),
    ],
)
def test_each_command_writes_output(run, tmp_path, line, written):
    placeholders = {
        "ADOPT": "adopt --tables {data} --warehouse {tmp}/store",
        "LANDING": "--landing {data}/landed_ticks.parquet",
        "FEEDS": "--payloads {data}/feed_payloads.parquet --symbols {data}/feed_symbols.parquet",
        "TOPIC": "--topic {data}/tick_messages.parquet",
        "STORE": "--warehouse {tmp}/store",
        "OUT": "--output {tmp}/out",
        "STREAM": "--checkpoint {tmp}/progress --once",
    }
    for command in line.split(";"):
        run(" ".join(placeholders.get(token, token) for token in command.split()))
    assert any((tmp_path / written).iterdir())


def test_serving_initialises_from_adopted_model(spark, run, small_dir, tmp_path):
    run("adopt --tables {data} --warehouse {tmp}/store")
    run(
        "serve --topic {data}/tick_messages.parquet --warehouse {tmp}/store --checkpoint {tmp}/c --once"
    )
    serving_df = (
        Warehouse(spark, str(tmp_path / "store")).serving.read().drop("event_date")
    )
    assert_results_equal(serving_df, run_duckdb_query("live_serving_job", small_dir))
    run("live-counters --warehouse {tmp}/store --output {tmp}/out")
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")),
        run_duckdb_query("stream_live_counters", small_dir),
    )


def test_query_filters_by_series(spark, run, tmp_path):
    run("query --name latest_value --tables {data} --series K7 --output {tmp}/out")
    assert [
        row.sensor_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == ["K7"]


def test_query_writes_or_prints_results_and_rejects_unknown_names(
    spark, run, small_dir, tmp_path, capsys
):
    run("query --name staleness --tables {data} --as-of {now} --output {tmp}/out")
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")),
        run_duckdb_query("staleness", small_dir),
    )
    run("query --name top_movers --tables {data}")
    assert "daily_change_pct" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="daily_summary"):
        run("query --name nothing --tables {data}")
