"""Tests for atomic, idempotent writes to stored tables and the model store."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import MODEL_SCHEMA, at, make_df
from tests.compare import assert_rows_equal, collect_tuples
from tests.failures import crash_before_publishing
from tickloom.files import HadoopFileSystem
from tickloom.sources import stored_table
from tickloom.sources.journal import MICRO_BATCH_PREFIX, Journal
from tickloom.sources.model_documents import TRAINED_DOCUMENT_FORMAT
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import Warehouse

SCHEMA = "name string, value bigint, day date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
ADOPTED_ROWS = [("a", 1, MONDAY), ("b", 2, TUESDAY)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        date_column="day",
        adopted=make_df(SCHEMA, ADOPTED_ROWS),
    )


def test_unwritten_table_is_empty(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path / "none"), SCHEMA).read().isEmpty()
    assert not (tmp_path / "none").exists()


def test_append_is_idempotent_per_run_id(table):
    for run_id in ("one", "one", "two"):
        table.append(make_df(SCHEMA, [(run_id, 0, MONDAY)]), run_id)
    assert_rows_equal(
        table.read(), [*ADOPTED_ROWS, ("one", 0, MONDAY), ("two", 0, MONDAY)]
    )


def test_replace_overwrites_only_written_partitions(table):
    table.append(make_df(SCHEMA, [("c", 3, MONDAY), ("d", 4, TUESDAY)]), "one")
    table.replace(make_df(SCHEMA, [("e", 5, TUESDAY)]), "two")
    table.replace(make_df(SCHEMA), "three")
    assert_rows_equal(
        table.read(), [("a", 1, MONDAY), ("c", 3, MONDAY), ("e", 5, TUESDAY)]
    )
    assert_rows_equal(table.read([TUESDAY]), [("e", 5, TUESDAY)])
    assert_rows_equal(
        table.read([TUESDAY], before="two"), [("b", 2, TUESDAY), ("d", 4, TUESDAY)]
    )
    assert_rows_equal(table.read(before="one"), ADOPTED_ROWS)


def test_failed_write_is_not_visible_and_can_be_retried(table):
    df = make_df(SCHEMA, [("c", 3, MONDAY)])
    with pytest.raises(Exception, match="lost task"):
        table.replace(
            df.withColumn("value", F.raise_error("lost task").cast("bigint")), "one"
        )
    with crash_before_publishing("_manifests"):
        table.replace(df, "one")
    assert not table.has("one")
    assert_rows_equal(table.read(), ADOPTED_ROWS)

    table.replace(df, "one")
    assert_rows_equal(table.read(), [("c", 3, MONDAY), ("b", 2, TUESDAY)])


def test_superseded_directories_are_listed_but_not_deleted(table, tmp_path):
    table.replace(make_df(SCHEMA, [("c", 3, MONDAY), ("d", 4, TUESDAY)]), "one")
    table.replace(make_df(SCHEMA, [("e", 5, TUESDAY)]), "two")
    (superseded_dir,) = tmp_path.glob("day=2024-03-05/write=0000000001-*")
    assert table.superseded() == [f"file:{superseded_dir}"]


@pytest.mark.parametrize(
    ("date_column", "key"), [("day", ["name"]), (None, ["name"]), ("day", [])]
)
def test_compaction_merges_small_writes_and_preserves_rows(
    spark, tmp_path, monkeypatch, date_column, key
):
    monkeypatch.setattr(stored_table, "FOLD_AFTER_WRITES", 3)
    table = StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        date_column=date_column,
        key=key,
        adopted=make_df(SCHEMA, ADOPTED_ROWS),
    )
    expected, dir_counts = ADOPTED_ROWS, []
    for step in range(5):
        rows = [
            ("a", None if step == 3 else step, MONDAY),
            (f"new{step}", step, MONDAY),
        ]
        table.append(make_df(SCHEMA, rows), f"run{step}")
        table.fold(f"run{step}")
        assert_rows_equal(table.read(before=f"run{step}"), expected)
        expected = [row for row in expected if not key or row[0] != "a"] + rows
        assert_rows_equal(table.read(), expected)
        dir_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 1]


def test_stream_compacts_closed_partition_once_and_prunes_manifests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_AFTER_WRITES", 3)
    monkeypatch.setattr(stored_table, "KEPT_MANIFESTS", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, date_column="day", key=["name"])
    for batch_id, day in enumerate([MONDAY] * 2 + [TUESDAY] * 7):
        table.upsert(
            make_df(SCHEMA, [(str(day), batch_id, day)]),
            f"{MICRO_BATCH_PREFIX}{batch_id}",
        )
    assert_rows_equal(table.read().select("value"), [(1,), (8,)])
    assert (
        len({path.rpartition("/")[0] for path in table.read([MONDAY]).inputFiles()})
        == 1
    )
    assert len(list(tmp_path.glob(f"day={MONDAY}/*"))) == 3
    assert len(table.runs()) == 2


def test_revision_supersedes_original_and_later_runs(table):
    for run_id in ("early", "noon~1", "late", "noon~2"):
        table.append(make_df(SCHEMA, [(run_id, 0, MONDAY)]), run_id)
    assert_rows_equal(
        table.read(), [*ADOPTED_ROWS, ("early", 0, MONDAY), ("noon~2", 0, MONDAY)]
    )


@pytest.mark.parametrize(
    ("overlap_at", "winner"), [("/_claim-", "quick"), ("_slow", "slow")]
)
def test_concurrent_writers_cannot_commit_same_version(
    spark, tmp_path, monkeypatch, overlap_at, winner
):
    journal = Journal(spark, str(tmp_path))
    original_rename = HadoopFileSystem.rename
    failed_runs = []

    def publish(run_id):
        try:
            journal.publish_text(run_id, run_id)
        except (RuntimeError, OSError):
            failed_runs.append(run_id)

    def rename_with_concurrent_publish(fs, source, target):
        if overlap_at in target:
            monkeypatch.undo()
            publish("quick")
        original_rename(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "rename", rename_with_concurrent_publish)
    publish("slow")
    assert journal.runs() == [journal.latest_text()] == [winner]
    assert {"quick", "slow"} - {winner} <= set(failed_runs)


def test_upsert_requires_key(table):
    with pytest.raises(ValueError, match="no key"):
        table.upsert(make_df(SCHEMA), "one")


@pytest.mark.parametrize("run_id", ["", "a/b", "*", "a b"])
def test_rejects_path_unsafe_run_id(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="run id"):
        Journal(spark, str(tmp_path)).publish_text(run_id)


def test_failed_publish_keeps_previous_model(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    assert not model_store.exists() and model_store.current().isEmpty()
    model_store.publish(
        make_df(MODEL_SCHEMA, [("A", 3, 1 / 3, 2.0)]),
        "one",
        at(1),
        TRAINED_DOCUMENT_FORMAT,
    )
    with crash_before_publishing("versions"):
        model_store.publish(make_df(MODEL_SCHEMA, [("B", 1, 1.0, 0.0)]), "two", at(2))
    with crash_before_publishing("documents"):
        model_store.export("two")

    assert collect_tuples(model_store.current()) == [("A", at(1), 3, 1 / 3, 2.0)]
    (document,) = tmp_path.glob("documents/0*")
    assert json.loads(document.read_text()) == {
        "A": {"mean": 0.3333, "std_dev": 1.4142, "count": 3}
    }


@pytest.mark.parametrize("series", [0, 3, 100_001])
def test_model_of_any_size_exports_as_single_json_object(spark, tmp_path, series):
    model_store = ModelStore(spark, str(tmp_path))
    sensor_id = F.concat(F.lit('"Ω}\n,'), "id").alias("sensor_id")
    model_df = (
        spark.range(series)
        .select(sensor_id, "id", F.lit(1.0), F.lit(4.0))
        .toDF("sensor_id", "n", "mean", "variance")
    )
    model_store.publish(model_df, "one", at(1))
    (document,) = tmp_path.glob("documents/[0-9_]*")
    expected = {
        f'"Ω}}\n,{n}': {"mean": 1, "std_dev": 2, "variance": 4, "count": n}
        for n in range(series)
    }
    assert json.loads(document.read_text(encoding="utf-8")) == expected
    assert dict(collect_tuples(model_store.exported().select("sensor_id", "n"))) == {
        key: n for n, key in enumerate(expected)
    }


def test_first_entries_include_series_added_in_new_versions(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    assert model_store.first_entries().isEmpty()
    model_store.publish(make_df(MODEL_SCHEMA, [("A", 1, 1.0, 0.0)]), "one", at(5))
    assert collect_tuples(model_store.first_entries().select("sensor_id", "n")) == [
        ("A", 1)
    ]
    model_store.publish(
        make_df(MODEL_SCHEMA, [("A", 2, 1.0, 0.0), ("B", 3, 1.0, 0.0)]), "two", at(5)
    )
    expected = [("A", 1, at(5)), ("B", 3, at(5.000001))]
    assert_rows_equal(
        model_store.first_entries().select("sensor_id", "n", "written_at"), expected
    )


def test_warehouse_persists_adopted_path_and_rejects_a_different_one(
    spark, small_dir, sample_dir, tmp_path
):
    row_count = Warehouse(spark, str(tmp_path), adopt=small_dir).archive.read().count()
    assert Warehouse(spark, str(tmp_path)).archive.read().count() == row_count > 0
    assert (
        Warehouse(spark, str(tmp_path), adopt=f"{small_dir}/").archive.read().count()
        == row_count
    )
    with pytest.raises(ValueError, match="already in use"):
        Warehouse(spark, str(tmp_path), adopt=sample_dir)


def test_model_publish_fails_after_stale_read(spark, tmp_path):
    slow_writer = ModelStore(spark, str(tmp_path))
    quick_writer = ModelStore(spark, str(tmp_path))
    stale_df = slow_writer.current(before="slow")
    quick_writer.publish(make_df(MODEL_SCHEMA, [("A", 1, 1.0, 0.0)]), "quick", at(1))
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.publish(stale_df, "slow", at(2))
    slow_writer.publish(slow_writer.current(before="slow"), "slow", at(2))
    assert collect_tuples(slow_writer.current().select("sensor_id")) == [("A",)]


def test_conflicting_append_fails_without_losing_concurrent_write(
    spark, table, tmp_path, monkeypatch
):
    other_writer = StoredTable(spark, str(tmp_path), SCHEMA, date_column="day")
    original_write = table._write

    def write_after_concurrent_append(df):
        other_writer.append(make_df(SCHEMA, [("quick", 0, MONDAY)]), "quick")
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(make_df(SCHEMA, [("slow", 0, MONDAY)]), "slow")
    table.append(make_df(SCHEMA, [("slow", 0, MONDAY)]), "slow")
    assert_rows_equal(
        table.read(), [*ADOPTED_ROWS, ("quick", 0, MONDAY), ("slow", 0, MONDAY)]
    )
