"""Test the predefined queries against the sample tables."""

import shutil
import zlib
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.by_hand import group_rows
from tests.compare import assert_rows_equal, assert_results_equal, collect_dicts
from tests.llm.corpora import get_query_plan, has_python_operator
from tickloom.llm import queries, statements
from tickloom.sources.inputs import get_table_location

TABLES = ("documents", "labels", "benchmark", "pages")


def table(data_dir, name):
    return pq.read_table(get_table_location(data_dir, name))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.near_copies, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(get_table_location(sample_dir, name)).create_view(name)
        assert_results_equal(
            query(spark, sample_dir), conn.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.url_verdicts, queries.shard_layout]
)
def test_plans_have_no_python_nested_loop_or_cartesian_operators(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_query_plan(query(spark, small_dir)))
    assert not any(
        has_python_operator(plan) or "NestedLoop" in plan or "Cartesian" in plan
        for plan in plans
    )


def test_duplicate_doc_id_gets_digest_of_compared_text(spark, tmp_path):
    docs = pa.table({"doc_id": [1, 1, 1, 2, None], "text": ["a", "b", "b", "b", "b"]})
    pq.write_table(docs, get_table_location(str(tmp_path), "documents"))
    expected = [
        (doc_id, 2, 2, doc_id == 2, sha256(b"b").hexdigest()) for doc_id in (1, 2)
    ]
    assert_rows_equal(queries.exact_copies(spark, str(tmp_path)), expected)


def test_repeated_spans_strips_later_duplicates_and_leaves_most_documents_unchanged(
    spark, sample_dir
):
    cleaned_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.repeated_spans(spark, sample_dir))
    }
    docs = collect_dicts(table(sample_dir, "documents").sort_by("doc_id"))
    seen = set()
    for doc in docs:
        row, word_count = cleaned_by_id[doc["doc_id"]], len(doc["text"].split())
        assert len(row["text"].split()) + row["removed_words"] == word_count
        assert doc["text"] not in seen or row["removed_words"] > word_count - 30
        seen.add(doc["text"])
    assert sum(
        cleaned_by_id[doc["doc_id"]]["text"] == doc["text"] for doc in docs
    ) > 0.75 * len(docs)


def test_toxicity_scores_have_high_recall_and_low_false_positive_rate(spark, large_dir):
    labels_df = spark.read.parquet(get_table_location(large_dir, "labels"))
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.02


def test_source_mix_is_within_tolerance_of_each_target(spark, sample_dir):
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    source_groups = group_rows(rows, lambda row: row["source"]).values()
    total_words = sum(
        len(doc["text"].encode().split())
        for doc in collect_dicts(table(sample_dir, "documents"))
    )
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        1.5 * total_words
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    for group in source_groups:
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )


def test_shard_layout_covers_every_document(spark, sample_dir):
    layout = queries.shard_layout(spark, sample_dir).toArrow()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in collect_dicts(table(sample_dir, "documents"))
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(layout.select(["doc_id", "size", "text_crc32", "law"]), expected)
    assert {row["shard"] for row in collect_dicts(layout)} == set(range(24))
    assert {
        row["grown_shard"]
        for row in collect_dicts(layout)
        if row["grown_shard"] != row["shard"]
    } == {24}


@pytest.mark.parametrize(
    ("query", "name", "truth", "guess", "fold", "least"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.94),
        (queries.quality_scores, "labels", "quality", "predicted", (3, 1), 0.97),
        (queries.languages, "documents", "lang", "lang_pred", (4, 2), 0.98),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, name, truth, guess, fold, least
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]

    result = query(spark, sample_dir).toArrow()
    label_table = table(sample_dir, name)
    predictions = {row["doc_id"]: row[guess] for row in collect_dicts(result)}
    assert all(
        row["held_out"] == is_held_out(row) and 0 <= row["score"] <= 1
        for row in collect_dicts(result)
    )
    is_correct = [
        predictions[row["doc_id"]] == row[truth]
        for row in collect_dicts(label_table)
        if is_held_out(row)
    ]
    assert sum(is_correct) >= least * len(is_correct)

    shutil.copyfile(
        get_table_location(sample_dir, "documents"),
        get_table_location(str(tmp_path), "documents"),
    )
    masked_rows = [
        row | {truth: None} if is_held_out(row) else row
        for row in collect_dicts(label_table)
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_rows, label_table.schema),
        get_table_location(str(tmp_path), name),
    )
    assert_results_equal(query(spark, str(tmp_path)), result, tolerance=1e-6)
