"""Test each pipeline stage on edge-case rows, and the full pipeline end to end."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpora import generate_text, make_corpus_df
from tickloom.llm.corpus import DOCUMENT_COLUMNS
from tickloom.sources.inputs import get_table_location

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(18, "item")

ROWS = {
    "original": (1, generate_text(200, 1), "aa", "web", 1),
    "near copy": (2, generate_text(200, 1) + " The end.", "aa", "web", 2),
    "leak": (3, f"{generate_text(90, 3)} {BENCHMARK_ITEM}", "aa", "web", 3),
    "digits": (4, "1 2 3", "aa", "web", 4),
    "null": (5, None, None, None, None),
    "empty": (6, "", "aa", "web", 6),
    "no id": (None, generate_text(50, 7), "aa", "web", 7),
    "once": (8, generate_text(50, 8), None, None, None),
    "again": (8, generate_text(50, 8), None, None, None),
    "long": (9, generate_text(50_000, 9), "aa", "books", 9),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, ROWS.values()),
        get_table_location(corpus_dir, "documents"),
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
        get_table_location(corpus_dir, "benchmark"),
    )
    return corpus_dir


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", {"digits", "null", "empty"}),
        ("near_duplicates", {"near copy", "no id", "again"}),
        ("decontamination", {"leak", "no id", "again"}),
        ("sharding", set()),
    ],
)
def test_stage_drops_expected_rows_and_preserves_the_rest(
    spark, data_dir, stage, dropped
):
    result = STAGES[stage](
        spark, make_corpus_df(ROWS.values(), DOCUMENTS_SCHEMA), data_dir
    )
    assert result.columns == DOCUMENT_COLUMNS + ["shard", "slot"] * (
        stage == "sharding"
    )
    assert_rows_equal(
        result.select(*DOCUMENT_COLUMNS),
        [row for name, row in ROWS.items() if name not in dropped],
    )


def test_drops_text_in_unlabelled_language(spark, data_dir):
    rows = [
        ROWS["long"],
        ROWS["once"],
        (10, generate_text(300, 10, "ли на то ско"), None, "web", 10),
    ]
    assert_rows_equal(
        STAGES["language_id"](spark, make_corpus_df(rows, DOCUMENTS_SCHEMA), data_dir),
        rows[:2],
    )


def test_mixing_upsamples_small_sources(spark, data_dir):
    mixed = STAGES["source_mixing"](
        spark, make_corpus_df(ROWS.values(), DOCUMENTS_SCHEMA), data_dir
    )
    assert mixed.columns == DOCUMENT_COLUMNS
    assert_rows_equal(
        mixed,
        [
            ROWS[name]
            for name in ["original", "near copy", "leak", "digits", "once"] * 2
            + ["long"]
        ],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, data_dir, stage):
    assert STAGES[stage](
        spark, make_corpus_df([], DOCUMENTS_SCHEMA), data_dir
    ).isEmpty()


def test_pipeline_end_to_end(spark, data_dir):
    sharded_rows = collect_dicts(corpus_pipeline.run(spark, data_dir))
    assert sorted(row["doc_id"] for row in sharded_rows) == [1, 1, 8, 8, 9]
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == 5
