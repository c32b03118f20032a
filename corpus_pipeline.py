"""Build a sharded training mix from raw documents using five ``tickloom.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and reads and returns only
the ``documents`` columns; the last stage adds ``shard`` and ``slot``. Other columns are dropped regardless of their
names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    join_decisions,
    deduplicate_by_doc_id,
    configure_corpus_session,
    read_corpus_table,
)
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.language import train_language_model, with_language
from tickloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickloom.llm.queries import (
    MIX_BUDGET,
    SHARD_WEIGHTS,
    SOURCE_WEIGHTS,
    UNKNOWN_LANGUAGE_PRIOR,
)
from tickloom.llm.sharding import assign_shards
from tickloom.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_corpus_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the languages labelled in the input.

    Drops texts that match two languages about equally or match none (e.g. a script with no labelled examples), as well
    as null texts and texts without letters. If no document has a ``lang``, all rows are dropped. Nulls in other columns
    and duplicate rows do not affect the filter.
    """
    docs = _select_document_columns(spark, docs)
    predictions = with_language(
        docs, train_language_model(docs), UNKNOWN_LANGUAGE_PRIOR
    )
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are kept. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id first.
    """
    docs = deduplicate_by_doc_id(_select_document_columns(spark, docs))
    duplicates = find_near_duplicates(docs, words=5, threshold=0.8).filter(
        "doc_id != component_id"
    )
    return join_decisions(docs, duplicates.select("doc_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or all of a shorter item.

    Texts without words are kept. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id first.
    """
    docs = deduplicate_by_doc_id(_select_document_columns(spark, docs))
    contaminated = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).filter("n_hit > 0")
    return join_decisions(docs, contaminated.select("doc_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights, treating null as its own source.

    Texts without words are dropped. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id first.
    """
    docs = deduplicate_by_doc_id(_select_document_columns(spark, docs))
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    ).filter("copies > 0")
    sampled = docs.join(plan.select("doc_id", "copies").hint("merge"), "doc_id")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *DOCUMENT_COLUMNS
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, even with nulls, a ``shard`` based on its id and a ``slot``. Duplicates get distinct slots."""
    return assign_shards(_select_document_columns(spark, docs), SHARD_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
