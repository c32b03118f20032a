"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import select_texts_by_doc_id, read_corpus_table, text_bytes
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.language import train_language_model, with_language
from tickloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickloom.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tickloom.llm.sentence_dedup import remove_repeated_spans
from tickloom.llm.sharding import assign_shards, rendezvous_shard
from tickloom.llm.toxicity import train_toxicity_model, with_toxicity
from tickloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tickloom.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
SHARD_WEIGHTS = (1.0,) * 24
UNKNOWN_LANGUAGE_PRIOR = 0.01

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    """Check whether a document is in the test fold, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == test_fold


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matching item ids."""
    contamination = find_contamination(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans from each document and report the number of sentences and words removed."""
    return remove_repeated_spans(_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's canonical document, and a digest of the text."""
    docs = _documents(spark, data_dir)
    digests = select_texts_by_doc_id(docs).select(
        "doc_id", F.sha2(text_bytes(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests.hint("merge"), "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix 1.5x the corpus size, cycling source weights 5, 2 and 1."""
    docs = _documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(
        F.inline(rule_structs).alias("host", "path", "verdict")
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard with 25. Sizes include an 8-byte header."""
    size = (F.octet_length(text_bytes()).cast("long") + 8).alias("size")
    records = _documents(spark, data_dir).select(
        "doc_id", size, F.crc32(text_bytes()).alias("text_crc32")
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0)).alias(
        "grown_shard"
    )
    sharded = assign_shards(records, SHARD_WEIGHTS)
    return sharded.select(
        *records.columns, F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A fifth is held out; the rest supply positives and the prior."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & F.col("toxic").isin(0, 1)
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity_model(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _select_predictions(with_toxicity(docs, model), held_out)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicates(_documents(spark, data_dir), words=4, threshold=0.85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out."""
    statistics = materialize(compute_text_statistics(_documents(spark, data_dir)))
    held_out = _is_held_out(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(
        statistics, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return _select_predictions(score_quality(statistics, model), held_out)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A quarter of the documents are held out from training."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = with_language(
        docs, train_language_model(docs.filter(~held_out)), UNKNOWN_LANGUAGE_PRIOR
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
