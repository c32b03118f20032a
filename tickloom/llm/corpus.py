"""Helpers for reading a corpus and selecting documents from it."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.scratch import materialize
from tickloom.session import configure_session
from tickloom.sources.inputs import get_table_location

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Narrow tables (a few numeric columns) are broadcast up to this row count and shuffled above it.
BROADCAST_ROWS_SETTING = "spark.tickloom.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000

# A task's arrays use several times the memory of its input batch, so keep batches of full texts small.
_ARROW_BATCH_BYTES = 8 * 1024 * 1024


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings that the corpus operators need to handle skewed keys and bound memory use."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
    return configure_session(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table from ``data_dir``."""
    return configure_corpus_session(spark).read.parquet(
        get_table_location(data_dir, table_name)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` so that operators can use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the greatest row ordered by the other columns is kept.
    If the ids are already unique, only the id column is shuffled.
    """
    non_null_df = docs_df.filter(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy("doc_id")
        .agg(F.max(F.struct("*")).alias("row"))
        .select("row.*")
    )


def select_texts_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_doc_id(
        docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def fits_broadcast(narrow_df: DataFrame) -> bool:
    """Return whether a materialized table of a few numeric columns is small enough to broadcast."""
    return narrow_df.count() <= int(
        narrow_df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
        )
    )


def join_decisions(docs_df: DataFrame, decisions_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table on ``doc_id``, shuffling the texts only if it is too large to broadcast."""
    materialized_df = materialize(decisions_df)
    return docs_df.join(
        materialized_df.hint(
            "broadcast" if fits_broadcast(materialized_df) else "merge"
        ),
        "doc_id",
        how,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
