"""JSON model serialization: ``{"<sensor_id>": {"mean": .., "std_dev": .., "variance": .., "count": ..}, ...}``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.files import HadoopFileSystem
from tickloom.functions.documents import (
    as_integer,
    as_number,
    members,
    get_variant,
    with_parsed_json,
)
from tickloom.functions.numbers import zero_if_null
from tickloom.operators.baselines import resolve_variance
from tickloom.operators.lookups import join_lookup


@dataclass(frozen=True)
class DocumentFormat:
    """The statistics a document includes besides the count, and the decimal places they are rounded to."""

    statistics: Sequence[str]
    places: int


FULL_DOCUMENT_FORMAT = DocumentFormat(("mean", "std_dev", "variance"), 6)
TRAINED_DOCUMENT_FORMAT = DocumentFormat(("mean", "std_dev"), 4)


def write_document(
    model: DataFrame, path: str, doc_format: DocumentFormat = FULL_DOCUMENT_FORMAT
) -> None:
    """Write a model of any size to a new file as a single JSON object, with one line per series.

    Tasks write comma-prefixed lines in parallel, so the part files only need to be concatenated.
    """
    rounded_cols = (
        F.round(name, doc_format.places).alias(name) for name in doc_format.statistics
    )
    entry_json = F.to_json(
        F.create_map("sensor_id", F.struct(*rounded_cols, F.col("n").alias("count")))
    )
    lines = model.withColumn("std_dev", F.sqrt("variance")).select(
        F.regexp_replace(entry_json, r"(?s)^\{(.*)\}\z", ",$1")
    )
    fs = HadoopFileSystem(model.sparkSession, path)
    parts_dir = f"{path}-lines"
    lines.write.text(parts_dir, compression="none")
    fs.concatenate(fs.find(f"{parts_dir}/part-*"), path, b"{", b"}")
    fs.remove(parts_dir)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries written by ``write_document``, line by line so the file can be split across tasks."""
    stats_ddl = ", ".join(f"{name} double" for name in FULL_DOCUMENT_FORMAT.statistics)
    entry_json = F.regexp_replace("value", r"(?s)^.(.*)\z", "{$1}")
    entry = F.explode(
        F.from_json(entry_json, f"map<string, struct<count long, {stats_ddl}>>")
    )
    entries = spark.read.text(path).select(entry).select("key", "value.*")
    return entries.withColumnsRenamed({"key": "sensor_id", "count": "n"})


def parse_document_entries(files: DataFrame) -> DataFrame:
    """Parse readable documents into one row per file and series. Missing statistics are null."""
    entry = F.col("value")
    return (
        with_parsed_json(files, "body")
        .select("file_name", "written_at", F.inline(members(F.col("document"))))
        .filter(members(entry).isNotNull())
        .select(
            "file_name",
            F.col("key").alias("sensor_id"),
            "written_at",
            as_integer(get_variant(entry, "count")).alias("n"),
            *(
                as_number(get_variant(entry, name)).alias(name)
                for name in FULL_DOCUMENT_FORMAT.statistics
            ),
        )
    )


def with_is_latest(entries: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag marking the latest document entry for each series."""
    sort_key = F.struct("written_at", "file_name")
    latest_df = entries.groupBy("sensor_id").agg(F.max(sort_key).alias("newest"))
    return (
        join_lookup(entries, latest_df)
        .withColumn("is_latest", sort_key == F.col("newest"))
        .drop("newest")
    )


def with_defaults(entries: DataFrame) -> DataFrame:
    """Fill missing statistics in document entries with defaults and add ``is_latest``."""
    return with_is_latest(entries).select(
        "file_name",
        "sensor_id",
        "written_at",
        zero_if_null("n").alias("n"),
        zero_if_null("mean").alias("mean"),
        resolve_variance(F.col("variance"), F.col("std_dev")).alias("variance"),
        "is_latest",
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return files without a complete JSON object, with ``reason`` set to ``empty`` or ``malformed``."""
    reason = F.when(F.length("body") > 0, "malformed").otherwise("empty")
    invalid_df = with_parsed_json(files, "body").filter(F.col("document").isNull())
    return invalid_df.select("file_name", "written_at", reason.alias("reason"))
