"""Batch and streaming readers for the tables in ``schemas.INPUT_TABLES``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickloom.files import HadoopFileSystem
from tickloom.schemas import INPUT_TABLES
from tickloom.session import configure_session
from tickloom.sources import json_layouts

_JSON_READERS = {
    "landed_ticks": json_layouts.read_landing,
    "archived_ticks": json_layouts.read_archive,
    "stored_summaries": json_layouts.read_summaries,
    "model_files": json_layouts.read_model_files,
    "counter_files": json_layouts.read_counter_files,
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def is_parquet(location: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` suffix."""
    return location.rstrip("/").endswith(".parquet")


def get_table_location(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read table ``name`` as Parquet if ``location`` ends in ``.parquet`` or it has no JSON layout, else as JSON."""
    configure_session(spark)
    if name in _JSON_READERS and not is_parquet(location):
        return _JSON_READERS[name](spark, location)
    return spark.read.schema(INPUT_TABLES[name]).parquet(location)


def read_optional(spark: SparkSession, name: str, location: str | None) -> DataFrame:
    """Like ``read_input``, but return an empty DataFrame if ``location`` is unset or does not exist."""
    if location and HadoopFileSystem(spark, location).exists(location):
        return read_input(spark, name, location)
    return create_empty_df(configure_session(spark), INPUT_TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return read_input(spark, name, get_table_location(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet`` if it exists, otherwise ``<data_dir>/<name>``."""
    parquet_path = get_table_location(data_dir, name)
    return (
        parquet_path
        if HadoopFileSystem(spark, parquet_path).exists(parquet_path)
        else f"{data_dir}/{name}"
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``resolve_table_location``, or return an empty DataFrame if it does not exist."""
    return read_optional(spark, name, resolve_table_location(spark, data_dir, name))


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``max_files`` files per micro-batch."""
    reader = configure_session(spark).readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_input(
    spark: SparkSession, name: str, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream table ``name``, processing each file once, oldest first, with at most ``max_files`` per micro-batch."""
    reader = create_file_stream_reader(spark, max_files)
    if name == "landed_ticks" and not is_parquet(location):
        HadoopFileSystem(spark, location).make_folder(location)
        return json_layouts.scan_landing(reader, location)
    # File streams require a directory or a glob, so use a glob in case the table is a single file.
    parent_dir, basename = posixpath.split(location.rstrip("/"))
    return reader.schema(INPUT_TABLES[name]).parquet(
        posixpath.join(parent_dir, "{" + basename + "}")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` as a file stream."""
    return stream_input(spark, name, get_table_location(data_dir, name))
