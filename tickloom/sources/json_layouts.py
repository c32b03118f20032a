"""JSON readers. Each returns the columns of the corresponding input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickloom import schemas
from tickloom.functions.times import parse_time

# Maps daily summary columns to their JSON field names, where they differ.
SUMMARY_FIELD_NAMES = {
    "summary_date": "date",
    "open_price": "open",
    "close_price": "close",
    "min_price": "min",
    "max_price": "max",
    "mean_price": "mean",
    "tick_count": "count",
}


def scan_landing(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read JSON Lines from a landing folder, as a batch or a stream. Corrupt lines parse to nulls.

    A missing offset defaults to a content hash, so tie-breaking is deterministic across reads. A missing
    receipt time defaults to the file's modification time.
    """
    raw_df = (
        reader.schema(schemas.LANDING_LINE)
        .option("recursiveFileLookup", "true")
        .json(folder)
    )
    return raw_df.select(
        F.coalesce("seq", F.xxhash64("temp", "source", "_metadata.file_path")).alias(
            "seq"
        ),
        "sensor_id",
        F.col("timestamp").alias("time_text"),
        F.col("temp").alias("price"),
        F.col("source").alias("feed"),
        "is_calibration",
        F.col("_metadata.file_path").alias("file_name"),
        F.coalesce(parse_time("received_at"), "_metadata.file_modification_time").alias(
            "landed_at"
        ),
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current contents of the landing area as a batch."""
    return scan_landing(spark.read, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived ticks from JSON Lines in ``date=YYYY-MM-DD`` partitions."""
    raw_df = spark.read.schema(
        "sensor_id string, timestamp string, temp double, source string, date date"
    ).json(folder)
    return raw_df.toDF(*schemas.column_names(schemas.ARCHIVED_TICKS))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily summaries from JSON Lines in ``date=YYYY-MM-DD`` partitions."""
    dtypes = dict(column.split() for column in schemas.STORED_SUMMARIES.split(", "))
    fields = {name: SUMMARY_FIELD_NAMES.get(name, name) for name in dtypes}
    raw_df = spark.read.schema(
        ", ".join(f"{fields[name]} {dtype}" for name, dtype in dtypes.items())
    ).json(folder)
    return raw_df.select(*(F.col(field).alias(name) for name, field in fields.items()))


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True)


def read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one model document per file, using the file's modification time as ``written_at``."""
    return _read_whole_files(spark, folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def read_counter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read flat or date-partitioned counter files, with their paths relative to ``folder``."""
    relative_path = F.regexp_extract(
        "_metadata.file_path", r"/((date=[^/]*/)?[^/]*)\z", 1
    )
    return _read_whole_files(spark, folder).select(
        relative_path.alias("file_path"), F.col("value").alias("body")
    )
