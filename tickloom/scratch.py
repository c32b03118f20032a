"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Small row groups let many tasks read a table in parallel even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_step_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_step", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_root(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, preserving its partitioning."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(
    frame: DataFrame, partition_by: str | None = None, *, dictionaries: bool = True
) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    This is more expensive than ``pin``, but gives downstream steps column pruning and accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    if (scratch_paths := _step_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    writer = frame.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("parquet.enable.dictionary", dictionaries).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def materialize_ticks(ticks: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a large, narrow DataFrame, where value encoding dominates the write time.

    Dictionary encoding is disabled because timestamps and prices rarely repeat. Timestamps are stored as epoch
    microseconds because Spark's default timestamp encoding is slow to write and read.
    """
    timestamp_cols = [name for name, dtype in ticks.dtypes if dtype == "timestamp"]
    encoded = ticks.withColumns({name: F.unix_micros(name) for name in timestamp_cols})
    materialized = materialize(encoded, partition_by, dictionaries=False)
    return materialized.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by ``materialize`` within the block. They must not be used afterwards."""
    scratch_paths: list[str] = []
    token = _step_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _step_scratch_paths.reset(token)
        for path in scratch_paths:
            HadoopFileSystem(spark, path).remove(path)
