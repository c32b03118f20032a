"""Helpers for ``foreachBatch`` queries with run IDs that are stable across replays."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.files import HadoopFileSystem
from tickloom.scratch import tidy_step
from tickloom.session import configure_session
from tickloom.sources.journal import MICRO_BATCH_PREFIX


def _format_interval(interval: timedelta) -> str:
    return f"{interval // timedelta(milliseconds=1)} milliseconds"


def parse_batch_id(run_id: str) -> int:
    """Extract the zero-based micro-batch ID from a run ID generated by ``start_foreach_batch``."""
    return int(run_id.rpartition("-")[2])


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its run ID.

    After a failure Spark replays the same rows under the same ID, which lets the stores write them idempotently.
    The run ID includes the query ID, so a new query is never mistaken for a replay.
    """
    fs = HadoopFileSystem(configure_session(stream.sparkSession), checkpoint)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        with tidy_step(batch_df.sparkSession):
            process_batch(batch_df, f"{MICRO_BATCH_PREFIX}{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": _format_interval(every)}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(run_batch).trigger(**trigger).start()
