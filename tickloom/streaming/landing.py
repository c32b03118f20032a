"""Copy the tick topic, unfiltered, into JSON Lines landing files for the batch path."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import collect_timestamp
from tickloom.operators.flushes import FlushRule, assign_flushes, build_flush_log
from tickloom.operators.messages import build_landing_lines
from tickloom.scratch import materialize
from tickloom.session import run_concurrently
from tickloom.sources.journal import Journal
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import SnapshotStore

FLUSH_LOG_SCHEMA = "first_seq bigint, last_seq bigint, flushed_at timestamp, reason string, lines bigint, calibration_lines bigint"
# Buffered lines awaiting a flush. A sentinel row with a null line stores the time of the last flush.
_PENDING_SCHEMA = "seq bigint, received_at timestamp, is_warm_up boolean, line string"


class _LandingLineBuilder:
    """Converts messages to landing lines, checking for the first model before each micro-batch until it is found."""

    def __init__(self, models: ModelStore) -> None:
        self._models = models
        self._ready_at: datetime | None = None

    def lines_of(self, messages: DataFrame) -> DataFrame:
        self._ready_at = self._ready_at or collect_timestamp(
            self._models.entries(), F.min("written_at")
        )
        return build_landing_lines(messages, self._ready_at)


def start_landing(
    messages: DataFrame,
    models: ModelStore,
    landing: str,
    checkpoint: str,
    every: timedelta | None = None,
    flush_rows: int = FlushRule.max_lines,
    before_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Land every message that is a JSON object exactly once. Each micro-batch's files are committed atomically.

    Messages received before the first model was written are flagged as calibration data. The ``before_batch`` hook
    may write that model.
    """
    journal = Journal(messages.sparkSession, landing)
    line_builder = _LandingLineBuilder(models)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        before_batch()
        journal.publish(
            run_id,
            line_builder.lines_of(batch_df)
            .select("line")
            .write.option("maxRecordsPerFile", flush_rows)
            .text,
        )

    return start_foreach_batch(messages, process_batch, checkpoint, every)


class BufferedLandingWriter:
    """Writes landing files by applying a ``FlushRule`` to message receive times, regardless of micro-batch boundaries.

    Each flush writes one file and is logged in the ``flushes`` table under the checkpoint directory. Lines are
    buffered in that directory until a message triggers a flush; an idle stream never flushes.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        checkpoint: str,
        rule: FlushRule = FlushRule(),
    ) -> None:
        self._spark = spark
        self._checkpoint = checkpoint
        self._rule = rule
        self._folders = Journal(spark, landing)
        self._log = StoredTable(spark, f"{checkpoint}/flushes", FLUSH_LOG_SCHEMA)
        self._pending = SnapshotStore(spark, f"{checkpoint}/pending", _PENDING_SCHEMA)

    def start(
        self, messages: DataFrame, models: ModelStore, every: timedelta | None = None
    ) -> StreamingQuery:
        """Land a stream of messages ordered by receive time, flagging calibration data as ``start_landing`` does."""
        line_builder = _LandingLineBuilder(models)
        return start_foreach_batch(
            messages,
            lambda batch_df, run_id: self._land(
                line_builder.lines_of(batch_df), run_id
            ),
            self._checkpoint,
            every,
        )

    def log(self) -> DataFrame:
        """Return the flush log: one row per file, plus one for any pending lines."""
        pending_lines = (
            self._pending.latest()
            .dropna(subset="line")
            .withColumn("flush", F.lit(None).cast("bigint"))
        )
        return self._log.read().unionByName(build_flush_log(pending_lines, self._rule))

    def _land(self, new_lines: DataFrame, run_id: str) -> None:
        buffer_df = materialize(self._pending.before(run_id).unionByName(new_lines))
        is_line = F.col("line").isNotNull()
        buffer_start = collect_timestamp(
            buffer_df,
            F.coalesce(
                F.max(F.when(~is_line, F.col("received_at"))), F.min("received_at")
            ),
        )
        lines = materialize(
            assign_flushes(buffer_df.filter(is_line), buffer_start, self._rule)
        )
        lines_to_flush = lines.dropna(subset="flush")
        flush_times = lines_to_flush.select("received_at").union(
            buffer_df.filter(~is_line).select("received_at")
        )
        last_flush = flush_times.agg(F.max("received_at").alias("received_at"))
        pending_df = lines.filter(F.isnull("flush")).unionByName(
            last_flush, allowMissingColumns=True
        )
        if not lines_to_flush.isEmpty():
            output_df = (
                lines_to_flush.repartition("flush")
                .sortWithinPartitions("flush", "position")
                .select("flush", "line")
            )
            run_concurrently(
                self._spark,
                lambda: self._folders.publish(
                    run_id, output_df.write.partitionBy("flush").text
                ),
                lambda: self._log.append(
                    build_flush_log(lines_to_flush, self._rule), run_id
                ),
            )
        self._pending.store(pending_df, run_id)
