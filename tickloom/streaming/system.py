"""The end-to-end pipeline in one session: four streaming queries that communicate only through their stores.

    payloads -> ingest -> topic -+-> landing -> batch runs -> daily table, archive, counters
                                 |      ^           |
                                 |      +-------- model
                                 |                  v
                                 +-----------> live serving -> serving table

Warm-up ends at the first message by which the ticks span enough time to calibrate the initial model. Batch runs
and live serving start at that point. The pipeline uses input timestamps rather than wall-clock time: a model is
timestamped by its latest training message, so warm-up ends at the same point for recorded and live feeds.
"""

from __future__ import annotations

import json
from datetime import timedelta
from functools import reduce
from types import TracebackType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import from_micros, utc_date
from tickloom.jobs.batch import BatchRun
from tickloom.jobs.training import calibrate, train_new_series
from tickloom.operators.lookups import join_lookup
from tickloom.operators.messages import decode
from tickloom.operators.routing import REPORT_INTERVAL
from tickloom.operators.ticks import is_calibration
from tickloom.operators.training import in_training_window, filter_by_min_coverage
from tickloom.scratch import materialize
from tickloom.sources.journal import Journal
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.topic import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batch_runs import start_run_per_trigger
from tickloom.streaming.gate import StatefulRouter, union_events
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.landing import start_landing
from tickloom.streaming.live import start_live_serving

POLL_INTERVAL = timedelta(seconds=5)
# Longer than the minimum training coverage, which a lookback of exactly that length would almost never reach.
NEW_SERIES_LOOKBACK = timedelta(minutes=15)


class StreamingPipeline:
    """Runs the pipeline under one warehouse root. Use it as a context manager to stop the queries on exit.

    All ticks of a series without a model are buffered until it has one, unless ``hold_limit`` caps the buffer.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        every: timedelta = POLL_INTERVAL,
        hold_limit: int | None = None,
    ) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._every = every
        self._hold_limit = hold_limit
        self._topic = FolderTopic(self._spark, f"{warehouse.root}/topic")
        self._landing = f"{warehouse.root}/landing"
        self._warm_up = Journal(self._spark, f"{warehouse.root}/warm_up")
        self._queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> StreamingPipeline:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        trace: TracebackType | None,
    ) -> None:
        while self._queries:
            self._queries.popitem()[1].stop()

    def start(self, payloads: DataFrame, symbols: DataFrame, roster: DataFrame) -> None:
        """Start processing a stream of payloads, resuming from existing checkpoints if there are any."""
        warehouse = self._warehouse
        topic = self._topic
        every = self._every
        checkpoint_for = self._warehouse.checkpoint
        self._queries["ingest"] = start_ingest(
            payloads, symbols, roster, topic, checkpoint_for("ingest"), every
        )
        self._queries["landing"] = start_landing(
            topic.stream(),
            warehouse.models,
            self._landing,
            checkpoint_for("landing"),
            every,
            before_batch=self._calibrate,
        )
        self._leave_warm_up()

    def run_until_stopped(self) -> None:
        """Block while the queries run. Raises if one of them fails."""
        while not self._spark.streams.awaitAnyTermination(
            max(1, int(self._every.total_seconds()))
        ):
            self._leave_warm_up()

    def catch_up(self) -> None:
        """Block until every query has processed all available payloads. Raises if one of them has failed."""
        self._queries["ingest"].processAllAvailable()
        self._queries["landing"].processAllAvailable()
        if self._leave_warm_up():
            self._queries["batch_runs"].processAllAvailable()
            self._queries["live"].processAllAvailable()

    def overview(self) -> DataFrame:
        """Return one row per series with its tick count at each stage, its baseline and its latest served price."""
        warehouse = self._warehouse
        row_count = F.count("*")
        landed_df = LandingArea(self._spark, self._landing).read()
        stages = [
            (decode(self._topic.read()), {"published": row_count}),
            (
                landed_df,
                {"landed": row_count, "calibration": F.count_if(is_calibration())},
            ),
            (warehouse.archive.read(), {"archived": row_count}),
            (warehouse.daily.read(), {"summarised": F.sum("tick_count")}),
            (
                StatefulRouter(self._spark, warehouse.checkpoint("live")).held(),
                {"held": row_count},
            ),
            (
                warehouse.serving.read(),
                {"served": row_count, "latest_price": F.max_by("price", "ts")},
            ),
            (
                warehouse.models.current(),
                {"model_n": F.max("n"), "model_mean": F.max("mean")},
            ),
        ]
        stage_metrics = (
            df.groupBy("sensor_id").agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            )
            for df, aggregations in stages
        )
        joined_df = reduce(
            lambda left, right: left.join(right, "sensor_id", "left"), stage_metrics
        )
        return joined_df.fillna(
            0,
            [
                "landed",
                "calibration",
                "archived",
                "summarised",
                "held",
                "served",
                "model_n",
            ],
        )

    def _calibrate(self) -> None:
        """Publish the initial model once the topic covers the full warm-up period.

        The landing query calls this before each micro-batch, so messages after the warm-up are never flagged as
        calibration data just because the model is missing.
        """
        if self._warehouse.models.exists():
            return
        ticks = materialize(decode(self._topic.read()))
        if self._warm_up.latest() is None:
            end_micros = (
                filter_by_min_coverage(ticks)
                .agg(F.unix_micros(F.min("received_at")))
                .first()[0]
            )
            if end_micros is None:
                return
            self._warm_up.publish_text(
                "end",
                json.dumps(
                    {"micros": end_micros, "seq": ticks.agg(F.max("seq")).first()[0]}
                ),
            )
        ready_at = from_micros(json.loads(self._warm_up.latest_text())["micros"] + 1)
        calibrate(
            ticks.filter(self._was_calibrated_on("received_at")),
            self._warehouse.models,
            ready_at,
        )

    def _was_calibrated_on(self, time_column: str) -> Column:
        """Return a predicate for ticks received by the warm-up cutoff and already on the topic when it was recorded."""
        if (cutoff_json := self._warm_up.latest_text()) is None:
            return F.lit(False)
        cutoff = json.loads(cutoff_json)
        return (F.unix_micros(time_column) <= cutoff["micros"]) & (
            F.col("seq") <= cutoff["seq"]
        )

    def _leave_warm_up(self) -> bool:
        """Start the batch runs and live serving once a model exists. Returns whether they have been started."""
        warehouse = self._warehouse
        every = self._every
        checkpoint_for = self._warehouse.checkpoint
        if "live" not in self._queries and warehouse.models.exists():
            self._queries["batch_runs"] = start_run_per_trigger(
                LandingArea(self._spark, self._landing),
                warehouse,
                checkpoint_for("batch_runs"),
                every,
                self._train_new_series,
            )
            events = union_events(self._topic.stream(), warehouse.models.stream())
            self._queries["live"] = start_live_serving(
                events,
                warehouse,
                checkpoint_for("live"),
                every,
                band="pre",
                hold_limit=self._hold_limit,
                report_every=REPORT_INTERVAL,
            )
        return "live" in self._queries

    def _train_new_series(self, run: BatchRun) -> BatchRun:
        """Train initial baselines for a run's new series, and flag the rows that the model has been trained on."""
        archived_df = self._warehouse.archive.read([utc_date(run.as_of)], before=run.id)
        model_origins = train_new_series(
            run.rows,
            archived_df,
            self._warehouse.models,
            run.as_of,
            NEW_SERIES_LOOKBACK,
        )
        is_training_row = (F.col("origin") == "trained") & in_training_window(
            F.col("ts"), run.as_of, NEW_SERIES_LOOKBACK
        )
        joined_df = join_lookup(run.rows, model_origins.select("sensor_id", "origin"))
        flagged_df = joined_df.withColumn(
            "is_learnt", self._was_calibrated_on("landed_at") | is_training_row
        ).drop("origin")
        return BatchRun(run.id, materialize(flagged_df), run.as_of)
