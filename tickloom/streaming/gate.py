"""Stateful routing upstream of the live filter: ticks are buffered until their series has a model.

Model entries are unioned into the message stream. A new model therefore triggers its own micro-batch
and releases the buffered ticks, even if the series receives no further ticks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import MOMENTS_TYPE, moments
from tickloom.functions.times import collect_timestamp
from tickloom.operators.lookups import join_lookup
from tickloom.operators.moving_band import entries_to_seeds
from tickloom.operators.routing import (
    HELD,
    MAX_BUFFERED_TICKS,
    RELEASED,
    route_messages,
)
from tickloom.scratch import pin
from tickloom.session import run_concurrently
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import SnapshotStore

ROUTES_SCHEMA = "seq bigint, sensor_id string, route string, released_at timestamp"

# A series may have several sparse rows. Each buffered tick has its own row, so the buffer can grow to any size.
_STATE_SCHEMA = (
    f"sensor_id string, modelled_at timestamp, band {MOMENTS_TYPE}, waited bigint, "
    "held struct<seq:bigint,received_at:timestamp,ts:timestamp,price:double>"
)


def union_events(messages: DataFrame, model_entries: DataFrame) -> DataFrame:
    """Union messages and model entries. Entries have a null ``seq`` and use ``written_at`` as ``received_at``."""
    model_events = model_entries.withColumn("received_at", F.col("written_at"))
    return messages.select("seq", "received_at", "body").unionByName(
        model_events, allowMissingColumns=True
    )


def _get_buffered_ticks(state: DataFrame) -> DataFrame:
    return state.filter(F.col("held").isNotNull()).select("sensor_id", "held.*")


@dataclass(frozen=True)
class RoutedBatch:
    """The result of routing one micro-batch: the state of each ``series`` and the route of each message."""

    series: DataFrame
    arrivals: DataFrame
    held_before: DataFrame

    @property
    def routed(self) -> DataFrame:
        """The micro-batch's messages plus the previously buffered ticks, which are either released or still held."""
        return self.arrivals.unionByName(self.held_before)

    @property
    def bands(self) -> DataFrame:
        """The starting band state of each series that has a model. A new model never resets it."""
        return self.series.dropna(subset="modelled_at").select("sensor_id", "band.*")


class StatefulRouter:
    """Routes messages, checkpointing each series' moving band and up to ``hold_limit`` of its buffered ticks.

    With a limit of None, the buffer is unbounded. Messages received before ``ready_at`` are skipped; it defaults to
    the time the first model was written.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        hold_limit: int | None = MAX_BUFFERED_TICKS,
        ready_at: datetime | None = None,
    ) -> None:
        self._state = SnapshotStore(spark, f"{checkpoint}/gate", _STATE_SCHEMA)
        self._hold_limit = hold_limit
        self._ready_at = ready_at

    def route(self, events: DataFrame, run_id: str) -> RoutedBatch:
        """Merge a micro-batch's model entries into the series state and route its messages."""
        state = self._state.before(run_id)
        is_message = F.col("seq").isNotNull()
        seed = F.struct("modelled_at", moments().alias("band")).alias("offer")
        seeds = entries_to_seeds(events.filter(~is_message)).select("sensor_id", seed)
        first_seed = F.min("offer")
        series_state = pin(
            state.unionByName(seeds, allowMissingColumns=True)
            .groupBy("sensor_id")
            .agg(
                F.coalesce(F.min("modelled_at"), first_seed["modelled_at"]).alias(
                    "modelled_at"
                ),
                F.coalesce(F.max("band"), first_seed["band"]).alias("band"),
                F.sum("waited").alias("waited"),
            )
        )
        self._ready_at = self._ready_at or collect_timestamp(
            series_state, F.min("modelled_at")
        )
        routed_messages = route_messages(
            events.filter(is_message), series_state, self._ready_at, self._hold_limit
        )
        buffered_ticks = join_lookup(
            _get_buffered_ticks(state),
            series_state.select("sensor_id", F.col("modelled_at").alias("released_at")),
        )
        route = F.when(F.isnull("released_at"), HELD).otherwise(RELEASED)
        return RoutedBatch(
            series_state, routed_messages, buffered_ticks.withColumn("route", route)
        )

    def remember(
        self,
        routed_batch: RoutedBatch,
        run_id: str,
        updated_bands: DataFrame | None = None,
    ) -> None:
        """Save the state after a micro-batch, including the ``n``, ``mean`` and ``variance`` of ``updated_bands``."""
        route = F.col("route")
        tick = F.struct("seq", "received_at", "ts", "price")
        state_dfs = [
            routed_batch.series,
            routed_batch.arrivals.filter(route.isin(HELD, RELEASED)).select(
                "sensor_id", F.lit(1).alias("waited")
            ),
            routed_batch.routed.filter(route == HELD).select(
                "sensor_id", tick.alias("held")
            ),
        ]
        if updated_bands is not None:
            state_dfs.append(updated_bands.select("sensor_id", moments().alias("band")))
        state = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), state_dfs
        )
        self._state.store(state.hint("rebalance"), run_id)

    def held(self) -> DataFrame:
        """Return the currently buffered ticks."""
        route_columns = {
            "route": F.lit(HELD),
            "released_at": F.lit(None).cast("timestamp"),
        }
        return _get_buffered_ticks(self._state.latest()).withColumns(route_columns)

    def bands(self) -> DataFrame:
        """Return the latest ``n``, ``mean`` and ``variance`` of each modelled series."""
        latest_bands = (
            self._state.latest().groupBy("sensor_id").agg(F.max("band").alias("band"))
        )
        return latest_bands.filter(F.col("band").isNotNull()).select(
            "sensor_id", "band.*"
        )


def open_routes_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of final message routes. Ticks that are still buffered remain in the ``StatefulRouter``."""
    return StoredTable(spark, path, ROUTES_SCHEMA)


def start_routing(
    events: DataFrame,
    routes_table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
    hold_limit: int = MAX_BUFFERED_TICKS,
) -> StreamingQuery:
    """Route every message in a stream from ``union_events``, writing each exactly once when its route is final."""
    router = StatefulRouter(routes_table.spark, checkpoint, hold_limit)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        routed_batch = router.route(batch_df, run_id)
        run_concurrently(
            routes_table.spark,
            lambda: routes_table.append(
                routed_batch.routed.filter(F.col("route") != HELD), run_id
            ),
            lambda: router.remember(routed_batch, run_id),
        )

    return start_foreach_batch(events, process_batch, checkpoint, every)
