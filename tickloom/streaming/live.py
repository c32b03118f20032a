"""The live path: check ticks against a moving band, then serve them or emit alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import decode
from tickloom.operators.moving_band import (
    BandSettings,
    alerts,
    get_final_state,
    get_initial_seeds,
    compute_moving_band,
)
from tickloom.operators.routing import (
    MAX_BUFFERED_TICKS,
    OVERFLOW,
    STREAM_ORDER,
    is_admitted,
    compute_status_deltas,
)
from tickloom.operators.serving import get_latest_writes
from tickloom.scratch import pin
from tickloom.session import run_concurrently
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import Warehouse, with_event_date
from tickloom.streaming.gate import StatefulRouter
from tickloom.streaming.runs import start_foreach_batch
from tickloom.streaming.state import SnapshotStore

ALERTS_SCHEMA = "seq bigint, sensor_id string, ts timestamp, price double, expected double, z_score double"
_BANDS_SCHEMA = "sensor_id string, n bigint, mean double, variance double"


def start_live_serving(
    events: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    *,
    settings: BandSettings = BandSettings(),
    band: Literal["pre", "post"] = "post",
    hold_limit: int | None = MAX_BUFFERED_TICKS,
    report_every: timedelta | None = None,
    order: Sequence[str] = STREAM_ORDER,
    ready_at: datetime | None = None,
) -> StreamingQuery:
    """Upsert the accepted ticks of a stream from ``gate.union_events`` into the warehouse's serving table.

    Nothing is served before the first model, and ticks of an unknown series are buffered until it has a model; see
    ``StatefulRouter``. Ticks that exceed the buffer limit go to the ``overflow`` table. ``band`` selects whether a
    tick is checked before or after it updates the band; see ``compute_moving_band`` for why only ``pre`` rejects
    spikes. Ticks are deduplicated by series and millisecond, keeping the last in ``order``. If ``report_every`` is
    set, the job logs its counts to ``live_counts``.
    """
    router = StatefulRouter(warehouse.spark, checkpoint, hold_limit, ready_at)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        routed_batch = router.route(batch_df, run_id)
        scored_ticks = pin(
            compute_moving_band(
                routed_batch.routed.filter(is_admitted()).drop("route"),
                routed_batch.bands,
                settings,
                order,
            )
        )
        serving_df = get_latest_writes(
            scored_ticks.filter(f"{band}_ok"),
            by="n",
            values=["price", "ema_mean", "ema_variance"],
        )
        writes = [
            lambda: warehouse.serving.upsert(with_event_date(serving_df), run_id),
            lambda: warehouse.overflow.append(
                routed_batch.arrivals.filter(F.col("route") == OVERFLOW), run_id
            ),
            lambda: router.remember(
                routed_batch, run_id, get_final_state(scored_ticks)
            ),
        ]
        if report_every:
            status_deltas = compute_status_deltas(
                routed_batch.arrivals, scored_ticks, report_every
            )
            writes.append(lambda: warehouse.live_counts.append(status_deltas, run_id))
        run_concurrently(warehouse.spark, *writes)

    return start_foreach_batch(events, process_batch, checkpoint, every)


def open_alerts_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the alerts table, which has one row per tick that fell outside its series' moving band."""
    return StoredTable(spark, path, ALERTS_SCHEMA)


def start_alerts(
    messages: DataFrame,
    models: ModelStore,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
    settings: BandSettings = BandSettings(),
) -> StreamingQuery:
    """Append an alert for each tick of a modelled series that falls outside its pre-update moving band."""
    band_state = SnapshotStore(table.spark, f"{checkpoint}/bands", _BANDS_SCHEMA)

    def upsert_by_series(updates_df: DataFrame, base_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            base_df.join(
                updates_df.select("sensor_id"), "sensor_id", "left_anti"
            ).select(*updates_df.columns)
        )

    def process_batch(ticks: DataFrame, run_id: str) -> None:
        initial_bands = upsert_by_series(
            band_state.before(run_id), get_initial_seeds(models.first_entries())
        )
        scored_ticks = pin(compute_moving_band(ticks, initial_bands, settings))
        final_bands = upsert_by_series(
            get_final_state(scored_ticks), band_state.before(run_id)
        )
        run_concurrently(
            table.spark,
            lambda: table.append(alerts(scored_ticks), run_id),
            lambda: band_state.store(final_bands, run_id),
        )

    return start_foreach_batch(
        decode(messages).select("seq", "sensor_id", "ts", "price"),
        process_batch,
        checkpoint,
        every,
    )
