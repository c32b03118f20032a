"""Warm-start the live and batch filters from JSON model documents, skipping calibration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import EPOCH, timestamp_literal
from tickloom.jobs.batch import BatchSettings, process_backlog
from tickloom.jobs.training import UNREADABLE_SCHEMA
from tickloom.operators.baselines import fill_entry_defaults
from tickloom.operators.spans import ARRIVAL_ORDER
from tickloom.scratch import pin
from tickloom.sources.journal import Journal
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.model_documents import (
    parse_document_entries,
    find_unreadable_files,
    with_is_latest,
)
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.gate import StatefulRouter, union_events
from tickloom.streaming.live import start_live_serving

_RUN_ID = "warm-start"
_ENTRIES_SCHEMA = f"{schemas.MODEL_ENTRIES}, file_name string"


def _import_model_documents(documents: DataFrame, warehouse: Warehouse) -> str:
    """Idempotently import each series' latest raw entry, backdated to precede every tick. Returns the output path."""
    spark = warehouse.spark
    base_path = f"{warehouse.root}/warm_start"
    journal = Journal(spark, f"{base_path}/entries")
    StoredTable(spark, f"{base_path}/unreadable", UNREADABLE_SCHEMA).replace(
        find_unreadable_files(documents), _RUN_ID
    )
    if not journal.has(_RUN_ID):
        latest_entries = with_is_latest(pin(parse_document_entries(documents))).filter(
            "is_latest"
        )
        journal.publish(
            _RUN_ID,
            latest_entries.withColumn(
                "written_at", timestamp_literal(EPOCH)
            ).write.parquet,
        )
    return journal.latest()


def run_from_documents(
    documents: DataFrame,
    messages: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Load the model from ``documents``, serve all available ``messages``, and run the batch job.

    Unreadable documents are listed in ``warm_start/unreadable``; if none is readable, the model is empty. Ticks of
    series without a model are buffered. Later calls keep the originally imported documents and process only new
    data, releasing the buffered ticks of series that the batch job has since added to the model.

    Returns one row per series with the ``file_name`` of its entry, its moving band if it has an entry, its baseline,
    and the number of its landed ticks that were ``rejected``.
    """
    spark = warehouse.spark
    models = warehouse.models
    checkpoint = warehouse.checkpoint("warm_start")
    entries_path = _import_model_documents(documents, warehouse)
    entries = spark.read.schema(_ENTRIES_SCHEMA).parquet(entries_path)
    models.publish(fill_entry_defaults(entries), _RUN_ID, as_of)

    entries_stream = spark.readStream.schema(schemas.MODEL_ENTRIES).parquet(
        entries_path
    )
    events = union_events(messages, entries_stream.unionByName(models.stream()))
    start_live_serving(
        events, warehouse, checkpoint, order=ARRIVAL_ORDER, ready_at=EPOCH
    ).awaitTermination()
    process_backlog(landing, warehouse, as_of, BatchSettings(tally_by="sensor_id"))

    bands = (
        StatefulRouter(spark, checkpoint)
        .bands()
        .toDF("sensor_id", "ema_n", "ema_mean", "ema_variance")
    )
    imported_series = entries.select("sensor_id", "file_name").join(bands, "sensor_id")
    rejected_counts = (
        warehouse.tallies("sensor_id")
        .read()
        .groupBy("sensor_id")
        .agg(F.sum("rejected").alias("rejected"))
    )
    series_summary = imported_series.join(
        models.current().drop("written_at"), "sensor_id", "right"
    )
    return series_summary.join(rejected_counts, "sensor_id", "left").fillna(
        {"rejected": 0}
    )
