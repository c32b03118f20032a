"""Jobs that write the daily table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import (
    format_time,
    timestamp_literal,
    is_in_dates,
    has_date_prefix,
    utc_date,
)
from tickloom.operators.adaptive import REJECTED, is_accepted, run_filter
from tickloom.operators.feeds import merge_feeds
from tickloom.operators.summaries import (
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    has_series_id,
    merge_summaries,
    summarise_days,
)
from tickloom.operators.ticks import get_valid_ticks
from tickloom.scratch import pin
from tickloom.session import run_concurrently
from tickloom.sources.inputs import create_empty_df
from tickloom.sources.journal import make_run_id
from tickloom.sources.stored_table import StoredTable, collect_distinct_dates
from tickloom.sources.warehouse import Warehouse


def _with_audit_columns(summaries: DataFrame, as_of: datetime) -> DataFrame:
    processed_at = F.concat(format_time(timestamp_literal(as_of)), F.lit("Z"))
    return summaries.withColumns(
        {"processed_at": processed_at, "runs": F.lit(1).cast("bigint")}
    )


def merge_into_daily(
    summaries: DataFrame,
    daily_table: StoredTable,
    run_id: str,
    as_of: datetime,
    keep_empty_ids: bool = False,
) -> None:
    """Merge a run's summaries into the daily table. Only the affected date partitions are read and rewritten.

    Summaries with an empty ID are dropped, unless ``keep_empty_ids`` is set.
    """
    if daily_table.has(run_id):
        return
    updates = pin(
        _with_audit_columns(
            summaries if keep_empty_ids else summaries.filter(has_series_id()), as_of
        )
    )
    daily_table.replace(
        merge_summaries(
            daily_table.read(
                collect_distinct_dates(updates, "summary_date"), before=run_id
            ),
            updates,
        ),
        run_id,
    )


def rebuild_daily_summaries(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute summaries from the archive for every event date that had ticks archived on the ``as_of`` date.

    This removes the approximations introduced by incremental merges. Returns the full daily table, with
    ``rebuilt`` set on the recomputed dates.
    """
    affected_dates = collect_distinct_dates(
        get_valid_ticks(warehouse.archive.read([utc_date(as_of)])), F.to_date("ts")
    )
    archived = warehouse.archive.read().filter(
        has_date_prefix("time_text", affected_dates)
    )
    # Archived rows have no ID. Adding one, materialised to keep it stable, lets skewed duplicates be split across tasks.
    order_by = ["ts", "feed", "price", "copy"]
    ticks = get_valid_ticks(archived).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    summaries = summarise_days(pin(ticks.select("sensor_id", *order_by)), order_by)
    warehouse.daily.replace(
        _with_audit_columns(summaries, as_of), make_run_id("rebuild", as_of)
    )
    return warehouse.daily.read().select(
        *SUMMARY_COLUMNS, is_in_dates("summary_date", affected_dates).alias("rebuilt")
    )


def backfill(
    payloads: DataFrame, symbols: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Write daily summaries and a model directly from raw feed payloads, starting from an empty model.

    Returns the summaries with the number of ticks ``rejected`` per series and date.
    """
    order_by = ["ts", "seq", "symbol"]
    run_id = make_run_id("backfill", as_of)
    ticks = pin(
        merge_feeds(payloads, symbols)
        .select("sensor_id", *order_by, "price")
        .dropna(subset="sensor_id")
    )
    result = run_filter(
        ticks, create_empty_df(warehouse.spark, schemas.MODEL_ENTRIES), order=order_by
    )
    verdicts = pin(result.verdicts)
    summaries = pin(summarise_days(verdicts.filter(is_accepted()), order_by))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.daily.replace(_with_audit_columns(summaries, as_of), run_id),
        lambda: warehouse.models.publish(result.model, run_id, as_of),
    )
    rejected_counts = verdicts.groupBy(
        "sensor_id", F.to_date("ts").alias("summary_date")
    ).agg(F.count_if(F.col("status") == REJECTED).alias("rejected"))
    return summaries.join(rejected_counts, SUMMARY_KEY)
