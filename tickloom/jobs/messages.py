"""Jobs that process recorded topic messages in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import is_in_dates
from tickloom.operators.messages import decode, rejects
from tickloom.operators.serving import upsert_writes, get_latest_writes
from tickloom.scratch import pin
from tickloom.sources.stored_table import StoredTable, collect_distinct_dates
from tickloom.sources.warehouse import with_event_date

QUARANTINE_SCHEMA = "seq bigint, received_at timestamp, reason string, body string"


def quarantine(messages: DataFrame, output_path: str, run_id: str) -> DataFrame:
    """Append invalid tick messages and their rejection reasons to the table at ``output_path``, and return it."""
    table = StoredTable(messages.sparkSession, output_path, QUARANTINE_SCHEMA)
    table.append(rejects(messages), run_id)
    return table.read()


def load_serving(
    messages: DataFrame, serving_table: StoredTable, run_id: str
) -> DataFrame:
    """Upsert unfiltered ticks into the serving table, rewriting only the affected date partitions.

    Returns the full stored table, with the ``action`` that the load applied to each row.
    """
    null_double = F.lit(None).cast("double")
    updates = pin(get_latest_writes(decode(messages))).withColumns(
        {"ema_mean": null_double, "ema_variance": null_double}
    )
    dates = collect_distinct_dates(updates, F.to_date("ts"))
    annotated_table = serving_table.with_column("action string")
    annotated_table.replace(
        with_event_date(
            upsert_writes(serving_table.read(dates, before=run_id), updates)
        ),
        run_id,
    )
    action = F.coalesce(
        F.when(is_in_dates("event_date", dates), F.col("action")), F.lit("kept")
    )
    return annotated_table.read().select(
        "sensor_id", "ts", "price", action.alias("action")
    )
