"""Data quality metrics for the rows that the batch pipeline accepted and discarded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null
from tickloom.operators.adaptive import INCOMPLETE, REJECTED, is_accepted
from tickloom.operators.summaries import has_series_id, repair_summaries
from tickloom.operators.ticks import is_calibration
from tickloom.scratch import pin

TOTAL_COLUMNS = ("total_clean", "total_discarded", "total_processed")


def audit_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Count verdicts at three aggregation levels: ``chunk``, ``series`` and ``all``."""
    status = F.col("status")
    count_exprs = {
        "total_rows": F.count("*"),
        "clean": F.count_if(is_accepted()),
        "outliers": F.count_if(status == REJECTED),
        "incomplete": F.count_if(status == INCOMPLETE),
        "discarded": F.count_if(~is_accepted()),
    }
    rollup_exprs = [zero_if_null(F.sum(name)).alias(name) for name in count_exprs]
    counts_df = pin(
        verdicts_df.groupBy("sensor_id", "chunk_id").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    chunks_df = counts_df.filter(F.col("chunk_id").isNotNull()).select(
        F.lit("chunk").alias("scope"), "*"
    )
    series_df = counts_df.groupBy("sensor_id").agg(
        F.lit("series").alias("scope"), *rollup_exprs
    )
    overall_df = counts_df.agg(F.lit("all").alias("scope"), *rollup_exprs)
    return chunks_df.unionByName(series_df, allowMissingColumns=True).unionByName(
        overall_df, allowMissingColumns=True
    )


def count_daily_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Count a run's ``clean`` and ``discarded`` rows per event date, or landing date if the timestamp is invalid.

    Accepted warm-up ticks are excluded from both counts, since no summary includes them.
    """
    return verdicts_df.groupBy(
        F.to_date(F.coalesce("ts", "landed_at")).alias("stats_date")
    ).agg(
        F.count_if(is_accepted() & ~is_calibration() & has_series_id()).alias("clean"),
        F.count_if(~is_accepted()).alias("discarded"),
    )


def compute_updated_counters(
    run_counts_df: DataFrame, summaries_df: DataFrame, counters_df: DataFrame
) -> DataFrame:
    """Compute the updated counters for a run's dates, given the pre-run daily summaries and counters.

    The clean total is recomputed from the daily summaries so the two stay consistent. Discard counts accumulate.
    """
    summary_counts_df = (
        repair_summaries(summaries_df)
        .groupBy(F.col("summary_date").alias("stats_date"))
        .agg(F.sum("tick_count").alias("summarised"))
    )
    total_clean = F.col("clean") + zero_if_null("summarised")
    total_discarded = F.col("discarded") + zero_if_null("total_discarded")
    return (
        run_counts_df.join(summary_counts_df, "stats_date", "left")
        .join(counters_df.select("stats_date", "total_discarded"), "stats_date", "left")
        .select(
            "stats_date", total_clean, total_discarded, total_clean + total_discarded
        )
        .toDF("stats_date", *TOTAL_COLUMNS)
    )


def sum_discarded_ticks(counters_df: DataFrame) -> DataFrame:
    """Return a single row with the total number of discarded ticks across all dates."""
    return counters_df.agg(
        zero_if_null(F.sum("total_discarded")).alias("total_discarded")
    )


def build_counter_calendar(
    counters_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return zero-filled daily counters from ``start_date`` to ``end_date`` inclusive, with a running discard total."""
    days_df = counters_df.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    # An unpartitioned window is safe here because there is only one row per requested day.
    running_total = F.sum("total_discarded").over(Window.orderBy("stats_date"))
    return (
        days_df.select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("stats_date")
        )
        .join(counters_df, "stats_date", "left")
        .fillna(0, list(TOTAL_COLUMNS))
        .withColumn("discarded_to_date", running_total)
    )
