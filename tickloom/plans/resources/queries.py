"""Queries on container resource usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import resources
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import read_table, stream_table
from tickloom.streaming.aggregates import panel_table, start_resource_panel


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory, network and CPU metrics for each poll."""
    return resources.compute_resource_usage(
        read_table(spark, data_dir, "container_stats")
    )


def resource_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate peak memory, mean CPU usage and network traffic per container and hour."""
    return resources.aggregate_hourly_usage(
        read_table(spark, data_dir, "container_stats")
    )


def stream_resource_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream container stats into a table of the latest metrics per container and return the table."""
    scratch_dir = new_scratch_path(spark, "resource-panel")
    stats = stream_table(spark, data_dir, "container_stats")
    table = panel_table(spark, f"{scratch_dir}/table")
    start_resource_panel(stats, table, f"{scratch_dir}/progress").awaitTermination()
    return table.read()
