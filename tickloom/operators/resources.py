"""Memory, network and CPU usage metrics for the system's own containers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null
from tickloom.operators.spans import apply_bounded_window
from tickloom.scratch import pin

BYTES_PER_MB = 1024 * 1024
POLL_COLUMNS = [
    "poll_id",
    "container_name",
    "polled_at",
    "failed",
    "mem_mb",
    "net_rx_mb",
    "net_tx_mb",
    "cpu_percent",
]
_NETWORK_COUNTERS = ("rx_bytes", "tx_bytes")


def _sum_over_interfaces(counter: str) -> Column:
    total = F.aggregate(
        "networks",
        F.lit(0).cast("bigint"),
        lambda acc, interface: acc + interface[counter],
    )
    return F.when(F.array_size("networks") > 0, total)


def _cpu_percent() -> Column:
    def counter_delta(counter: str) -> Column:
        return F.try_subtract(f"cpu_stats.{counter}", f"precpu_stats.{counter}")

    container_delta = counter_delta("cpu_usage.total_usage")
    system_delta = counter_delta("system_cpu_usage")
    cores = F.coalesce(F.array_size("cpu_stats.cpu_usage.percpu_usage"), F.lit(1))
    return F.when(
        (container_delta > 0) & (system_delta > 0),
        100.0 * cores * container_delta / system_delta,
    )


def extract_poll_metrics(stats: DataFrame) -> DataFrame:
    """Flatten batch or streaming container stats into per-poll metrics. Failed polls report zeros.

    ``rx_bytes`` and ``tx_bytes`` are cumulative counters summed over all interfaces, or null if there are none.
    """
    has_invalid_interface = F.exists(
        "networks", lambda net: net["rx_bytes"].isNull() | net["tx_bytes"].isNull()
    )
    failed = F.col("memory_stats").isNull() | F.coalesce(
        has_invalid_interface, F.lit(False)
    )
    metrics = {
        "mem_mb": F.col("memory_stats.usage") / BYTES_PER_MB,
        "net_rx_mb": F.col("rx_bytes") / BYTES_PER_MB,
        "net_tx_mb": F.col("tx_bytes") / BYTES_PER_MB,
        "cpu_percent": _cpu_percent(),
    }
    return (
        stats.withColumns(
            {
                "failed": failed,
                **{
                    counter: _sum_over_interfaces(counter)
                    for counter in _NETWORK_COUNTERS
                },
            }
        )
        .withColumns(
            {
                name: zero_if_null(F.when(~F.col("failed"), F.bround(value, 2)))
                for name, value in metrics.items()
            }
        )
        .select(*POLL_COLUMNS, *_NETWORK_COUNTERS)
    )


def compute_resource_usage(stats: DataFrame) -> DataFrame:
    """Return the deduplicated metrics for each poll."""
    return extract_poll_metrics(stats).select(*POLL_COLUMNS).distinct()


def aggregate_hourly_usage(stats: DataFrame) -> DataFrame:
    """Aggregate peak memory, mean CPU and network traffic per container and hour.

    A counter that decreases is treated as having reset to zero.
    """

    def add_traffic_deltas(df: DataFrame, window: WindowSpec) -> DataFrame:
        def counter_delta(counter: str) -> Column:
            current = F.col(counter)
            previous = F.lag(counter).over(window)
            return F.when(current < previous, current).otherwise(current - previous)

        return df.withColumns(
            {
                f"added_{counter}": counter_delta(counter)
                for counter in _NETWORK_COUNTERS
            }
        )

    # Partition polls without interfaces separately so that their null counters do not break the deltas.
    polls = (
        extract_poll_metrics(stats)
        .filter(~F.col("failed"))
        .withColumn("is_networked", F.col("rx_bytes").isNotNull())
    )
    partition_keys = ["container_name", "is_networked"]
    return (
        apply_bounded_window(
            pin(polls.distinct()),
            add_traffic_deltas,
            rows=1,
            order=["polled_at", "poll_id"],
            keys=partition_keys,
        )
        .groupBy(
            "container_name", F.date_trunc("hour", "polled_at").alias("hour_start")
        )
        .agg(
            F.count("*").alias("polls"),
            F.max("mem_mb").alias("peak_mem_mb"),
            F.avg("cpu_percent").alias("mean_cpu_percent"),
            *(
                zero_if_null(F.sum(f"added_{counter}")).alias(counter)
                for counter in _NETWORK_COUNTERS
            ),
        )
    )


def resource_panel(stats: DataFrame) -> DataFrame:
    """Return each container's latest poll, failed or not, and its peak memory. Supports batch and streaming input."""
    display_columns = [name for name in POLL_COLUMNS if name != "container_name"]
    return (
        extract_poll_metrics(stats)
        .groupBy("container_name")
        .agg(
            F.max_by(
                F.struct(*display_columns), F.struct("polled_at", "poll_id")
            ).alias("latest"),
            F.max("mem_mb").alias("peak_mem_mb"),
        )
        .select("container_name", "latest.*", "peak_mem_mb")
    )
