"""Helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Buffer whole ``batches`` and yield a table each time they reach ``min_bytes``. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into an array of ``shape``, using ``accumulate(array, batch)`` to add each batch in place.

    Each task computes partial sums for its partition, Spark adds them element-wise, and only the final array is
    collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in filter(len, batches):
            accumulate(partial_sum, batch)
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
