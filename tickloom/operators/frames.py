"""Rolling sums, means and standard deviations over an ordered window.

Spark recomputes a sliding frame for every row, one value at a time. ``with_rolling_aggregates_arrow`` vectorizes
the same operations in the same order over Arrow batches, so its results are bitwise identical. This module is
pickled by value and sent to the executors with the tasks, so it must not import anything from this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RollingAggregate:
    """An ``aggregate`` of ``column`` over a trailing frame of up to ``rows`` rows. Nulls are ignored."""

    aggregate: Literal["sum", "avg", "stddev_samp"]
    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError("a frame must hold at least one row")

    def over(self, window: WindowSpec) -> Column:
        return F.call_function(self.aggregate, self.column).over(
            window.rowsBetween(1 - self.rows, 0)
        )


def with_rolling_aggregates(
    df: DataFrame, window: WindowSpec, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Add a column for each rolling aggregate in ``aggs``."""
    return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})


def with_rolling_aggregates_arrow(
    df: DataFrame, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Compute ``with_rolling_aggregates`` with an Arrow UDF, for large inputs.

    This starts Python workers, and Spark loses track of the output partitioning.
    ``df`` must be the direct, unfiltered output of the window, with its ``row_number`` as ``row_in_window``.
    """
    if not aggs:
        return df

    def aggregate_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        lookback_buffers = {
            name: pa.nulls(agg.rows - 1, pa.float64()) for name, agg in aggs.items()
        }
        for row_in_window, *columns in batches:
            results = []
            for (name, agg), column in zip(aggs.items(), columns):
                values = pa.concat_arrays([lookback_buffers[name], column])
                lookback_buffers[name] = values[len(column) :]
                with np.errstate(all="ignore"):
                    results.append(
                        _compute_rolling_aggregate(
                            agg, values, row_in_window.to_numpy()
                        )
                    )
            yield pa.StructArray.from_arrays(results, list(aggs))

    # Each result depends on the preceding rows, so mark the UDF non-deterministic to prevent predicate pushdown.
    rolling_udf = F.arrow_udf(
        aggregate_batches, ", ".join(f"{name} double" for name in aggs)
    ).asNondeterministic()
    input_cols = (F.col(agg.column).cast("double") for agg in aggs.values())
    rolling_df = df.withColumn("figures", rolling_udf("row_in_window", *input_cols))
    return rolling_df.withColumns({name: F.col("figures")[name] for name in aggs}).drop(
        "figures"
    )


def _compute_rolling_aggregate(
    agg: RollingAggregate, values: pa.Array, row_in_window: np.ndarray
) -> pa.Array:
    """Compute the aggregate for each row of a batch. ``values`` starts with the preceding ``agg.rows - 1`` values."""
    filled_values = values.fill_null(0).to_numpy()
    is_not_null = values.is_valid().to_numpy(zero_copy_only=False)
    n, total, mean, m2 = np.zeros((4, len(row_in_window)))
    for offset in range(agg.rows):
        offset_slice = slice(offset, offset + len(row_in_window))
        is_included = is_not_null[offset_slice] & (row_in_window >= agg.rows - offset)
        n += is_included
        if agg.aggregate == "stddev_samp":
            delta = np.where(is_included, filled_values[offset_slice] - mean, 0)
            mean_delta = delta / np.maximum(n, 1)
            mean += mean_delta
            m2 += delta * (delta - mean_delta)
        else:
            total += np.where(is_included, filled_values[offset_slice], 0)
    if agg.aggregate == "stddev_samp":
        return pa.array(np.sqrt(m2 / (n - 1)), mask=n < 2)
    return pa.array(total / n if agg.aggregate == "avg" else total, mask=n < 1)
