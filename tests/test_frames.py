"""Check that Arrow-based rolling aggregates match Spark's native window functions."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import TICKS_SCHEMA, at, make_df
from tickloom.operators.frames import (
    RollingAggregate,
    with_rolling_aggregates,
    with_rolling_aggregates_arrow,
)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_arrow_rolling_aggregates_match_native_windows_exactly(configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = Random(1)
    prices_by_series = {
        "noisy": [rng.gauss(100, 1) for _ in range(80)],
        "flat after a spike": [1e12] + [0.1] * 30,
        "gaps": [None, 1.0, *[None] * 25, 2.0, 4.0],
        "not finite": [
            1.0,
            math.inf,
            *[2.0] * 22,
            math.nan,
            *[3.0] * 22,
            1e308,
            -1e308,
        ],
        None: [5.0],
    }
    df = make_df(
        TICKS_SCHEMA,
        [
            (seq, name, at(seq), price)
            for name in prices_by_series
            for seq, price in enumerate(prices_by_series[name])
        ],
    )
    window = Window.partitionBy("sensor_id").orderBy("seq")
    aggregates = {
        f"{name}_{n}": RollingAggregate(name, "price", n)
        for name in ("sum", "avg", "stddev_samp")
        for n in (1, 2, 21)
    }
    numbered_df = df.withColumn("row_in_window", F.row_number().over(window))

    # A downstream filter must not be pushed down and remove rows from the window frames.
    arrow_rows, native_rows = (
        sorted(map(repr, result_df.filter("seq % 5 != 3").collect()))
        for result_df in (
            with_rolling_aggregates_arrow(numbered_df, aggregates),
            with_rolling_aggregates(numbered_df, window, aggregates),
        )
    )
    assert arrow_rows == native_rows
