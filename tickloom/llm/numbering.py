"""Gapless row numbers over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(
    df: DataFrame, group_col: str, bucket_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, a zero-based row number per ``group_col``, ordered by ``bucket_col`` then ``order_cols``.

    Each bucket is numbered independently and offset by the cumulative row count of the preceding buckets, so only
    the bucket counts of a group are shuffled to a single task. ``df`` is read twice.
    """
    offset_window = Window.partitionBy(group_col).orderBy(bucket_col)
    counts = df.groupBy(group_col, bucket_col).count()
    offsets = counts.select(
        group_col,
        bucket_col,
        (F.sum("count").over(offset_window) - F.col("count")).alias("offset"),
    )
    numbered = df.withColumn(
        "position",
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
        ),
    )
    position = (F.col("offset") + F.col("position") - 1).alias("position")
    return numbered.join(offsets, [group_col, bucket_col], "left").select(
        *df.columns, position
    )
