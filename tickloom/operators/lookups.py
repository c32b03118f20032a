"""Many-to-one joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import optimizer_barrier

UNKNOWN_NAME = "Unknown"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str] = ("sensor_id",),
    *,
    only_known: bool = False,
) -> DataFrame:
    """Enrich a possibly skewed ``df`` with the non-key columns of ``lookup_df``, which has one row per join key.

    Unmatched rows get nulls, or are dropped if ``only_known`` is set.

    Lookup tables grow with the number of series, so no broadcast hint is used. Spark broadcasts a table that is
    under its size threshold, and otherwise splits the skewed partitions of a shuffle join.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    entry = F.array(F.struct(*value_cols, F.lit(True).alias("is_known")))
    # Spark splits skewed partitions only if both sides come directly from a shuffle. A lookup table already
    # grouped by the join key would skip its shuffle without an optimizer barrier on that key.
    entries_df = lookup_df.select(
        optimizer_barrier(F.col(join_keys[0])).alias(join_keys[0]),
        *join_keys[1:],
        entry.alias("looked_up"),
    )
    # Unpacking with a generator stops downstream filters from turning this into an inner join, where a low
    # size estimate could cause ``df`` to be broadcast instead.
    joined_df = df.join(entries_df, list(join_keys), "left").select(
        *df.columns, F.inline_outer("looked_up")
    )
    return (joined_df.filter("is_known") if only_known else joined_df).drop("is_known")


def display_name() -> Column:
    """Return the roster's ``display_name``, defaulting to ``UNKNOWN_NAME`` when null."""
    return F.coalesce("display_name", F.lit(UNKNOWN_NAME))


def with_display_name(df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Add each row's ``display_name`` from the roster."""
    return join_lookup(df, roster_df.select("sensor_id", "display_name")).withColumn(
        "display_name", display_name()
    )
