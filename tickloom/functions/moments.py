"""Count, mean and population variance as a struct that can be merged without the underlying values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column
from tickloom.functions.numbers import stable_mean, zero_if_null, population_variance

MOMENTS_TYPE = "struct<n:bigint,mean:double,variance:double>"


def moments(
    n: Column | str = "n",
    mean: Column | str = "mean",
    variance: Column | str = "variance",
) -> Column:
    """Pack three columns into a moments struct."""
    return F.struct(
        as_column(n).alias("n"),
        as_column(mean).alias("mean"),
        as_column(variance).alias("variance"),
    )


def empty_moments() -> Column:
    """Return the moments of an empty sample, with all fields set to zero."""
    return moments(F.lit(0).cast("bigint"), F.lit(0.0), F.lit(0.0))


def aggregate_moments(value: Column | str) -> Column:
    """Aggregate a group's non-null values into a moments struct."""
    return moments(F.count(value), stable_mean(value), population_variance(value))


def merge_moments(old: Column | str, new: Column | str) -> Column:
    """Merge the moments of two samples (Chan, Golub and LeVeque). If one is null or empty, return the other."""
    old, new = as_column(old), as_column(new)
    n = old["n"] + new["n"]
    old_weight = F.try_divide(old["n"], n)
    new_weight = F.try_divide(new["n"], n)
    delta = new["mean"] - old["mean"]
    variance = (
        old_weight * old["variance"]
        + new_weight * new["variance"]
        + old_weight * new_weight * delta * delta
    )
    return (
        F.when(zero_if_null(new["n"]) == 0, old)
        .when(zero_if_null(old["n"]) == 0, new)
        .otherwise(moments(n, old["mean"] + new_weight * delta, variance))
    )
