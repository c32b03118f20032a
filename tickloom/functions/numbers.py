"""Arithmetic and aggregates over prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is not null, NaN or infinite. Spark orders NaN above infinity, so one comparison suffices."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is not positive."""
    value, base = as_column(value), as_column(base)
    return F.when(base > 0, (value - base) / base * 100)


def _override_if_constant(
    value: Column | str, statistic: Column, override: Column | float
) -> Column:
    # Merging partial aggregates introduces rounding error even when all values are equal. The filters
    # treat any positive variance as real, so the result for a constant series must be exact.
    return F.when(F.min(value) == F.max(value), override).otherwise(statistic)


def stable_mean(value: Column | str) -> Column:
    """Return a group's mean, with no rounding error when all values are equal."""
    return _override_if_constant(value, F.avg(value), F.min(value))


def sample_variance(value: Column | str) -> Column:
    """Return a group's sample variance, which is exactly 0 for a single value or constant values."""
    return _override_if_constant(value, F.var_samp(value), 0.0)


def population_variance(value: Column | str) -> Column:
    """Return a group's population variance, which is exactly 0 for a single value or constant values."""
    return _override_if_constant(value, F.var_pop(value), 0.0)


def weighted_mean(
    left: Column, left_weight: Column, right: Column, right_weight: Column
) -> Column:
    """Return the weighted mean of two values. If one is null, return the other."""
    mean = F.try_divide(
        left * left_weight + right * right_weight, left_weight + right_weight
    )
    return F.coalesce(mean, left, right)
