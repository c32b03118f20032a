"""Small helpers for building expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Accept a column name wherever a column is expected."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Sequence[Column]) -> Column:
    """The disjunction of ``conditions``, as a balanced tree so that any number of them can be planned."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def optimizer_barrier(value: Column) -> Column:
    """``value`` as a new column that the optimizer cannot see through. Use at most one per ``select``.

    A filter on an ordinary column is pushed down by copying the column's expression into it, which would
    repeat a JSON parse once for every field tested. The output of a generator is evaluated exactly once.
    """
    return F.explode(F.array(value))
