"""Event time helpers. The wire format is an ISO string without a time zone; jobs use UTC timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import any_of, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# YYYY-MM-DDTHH:MM:SS with an optional fraction of up to six digits, as a regex and as Spark datetime patterns.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MICROSECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_date(dt: datetime) -> date:
    """Return the UTC date of ``dt``."""
    return to_utc(dt).date()


def timestamp_literal(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(to_utc(dt)) if dt else F.lit(None).cast("timestamp")


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Evaluate a timestamp aggregate over ``df`` and return the result in UTC."""
    micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return None if micros is None else from_micros(micros)


def parse_time(text: Column | str) -> Column:
    """Parse ``text`` as a timestamp; return null unless it is a valid date and time in the exact wire format."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_time(ts: Column | str) -> Column:
    """Format ``ts`` in the wire format, with six fractional digits unless the fraction is zero."""
    is_whole_second = F.unix_micros(ts) % 1_000_000 == 0
    return F.when(is_whole_second, F.date_format(ts, SECONDS_FORMAT)).otherwise(
        F.date_format(ts, MICROSECONDS_FORMAT)
    )


def is_in_dates(date_column: Column | str, dates: Iterable[date | str]) -> Column:
    """Check whether ``date_column`` is in ``dates``. Dates are passed to Spark as strings to support years before 1000."""
    return as_column(date_column).isin([F.lit(str(day)).cast("date") for day in dates])


def is_in_time_ranges(ts: Column | str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether ``ts`` is in any of the inclusive ``ranges`` of epoch microseconds. Supports predicate pushdown."""
    return any_of(
        [
            as_column(ts).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            for bounds in ranges
        ]
    )


def has_date_prefix(text: Column | str, dates: Iterable[date]) -> Column:
    """Check whether ``text`` starts with one of ``dates``. Unlike a filter on the parsed time, this is pushed down."""
    return any_of([as_column(text).between(f"{day}T", f"{day}U") for day in dates])


def may_be_since(text: Column | str, cutoff: datetime) -> Column:
    """Return false only if ``text`` is invalid or before ``cutoff``. Valid timestamp strings sort chronologically."""
    return (
        as_column(text)
        >= to_utc(cutoff).replace(microsecond=0, tzinfo=None).isoformat()
    )


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_millis(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, or 0 if ``end`` is earlier or either is null."""
    return F.call_function(
        "div", F.greatest(micros_between(start, end), F.lit(0)), F.lit(1000)
    )
