"""Parsers and help text for CLI options. Each option has the same meaning in every command that accepts it."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from tickloom.functions.times import to_utc


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is specified."""
    return to_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return ``as_of`` if provided, otherwise the current UTC time."""
    return as_of or datetime.now(UTC)


OPTIONS = {
    "name": {"help": "a query of tickloom.plans, such as daily_summary"},
    "series": {"help": "the one sensor_id to answer for (default: all)"},
    "tables": {"help": "folder of input tables"},
    "warehouse": {
        "help": "root folder of the model, daily table, archive, counters and serving table"
    },
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "folder in which the stream keeps its progress and state"},
    "topic": {
        "help": "kafka://SERVERS/NAME, a folder that stands in for a topic, or (to read) a .parquet recording"
    },
    "messages": {"help": "Parquet recording of topic messages"},
    "payloads": {"help": "Parquet table of raw feed payloads"},
    "symbols": {"help": "Parquet table that maps feed symbols to series"},
    "roster": {"help": "Parquet table of the listed series and their names"},
    "stats": {"help": "Parquet table of container statistics"},
    "landing": {"help": "landing area: a folder of JSON Lines, or a .parquet table"},
    "archive": {
        "help": "archive to read in place of the warehouse's: dated JSON Lines folders, or a .parquet table"
    },
    "model": {
        "help": "Parquet table of model entries to follow in place of the warehouse's model"
    },
    "min_streak": {
        "type": int,
        "help": "rejections in a row after which a series counts as locked out",
    },
    "documents": {
        "help": "a JSON model document, a folder of them, or a .parquet table of them"
    },
    "run_id": {"help": "name of this load; a name that was used before stores nothing"},
    "as_of": {
        "type": moment,
        "help": "the time that counts as now, and the date of the run (default: the present)",
    },
    "lookback": {"type": seconds, "help": "seconds of history to train on"},
    "coverage": {"type": seconds, "help": "seconds that the training ticks must span"},
    "chunk_size": {
        "type": int,
        "help": "rows that the learning filter tests between two updates",
    },
    "threshold": {
        "type": float,
        "help": "deviations from the baseline beyond which a price is rejected",
    },
    "alpha": {"type": float, "help": "smoothing factor of the moving band"},
    "width": {"type": float, "help": "half width of the moving band in deviations"},
    "band": {
        "choices": ["pre", "post"],
        "help": "test a tick before or after it has moved the band",
    },
    "hold_limit": {
        "type": int,
        "help": "ticks to hold for each series that has no model yet",
    },
    "flush_rows": {"type": int, "help": "most lines in one landing file"},
    "flush_after": {
        "type": seconds,
        "help": "seconds after a flush from which the next message closes its file",
    },
    "report_every": {
        "type": seconds,
        "help": "seconds that one report of the live job's counts covers",
    },
    "period": {
        "type": seconds,
        "help": "seconds of landing time that one batch run covers",
    },
    "every": {"type": seconds, "help": "seconds between micro-batches"},
    "once": {"action": "store_true", "help": "process what is there and stop"},
    "max_files": {"type": int, "help": "most input files in one micro-batch"},
}
