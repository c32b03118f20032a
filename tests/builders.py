"""Helpers for building small test inputs."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES, TICK_MESSAGES
from tickloom.sources.inputs import get_table_location

MIDNIGHT = datetime(2024, 3, 6)
TICKS_SCHEMA = "seq bigint, sensor_id string, ts timestamp, price double"
MODEL_SCHEMA = "sensor_id string, n bigint, mean double, variance double"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on 6 March 2024."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Sequence | Mapping] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def ticks(prices: Iterable[float | None], sensor_id: str = "A") -> DataFrame:
    """Build a single series with one tick per second."""
    return make_df(
        TICKS_SCHEMA,
        [(seq, sensor_id, at(seq), price) for seq, price in enumerate(prices)],
    )


def body(sensor_id: str | None, ts: datetime, price: object, **fields: object) -> str:
    """Build the JSON payload of a tick message."""
    return json.dumps(
        {
            "sensor_id": sensor_id,
            "temp": price,
            "timestamp": ts.isoformat(),
            "source": "trade",
            **fields,
        }
    )


def messages(payloads: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of topic messages from ``payloads``, one per second."""
    return make_df(
        TICK_MESSAGES, [(seq, at(seq), payload) for seq, payload in enumerate(payloads)]
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            get_table_location(str(folder), name),
        )
    return str(folder)


class StreamInputDir:
    """A streaming source directory to which a test adds one file at a time."""

    def __init__(self, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.folder = folder
        self._schema = schema
        self._files = 0

    def put(self, rows: Iterable[Sequence | Mapping]) -> None:
        self._files += 1
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        os.utime(staging_path, (self._files, self._files))
        staging_path.rename(self.folder / f"{self._files}.parquet")

    def stream(self) -> DataFrame:
        reader = SparkSession.active().readStream.schema(self._schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))
