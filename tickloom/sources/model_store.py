"""Versioned model storage: complete, full-precision snapshots for jobs, and JSON documents for other consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import (
    MICROSECOND,
    collect_timestamp,
    to_utc,
    timestamp_literal,
)
from tickloom.operators.baselines import (
    fill_entry_defaults,
    current_model,
    first_entries,
)
from tickloom.scratch import pin
from tickloom.sources.inputs import read_input, read_optional, stream_input
from tickloom.sources.journal import Journal
from tickloom.sources.model_documents import (
    FULL_DOCUMENT_FORMAT,
    DocumentFormat,
    read_document,
    write_document,
)


class ModelStore:
    """Stores every model version under ``path``. A new version becomes current atomically.

    ``adopt`` is the path of an existing Parquet table of model entries, treated as predating the first version.
    """

    def __init__(
        self, spark: SparkSession, path: str, adopt: str | None = None
    ) -> None:
        self._spark = spark
        self._versions = Journal(spark, f"{path}/versions")
        self._documents = Journal(spark, f"{path}/documents")
        self._adopt = adopt
        self._adopted = read_optional(spark, "model_entries", adopt)
        self._firsts = first_entries(self._adopted)
        self._firsts_through = ""
        self._due_numbers: dict[str, str] = {}

    def exists(self) -> bool:
        """Return whether any model has been written."""
        return self._versions.latest() is not None or not self._adopted.isEmpty()

    def has(self, run_id: str) -> bool:
        """Return whether the run has published both its version and its document."""
        return self._versions.has(run_id) and self._documents.has(run_id)

    def runs(self) -> list[str]:
        """Return the IDs of the runs that have published a version, oldest first."""
        return self._versions.runs()

    def current(self, before: str | None = None) -> DataFrame:
        """Return the latest model (empty if there is none), or the version preceding the run ``before``.

        Passing ``before`` enables optimistic locking: that run can publish only if no other has since this read.
        """
        if before:
            self._due_numbers[before] = self._versions.next_number()
        version_path = self._versions.latest(before)
        if version_path is None:
            return current_model(self._adopted)
        return fill_entry_defaults(
            read_input(self._spark, "model_entries", version_path)
        )

    def entries(self) -> DataFrame:
        """Return the full history of model entries."""
        if self._versions.latest() is None:
            return self._adopted
        return self._adopted.unionByName(
            read_input(self._spark, "model_entries", self._versions.every_entry)
        )

    def first_entries(self) -> DataFrame:
        """Return the earliest entry per series. Each version is read only once, so running jobs can poll this."""
        if (self._versions.latest() or "") > self._firsts_through:
            new_paths = [
                path for path in self._versions.entries() if path > self._firsts_through
            ]
            entries = self._firsts.unionByName(
                self._spark.read.schema(schemas.MODEL_ENTRIES).parquet(*new_paths)
            )
            self._firsts, self._firsts_through = (
                pin(first_entries(entries)),
                new_paths[-1],
            )
        return self._firsts

    def stream(self) -> DataFrame:
        """Stream all existing entries, and those of new versions as they are published."""
        versions_df = self._spark.readStream.schema(schemas.MODEL_ENTRIES).parquet(
            self._versions.every_entry
        )
        return (
            versions_df.unionByName(
                stream_input(self._spark, "model_entries", self._adopt)
            )
            if self._adopt
            else versions_df
        )

    def publish(
        self,
        model: DataFrame,
        run_id: str,
        written_at: datetime,
        doc_format: DocumentFormat = FULL_DOCUMENT_FORMAT,
    ) -> None:
        """Publish and export ``model``, advancing ``written_at`` if needed to keep timestamps strictly increasing."""
        previous_ts = collect_timestamp(self._latest_entries(), F.max("written_at"))
        written_at = (
            max(to_utc(written_at), previous_ts + MICROSECOND)
            if previous_ts
            else written_at
        )
        entries = model.withColumns(
            {"written_at": timestamp_literal(written_at), "std_dev": F.sqrt("variance")}
        )
        writer = entries.select(*schemas.column_names(schemas.MODEL_ENTRIES)).write
        self._versions.publish(
            run_id, writer.parquet, self._due_numbers.pop(run_id, None)
        )
        self.export(run_id, doc_format)

    def export(
        self, run_id: str, doc_format: DocumentFormat = FULL_DOCUMENT_FORMAT
    ) -> None:
        """Export the current model as a single JSON file that supersedes the previous export."""
        self._documents.publish(
            run_id,
            lambda staging_path: write_document(
                self.current(), staging_path, doc_format
            ),
        )

    def document(self) -> str | None:
        """Return the path of the current JSON file, which sorts last by name in the ``documents`` folder."""
        return self._documents.latest()

    def exported(self) -> DataFrame:
        """Read the current JSON export."""
        return read_document(self._spark, self.document())

    def _latest_entries(self) -> DataFrame:
        version_path = self._versions.latest()
        return (
            read_input(self._spark, "model_entries", version_path)
            if version_path
            else self._adopted
        )
