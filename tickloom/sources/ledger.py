"""Tracks which landing files the batch pipeline has claimed. The files are never modified or deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.lookups import join_lookup
from tickloom.sources.journal import Journal
from tickloom.sources.stored_table import StoredTable


class FileClaimLedger:
    """Claims on landing files, shared by one-off and streaming runs to prevent duplicate processing.

    Files are claimed before any output is written. Once all output is committed, the claim is closed and its
    files count as processed. Only one claim may be open, so an interrupted run must finish before newer files
    are claimed. The methods accept any DataFrame with a ``file_name`` column, such as a file listing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = StoredTable(
            spark, f"{path}/files", "file_name string, claim string"
        )
        self._opened = Journal(spark, f"{path}/opened")
        self._closed = Journal(spark, f"{path}/closed")

    def open_claim(self) -> str | None:
        """Return the ID of the currently open claim, if any."""
        latest_claim_id = self._opened.latest_run()
        return (
            None
            if latest_claim_id is None or self._closed.has(latest_claim_id)
            else latest_claim_id
        )

    def latest_note(self) -> str | None:
        """Return the note recorded when the latest claim was opened."""
        return self._opened.latest_text()

    def with_claim(self, df: DataFrame) -> DataFrame:
        """Add a ``claim`` column with the first claim on each row's file, or null if it is unclaimed."""
        return join_lookup(df, self._files.read(), ["file_name"])

    def unclaimed(self, df: DataFrame) -> DataFrame:
        """Return the rows from files that no run has claimed."""
        return self.with_claim(df).filter(F.col("claim").isNull()).drop("claim")

    def due(
        self, df: DataFrame, claim_id: str, predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows of the claim's files if already recorded, otherwise unclaimed rows matching ``predicate``."""
        if self._files.has(claim_id):
            return self.with_claim(df).filter(F.col("claim") == claim_id).drop("claim")
        return self.unclaimed(df if predicate is None else df.filter(predicate))

    def retired(self) -> DataFrame:
        """Return the ``file_name`` of every file whose claim is closed."""
        return (
            self._files.read()
            .filter(F.col("claim") != (self.open_claim() or ""))
            .select("file_name")
        )

    def open(self, df: DataFrame, claim_id: str, note: str = "") -> None:
        """Assign the unclaimed files in ``df`` to ``claim_id``, saving ``note`` for use when the run resumes."""
        open_claim_id = self.open_claim()
        if open_claim_id not in (None, claim_id):
            raise RuntimeError(
                f"the run {open_claim_id} is not finished; start the job that it belongs to again first"
            )
        self._opened.publish_text(claim_id, note)
        self._files.append(
            self.unclaimed(df.select("file_name").distinct()).withColumn(
                "claim", F.lit(claim_id)
            ),
            claim_id,
        )

    def close(self, claim_id: str) -> None:
        """Record that all outputs of ``claim_id`` are committed."""
        self._closed.publish_text(claim_id)
