"""A commit log for exactly-once publishing on a plain file system."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from datetime import datetime
from posixpath import basename

from pyspark.sql import SparkSession

from tickloom.files import HadoopFileSystem
from tickloom.functions.times import to_utc
from tickloom.session import configure_session

log = logging.getLogger(__name__)

_SEQUENCE_DIGITS = 10
_SEQUENCE_GLOB = "[0-9]" * _SEQUENCE_DIGITS

# Runs with the same id prefix before this separator start from the same state, so they are revisions of each other.
REVISION_SEPARATOR = "~"
# Run id prefix for micro-batches.
MICRO_BATCH_PREFIX = "micro-batch-"


def make_run_id(job_name: str, run_time: datetime) -> str:
    """Build a deterministic run id, so rerunning a job for the same ``run_time`` counts as a retry."""
    return f"{job_name}-{to_utc(run_time):%Y%m%dT%H%M%S.%f}"


class Journal:
    """A directory of entries named ``<number>_<run id>``, supporting a single writer and concurrent readers.

    An entry is a file or a directory. It is staged under a hidden name and committed by an atomic rename,
    so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.every_entry = f"{self.path}/{_SEQUENCE_GLOB}_*"
        self._files = HadoopFileSystem(configure_session(spark), path)

    def _entries_of(self, run_id: str, with_revisions: bool = False) -> list[str]:
        if not re.fullmatch(r"[\w.~-]+", run_id, re.ASCII):
            raise ValueError(
                f"a run id may hold only letters, digits, dots, dashes and underscores: {run_id!r}"
            )
        base_id, separator, _ = run_id.partition(REVISION_SEPARATOR)
        pattern = f"{base_id}{separator}*" if with_revisions and separator else run_id
        return self._files.find(f"{self.path}/{_SEQUENCE_GLOB}_{pattern}")

    def has(self, run_id: str) -> bool:
        """Return whether the run has committed an entry."""
        return bool(self._entries_of(run_id))

    def latest(self, before: str | None = None) -> str | None:
        """Return the path of the latest entry, or of the entry preceding run ``before`` and all its revisions.

        Passing a run's own id as ``before`` ensures that it reads the same inputs on every retry.
        """
        run_entries = self._entries_of(before, with_revisions=True) if before else []
        if not run_entries:
            return self._files.find_last(self.every_entry)
        return self._files.find_last(
            f"{self.path}/{_parse_entry_number(run_entries[0]) - 1:0{_SEQUENCE_DIGITS}d}_*"
        )

    def latest_text(self) -> str | None:
        """Return the contents of the latest entry, or ``None`` if the journal is empty."""
        latest = self.latest()
        return latest and self._files.read_text(latest)

    def entries(self) -> list[str]:
        """Return the paths of all entries, oldest first."""
        return self._files.find(self.every_entry)

    def runs(self) -> list[str]:
        """Return the ids of all committed runs, oldest first."""
        return [_parse_run_id(entry) for entry in self.entries()]

    def latest_run(self) -> str | None:
        """Return the id of the most recently committed run, if any."""
        latest = self.latest()
        return latest and _parse_run_id(latest)

    def next_number(self) -> str:
        """Return the next sequence number, zero-padded so that it sorts lexicographically."""
        latest = self.latest()
        return (
            f"{_parse_entry_number(latest) + 1 if latest else 1:0{_SEQUENCE_DIGITS}d}"
        )

    def publish(
        self,
        run_id: str,
        write_fn: Callable[[str], None],
        sequence_number: str | None = None,
    ) -> None:
        """Call ``write_fn`` with a staging path and commit its output, unless the run has already committed.

        If the entry depends on the previous one, pass the ``next_number`` observed at read time as ``sequence_number``.
        If another writer has since used that number, the commit fails rather than causing a lost update.
        """
        if self.has(run_id):
            log.info("%s already holds the run %s", self.path, run_id)
            return
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        self._take_number(sequence_number or self.next_number(), staging_path, run_id)
        if not self.has(run_id):
            raise RuntimeError(
                f"another job wrote to {self.path} during the run {run_id}; run it again"
            )

    def _take_number(
        self, sequence_number: str, staging_path: str, run_id: str
    ) -> None:
        """Commit the staged entry that claimed ``sequence_number`` first, which may belong to another writer.

        A claim is a directory keyed only by sequence number, so only one concurrent rename can create it. Any writer
        that finds a claim completes its commit, so a writer that crashes while holding a claim does not block others.
        """
        claim_path = f"{self.path}/_claim-{sequence_number}"
        staged_claim_path = f"{staging_path}-claim"
        self._files.write_text(
            f"{staged_claim_path}/owner", f"{basename(staging_path)} {run_id}"
        )
        try:
            self._files.rename(staged_claim_path, claim_path)
        except OSError:
            if not self._files.exists(claim_path):
                raise
        owner_staging_name, owner_run_id = self._files.read_text(
            f"{claim_path}/owner"
        ).split()
        if self.next_number() == sequence_number:
            self._files.rename(
                f"{self.path}/{owner_staging_name}",
                self.entry_path(sequence_number, owner_run_id),
            )
        if owner_staging_name == basename(staging_path):
            self._files.remove(claim_path)

    def entry_path(self, sequence_number: str, run_id: str) -> str:
        """Return the entry path for the given sequence number and run id."""
        return f"{self.path}/{sequence_number}_{run_id}"

    def publish_text(
        self, run_id: str, text: str = "", sequence_number: str | None = None
    ) -> None:
        """Commit an entry consisting of a single small text file."""
        self.publish(
            run_id,
            lambda staging_path: self._files.write_text(staging_path, text),
            sequence_number,
        )


def _parse_entry_number(entry: str) -> int:
    return int(basename(entry)[:_SEQUENCE_DIGITS])


def _parse_run_id(entry: str) -> str:
    return basename(entry)[_SEQUENCE_DIGITS + 1 :]
