"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tickloom.files import HadoopFileSystem


@contextmanager
def crash_before_publishing(part_of_path: str) -> Iterator[None]:
    """Fail the rename that commits output to a path containing ``part_of_path``, and expect the block to raise."""
    original_rename = HadoopFileSystem.rename

    def rename_or_fail(fs: HadoopFileSystem, source: str, target: str) -> None:
        if part_of_path in target:
            raise OSError("simulated crash")
        original_rename(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(HadoopFileSystem, "rename", rename_or_fail)
        yield
