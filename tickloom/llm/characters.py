"""Batches of texts stored as one code point array, for vectorized feature extraction with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_TEXT_CHUNK_CHARACTERS = 1 << 17

# The base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``2**bits`` buckets."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_HASH_BASE)
    return (mixed >> np.uint64(64 - bits)).view(np.int64)


class TextChunk:
    """The concatenated code points of newline-terminated texts, with the row index of each code point."""

    def __init__(self, texts: list[str]) -> None:
        self.n_rows = len(texts)
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self.rows = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def classify(self, classifier: Callable[[str], bool | int]) -> np.ndarray:
        """Map every character through ``classifier``, which is called once per distinct character."""
        values = np.array([classifier(chr(code)) for code in self._alphabet])
        lookup_table = np.zeros(self._alphabet[-1] + 1, values.dtype)
        lookup_table[self._alphabet] = values
        return lookup_table[self.codes]

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the characters in each ``[start, end)`` range."""
        powers, inverse_powers = (
            np.full(len(self.codes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.codes.view(np.uint64) * powers, out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    def per_row(
        self, row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the occurrences of each row in ``row_indices``, or sum its ``weights`` if given."""
        return np.bincount(row_indices, weights, self.n_rows)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def iter_text_chunks(texts: pa.Array, lower: bool = False) -> Iterator[TextChunk]:
    """Yield UTF-8 ``texts`` in order, in chunks sized to fit the CPU cache. A text is never split across chunks."""
    buffer, buffered_chars = [], 0
    for value in texts:
        text = value.as_py().decode(errors="replace")
        buffer.append(text.lower() if lower else text)
        buffered_chars += len(text) + 1
        if buffered_chars >= _TEXT_CHUNK_CHARACTERS:
            yield TextChunk(buffer)
            buffer, buffered_chars = [], 0
    if buffer:
        yield TextChunk(buffer)
