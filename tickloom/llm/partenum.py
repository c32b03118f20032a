"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so they are compared within a size *band*, which bounds their Hamming distance.
The element domain is partitioned into *groups* and each group into *parts*. A set gets one signature for each group
and each combination of all but ``n_skipped`` of its parts, computed from the set's elements in those parts. There are
enough groups that similar sets differ in at most ``n_skipped`` parts of some group, and therefore share a signature.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import combinations

import numpy as np

_BAND_RATIO = Fraction(3, 2)
_LARGEST_SET = 2**31

# Extra groups make similar sets share many signatures instead of just one, so the most frequent can be pruned.
_SPARE_GROUPS = Fraction(13, 10)


class PartEnum:
    """Signature generator for sets of 64-bit hashes, for a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: float, n_parts: int = 3, n_skipped: int = 1) -> None:
        if not 0 < threshold <= 1 or not 0 <= n_skipped < n_parts:
            raise ValueError(
                "threshold must be above 0 and at most 1, and skipped less than parts"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        self._shared = exact_threshold.numerator
        self._total = exact_threshold.denominator
        self._parts = n_parts
        self._kept = n_parts - n_skipped
        subsets = combinations(range(n_parts), self._kept)
        self._subsets = np.array(
            [[part in subset for part in range(n_parts)] for subset in subsets],
            np.uint64,
        ).T
        self._tops = [1]
        while self._tops[-1] < _LARGEST_SET / exact_threshold:
            self._tops.append(
                math.ceil(self._tops[-1] * max(_BAND_RATIO, 1 / exact_threshold))
            )
        self._groups = [
            math.ceil(
                _SPARE_GROUPS
                * (self._distance(max_size, max_size) + 1)
                / (n_skipped + 1)
            )
            for max_size in self._tops
        ]
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _distance(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between two similar sets of at most these sizes."""
        return (
            (size + other_size)
            * (self._total - self._shared)
            // (self._total + self._shared)
        )

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return intersection * self._total >= union * self._shared

    def signatures_per_set(self, band: int) -> int:
        return self._groups[band] * self._subsets.shape[1]

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, minimum shared signatures) for up to two bands where a set may match a non-identical set.

        A pair is compared in the band of its larger set. It shares the fewest signatures when its differences are
        evenly distributed across the groups.
        """
        max_match_size = size * self._total // self._shared
        candidate_bands = []
        for band in range(
            bisect_left(self._tops, size), bisect_left(self._tops, max_match_size) + 1
        ):
            if distance := self._distance(size, min(max_match_size, self._tops[band])):
                diffs_per_group, remainder = divmod(distance, self._groups[band])
                base_overlap, reduced_overlap = (
                    math.comb(self._parts - n, self._kept)
                    for n in (diffs_per_group, diffs_per_group + 1)
                )
                candidate_bands.append(
                    (
                        band,
                        (self._groups[band] - remainder) * base_overlap
                        + remainder * reduced_overlap,
                    )
                )
        return candidate_bands

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower hash bound of each part and the salt of each signature, cached per band."""
        if band not in self._layouts:
            total_parts = self._groups[band] * self._parts
            bounds = np.arange(total_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // total_parts
            )
            self._layouts[band] = bounds, np.random.PCG64(band).random_raw(
                self.signatures_per_set(band)
            )
        return self._layouts[band]

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Compute a set's signatures from its sorted, distinct hashes. Each is the salted sum of a subset's hashes."""
        bounds, salts = self._layout(band)
        suffix_sums = np.zeros(len(elements) + 1, np.uint64)
        suffix_sums[:-1] = elements[::-1].cumsum()[::-1]
        part_sums = suffix_sums[elements.searchsorted(bounds)]
        part_sums[:-1] -= part_sums[1:]
        return (part_sums.reshape(-1, self._parts) @ self._subsets).ravel() + salts
