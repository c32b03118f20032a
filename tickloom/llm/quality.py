"""Score document quality using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This makes the regression linear, so
its normal equations can be aggregated over rows into matrices whose size is independent of the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import is_run_start, aggregate_array
from tickloom.llm.characters import (
    TextChunk,
    hash_to_bucket,
    find_runs,
    iter_text_chunks,
)
from tickloom.llm.corpus import text_bytes
from tickloom.scratch import materialize

_CHARACTER_CLASSES = _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _BLANK, _BREAK = (
    range(8)
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 10

_HASH_BITS = 40
_FOLDS = 5

# Lower bound on the standard deviation, so that near-constant statistics do not dominate distances after scaling.
_MIN_SPREAD = 0.05

# Ridge scores fall roughly between 0 and 1. For calibration they are binned to the nearest grid point.
_CALIBRATION_GRID = np.linspace(-1, 2, 601)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _BREAK if character == "\n" else _BLANK
    if character.isdigit():
        return _DIGIT
    return (
        _STOP
        if character in ".!?。！？"
        else _PAUSE if character in ",;:、，" else _SYMBOL
    )


def _count_duplicate_hashes(
    chunk: TextChunk, row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count the duplicate ``hashes`` within each row, excluding first occurrences."""
    sorted_keys = np.sort(
        (row_indices << _HASH_BITS) | hash_to_bucket(hashes, _HASH_BITS)
    )
    return chunk.per_row(sorted_keys[~is_run_start(sorted_keys)] >> _HASH_BITS)


def _compute_chunk_statistics(chunk: TextChunk) -> np.ndarray:
    """Compute one row of statistics per text, applying sqrt to ratios and log1p to sizes for comparable variance."""
    char_classes = chunk.classify(_classify_character)
    class_counts = np.bincount(
        chunk.rows * len(_CHARACTER_CLASSES) + char_classes,
        minlength=chunk.n_rows * len(_CHARACTER_CLASSES),
    ).reshape(chunk.n_rows, -1)
    words = find_runs(char_classes < _BLANK)
    lines = find_runs(char_classes != _BREAK)
    word_rows = chunk.rows[words[0]]
    line_rows = chunk.rows[lines[0]]
    word_lengths = words[1] - words[0]
    word_hashes, line_hashes = np.split(
        chunk.hash_ranges(*np.hstack([words, lines])), [len(word_rows)]
    )
    n_words = np.maximum(chunk.per_row(word_rows), 1)
    n_lines = np.maximum(chunk.per_row(line_rows), 1)
    is_consecutive_duplicate = ~(is_run_start(word_hashes) | is_run_start(word_rows))
    ratios = [
        *(class_counts.T / class_counts.sum(axis=1)),
        chunk.per_row(word_rows[word_lengths <= 3]) / n_words,
        chunk.per_row(word_rows[char_classes[words[0]] == _UPPER]) / n_words,
        chunk.per_row(word_rows[char_classes[words[0]] > _UPPER]) / n_words,
        chunk.per_row(word_rows[is_consecutive_duplicate]) / n_words,
        _count_duplicate_hashes(chunk, word_rows, word_hashes) / n_words,
        _count_duplicate_hashes(chunk, line_rows, line_hashes) / n_lines,
        chunk.per_row(line_rows[char_classes[lines[1] - 1] == _STOP]) / n_lines,
    ]
    sizes = [
        chunk.per_row(word_rows),
        chunk.per_row(word_rows, word_lengths) / n_words,
        n_words / n_lines,
    ]
    return np.vstack([np.sqrt(ratios), np.log1p(sizes)]).T


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` of the full ``text`` for each input row. Null text is treated as empty.

    The statistics are, in order: the fraction of characters in each of eight classes; the fractions of words that
    are short, are capitalised, start with a non-letter, repeat the previous word, or repeat any earlier word; the
    fractions of lines that are duplicates or end a sentence; and the word count, mean word length and words per line.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                _compute_chunk_statistics(chunk).ravel()
                for chunk in iter_text_chunks(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, _N_STATISTICS, np.int32), values
        )

    return docs.select("doc_id", compute_statistics(text_bytes()).alias("statistics"))


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _N_STATISTICS)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        components = np.sqrt(2 / len(self.phases)) * np.cos(
            _as_matrix(statistics) @ self.frequencies + self.phases
        )
        return np.column_stack([components, np.ones(len(components))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for ``features``, with an isotonic calibration from ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def isotonic_fit(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / totals`` with the pool adjacent violators algorithm (PAVA)."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([positives, totals, np.ones(len(totals))]):
        while blocks and blocks[-1][0] / blocks[-1][1] > block[0] / block[1]:
            block = block + blocks.pop()
        blocks.append(block)
    return np.array(
        [
            n_positive / total
            for n_positive, total, length in blocks
            for _ in range(int(length))
        ]
    )


def _accumulate_normal_equations(
    equations: np.ndarray, batch: pa.RecordBatch, features: FourierFeatures
) -> None:
    """Add each fold's augmented matrix [X'X | X'y] to ``equations`` in place."""
    augmented = np.column_stack(
        [features.of(batch["statistics"]), batch["label"].to_numpy()]
    )
    for fold in range(_FOLDS):
        fold_rows = augmented[batch["fold"].to_numpy() == fold]
        equations[fold] += fold_rows[:, :-1].T @ fold_rows


def _accumulate_calibration_counts(
    outcomes: np.ndarray,
    batch: pa.RecordBatch,
    features: FourierFeatures,
    fits: np.ndarray,
) -> None:
    """Add positive and total label counts, binned by out-of-fold score, to ``outcomes`` in place."""
    scores = (features.of(batch["statistics"]) * fits[batch["fold"].to_numpy()]).sum(
        axis=1
    )
    bins = np.searchsorted((_CALIBRATION_GRID[:-1] + _CALIBRATION_GRID[1:]) / 2, scores)
    outcomes += [
        np.bincount(bins, weights, len(_CALIBRATION_GRID))
        for weights in (batch["label"].to_numpy(), None)
    ]


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_components: int = 256,
    bandwidth: float = 1,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit and calibrate a model on ``compute_text_statistics`` output joined to a 0/1 ``label`` on ``doc_id``.

    The kernel width is ``bandwidth`` times the RMS distance of the standardised statistics from their mean.
    Calibration uses out-of-fold scores; the per-fold normal equations provide those fits without extra training passes.

    Null ids and labels other than 0 or 1 are ignored. Both inputs are deduplicated by id, keeping the maximum value.
    If all labels are identical, every score equals that label. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
    )
    examples = (
        statistics.groupBy("doc_id")
        .agg(F.max("statistics").alias("statistics"))
        .join(valid_labels, "doc_id")
    )
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)))
    )
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(_N_STATISTICS))
    ).first()
    length_scales = (
        bandwidth
        * np.sqrt(_N_STATISTICS)
        * np.array([max(stddev or 0, _MIN_SPREAD) for stddev in stddevs])
    )
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.normal(size=(_N_STATISTICS, n_components)) / length_scales[:, None]
    )
    features = FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, n_components))

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + reg_param * np.eye(n_components + 1), equations[:, -1]
        )

    equations_by_fold = aggregate_array(
        examples,
        partial(_accumulate_normal_equations, features=features),
        (_FOLDS, n_components + 1, n_components + 2),
    )
    total_equations = equations_by_fold.sum(axis=0)
    cv_weights = np.array(
        [
            solve_ridge(total_equations - fold_equations)
            for fold_equations in equations_by_fold
        ]
    )
    positives, totals = aggregate_array(
        examples,
        partial(_accumulate_calibration_counts, features=features, fits=cv_weights),
        (2, len(_CALIBRATION_GRID)),
    )
    has_samples = totals > 0
    if not has_samples.any():
        return QualityModel(
            features, solve_ridge(total_equations), np.zeros(1), np.full(1, 0.5)
        )
    return QualityModel(
        features,
        solve_ridge(total_equations),
        _CALIBRATION_GRID[has_samples],
        isotonic_fit(positives[has_samples], totals[has_samples]),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each ``compute_text_statistics`` row.

    Rows are scored independently, so duplicate rows, null ids and null or empty texts all get a score.
    """

    @F.arrow_udf("double")
    def predict_probability(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features.of(batch) @ model.weights,
                model.raw_scores,
                model.probabilities,
            )
        )

    return statistics.select("doc_id", predict_probability("statistics").alias("score"))
