"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

No negative labels are required. The corpus is a mix of toxic and non-toxic texts in a known proportion, the class
*prior*, so the loss on the negatives is the loss on all texts minus the prior times the loss on the positives. A
flexible model can drive this estimate below zero by overfitting; training takes a gradient ascent step when it does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import is_run_start, sorted_distinct, aggregate_array
from tickloom.llm.characters import (
    TextChunk,
    hash_to_bucket,
    find_runs,
    iter_text_chunks,
)
from tickloom.llm.corpus import text_bytes
from tickloom.scratch import materialize

# A term is the hash of a word or of a short prefix that approximates its stem. The lowest bit is set for repeat
# occurrences in the same text, since one use of a word is often harmless when several are not.
_TERM_BITS = 22
_STEM_LENGTHS = (4, 5)

_CANDIDATES_PER_TERM = 100
_STEPS, _STEP_SIZE = 200, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: the log-odds of a text are ``bias`` plus the ``weights`` of the ``terms`` it contains.

    Weights are non-negative, so surrounding an insult with harmless text does not lower the score.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """Binary matrix with ``n_rows`` rows in coordinate (COO) format. ``rows`` and ``columns`` index the ones."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray) -> SparseBinaryMatrix:
        combined = lists.combine_chunks()
        return cls(
            len(combined),
            combined.value_parent_indices().to_numpy(),
            combined.flatten().to_numpy().astype(np.int64),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def mean_gradient(self, row_grads: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the gradient of the mean loss (weights first, bias last) from the per-row loss derivatives."""
        return (
            np.append(
                np.bincount(self.columns, row_grads[self.rows], n_columns),
                row_grads.sum(),
            )
            / self.n_rows
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_terms(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_runs(chunk.classify(str.isalnum))
    ends = np.stack(
        [ends, *(np.minimum(starts + length, ends) for length in _STEM_LENGTHS)]
    )
    return (
        np.tile(chunk.rows[starts], len(ends)),
        hash_to_bucket(chunk.hash_ranges(starts, ends).ravel(), _TERM_BITS) & ~1,
    )


def _iter_term_matrices(
    texts: pa.Array, terms: np.ndarray | None
) -> Iterator[SparseBinaryMatrix]:
    """Yield a document-term matrix per chunk of texts, with columns ordered as in ``terms``. None means all terms."""
    term_to_column = np.arange(1 << _TERM_BITS, dtype=np.int32)
    if terms is not None:
        term_to_column.fill(-1)
        term_to_column[terms] = np.arange(len(terms))
    for chunk in iter_text_chunks(texts, lower=True):
        rows, hashes = _extract_terms(chunk)
        occurrences = np.sort(
            ((rows << _TERM_BITS) | hashes)[
                np.maximum(term_to_column[hashes], term_to_column[hashes + 1]) >= 0
            ]
        )
        rows, term_ids = np.divmod(
            sorted_distinct(occurrences + ~is_run_start(occurrences)), 1 << _TERM_BITS
        )
        columns = term_to_column[term_ids]
        yield SparseBinaryMatrix(
            chunk.n_rows, rows[columns >= 0], columns[columns >= 0]
        )


def _count_document_frequencies(
    texts: DataFrame, terms: np.ndarray | None = None
) -> np.ndarray:
    """Count how many of ``texts`` contain each term."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for matrix in _iter_term_matrices(batch["text"], terms):
            np.add.at(counts, matrix.columns, 1.0)

    return aggregate_array(
        texts, update_counts, (1 << _TERM_BITS if terms is None else len(terms),)
    )


def _select_discriminative_terms(
    toxic: DataFrame, n_toxic: int, corpus: DataFrame, n_corpus: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most significantly overrepresented in toxic texts, and their lift over the corpus."""
    doc_freqs = _count_document_frequencies(toxic)
    candidates = np.flatnonzero(doc_freqs > 1)
    candidates = candidates[
        np.argsort(-doc_freqs[candidates], kind="stable")[
            : max_terms * _CANDIDATES_PER_TERM
        ]
    ]
    observed = doc_freqs[candidates] / (n_toxic + 0.5)
    expected = (_count_document_frequencies(corpus, candidates) + 0.5) / (n_corpus + 1)
    log_likelihood_ratio = (
        n_toxic
        * (
            observed * np.log(observed / expected)
            + (1 - observed) * np.log((1 - observed) / (1 - expected))
        )
        * (observed > expected)
    )
    top_idx = np.argsort(-log_likelihood_ratio, kind="stable")[:max_terms]
    # More texts produce more terms that look significant by chance, so the threshold grows with the text count.
    top_idx = top_idx[log_likelihood_ratio[top_idx] > math.log1p(n_toxic / 2)]
    return candidates[top_idx], observed[top_idx] / expected[top_idx]


def _match_terms(terms: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def find_term_indices(texts: pa.Array) -> pa.Array:
        list_arrays = []
        for matrix in _iter_term_matrices(texts, terms):
            offsets = np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1)).astype(
                np.int32
            )
            list_arrays.append(
                pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32))
            )
        return pa.concat_arrays(list_arrays)

    return find_term_indices("text").alias("held")


def minimise_risk(
    toxic: SparseBinaryMatrix,
    unlabelled: SparseBinaryMatrix,
    n_terms: int,
    prior: float,
    sparsity: float | np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative risk under logistic loss with projected Adam. Return the weights, then the bias."""
    params = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    penalty = np.append(np.full(n_terms, sparsity * prior / math.sqrt(toxic.n_rows)), 0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        toxic_logits, unlabelled_logits = (
            matrix.times(params) + params[-1] for matrix in (toxic, unlabelled)
        )
        nontoxic_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, toxic_logits).mean()
        )
        nontoxic_grad = unlabelled.mean_gradient(_sigmoid(unlabelled_logits), n_terms)
        nontoxic_grad -= prior * toxic.mean_gradient(_sigmoid(toxic_logits), n_terms)
        toxic_grad = prior * toxic.mean_gradient(-_sigmoid(-toxic_logits), n_terms)
        gradient = penalty + (
            toxic_grad + nontoxic_grad if nontoxic_risk >= 0 else -nontoxic_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_toxic: int = 20_000,
    max_terms: int = 1_000,
    sparsity: float = 0.01,
    block_rows: int = 25_000,
) -> ToxicityModel:
    """Train on ``docs``, of which a fraction ``prior`` is toxic, given the ``doc_id`` of ``confirmed`` toxic ones.

    At most ``max_toxic`` confirmed texts are used, sampled by a hash of their ids. All documents serve as unlabelled
    data: they are hash-partitioned into blocks of about ``block_rows``, each block trains a classifier against the
    confirmed texts, and the classifiers are averaged. The broadcast size is bounded by ``max_toxic * max_terms``.
    ``sparsity`` scales an L1 penalty on the weights. As in the adaptive lasso (Zou, 2006), a term's penalty is
    divided by the square of an initial importance estimate: the fraction of texts with that term that are toxic.

    Null and empty texts have no terms. Null, duplicate and unknown confirmed ids add nothing, and confirmed texts
    are deduplicated. With no confirmed texts, or a prior of 0 or 1, every text's score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    corpus = docs.select("doc_id", text_bytes())
    sampled_ids = (
        confirmed.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_toxic)
    )
    toxic = materialize(
        corpus.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select("text")
        .distinct()
    )
    n_toxic, n_corpus = toxic.count(), corpus.count()
    if not n_toxic or prior in (0, 1):
        with np.errstate(divide="ignore"):
            return ToxicityModel(
                np.zeros(0, np.int64),
                np.zeros(0),
                float(np.log(prior) - np.log1p(-prior)),
            )

    terms, lift = _select_discriminative_terms(
        toxic, n_toxic, corpus, n_corpus, max_terms
    )
    penalties = sparsity / np.minimum(prior * lift, 1) ** 2
    toxic_terms = (
        toxic.orderBy(F.xxhash64("text")).select(_match_terms(terms)).toArrow()["held"]
    )
    positives = docs.sparkSession.sparkContext.broadcast(toxic_terms)

    def train_block(block: pa.Table) -> pa.Table:
        unlabelled = SparseBinaryMatrix.from_lists(block.sort_by("doc_id")["held"])
        params = minimise_risk(
            SparseBinaryMatrix.from_lists(positives.value),
            unlabelled,
            len(terms),
            prior,
            penalties,
        )
        return pa.table(
            {"term": np.arange(len(params)), "weight": params * (len(block) / n_corpus)}
        )

    block_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(n_corpus / block_rows))
    ).alias("block")
    blocks = corpus.select("doc_id", block_id, _match_terms(terms)).groupBy("block")
    averaged = (
        blocks.applyInArrow(train_block, "term long, weight double")
        .groupBy("term")
        .sum("weight")
    )
    *weights, bias = (weight for _, weight in sorted(averaged.collect()))
    return ToxicityModel(terms, np.array(weights), bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each ``text``, taken as a whole, is toxic.

    Rows are scored independently, with no shuffle. Null and empty texts get the model's minimum score.
    An existing ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight_sums = np.concatenate(
            [
                matrix.times(model.weights)
                for matrix in _iter_term_matrices(texts, model.terms)
            ]
        )
        return pa.array(_sigmoid(weight_sums + model.bias))

    return docs.withColumn("score", score(text_bytes()))
