"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import aggregate_array
from tickloom.llm.characters import TextChunk, hash_to_bucket, iter_text_chunks
from tickloom.llm.corpus import text_bytes

UNDETERMINED = "und"

# Upper bound on languages * buckets, which keeps the broadcast matrix within 256 MB.
MAX_MODEL_CELLS = 1 << 26

_GRAM_BASE = np.uint64(0x110001)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: for each language, a log prior and a row of log probabilities over n-gram buckets."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_gram: int
    bucket_bits: int


def _iter_ngram_buckets(
    chunk: TextChunk, max_gram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the row index and bucket of every n-gram occurrence (a sparse count matrix).

    Each run of non-letters after a word is collapsed to one separator, so a text without letters has no n-grams.
    """
    is_letter = chunk.classify(str.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    char_codes = (chunk.codes * is_letter + 1)[keep_mask].view(np.uint64)
    row_indices = chunk.rows[keep_mask]
    hashes = char_codes
    yield row_indices, hash_to_bucket(hashes, bucket_bits)
    for offset in range(1, max_gram):
        hashes = hashes[:-1] * _GRAM_BASE + char_codes[offset:]
        is_same_row = row_indices[offset:] == row_indices[:-offset]
        yield row_indices[offset:][is_same_row], hash_to_bucket(
            hashes[is_same_row], bucket_bits
        )


def train_language_model(
    docs_df: DataFrame,
    max_gram: int = 3,
    bucket_bits: int = 18,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train on lowercased n-grams of up to ``max_gram`` characters from the full ``text`` of each labelled row.

    Rows whose ``lang`` is null or ``und`` are ignored, a text without letters contributes only to the prior, and
    rows are not deduplicated. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs_df.filter(F.col("lang") != UNDETERMINED).select(
        "lang", text_bytes()
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of {bucket_bits} bucket_bits holds at most {max_languages} languages"
        )
    languages = sorted(doc_counts)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in pc.unique(batch["lang"]).to_pylist():
            language_counts = counts[languages.index(language)]
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), lower=True
            ):
                for _, buckets in _iter_ngram_buckets(chunk, max_gram, bucket_bits):
                    np.add.at(language_counts, buckets, 1.0)

    counts = (
        aggregate_array(
            labelled_df, accumulate_counts, (len(languages), 1 << bucket_bits)
        )
        + smoothing
    )
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_probabilities, max_gram, bucket_bits
    )


def with_language(
    docs_df: DataFrame, model: LanguageModel, unknown_prior: float = 0.0
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its posterior probability as ``score``.

    ``unknown_prior`` is the expected fraction of texts in languages not seen in training. These form an extra class
    with a uniform n-gram distribution. That class is never predicted but absorbs probability mass, so a text in an
    unseen script or made of random letters scores near 0 instead of near 1.

    Rows are scored independently, without a shuffle. A text that is null or has no letters gets ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language that sorts first. Existing ``lang_pred``
    and ``score`` columns are overwritten.
    """
    if not 0 <= unknown_prior < 1:
        raise ValueError("unknown_prior must be at least 0 and less than 1")
    if not model.languages:
        return docs_df.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    broadcast_log_probs = docs_df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = [UNDETERMINED, *model.languages]
    log_priors = model.log_priors
    max_gram = model.max_gram
    bucket_bits = model.bucket_bits
    unknown_log_odds = (
        math.log(unknown_prior / (1 - unknown_prior)) if unknown_prior else -math.inf
    )

    def predict_chunk(chunk: TextChunk) -> pa.StructArray:
        log_scores = np.repeat(log_priors[:, None], chunk.n_rows, axis=1)
        ngram_counts = np.zeros(chunk.n_rows)
        for row_indices, buckets in _iter_ngram_buckets(chunk, max_gram, bucket_bits):
            ngram_counts += np.diff(
                row_indices.searchsorted(np.arange(chunk.n_rows + 1))
            )
            log_scores += [
                chunk.per_row(row_indices, log_probs[buckets])
                for log_probs in broadcast_log_probs.value
            ]
        has_letters = ngram_counts > 0
        unknown_log_scores = unknown_log_odds - ngram_counts * math.log(
            1 << bucket_bits
        )
        predicted_labels = pa.array(labels).take(
            (log_scores.argmax(axis=0) + 1) * has_letters
        )
        relative_log_scores = np.vstack(
            [log_scores, unknown_log_scores]
        ) - log_scores.max(axis=0)
        posterior = has_letters * np.exp(-np.logaddexp.reduce(relative_log_scores))
        return pa.StructArray.from_arrays(
            [predicted_labels, pa.array(posterior)], ["lang_pred", "score"]
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_chunk(chunk) for chunk in iter_text_chunks(texts, lower=True)]
        )

    prediction = predict(text_bytes())
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )
