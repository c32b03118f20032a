"""Deduplicate passages using a sliding window of sentences (as in Raffel et al., 2020)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import select_texts_by_doc_id
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize

# A sentence ends at a newline, a full-width terminator, or a terminator with optional closing quotes before whitespace.
_SENTENCE_END = re.compile(r"[.!?…\n。！？](?:(?<=[\n。！？])\s*|[\"'”’»)\]]*\s+)")
_WORD_AND_SPACE = re.compile(r"\s*\S+\s*")

# Window size for content-defined chunking of long sentences. The words with the minimum hash in a window end a chunk.
_PIECE_WORDS = 8

# Spans are keyed by 96 bits of their hash: for a trillion spans, the collision probability is below 1 in 100,000.
_SPAN_KEY_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_SPANS_SCHEMA = "doc_id long, high array<long>, low array<int>, start array<int>, repeats array<int>"


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into overlapping spans, one starting at each sentence.

    A span normally contains ``sentences`` sentences. It is extended until it has ``min_words``, because a few short
    sentences can repeat by chance, and it ends early once it has ``enough_words``. Longer sentences are split after
    words whose hash is a local minimum (content-defined chunking), so unpunctuated text yields the same chunks
    regardless of its offset. With the defaults, two such texts sharing a 50-word run are guaranteed to share a span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "sentences must be positive, and min_words between 1 and enough_words"
            )

    def split(self, text: str) -> list[str]:
        """Split ``text`` into sentences, preserving trailing whitespace. Blank text returns an empty list."""
        content_start = len(text) - len(text.lstrip())
        if content_start == len(text):
            return []
        ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
        sentences = []
        for sentence in filter(
            None, (text[start:end] for start, end in pairwise([0, *ends, len(text)]))
        ):
            if (
                len(sentence) <= 2 * self.enough_words
                or len(sentence.split()) <= self.enough_words
            ):
                sentences.append(sentence)
            else:
                sentences += _pieces(sentence)
        return sentences

    def span_ends(self, word_counts: list[int]) -> list[int]:
        """Return the exclusive end index of the span starting at each sentence, omitting incomplete trailing spans."""
        word_offsets = np.cumsum([0, *word_counts])
        default_ends = np.arange(len(word_counts)) + self.sentences
        min_ends, max_ends = (
            np.searchsorted(word_offsets, word_offsets[:-1] + n)
            for n in (self.min_words, self.enough_words)
        )
        ends = np.minimum(np.maximum(default_ends, min_ends), max_ends)
        return ends[ends <= len(word_counts)].tolist()


def _pieces(sentence: str) -> list[str]:
    words = _WORD_AND_SPACE.findall(sentence)
    hashes = np.array([zlib.crc32(word.strip().encode()) for word in words])
    windows = sliding_window_view(hashes, min(_PIECE_WORDS, len(words)))
    window_starts, min_hash_offsets = np.nonzero(
        windows == windows.min(axis=1, keepdims=True)
    )
    boundaries = sorted(
        {0, *(window_starts + min_hash_offsets + 1).tolist(), len(words)}
    )
    return ["".join(words[start:end]) for start, end in pairwise(boundaries)]


def _compute_span_hashes(text: str, rule: SpanRule) -> list[bytes]:
    tokenized = [sentence.split() for sentence in rule.split(text)]
    normalized = [" ".join(sentence).encode() for sentence in tokenized]
    ends = rule.span_ends(list(map(len, tokenized)))
    return [
        xxhash.xxh3_128_digest(b" ".join(normalized[start:end]))
        for start, end in enumerate(ends)
    ]


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the key and ``start`` of each document's distinct spans, and its duplicate span starts as ``repeats``."""
    for batch in batches:
        keys, starts, offsets, duplicate_starts = bytearray(), [], [0], []
        for text in batch["text"]:
            first_seen: dict[bytes, int] = {}
            hashes = _compute_span_hashes(text.as_py() or "", rule)
            duplicate_starts.append(
                [
                    start
                    for start, key in enumerate(hashes)
                    if first_seen.setdefault(key, start) != start
                ]
            )
            keys += b"".join(first_seen)
            starts += first_seen.values()
            offsets.append(len(starts))
        key_parts = np.frombuffer(keys, _SPAN_KEY_DTYPE)
        spans = {
            "high": key_parts["high"].copy(),
            "low": key_parts["low"].copy(),
            "start": np.array(starts, np.int32),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, pa.array(values))
            for name, values in spans.items()
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **list_columns,
                "repeats": pa.array(duplicate_starts, pa.list_(pa.int32())),
            }
        )


def _remove_spans_from_text(
    text: str | None, starts: list[int] | None, rule: SpanRule
) -> tuple[str | None, int, int]:
    if not starts:
        return text, 0, 0
    sentences = rule.split(text)
    word_counts = [len(sentence.split()) for sentence in sentences]
    ends = rule.span_ends(word_counts)
    is_duplicate = np.zeros(len(sentences), bool)
    for start in starts:
        is_duplicate[start : ends[start]] = True
    return (
        "".join(compress(sentences, ~is_duplicate)),
        int(is_duplicate.sum()),
        sum(compress(word_counts, is_duplicate)),
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = zip(batch["text"].to_pylist(), batch["starts"].to_pylist())
        texts, removed_sentences, removed_words = zip(
            *(_remove_spans_from_text(text, starts, rule) for text, starts in rows)
        )
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.string()),
            pa.array(removed_sentences),
            pa.array(removed_words),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text", "removed_sentences", "removed_words"]
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences covered by any span that duplicates an earlier one.

    Returns ``doc_id``, the remaining ``text``, ``removed_sentences`` and ``removed_words``. Spans are compared after
    normalizing whitespace. Occurrences are ordered by id and then position, so duplicates within a document are also
    removed. All other text is preserved, except that invalid UTF-8 is replaced.

    Null text stays null, text shorter than a span is unchanged, and a fully duplicated text becomes empty. Texts are
    never truncated. Documents are keyed as in ``corpus.deduplicate_by_doc_id``. Empty input returns no rows.
    """
    texts = select_texts_by_doc_id(docs).withColumn("text", F.make_valid_utf8("text"))
    hashed = materialize(
        texts.mapInArrow(partial(_hash_spans, rule=rule), _SPANS_SCHEMA)
    )
    spans = hashed.select("doc_id", F.inline(F.arrays_zip("high", "low", "start")))
    span_stats = spans.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    )
    shared_spans = join_lookup(
        spans, span_stats.filter("holders > 1").drop("holders"), ["high", "low"]
    )
    duplicate_spans = shared_spans.filter("doc_id > first_id").select("doc_id", "start")
    duplicate_spans = duplicate_spans.union(
        hashed.select("doc_id", F.explode("repeats"))
    )
    spans_to_remove = duplicate_spans.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts")
    )
    output_schema = (
        "doc_id long, text string, removed_sentences long, removed_words long"
    )
    return texts.join(spans_to_remove, "doc_id", "left").mapInArrow(
        partial(_remove_spans, rule=rule), output_schema
    )
