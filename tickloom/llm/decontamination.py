"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every word n-gram is hashed, and the minimum hash in each sliding window is kept as a *fingerprint*. Texts that share
a window select the same n-gram from it, so joining on fingerprints has no false negatives. Each seed match is then
extended to the windows that contain it, and those are verified by exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import ascii_lower, fits_broadcast, select_texts_by_doc_id
from tickloom.scratch import materialize

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A packed hash (the "pick" column) stores the n-gram's position in its low bits, so ties go to the leftmost n-gram.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _tokenize() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _winnow_fingerprints(ngram_size: int, window_size: int) -> Column:
    """Return the minimum packed n-gram hash of each ``window_size``-word window in ``words``, deduplicated."""
    words = F.col("words")

    def start_positions(length: int) -> Column:
        return F.sequence(F.lit(0), F.size(words) - length)

    def hash_ngram(pos: Column) -> Column:
        return (
            F.xxhash64(*(words[pos + offset] for offset in range(ngram_size)))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(pos)
        )

    def select_window_minima(hashes: Column) -> Column:
        minima = F.transform(
            start_positions(window_size),
            lambda pos: F.least(
                *(hashes[pos + i] for i in range(window_size - ngram_size + 1))
            ),
        )
        return F.array_distinct(minima)

    ngram_hashes = F.transform(start_positions(ngram_size), hash_ngram)
    # Bind the hashes to a lambda argument so Spark computes them once rather than once per window.
    fingerprints = (
        ngram_hashes
        if window_size == ngram_size
        else F.flatten(F.transform(F.array(ngram_hashes), select_window_minima))
    )
    return F.when(F.size(words) >= window_size, fingerprints).otherwise(F.array())


def _min_window_by_gram_size(
    window_lengths: Iterable[int], ngram_size: int
) -> dict[int, int]:
    """Map each n-gram size to the shortest window it must detect. A window under ``ngram_size`` words is one n-gram."""
    return {
        min(length, ngram_size): length
        for length in sorted(window_lengths, reverse=True)
    }


def _explode_fingerprints(df: DataFrame) -> DataFrame:
    """Explode ``picks`` into one row per fingerprint. The outer explode stops Spark recomputing them for a filter."""
    exploded_df = df.withColumn("pick", F.explode_outer("picks")).drop("picks")
    return exploded_df.withColumn("fingerprint", F.shiftright("pick", _POSITION_BITS))


def _fingerprint_items(items_df: DataFrame, window_sizes: dict[int, int]) -> DataFrame:
    fingerprints = F.coalesce(
        *(
            F.when(F.col("gram") == n, _winnow_fingerprints(n, window_sizes[n]))
            for n in window_sizes
        )
    )
    return (
        _explode_fingerprints(
            items_df.select("gram", "length", fingerprints.alias("picks"))
        )
        .drop("pick")
        .distinct()
    )


def _find_seed_matches(
    texts_df: DataFrame, item_fingerprints_df: DataFrame, window_sizes: dict[int, int]
) -> DataFrame:
    """Return each benchmark fingerprint match with its document's ``words``. Every document gets at least one row."""
    fingerprints = F.concat(
        *(
            _winnow_fingerprints(n, window_size)
            for n, window_size in window_sizes.items()
        )
    )
    if fits_broadcast(item_fingerprints_df):
        doc_fingerprints_df = _explode_fingerprints(
            texts_df.withColumn("picks", F.concat(F.array(F.lit(None)), fingerprints))
        )
        return doc_fingerprints_df.join(
            F.broadcast(item_fingerprints_df), "fingerprint", "left"
        ).filter("pick IS NULL OR length IS NOT NULL")
    hits_df = _explode_fingerprints(
        texts_df.select("doc_id", fingerprints.alias("picks"))
    ).join(item_fingerprints_df.hint("merge"), "fingerprint")
    hits_by_doc_df = hits_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("pick", "gram", "length")).alias("hits")
    )
    return texts_df.join(hits_by_doc_df, "doc_id", "left").select(
        "doc_id", "words", F.inline_outer("hits")
    )


def _window_text() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    ).alias("window")


def _extend_seed_matches(seeds_df: DataFrame) -> DataFrame:
    """Return every document window that contains a seed match."""
    pos = F.col("pick").bitwiseAND(_POSITION_MASK).cast("int")
    length = F.col("length")
    min_start = F.greatest(pos + F.col("gram") - length, F.lit(0))
    max_start = F.least(pos, F.size("words") - length)
    windows_df = seeds_df.withColumn(
        "start",
        F.explode_outer(
            F.when(length <= F.size("words"), F.sequence(min_start, max_start))
        ),
    )
    n_words = F.size("words").cast("long").alias("n_words")
    return windows_df.select("doc_id", n_words, "start", "length", _window_text())


def _runs(positions: Column) -> Column:
    """Collapse sorted, distinct ``positions`` into ``[start, end)`` ranges of consecutive values."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: ~F.get(positions, i + offset).eqNullSafe(pos + offset),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Find where documents share ``window_words`` consecutive words with a benchmark item (``item_id``, ``text``).

    Words are matches of ``WORD_PATTERN`` after ASCII lowercasing. A shorter item is treated as one window. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows), those words as ``spans``
    (zero-based, end-exclusive) and the matching ``item_ids`` as sorted strings. ``gram_words`` affects only
    performance: longer n-grams produce more fingerprints and fewer false-positive candidates.

    Null and empty texts have no words and match nothing; texts are never truncated. Documents are deduplicated with
    ``corpus.deduplicate_by_doc_id``. Duplicate items count once, and an item with a null id still matches but is
    omitted from ``item_ids``. Either table may be empty.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    length = F.least(F.size("words"), F.lit(window_words))
    items_df = benchmark_df.select(F.col("item_id").cast("string"), _tokenize())
    items_df = materialize(
        items_df.withColumns(
            {"length": length, "gram": F.least(length, F.lit(gram_words))}
        )
    )
    items_df = items_df.filter("length > 0")
    lengths = [row.length for row in items_df.select("length").distinct().collect()]
    window_sizes = _min_window_by_gram_size([window_words, *lengths], gram_words)
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    item_windows_df = (
        items_df.withColumn("start", starts)
        .select(_window_text(), "item_id")
        .distinct()
    )

    texts_df = select_texts_by_doc_id(docs_df).select("doc_id", _tokenize())
    candidates_df = materialize(
        _extend_seed_matches(
            _find_seed_matches(
                texts_df,
                materialize(_fingerprint_items(items_df, window_sizes)),
                window_sizes,
            )
        )
    )
    window_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matches_df = (
        candidates_df.join(item_windows_df, "window")
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(window_positions)))
            ).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_positions = F.coalesce("hit", F.array())
    return (
        candidates_df.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.size(hit_positions).cast("long").alias("n_hit"),
            _runs(hit_positions).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )
