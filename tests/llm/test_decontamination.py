"""Test that winnowing finds exactly the same matching windows as a brute-force search."""

import random
import re

import pytest

from tests.compare import collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_unique_words,
    make_corpus_df,
)
from tickloom.llm.corpus import BROADCAST_ROWS_SETTING
from tickloom.llm.decontamination import find_contamination

BENCHMARK_ITEM = " ".join(make_unique_words(12, "item"))


def benchmark(*items):
    return make_corpus_df(items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_words):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_words, len(item))
        windows = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        for start in range(len(words)):
            if length and words[start : start + length] in windows:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("window", "gram", "broadcast_rows"),
    [(10, 5, 10**6), (10, 5, 0), (7, 1, 10**6), (4, 4, 0)],
)
def test_matches_brute_force_on_repetitive_texts_and_varied_item_lengths(
    configure, window, gram, broadcast_rows
):
    configure({BROADCAST_ROWS_SETTING: str(broadcast_rows)})
    rng = random.Random(window)

    def make_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "B", "é", "7"], [8, 8, 1, 1], k=n_words))

    items = [
        (length, "7" if length == 1 else make_repetitive_text(length))
        for length in range(30)
    ]
    texts = [make_repetitive_text(rng.randrange(60)) for _ in range(200)] + [
        "a " * 40,
        *(text for _, text in items),
    ]
    result = find_contamination(documents(texts), benchmark(*items), window, gram)
    expected = {
        doc_id: brute_force_contamination(text, items, window)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(result, "n_words", "n_hit", "item_ids") == expected


def test_flags_ten_word_overlap_but_not_nine():
    words = BENCHMARK_ITEM.split()
    texts = [
        " ".join(words[:9]),
        f"one, two: {'-'.join(words[2:]).upper()}! three {BENCHMARK_ITEM}",
        "É" + BENCHMARK_ITEM,
        "éa",
        "Éa",
    ]
    result = find_contamination(
        documents(texts),
        benchmark((9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM), (11, "ÉA")),
    )
    assert collect_by_doc_id(result, "n_hit", "spans", "item_ids") == {
        0: (0, [], []),
        1: (22, [{"start": 2, "end": 12}, {"start": 13, "end": 25}], ["10", "9"]),
        2: (11, [{"start": 1, "end": 12}], ["10", "9"]),
        3: (0, [], []),
        4: (1, [{"start": 0, "end": 1}], ["11"]),
    }


def test_edge_case_rows():
    long_text = " ".join(make_unique_words(100_000, "long") + [BENCHMARK_ITEM] * 5_000)
    docs = make_corpus_df(
        [
            (1, None),
            (2, ""),
            (3, " ?! "),
            (None, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (5, long_text),
            (6, "lone"),
        ]
    )
    items = benchmark(
        (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None), (3, "..."), (None, "lone")
    )
    assert collect_by_doc_id(
        find_contamination(docs, items), "n_words", "n_hit", "item_ids"
    ) == {
        **dict.fromkeys([1, 2, 3], (0, 0, [])),
        4: (12, 12, ["1"]),
        5: (160_000, 60_000, ["1"]),
        6: (1, 1, []),
    }


def test_empty_tables():
    assert find_contamination(documents([]), benchmark((1, BENCHMARK_ITEM))).isEmpty()
    assert collect_tuples(
        find_contamination(documents([BENCHMARK_ITEM]), benchmark())
    ) == [(0, 12, 0, [], [])]
