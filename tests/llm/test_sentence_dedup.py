"""Test that duplicate sentence spans are removed and the first occurrence is kept."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_unique_words,
    make_corpus_df,
)
from tickloom.llm.sentence_dedup import SpanRule, remove_repeated_spans


def sentences(*tags, words=8):
    return "".join(" ".join(make_unique_words(words, tag)) + ". " for tag in tags)


def deduplicate_sequentially(texts, rule):
    seen, cleaned = set(), []
    for text in texts:
        parts, duplicate_indices = rule.split(text), set()
        for start in range(len(parts)):
            for end in range(start + 1, len(parts) + 1):
                span = tuple(word for part in parts[start:end] for word in part.split())
                if len(span) >= (
                    rule.min_words
                    if end - start >= rule.sentences
                    else rule.enough_words
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        cleaned.append(
            (
                "".join(
                    part for i, part in enumerate(parts) if i not in duplicate_indices
                ),
                len(duplicate_indices),
            )
        )
    return dict(enumerate(cleaned))


@given(
    st.lists(
        st.sampled_from(["a", "bb ", "c ", ". ", ".", "\n", " ", "。", '!" ', " "])
    ).map("".join)
)
def test_split_is_lossless_and_yields_no_blank_sentences(text):
    parts = SpanRule(min_words=1, enough_words=2).split(text)
    assert "".join(parts) == (text if text.strip() else "")
    assert all(part.split() for part in parts)


def test_splits_at_sentence_boundaries():
    assert SpanRule().split(' Pi is 3.14. "Oh?!" Yes\n\nNo。好') == [
        " Pi is 3.14. ",
        '"Oh?!" ',
        "Yes\n\n",
        "No。",
        "好",
    ]


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, enough_words=1000)]
)
def test_matches_sequential_reference(rule):
    rng = random.Random(1)
    sentence_pool = [
        sentences(i, words=word_count)
        for i, word_count in enumerate([1, 2, 3, 5, 8, 9, 13, 21, 45])
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randrange(12))) for _ in range(150)
    ]
    assert collect_by_doc_id(
        remove_repeated_spans(documents(texts), rule), "text", "removed_sentences"
    ) == deduplicate_sequentially(texts, rule)


def test_keeps_first_occurrence_and_short_duplicates():
    rows = [
        (7, sentences("x", "a", "b", "c", "d", "y").replace(". ", ".\n")),
        (3, sentences("a", "b", "c", "d")),
        (8, sentences("a", "b", "z")),
        (9, sentences("p", "q", "r", "s", "p", "q", "r")),
        (10, "Yes. No. Maybe. " + sentences("t", "u", "v")),
        (11, "Yes. No. Maybe. " + sentences("k", "l", "m")),
    ]
    unchanged = {doc_id: (text, 0, 0) for doc_id, text in rows}
    changed = {
        7: (sentences("x", "y").replace(". ", ".\n"), 4, 32),
        9: (sentences("p", "q", "r", "s"), 3, 24),
    }
    cleaned_df = remove_repeated_spans(make_corpus_df(rows))
    assert (
        collect_by_doc_id(cleaned_df, "text", "removed_sentences", "removed_words")
        == unchanged | changed
    )


def test_detects_duplicate_passage_without_punctuation():
    texts = [
        " ".join(
            make_unique_words(7 + n, n)
            + make_unique_words(120, "shared")
            + make_unique_words(9, -n)
        )
        for n in (1, 2)
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_spans(documents(texts)), "removed_words"
    )
    assert removed_counts[0] == 0 and 90 <= removed_counts[1] <= 120


@pytest.mark.parametrize("vocabulary", [1, 2, 5, 1000])
def test_always_detects_fifty_word_overlap_without_punctuation(vocabulary):
    rng, texts = random.Random(vocabulary), []
    for pair_id in range(100):
        passage = rng.choices(make_unique_words(vocabulary, pair_id), k=50)
        for copy_id in range(2):
            prefix, suffix = (
                make_unique_words(rng.randrange(12), (pair_id, copy_id, side))
                for side in range(2)
            )
            texts.append(" ".join(prefix + passage + suffix))
    removed_counts = collect_by_doc_id(
        remove_repeated_spans(documents(texts)), "removed_words"
    )
    assert all(
        20 <= removed_counts[duplicate_id] <= 50
        for duplicate_id in range(1, len(texts), 2)
    )


def test_handles_edge_case_rows():
    passage = sentences("a", "b", "c")
    long_text = sentences(*range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, passage),
        (4, passage),
        (4, passage),
        (5, long_text + passage),
    ]
    cleaned_df = remove_repeated_spans(make_corpus_df([*rows, (6, passage)]))
    assert collect_by_doc_id(cleaned_df, "text") == {
        1: None,
        2: "",
        3: " \n",
        4: passage,
        5: long_text,
        6: "",
    }


def test_handles_empty_input():
    assert remove_repeated_spans(documents([])).isEmpty()
