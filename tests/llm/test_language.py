"""Test that language identification matches a reference naive Bayes classifier."""

import math
import re
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_unique_words,
    generate_text,
    make_corpus_df,
)
from tickloom.llm.language import train_language_model, with_language

SYLLABLES = {
    "aa": "the an of ing er st",
    "bb": "sch ein ung ä er st",
    "cc": "ли на то ско",
    "dd": "山 水 日 月",
}


def make_labelled_df(rows):
    return make_corpus_df(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model():
    return train_language_model(
        make_labelled_df(
            (lang, generate_text(60, n, SYLLABLES[lang]))
            for lang in SYLLABLES
            for n in range(9)
        )
    )


def test_classifies_unseen_texts(model):
    labels = list(SYLLABLES) * 25
    texts = [
        generate_text(12, f"unseen {doc_id}", SYLLABLES[lang]).upper()
        for doc_id, lang in enumerate(labels)
    ]
    assert collect_by_doc_id(
        with_language(documents(texts), model), "lang_pred"
    ) == dict(enumerate(labels))


@pytest.mark.parametrize("unknown_prior", [0, 0.3])
def test_scores_match_unhashed_naive_bayes_posteriors(unknown_prior):
    examples = [("x", "Abba, ab!"), ("x", "cab"), ("y", "bac  ca 12 b")]
    texts = ["a", "b c", "Ca-b", "zzz"]

    def get_ngrams(text):
        normalized = "".join(word + " " for word in re.findall("[a-z]+", text.lower()))
        return [
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        ]

    def compute_joint_likelihood(text, language):
        lang_texts = [example for lang, example in examples if lang == language]
        counts = Counter(
            ngram for example in lang_texts for ngram in get_ngrams(example)
        )
        return len(lang_texts) * math.prod(
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**18)
            for ngram in get_ngrams(text)
        )

    def predict(text):
        likelihoods = {
            language: compute_joint_likelihood(text, language) for language in "xy"
        }
        unknown = (
            len(examples)
            * unknown_prior
            / (1 - unknown_prior)
            / 2 ** (18 * len(get_ngrams(text)))
        )
        return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / (
            sum(likelihoods.values()) + unknown
        )

    expected = [(doc_id, *predict(text)) for doc_id, text in enumerate(texts)]
    trained_model = train_language_model(make_labelled_df(examples), smoothing=0.5)
    predictions = with_language(
        documents(texts).coalesce(1), trained_model, unknown_prior
    )
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", "score"), expected, tolerance=1e-5
    )


def test_unknown_languages_score_near_zero():
    known = [
        generate_text(n_words, "known", syllables)
        for syllables in SYLLABLES.values()
        for n_words in (12, 5_000)
    ]
    unknown = [
        generate_text(n_words, "foreign", "κα λο μη ρες") for n_words in (12, 5_000)
    ] + [" ".join(make_unique_words(500, 1))]
    examples = (
        (lang, generate_text(20_000, lang, syllables))
        for lang, syllables in SYLLABLES.items()
    )
    predictions = with_language(
        documents(known + unknown),
        train_language_model(make_labelled_df(examples)),
        unknown_prior=0.01,
    )
    for doc_id, (language, score) in collect_by_doc_id(
        predictions, "lang_pred", "score"
    ).items():
        assert language in SYLLABLES and score == pytest.approx(
            int(doc_id < len(known)), abs=1e-3
        )


def test_edge_case_rows(model):
    long_text = generate_text(2_000, 1, SYLLABLES["aa"]) + generate_text(
        100_000, 1, SYLLABLES["bb"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 _ ?!"),
        (None, "山水"),
        (4, "лина"),
        (4, "лина"),
        (5, long_text),
    ]
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    expected += [(None, "dd", 1.0), (4, "cc", 1.0), (4, "cc", 1.0), (5, "bb", 1.0)]
    assert_rows_equal(
        with_language(make_corpus_df(rows), model).select(
            "doc_id", "lang_pred", "score"
        ),
        expected,
        tolerance=1e-6,
    )


def test_edge_case_training_rows_and_tie_breaking():
    rows = [
        ("y", "same"),
        ("x", "same"),
        ("x", None),
        ("y", ""),
        (None, "same"),
        ("und", "same"),
    ]
    predictions = with_language(
        documents(["same"]), train_language_model(make_labelled_df(rows))
    )
    assert collect_tuples(predictions.select("lang_pred", "score")) == [("x", 0.5)]


def test_empty_tables(model):
    assert not collect_tuples(with_language(documents([]), model))
    predictions = with_language(
        documents(["words"]), train_language_model(make_labelled_df([]))
    )
    assert collect_tuples(predictions.select("lang_pred", "score")) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(ValueError, match="at most 256 languages"):
        train_language_model(make_labelled_df((str(i), "text") for i in range(257)))
