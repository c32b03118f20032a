"""Test that the quality model matches single-machine ridge regression and classifies unseen texts."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    make_corpus_df,
)
from tickloom.llm.quality import (
    isotonic_fit,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)

# Synthetic corruptions used to produce low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: "buy " * len(text.split()),
]


def sample(seed, count):
    """Generate texts that are clean at even indices and corrupted at odd indices."""
    texts = [generate_text(20 + 7 * (i % 30), (seed, i)) for i in range(count)]
    return [
        TEXT_CORRUPTIONS[i % 3](text) if i % 2 else text for i, text in enumerate(texts)
    ]


def labels(rows):
    return make_corpus_df(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def statistics():
    return compute_text_statistics(documents(sample("train", 240)))


@pytest.fixture(scope="module")
def model(statistics):
    return train_quality_model(
        statistics, labels((doc_id, 1 - doc_id % 2) for doc_id in range(240))
    )


def test_classifies_unseen_texts(model):
    scores = collect_by_doc_id(
        score_quality(compute_text_statistics(documents(sample("unseen", 120))), model),
        "score",
    )
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores.items())


def test_distributed_fit_matches_local_ridge_regression(statistics, model):
    features = model.features.of(
        statistics.orderBy("doc_id").toArrow()["statistics"].combine_chunks()
    )
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(257), features.T @ (1 - np.arange(240) % 2)
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_scores_are_calibrated_with_noisy_labels():
    stats_df = compute_text_statistics(documents(["Plain words.", "$$$ ###"] * 500))
    noisy_labels_df = labels(
        (doc_id, int(doc_id % 20 < (4 if doc_id % 2 else 14))) for doc_id in range(1000)
    )
    scores = collect_by_doc_id(
        score_quality(stats_df, train_quality_model(stats_df, noisy_labels_df)), "score"
    )
    assert (scores[0], scores[1]) == pytest.approx((0.7, 0.2), abs=0.02)


def test_text_statistics_are_independent_of_adjacent_rows():
    actual = collect_by_doc_id(
        compute_text_statistics(
            documents(["a", "Go go go, 1 $.\nend\nend", "end"]).coalesce(1)
        ),
        "statistics",
    )[1]
    char_class_ratios = np.array([11, 1, 1, 1, 1, 1, 4, 3]) / 23
    ratios = [*char_class_ratios, 7 / 7, 1 / 7, 2 / 7, 1 / 7, 1 / 7, 1 / 3, 1 / 3]
    assert actual == pytest.approx([*np.sqrt(ratios), *np.log1p([7, 16 / 7, 7 / 3])])


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_fit_matches_minimax_formula(bins):
    positives, totals = np.array(bins, float).T
    expected = [
        max(
            min(
                positives[i:j].sum() / totals[i:j].sum()
                for j in range(k + 1, len(bins) + 1)
            )
            for i in range(k + 1)
        )
        for k in range(len(bins))
    ]
    assert isotonic_fit(positives, totals) == pytest.approx(expected)


def test_handles_edge_case_rows_and_single_class_labels(model):
    stats_df = compute_text_statistics(
        make_corpus_df(
            [
                (1, None),
                (2, ""),
                (None, "x"),
                (3, "\n"),
                (3, "\n"),
                (4, generate_text(100_000, 0)),
            ]
        )
    )
    scores = collect_tuples(score_quality(stats_df, model))
    assert len(scores) == 6 and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    single_class_model = train_quality_model(
        stats_df,
        labels([(1, 1), (2, None), (None, 0), (3, 0), (3, 1), (4, 7), (99, 0)]),
    )
    assert {
        score
        for _, score in collect_tuples(score_quality(stats_df, single_class_model))
    } == {1.0}


def test_handles_empty_input(statistics, model):
    empty_df = compute_text_statistics(documents([]))
    assert not collect_tuples(score_quality(empty_df, model))
    assert set(
        collect_by_doc_id(
            score_quality(statistics, train_quality_model(empty_df, labels([]))),
            "score",
        ).values()
    ) == {0.5}
