"""Test positive-unlabelled (PU) training of the toxicity model, which uses no labelled negatives."""

import random

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    make_corpus_df,
)
from tickloom.llm.toxicity import (
    SparseBinaryMatrix,
    minimise_risk,
    train_toxicity_model,
    with_toxicity,
)

# Made-up words used as placeholders for insults.
INSULTS = ["zorgle", "zorgled", "blarp", "quux", "wibnik"]


def sample(seed, count):
    """Generate texts where every fifth text is toxic."""
    rng = random.Random(seed)
    insults = ([] if i % 5 else rng.sample(INSULTS, 2) for i in range(count))
    return [
        " ".join([generate_text(rng.randint(5, 80), rng.random()), *words])
        for words in insults
    ]


def make_ids_df(doc_ids):
    return make_corpus_df(((doc_id,) for doc_id in doc_ids), "doc_id bigint")


@pytest.fixture(scope="module")
def model():
    return train_toxicity_model(
        documents(sample("train", 1000)), make_ids_df(range(0, 1000, 15)), prior=0.2
    )


def assert_classifies_unseen_texts(model):
    scores = collect_by_doc_id(
        with_toxicity(documents(sample("unseen", 300)), model), "score"
    )
    assert (
        sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())
        >= 294
    )


def test_classifies_unseen_texts_when_most_positives_are_unlabelled(model):
    assert_classifies_unseen_texts(model)


def test_block_averaged_weights_are_independent_of_partitioning():
    docs_df = documents(sample("train", 1000))
    positive_ids_df = make_ids_df(range(0, 1000, 5))
    model_a, model_b = (
        train_toxicity_model(
            docs_df.repartition(n), positive_ids_df, 0.2, 80, block_rows=300
        )
        for n in (2, 5)
    )
    assert_classifies_unseen_texts(model_a)
    assert model_a.weights == pytest.approx(model_b.weights)


def test_overfitting_does_not_drive_risk_far_below_zero():
    toxic = SparseBinaryMatrix(20, np.arange(20), np.arange(20))
    unlabelled = SparseBinaryMatrix(200, np.arange(20), np.arange(20))
    weights = minimise_risk(toxic, unlabelled, n_terms=20, prior=0.5, sparsity=0)
    toxic_loss, unlabelled_loss = (
        np.logaddexp(0, matrix.times(weights) + weights[-1]).mean()
        for matrix in (toxic, unlabelled)
    )
    assert unlabelled_loss - 0.5 * toxic_loss > -0.05


def test_handles_edge_case_rows(model):
    rows = [
        (1, None),
        (2, ""),
        (None, "BLARP, quux!"),
        (3, "?"),
        (3, "?"),
        (4, generate_text(100_000, 0) + " blarp zorgles"),
    ]
    scores = collect_tuples(
        with_toxicity(make_corpus_df(rows), model).select("doc_id", "score")
    )
    assert len(scores) == 6 and {
        doc_id for doc_id, score in scores if score >= 0.5
    } == {None, 4}
    trained_model = train_toxicity_model(
        make_corpus_df(rows), make_ids_df([1, 1, 3, None, 99]), prior=0.3
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(
            with_toxicity(make_corpus_df(rows), trained_model).select("score")
        )
    )


@pytest.mark.parametrize(
    ("texts", "confirmed", "prior"),
    [([], [0], 0.25), (["a"], [], 0.0), (["a"], [0], 1.0)],
)
def test_scores_fall_back_to_prior_with_degenerate_training_data(
    texts, confirmed, prior
):
    trained_model = train_toxicity_model(
        documents(texts), make_ids_df(confirmed), prior
    )
    assert collect_by_doc_id(
        with_toxicity(documents(["a", None]), trained_model), "score"
    ) == pytest.approx({0: prior, 1: prior})


def test_handles_empty_input(model):
    assert not collect_tuples(with_toxicity(documents([]), model))
