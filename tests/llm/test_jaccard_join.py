"""Test that the signature join finds exactly the same similar pairs as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_unique_words,
    make_corpus_df,
)
from tickloom.llm.components import STAR_EDGES_SCHEMA, connected_components
from tickloom.llm.corpus import BROADCAST_ROWS_SETTING
from tickloom.llm.jaccard_join import (
    BLOCK_SHINGLES_SETTING,
    find_similar_pairs,
    find_near_duplicates,
)
from tickloom.llm.partenum import PartEnum
from tickloom.llm.shingles import find_candidates

# Simulate a corpus that is too large for a single task or a broadcast join.
LARGE_SCALE_CONF = {
    BLOCK_SHINGLES_SETTING: "4000",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_shingles(text, words):
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + words])
        for i in range(max(len(tokens) - words, 0) + 1)
        if tokens
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (i, j, Fraction(len(a & b), len(a | b) or 1))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return [
        (i, j, float(jaccard))
        for i, j, jaccard in pairs
        if jaccard >= Fraction(str(threshold))
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right, *_ in edges:
        low, high = sorted([roots[left], roots[right]])
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low != high
            else roots
        )
    return roots


def generate_near_duplicates(seed):
    """Generate texts through successive small edits, so that many pairs are close to any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (2, 9, 14, 25, 60, 61, 150):
        variants = [make_unique_words(size, (seed, size))]
        for i in range(35):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = make_unique_words(
                rng.randint(0, 1 + size // 12), (size, i)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([50, 70, 80, 85, 95]),
    st.sampled_from([(3, 1), (1, 0), (5, 2)]),
    st.integers(2, 900),
    st.data(),
)
def test_sets_at_threshold_share_required_signatures(
    threshold_pct, scheme_args, union_size, data
):
    scheme = PartEnum(threshold_pct / 100, *scheme_args)
    diff_size = union_size * (100 - threshold_pct) // 100
    n_left_only = data.draw(st.integers(0, diff_size))
    elements = np.random.PCG64(data.draw(st.integers(0, 99))).random_raw(union_size)
    left = np.sort(elements[: union_size - diff_size + n_left_only])
    right = np.sort(elements[n_left_only:])
    min_matches = [dict(scheme.bands(len(side))) for side in (left, right)]

    def matches_in_band(band):
        n_shared = np.sum(
            scheme.signatures(left, band) == scheme.signatures(right, band)
        )
        return (
            n_shared >= max(side[band] for side in min_matches)
            and min(side[band] for side in min_matches) > 0
        )

    assert not diff_size or any(
        map(matches_in_band, min_matches[0].keys() & min_matches[1].keys())
    )


@pytest.mark.parametrize(
    ("words", "threshold", "session"),
    [(4, 0.85, {}), (5, 0.8, LARGE_SCALE_CONF), (1, 0.6, LARGE_SCALE_CONF)],
)
def test_components_match_brute_force(configure, words, threshold, session):
    configure(session)
    texts = generate_near_duplicates(words)
    sets = [make_shingles(text, words) for text in texts]
    roots = find_component_roots(
        range(len(sets)), brute_force_similar_pairs(sets, threshold)
    )
    assert_rows_equal(
        find_near_duplicates(documents(texts), words, threshold),
        [(i, len(sets[i]), roots[i]) for i in roots],
    )


def test_pairs_and_degrees_match_brute_force(configure):
    configure(LARGE_SCALE_CONF)
    texts = generate_near_duplicates("pairs")
    sets = [make_shingles(text, 5) for text in texts]
    edges = brute_force_similar_pairs(sets, 0.8)
    set_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    members, pairs = find_similar_pairs(documents(texts))
    assert_rows_equal(
        pairs,
        [
            (i, j, jaccard)
            for i, j, jaccard in edges
            if (set_ids[i], set_ids[j]) == (i, j)
        ],
    )
    degrees = [sum(i in edge[:2] for edge in edges) for i in range(len(sets))]
    assert_rows_equal(members, zip(range(len(sets)), map(len, sets), set_ids, degrees))


def test_shared_passage_and_exact_duplicates_produce_few_candidates():
    texts = [
        " ".join(
            make_unique_words(60, "passage") + make_unique_words(140, doc_id % 300)
        )
        for doc_id in range(600)
    ]
    assert find_candidates(documents(texts), 5, PartEnum(0.8)).sets.count() < 5


def test_edge_case_rows_and_threshold_boundary():
    long_text = " ".join(make_unique_words(100_000, "long"))
    words = make_unique_words(23, "tie")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (5, " A\x0bB "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, f"{long_text} end"),
        (-9, long_text),
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
    ]
    rows += [(12, " ".join(words[4:]))]
    assert collect_by_doc_id(
        find_near_duplicates(make_corpus_df(rows), 4, 0.85),
        "n_shingles",
        "component_id",
    ) == {
        **{1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 7)},
        **{8: (99_998, -9), -9: (99_997, -9), 10: (20, 10), 11: (17, 10), 12: (16, 12)},
    }


def test_empty_input():
    assert find_near_duplicates(documents([])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(documents([])))


def test_connected_components_on_long_paths_and_star_graph(configure):
    configure(LARGE_SCALE_CONF)
    shuffled = random.Random(8).sample(range(200), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(200, 400)),
        *((900, n) for n in range(500, 700)),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(
        make_df(STAR_EDGES_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    )
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
