"""Test that deduplication by block-based content keys matches direct text comparison."""

import random

from tests.compare import assert_rows_equal
from tests.llm.corpora import collect_by_doc_id, documents, make_corpus_df
from tickloom.llm.exact_dedup import find_exact_duplicates, assign_content_keys


def test_content_keys_are_equal_iff_texts_are_equal(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a\0é", [6, 1, 1], k=rng.randrange(12))) for _ in range(600)
    ]
    content_keys = collect_by_doc_id(
        assign_content_keys(documents(texts), block_bytes=2), "level", "name"
    )
    pairs = {(text, content_keys[doc_id]) for doc_id, text in enumerate(texts)}
    assert len(pairs) == len(set(texts)) == len(set(content_keys.values())) < len(texts)


def test_keeps_largest_id_regardless_of_group_size():
    texts = ["common" if doc_id % 3 else f"own {doc_id}" for doc_id in range(900)]
    expected = [
        (n, 899, 600, n == 899) if n % 3 else (n, n, 1, True) for n in range(900)
    ]
    assert_rows_equal(find_exact_duplicates(documents(texts), block_bytes=4), expected)


def test_edge_case_rows():
    long_text = "long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "A"),
        (-6, "a"),
        (-6, None),
    ]
    rows += [(7, long_text + "x"), (8, long_text + "y"), (9, long_text + "x")]
    result = find_exact_duplicates(make_corpus_df(rows), block_bytes=1 << 19)
    assert collect_by_doc_id(result, "keep_id", "group_size") == {
        **dict.fromkeys([1, 2], (2, 2)),
        **dict.fromkeys([4, -6], (4, 2)),
        **dict.fromkeys([7, 9], (9, 2)),
        **{doc_id: (doc_id, 1) for doc_id in (3, 5, 8)},
    }


def test_empty_input():
    assert find_exact_duplicates(documents([])).isEmpty()
