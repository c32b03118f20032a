"""Test that the range join selects the same URL rule as a brute-force search."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import make_corpus_df
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules


def run_url_filter(pages, rules=URL_RULES, default=ALLOW):
    rules_df = make_corpus_df(rules, "host string, path string, verdict string")
    return apply_url_rules(
        make_corpus_df(pages, "page_id bigint, url string"), rules_df, default
    )


@pytest.mark.parametrize("partitions", [1, 23])
def test_matches_brute_force_reference(configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rng = random.Random(partitions)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("x/\U0010ffff", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = {
        generate_host_and_path(3, 4): rng.choice([ALLOW, BLOCK]) for _ in range(120)
    }
    url_parts = [generate_host_and_path(4, 6) for _ in range(1000)] + [
        ("ab.a", "/x/x")
    ] * 500

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return longest_rule and "".join(longest_rule), rules.get(longest_rule, ALLOW)

    pages = enumerate(f"https://{host}{path}?q" for host, path in url_parts)
    verdicts_df = run_url_filter(
        pages, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    assert_rows_equal(
        verdicts_df,
        [
            (page_id, *page, *find_longest_match(*page))
            for page_id, page in enumerate(url_parts)
        ],
    )


def test_example_urls_get_expected_verdicts():
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/de/#top": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://example.com/de/": (
            "example.net",
            "",
            None,
            ALLOW,
        ),
        "http://example.net:8080/": ("example.net:8080", "/", None, ALLOW),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
    }
    assert_rows_equal(
        run_url_filter(enumerate(cases)),
        [(page_id, *row) for page_id, row in enumerate(cases.values())],
    )


def test_handles_edge_case_rows():
    url = "http://example.org/"
    long_path = "/" + "x" * 500_000
    pages = [
        (1, None),
        (1, None),
        (2, ""),
        (None, url),
        (3, url),
        (3, url),
        (4, f"http://example.org{long_path}"),
    ]
    rules = [
        ("ORG", None, ALLOW),
        ("org", "", BLOCK),
        (None, "/", ALLOW),
        ("", "", BLOCK),
        ("org", "/", None),
    ]
    unmatched = ("", "", None, ALLOW)
    blocked = ("example.org", "/", "org", BLOCK)
    expected = [
        (1, *unmatched),
        (1, *unmatched),
        (2, *unmatched),
        (None, *blocked),
        (3, *blocked),
        (3, *blocked),
    ]
    assert_rows_equal(
        run_url_filter(pages, rules),
        [*expected, (4, "example.org", long_path, "org", BLOCK)],
    )


def test_handles_empty_input():
    assert run_url_filter([]).isEmpty()
    assert_rows_equal(
        run_url_filter([(1, "http://example.org/")], [], BLOCK),
        [(1, "example.org", "/", None, BLOCK)],
    )
