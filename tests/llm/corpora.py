"""Helpers for building small test corpora and inspecting operator results and query plans."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_tuples

TEXTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "band block cell component copies count draw held host key label lane length level lang_pred name node offset path "
    "pick position record root row rule score set_id shard size slot start statistics target tile weight words a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus DataFrame from ``texts`` with sequential ids starting at 0."""
    return make_corpus_df(enumerate(texts))


def make_corpus_df(rows: Iterable[tuple], schema: str = TEXTS_SCHEMA) -> DataFrame:
    """Build a DataFrame with extra columns to check that operators handle column name collisions."""
    return with_conflicting_columns(make_df(schema, rows))


def make_unique_words(count: int, seed: object) -> list[str]:
    """Generate seeded random words that are effectively unique."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(count)
    ]


def generate_text(
    words: int, seed: object, syllables: str = "the an of ing er st on ly"
) -> str:
    """Generate sentences in a synthetic language built from ``syllables``."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def collect_by_doc_id(result: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to a column value, or to a tuple for multiple columns. Assert that the ids are unique."""
    rows = collect_tuples(result.select("doc_id", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def has_python_operator(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
