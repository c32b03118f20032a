"""Strict parsing of JSON documents.

Values are parsed into variants rather than typed columns. A variant preserves its JSON type, so the number
``1.5`` differs from the string ``"1.5"``, and one invalid field does not affect the others.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import optimizer_barrier
from tickloom.functions.numbers import finite_or_null

DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Randomised so that a sender cannot inject the sentinel to terminate a document early.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Infinity aliases that Spark's parser also accepts as numbers. They are harmless inside JSON strings.
_INFINITY_ALIAS_PATTERN = r"INF|\+Infinity"
_JSON_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'


def with_parsed_json(
    df: DataFrame, json_column: str, fields: str | None = None
) -> DataFrame:
    """Parse ``json_column`` once into ``document``, which is null unless the input is exactly one complete JSON object.

    Unquoted ``NaN`` and ``Infinity`` count as numbers. The document is a variant by default. If ``fields``
    declares the top-level fields to read, it is a struct of just those, which is faster. Declare each field
    as ``variant``, or as ``string`` to read any value as text.
    """
    body = F.col(json_column)
    has_inf_alias = body.contains("INF") | body.contains("+Infinity")
    is_candidate = body.rlike(r"^\s*\{") & ~(
        has_inf_alias
        & F.regexp_replace(body, _JSON_STRING_PATTERN, "").rlike(
            _INFINITY_ALIAS_PATTERN
        )
    )
    # Spark's parser stops after the first value and ignores the rest. Wrapping the input in an array
    # that ends with a sentinel exposes invalid trailing content.
    wrapped_json = F.when(
        is_candidate,
        F.concat(F.lit("["), json_column, F.lit(f',{{"{_END_SENTINEL}":0}}]')),
    )
    element_type = f"struct<{fields}, {_END_SENTINEL} string>" if fields else "variant"
    parsed = df.withColumn(
        "document",
        optimizer_barrier(
            F.from_json(
                wrapped_json, f"array<{element_type}>", {"allowSingleQuotes": "false"}
            )
        ),
    )
    trailer = F.get("document", 1)
    sentinel = trailer[_END_SENTINEL] if fields else get_variant(trailer, _END_SENTINEL)
    return parsed.withColumn(
        "document", F.when(sentinel.isNotNull(), F.get("document", 0))
    )


def get_variant(document: Column | str, path: str) -> Column:
    """Return the variant at a case-sensitive dotted ``path``, or null if it is missing."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def get_text(document: Column | str, path: str) -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or JSON null."""
    return F.try_variant_get(document, f"$.{path}", "string")


def is_present(value: Column) -> Column:
    """Check whether a variant is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number. Anything else, including strings and booleans, is null."""
    is_number = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, finite_or_null(value.try_cast("double")))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_amount(text: Column) -> Column:
    """Parse the text of a JSON number or decimal string as a double; return null if it is invalid or not finite."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def members(value: Column) -> Column:
    """Return a JSON object's members as an array of ``(key, value)``, or null for any other variant."""
    return F.map_entries(value.try_cast("map<string,variant>"))
