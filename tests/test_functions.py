"""Tests for column expressions. The malformed JSON and timestamp strings are synthetic test data."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import collect_tuples
from tests.odd_tables import BAD_TIMES, NON_OBJECT_JSON
from tickloom.functions import documents, moments, numbers, times


def evaluate_expression(expression, data_type, values):
    return [
        row[0]
        for row in collect_tuples(
            make_df(f"x {data_type}", [(value,) for value in values]).select(expression)
        )
    ]


def read_field(expression, values):
    json_df = make_df("text string", [(f'{{"x": {value}}}',) for value in values])
    return [
        row[0]
        for row in collect_tuples(
            documents.with_parsed_json(json_df, "text").select(expression)
        )
    ]


def test_parse_time_accepts_only_wire_format():
    valid = [
        "2024-03-06T00:00:01",
        "2024-03-06T00:00:01.5",
        "2024-02-29T23:59:59.000001",
    ]
    assert evaluate_expression(times.parse_time("x"), "string", valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    assert set(
        evaluate_expression(
            times.parse_time("x"), "string", [*BAD_TIMES, "0000-01-01T00:00:00"]
        )
    ) == {None}


def test_format_time_omits_zero_fractional_seconds():
    formatted = evaluate_expression(
        times.format_time("x"), "timestamp", [at(1), at(1.25)]
    )
    assert formatted == ["2024-03-06T00:00:01", "2024-03-06T00:00:01.250000"]


def test_floor_time_rounds_down_before_epoch():
    floored = evaluate_expression(
        times.floor_time("x", timedelta(minutes=5)),
        "timestamp",
        [datetime(1969, 12, 31, 23, 59)],
    )
    assert floored == [datetime(1969, 12, 31, 23, 55)]


def test_elapsed_millis_returns_non_negative_integers():
    elapsed = times.elapsed_millis("x", times.timestamp_literal(at(10)))
    assert evaluate_expression(
        elapsed, "timestamp", [at(8.5), at(9.9981), at(11), None]
    ) == [1500, 1, 0, 0]


def test_is_finite_excludes_null_nan_and_infinities():
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(numbers.is_finite("x"), "double", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_constant_values_have_zero_variance_across_partitions(spark):
    constant_df = (
        spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x")).checkpoint()
    )
    assert collect_tuples(
        constant_df.agg(numbers.stable_mean("x"), numbers.sample_variance("x"))
    ) == [(0.1, 0.0)]


def test_merge_moments():
    pairs = [
        ((4, 2.5, 1.25), (2, 5.5, 0.25)),
        (None, (2, 1.0, 3.0)),
        ((0, 9.0, 9.0), None),
    ]
    pairs_df = make_df(f"a {moments.MOMENTS_TYPE}, b {moments.MOMENTS_TYPE}", pairs)
    merged_df = pairs_df.select(moments.merge_moments("a", "b").alias("m"))
    assert collect_tuples(merged_df.select("m.*")) == [
        (6, 3.5, pytest.approx(35 / 12)),
        (2, 1.0, 3.0),
        (0, 9.0, 9.0),
    ]


@pytest.mark.parametrize("fields", [None, "a variant"])
def test_json_document_must_be_a_single_object(fields):
    valid = ["{}", ' {"a": NaN}\n', '{"a": 1, "a": 2}', '{"b": [{"a": null}]}']
    invalid = [*NON_OBJECT_JSON, '{"a": 1', '{"a": 1,}', '{"a": 01}', '{"b": "\\q"}']
    parsed_df = documents.with_parsed_json(
        make_df("text string", [(text,) for text in valid + invalid]), "text", fields
    )
    assert collect_tuples(
        parsed_df.filter(F.col("document").isNotNull()).select("text")
    ) == [(text,) for text in valid]


def test_numeric_parsing_rejects_non_numeric_and_non_finite_values():
    values = [
        "1",
        "-2.5",
        "1e2",
        '"3"',
        "true",
        "null",
        "NaN",
        "-Infinity",
        "1e999",
        "[1]",
    ]
    variant_col = documents.get_variant("document", "x")
    assert (
        read_field(documents.as_number(variant_col), values)
        == [1.0, -2.5, 100.0] + [None] * 7
    )
    assert read_field(documents.as_integer(variant_col), values) == [1] + [None] * 9


def test_as_amount_accepts_decimal_strings():
    values = [
        "1.5",
        '" -1.5e1 "',
        '"+.5"',
        '"1,5"',
        '"1d"',
        '"0x10"',
        '"NaN"',
        '""',
        "true",
    ]
    assert (
        read_field(documents.as_amount(documents.get_text("document", "x")), values)
        == [1.5, -15.0, 0.5] + [None] * 6
    )
