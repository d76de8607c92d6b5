"""Tests for scalar expressions, using Python string and datetime operations as the reference."""

import sys
import unicodedata
from datetime import datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.tables import at, create_df, collect_records
from ticketloom.functions import clock, names, text
from ticketloom.functions.expressions import text_literal

SPACE_SEPARATORS = "".join(
    char
    for char in map(chr, range(sys.maxunicode))
    if unicodedata.category(char) == "Zs"
)
TIMES = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, schema, rows):
    result_df = create_df(spark, schema, rows).selectExpr(f"{expression} AS result")
    return [row["result"] for row in collect_records(result_df)]


def evaluate_on_strings(spark, build_expr, values):
    return evaluate_expression(
        spark, build_expr("a"), "a string", [(value,) for value in values]
    )


@few_examples
@given(
    st.lists(st.text(SPACE_SEPARATORS + "\t\n\N{ZERO WIDTH SPACE}aZÉİ😀"), min_size=20)
)
@example(
    [f"{space}A b{space}" for space in SPACE_SEPARATORS]
    + ["ΟΔΥΣΣΕΥΣ ", " \tA", "  ", ""]
)
def test_normalisation_trims_space_separators_and_lowercases(spark, values):
    expected = [value.strip(SPACE_SEPARATORS).lower() for value in values]
    assert evaluate_on_strings(spark, text.normalised, values) == expected


@few_examples
@given(st.lists(st.tuples(TIMES, TIMES), min_size=20))
@example([(at("2024-03-31 00:59"), at("2024-03-31 01:01"))])
@example([(at("2024-10-27 02:00"), at("2024-10-27"))])
def test_hour_boundary_count_ignores_session_time_zone(spark, pairs):
    def trunc_hour(timestamp):
        return timestamp.replace(minute=0, second=0, microsecond=0)

    expected = [(trunc_hour(b) - trunc_hour(a)) // timedelta(hours=1) for a, b in pairs]
    expr = clock.hour_boundaries_between("a", "b")
    assert (
        evaluate_expression(spark, expr, "a timestamp_ntz, b timestamp_ntz", pairs)
        == expected
    )


@few_examples
@given(
    st.lists(st.text("ab.\\E\n😀", max_size=2), unique=True),
    st.lists(st.text("ab.\\E\n😀", max_size=5), min_size=30),
)
@example(["b", "ab", "a", ""], ["ab", "a", "x", ""])
def test_keyword_order_takes_precedence_over_match_position(spark, keywords, values):
    mapping = {keyword: str(index) for index, keyword in enumerate(keywords)}
    expected = [
        next((mapping[k] for k in keywords if k in value), None) for value in values
    ]
    assert (
        evaluate_on_strings(spark, lambda a: text.map_first_keyword(a, mapping), values)
        == expected
    )


@pytest.mark.parametrize(
    "value", ["", "it's", "\\", "${spark.app.name}", "x' OR '1", "😀\n"]
)
def test_text_literal_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {text_literal(value)}").first()[0] == value


def test_domain_match_excludes_subdomains_and_lookalikes(spark):
    emails = ["a@staff.test", "a@it.staff.test", "a@staffxtest", "staff.test", None]
    actual = evaluate_on_strings(
        spark, lambda a: text.in_domains(a, ["Staff.Test"]), emails
    )
    assert actual == [True, False, False, False, None]


def test_topics_are_distinct_trimmed_and_not_empty(spark):
    assert evaluate_on_strings(spark, text.topics, ["a, b,,a ,A", "", None]) == [
        ["a", "b", "A"],
        [],
        None,
    ]
    assert evaluate_on_strings(spark, text.main_topic, [" a ,b", ",b", None]) == [
        "a",
        None,
        None,
    ]


def test_names_are_normalised_and_tokenised(spark):
    variants = ["dr. zoë lund", "lund, zoe\N{COMBINING DIAERESIS}", "ms zoe  lund"]
    assert (
        evaluate_on_strings(spark, names.name_words, variants) == [["zoe", "lund"]] * 3
    )
    partial_names = ["z. lund", "lund family"]
    assert evaluate_on_strings(spark, names.name_words, partial_names) == [
        ["z", "lund"],
        ["lund"],
    ]
