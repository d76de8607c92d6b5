"""Tests that prefilters keep every matching row and drop most others before a shuffle."""

from datetime import datetime

from tests.comparing import (
    assert_results_equal,
    capture_join_row_counts,
    collect_sorted_rows,
)
from tests.tables import create_df
from ticketloom.operators import sieves
from ticketloom.operators.temporal import as_of_join, holders_over_time


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(5000).selectExpr("int(id) AS id")
    filtered_df = df.filter(sieves.bloom_filter_predicate(df, keys_df))
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.count() < 5500


def test_frequent_key_predicate_selects_keys_above_threshold(spark):
    df = spark.range(100).selectExpr("greatest(id, 2) AS key")
    assert (
        collect_sorted_rows(df.filter(sieves.frequent_key_predicate(df, "key", 2)))
        == [(2,)] * 3
    )
    assert sieves.frequent_key_predicate(df, "key", 3) is None


def test_anti_join_is_exact_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieves, "_MAX_WORDS", 2)
    df = create_df(
        spark, "key int, value int", [(n // 2 or None, n) for n in range(600)]
    )
    keys_df = create_df(spark, "key int", [(n or None,) for n in range(0, 300, 3)])
    assert_results_equal(
        sieves.anti_join_keys(df, keys_df), df.join(keys_df, "key", "left_anti")
    )


def test_as_of_join_with_short_histories_joins_non_null_keys_once(spark):
    start, during, end = (datetime(2026, month, 1) for month in (1, 2, 3))
    ddl = "key string, holder int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    intervals_df = create_df(spark, ddl, [(f"k{n}", n, start, end) for n in range(50)])
    fact_rows = [("k1", start), ("k2", during), ("k3", end), *[(None, during)] * 20]
    fact_df = create_df(spark, "k string, t timestamp_ntz", fact_rows)
    with capture_join_row_counts(spark) as join_counts:
        joined_df = as_of_join(
            fact_df, holders_over_time(intervals_df), "k", "t", "s", spread_by="t"
        )
        actual = collect_sorted_rows(joined_df.selectExpr("k", "s.holders", "s.lowest"))
    assert actual == [
        ("k1", 1, 1),
        ("k2", 1, 2),
        ("k3", 0, None),
        *[(None, None, None)] * 20,
    ]
    assert join_counts == [3]
