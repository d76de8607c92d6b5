"""Tests that lookup joins match plain joins and avoid partition skew on hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_results_equal,
    get_physical_plan,
    capture_shuffle_row_counts,
)
from tests.settings import session_settings
from tests.tables import create_df
from ticketloom.operators import sizes
from ticketloom.operators.joins import (
    LookupSkew,
    join_candidates,
    join_grouped_lookup,
    join_lookup,
)
from ticketloom.sources.parquet import read_source


def create_skewed_df(spark, num_rows, hot_key, id_col):
    """Create a DataFrame with ``hot_key`` in a third of rows and one of 1,000 keys in the rest."""
    rng = random.Random(num_rows)
    keys = [
        hot_key if i % 3 == 0 else f"k{rng.randrange(1000)}" for i in range(num_rows)
    ]
    return create_df(
        spark, f"key string, {id_col} int", list(zip(keys, range(num_rows)))
    )


def create_lookup_df(spark):
    return create_df(
        spark,
        "key string, value int",
        [(f"k{n}", n) for n in range(900)] + [(None, -1)],
    )


def get_max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot", ["k1", "absent", None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot):
    fact_df = create_skewed_df(spark, 6000, hot, "id")
    lookup_df = create_lookup_df(spark)
    plain_df = fact_df.join(lookup_df, "key", "left")
    salted_df = join_lookup(fact_df, lookup_df, ["key"], "id")
    assert_results_equal(salted_df, plain_df)
    assert (
        get_max_partition_share(plain_df)
        > 1 / 3
        > 0.22
        > get_max_partition_share(salted_df)
    )


@pytest.mark.parametrize("hot", ["k1", "absent", None])
def test_grouped_lookup_is_shuffled_once_and_avoids_skew(spark, as_if_large, hot):
    fact_df = create_skewed_df(spark, 6000, hot, "id")
    lookup_df = (
        create_lookup_df(spark).groupBy("key").agg(F.max("value").alias("value"))
    )
    joined_df = join_grouped_lookup(fact_df, lookup_df, "key", "id")
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        assert (
            get_max_partition_share(joined_df.filter("value IS NULL OR value >= 0"))
            < 0.22
        )
    assert sum(row_count >= 900 for row_count in shuffle_counts) == 2
    assert_results_equal(joined_df, fact_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_handles_skew_on_both_sides(spark, as_if_large, how):
    fact_df = create_skewed_df(spark, 90, "k1", "id")
    lookup_df = create_skewed_df(spark, 20, "k1", "value")
    joined_df = join_lookup(
        fact_df,
        lookup_df,
        ["key"],
        "id",
        how=how,
        repeats=LookupSkew(lookup_df, "value"),
    )
    assert_results_equal(joined_df, fact_df.join(lookup_df, "key", how))


def test_lookup_join_distributes_lookup_side_hot_key(spark, as_if_large):
    fact_df = create_lookup_df(spark)
    lookup_df = create_skewed_df(spark, 6000, "k1", "id")
    joined_df = join_lookup(
        fact_df, lookup_df, ["key"], "value", repeats=LookupSkew(lookup_df, "id")
    )
    assert_results_equal(joined_df, fact_df.join(lookup_df, "key", "left"))
    assert get_max_partition_share(joined_df) < 0.22


@pytest.mark.parametrize(
    "hot", [("k1", "k1"), ("k1", None), (None, "k1"), (None, None)]
)
def test_candidate_join_matches_plain_inner_join(spark, as_if_large, hot):
    left_df, right_df = (
        create_skewed_df(spark, num_rows, key, id_col).selectExpr(
            "nvl2(key, xxhash64(key), NULL) AS key", id_col
        )
        for num_rows, key, id_col in zip((300, 240), hot, ("id", "value"))
    )
    joined_df = join_candidates(left_df, right_df, "key", "id", "value")
    assert_results_equal(joined_df, left_df.join(right_df, "key").drop("key"))
    if all(hot):
        assert get_max_partition_share(joined_df) < 1 / 3


def test_lookup_is_broadcast_only_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizes, "TINY_BYTES", 0)
    fact_df = create_skewed_df(spark, 6000, None, "id")
    lookup_df = create_lookup_df(spark)
    lookup_bytes = sizes.input_bytes(lookup_df)
    for threshold, expect_shuffle in ((lookup_bytes, False), (lookup_bytes - 1, True)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            plan = get_physical_plan(join_lookup(fact_df, lookup_df, ["key"], "id"))
        assert ("hashpartitioning" in plan) == expect_shuffle


def test_input_bytes_counts_each_table_once(spark, small_source):
    investors_df, entities_df = (
        read_source(spark, small_source, t) for t in ("investors", "entities")
    )
    lookup_df = investors_df.union(investors_df).join(entities_df, "entity_id")
    assert sizes.input_bytes(lookup_df) == sizes.input_bytes(
        investors_df
    ) + sizes.input_bytes(entities_df)


def test_small_fact_table_prefilters_lookup_with_semi_join(spark, monkeypatch):
    monkeypatch.setattr(sizes, "TINY_BYTES", 0)
    fact_df = create_skewed_df(spark, 30, None, "id")
    lookup_df = create_lookup_df(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        joined_df = join_lookup(fact_df, lookup_df, ["key"], "id")
        assert "LeftSemi" in get_physical_plan(joined_df)
        assert_results_equal(joined_df, fact_df.join(lookup_df, "key", "left"))
