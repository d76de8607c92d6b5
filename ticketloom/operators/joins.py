"""Skew-resistant equi-joins.

A lookup with small inputs is broadcast, so the facts are never shuffled. Larger lookups use a
shuffle join with hot keys salted: their rows are distributed across several salts, and the other
side's rows are replicated once per salt. Null keys are salted too.

Adaptive query execution alone does not cover this. It starts shuffling the facts before it learns
that the lookup is small, and it cannot split a join whose lookup was just grouped by the join key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.rows import union_by_name
from ticketloom.operators.sizes import (
    broadcast_limit,
    input_bytes,
    input_sizes,
    shuffle_partitions,
)
from ticketloom.sources.scratch import written

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the result.
PROFILE_FRACTION = 0.01

# Each salt of a hot key gets about a quarter of an average partition's rows.
_SALTS_PER_PARTITION = 4


class LookupSkew(NamedTuple):
    """Salting configuration for a lookup that may have very many rows per key.

    Attributes:
        profile: a cheap-to-compute DataFrame containing only keys present in the lookup, with a
            similar distribution.
        spread_by: SQL expressions that distinguish lookup rows with the same key.
    """

    profile: DataFrame
    spread_by: str


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    *,
    how: str = "left",
    profile: DataFrame | None = None,
    repeats: LookupSkew | None = None,
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)`` with skew handling. ``how`` is "left" or "inner".

    Args:
        lookup: a DataFrame no larger than its source tables.
        spread_by: SQL expressions that distinguish facts with the same key. Salts are a hash of
            these, so a retried task sends every row to the same partition.
        profile: a DataFrame to sample instead of ``facts``, containing all their keys with a
            similar distribution. If omitted, facts that come from a join are materialized to avoid
            computing them twice.
        repeats: salting configuration for a lookup that may itself have hot keys.
    """
    keys = list(keys)
    lookup_bytes = input_bytes(lookup)
    if lookup_bytes <= broadcast_limit(lookup):
        return facts.join(F.broadcast(lookup), keys, how)

    facts, lookup, profile = _prepare_shuffle_join(facts, lookup, keys, profile)
    hot_fact_keys = _hot_key_salt_counts(profile, keys)
    left = _spread(facts, hot_fact_keys, keys, spread_by, "_salt")
    right = _copy(lookup, hot_fact_keys, keys, "_salt").selectExpr(
        "* EXCEPT (_salts)", "true AS _met"
    )
    join_keys = [*keys, "_salt"]

    hot_lookup_keys = _hot_key_salt_counts(repeats.profile, keys) if repeats else None
    if hot_lookup_keys is not None:
        left = _copy(left, hot_lookup_keys, keys, "_slice")
        right = _spread(right, hot_lookup_keys, keys, repeats.spread_by, "_slice")
        join_keys.append("_slice")

    joined = left.join(_hint_hash_join_if_small(right, lookup_bytes), join_keys, how)
    if hot_lookup_keys is not None:
        # A fact is replicated only if its key is in the lookup, so unmatched replicas can be dropped.
        joined = joined.filter("_met OR _salts = 1")
    return joined.drop("_salt", "_slice", "_salts", "_met")


def join_grouped_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``join_lookup`` on a lookup already grouped into a few rows per string ``key``.

    Salting would shuffle the lookup a second time. Instead, it keeps its partitioning and its
    hot-key rows are broadcast, so facts with those keys can go to any partition.
    """
    lookup_bytes = input_bytes(lookup)
    if lookup_bytes <= broadcast_limit(lookup) or dict(lookup.dtypes)[key] != "string":
        return join_lookup(facts, lookup, [key], spread_by, profile=profile)

    facts, lookup, profile = _prepare_shuffle_join(facts, lookup, [key], profile)
    fact_cols, lookup_cols = facts.drop(key).columns, lookup.drop(key).columns
    needs_lookup = F.col(key).isNotNull()
    if (hot_keys := _hot_key_salt_counts(profile, [key])) is not None:
        is_hot = F.col(key).isin([row[key] for row in hot_keys.collect()])
        hot_lookup = lookup.filter(is_hot).withColumnsRenamed(
            {name: f"_hot_{name}" for name in lookup_cols}
        )
        facts = facts.join(F.broadcast(hot_lookup), key, "left")
        lookup_cols = [
            f"coalesce(_hot_{name}, {name}) AS {name}" for name in lookup_cols
        ]
        needs_lookup &= ~is_hot

    left = facts.withColumn("_is_open", needs_lookup).selectExpr(
        f"* EXCEPT ({key})",
        f"if(_is_open, {key}, string(hash({spread_by}))) AS _route",
        f"if(_is_open, NULL, {key}) AS _settled_key",
    )
    right = _hint_hash_join_if_small(
        lookup.withColumnRenamed(key, "_key"), lookup_bytes
    )
    joined = left.join(right, F.expr("_route = _key AND _is_open"), "left")
    return joined.selectExpr(
        f"if(_is_open, _route, _settled_key) AS {key}", *fact_cols, *lookup_cols
    )


def join_sparse_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str, profile: DataFrame
) -> DataFrame:
    """Run ``join_grouped_lookup`` on a mostly null key, without shuffling the null-key facts.

    The facts are read twice, for null and non-null keys, which suits facts that come out of a
    shuffle: Spark reuses an exchange for all consumers that need the same rows and columns.
    Passing the key through a generator ensures this reuse by blocking predicate pushdown.
    """
    if input_bytes(lookup) <= broadcast_limit(lookup):
        return join_lookup(facts, lookup, [key], spread_by)
    key_struct = f"struct({key}, hash({spread_by}) AS _spread)"
    prepared_facts = facts.selectExpr(
        f"* EXCEPT ({key})", f"inline(array({key_struct}))"
    )
    non_null_facts = prepared_facts.filter(f"{key} IS NOT NULL")
    joined = join_grouped_lookup(non_null_facts, lookup, key, "_spread", profile)
    return union_by_name([prepared_facts.filter(f"{key} IS NULL"), joined]).drop(
        "_spread"
    )


def join_candidates(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread_by: str,
    right_spread_by: str,
) -> DataFrame:
    """Generate candidate pairs by inner-joining on a 64-bit hash that may be skewed on both sides.

    Salts are hashed into the key, since Spark uses radix sort for a single integer but comparison
    sort for multiple columns. Rows with different keys can therefore match on a rare hash
    collision, so callers must verify the pairs. ``key`` is dropped from the result.
    """
    if input_bytes(right) <= broadcast_limit(right):
        return left.join(F.broadcast(right), key).drop(key)

    hot_left = _hot_key_salt_counts(left, [key])
    hot_right = _hot_key_salt_counts(right, [key])
    salt_cols = []
    if hot_left is not None:
        left = _spread(left, hot_left, [key], left_spread_by, "_salt")
        right = _copy(right, hot_left, [key], "_salt").drop("_salts")
        salt_cols.append("_salt")
    if hot_right is not None:
        left = _copy(left, hot_right, [key], "_slice").drop("_salts")
        right = _spread(right, hot_right, [key], right_spread_by, "_slice")
        salt_cols.append("_slice")
    left, right = (
        side.withColumn(key, F.xxhash64(key, *salt_cols)).drop(*salt_cols)
        for side in (left.dropna(subset=key), right.dropna(subset=key))
    )
    return left.join(right, key).drop(key)


def find_hot_values(df: DataFrame, key: str, num_tasks: int) -> list:
    """Return the ``key`` values that would overload one of ``num_tasks`` tasks, at most a few per task."""
    hot_keys = _hot_key_salt_counts(df, [key], num_tasks)
    return [] if hot_keys is None else [row[key] for row in hot_keys.collect()]


def _prepare_shuffle_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], profile: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the facts, the lookup pruned to rows that can match, and the facts' profile."""
    if profile is None:
        facts = profile = written(facts) if len(input_sizes(facts)) > 1 else facts
    lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if input_bytes(profile) <= broadcast_limit(lookup):
        # Avoid shuffling the whole lookup for a small input, such as a streaming micro-batch.
        lookup = lookup.join(
            F.broadcast(profile.select(*keys).distinct()), keys, "left_semi"
        )
    return facts, lookup, profile


def _hint_hash_join_if_small(lookup: DataFrame, size: int) -> DataFrame:
    """Hint a shuffle hash join if partitions are small. It avoids sorting the facts but cannot spill."""
    fits_in_memory = size <= broadcast_limit(lookup) * shuffle_partitions(lookup)
    return lookup.hint("shuffle_hash") if fits_in_memory else lookup


def _hot_key_salt_counts(
    df: DataFrame, keys: list[str], num_tasks: int | None = None
) -> DataFrame | None:
    """Return keys that need multiple salts, with the count as ``_salts``, or None if there are none.

    Fewer than ``num_buckets`` keys can each hold more than ``1 / num_buckets`` of the rows. The
    result size is therefore bounded by the number of shuffle partitions, regardless of data volume.
    """
    num_buckets = _SALTS_PER_PARTITION * (num_tasks or shuffle_partitions(df))
    top_keys = (
        df.sample(PROFILE_FRACTION, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(*aliased_columns(_rows="count(*)"))
        .orderBy(F.desc("_rows"))
        .limit(num_buckets + 1)
    )
    counts = top_keys.toArrow()
    total = max(counts["_rows"].to_pylist(), default=0)
    if all(
        row_count * num_buckets <= total
        for row_count in counts.drop_null()["_rows"].to_pylist()
    ):
        return None
    return (
        df.sparkSession.createDataFrame(counts.drop_null(), top_keys.schema)
        .selectExpr(*keys, f"int(ceil(_rows * {num_buckets} / {total})) AS _salts")
        .filter("_salts > 1")
    )


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame | None, keys: list[str]
) -> DataFrame:
    if hot_keys is None:
        return df.selectExpr("*", "1 AS _salts")
    return df.join(F.broadcast(hot_keys), keys, "left").fillna(1, ["_salts"])


def _spread(
    df: DataFrame,
    hot_keys: DataFrame | None,
    keys: list[str],
    spread_by: str,
    salt_col: str,
) -> DataFrame:
    """Assign each row one of its key's salts. Null keys never match, so they can take any salt."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = (
        f"if({has_null_key}, hash({spread_by}), pmod(hash({spread_by}), _salts))"
    )
    return _with_salt_count(df, hot_keys, keys).selectExpr(
        "* EXCEPT (_salts)", f"{salt_expr} AS {salt_col}"
    )


def _copy(
    df: DataFrame, hot_keys: DataFrame | None, keys: list[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key.

    A generator is used even for a single salt. Spark would optimize a constant out of the join
    keys, which would send all null-key rows to one task.
    """
    explode_salts_expr = f"explode(sequence(0, _salts - 1)) AS {salt_col}"
    return _with_salt_count(df, hot_keys, keys).selectExpr("*", explode_salts_expr)
