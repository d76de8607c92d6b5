"""Bloom filters for pruning rows by key before a shuffle.

A Bloom filter predicate is true for every row with a matching key, plus a few false positives. It
is never null and gives the same result for all rows of a key. The bitmap size is capped, so very
large key sets raise the false positive rate. This costs time but never drops a matching row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.sizes import broadcast_limit, input_bytes
from ticketloom.sources.scratch import written

_CELLS_PER_PAGE = 2**14

# Bitmap sizing: bits per key, and the minimum and maximum number of 64-bit words.
_BITS_PER_KEY = 32
_MIN_WORDS = 2**10
_MAX_WORDS = 2**21


def bloom_filter_predicate(rows: DataFrame, keys: DataFrame) -> Column:
    """Build a Bloom filter predicate for ``rows`` matching ``keys`` on its columns. Reads keys twice."""
    cast_keys = (
        F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    )
    return _bloom_might_contain(
        keys.dropna().select(F.xxhash64(*cast_keys)), F.xxhash64(*keys.columns)
    )


def frequent_key_predicate(rows: DataFrame, key: str, threshold: int) -> Column | None:
    """Build a Bloom filter predicate for keys with over ``threshold`` rows, or None if there are none."""
    key_hash = F.xxhash64(key)
    counts = rows.groupBy(key_hash.alias("hash")).count()
    frequent_hashes = written(counts.filter(f"count > {threshold}").select("hash"))
    return (
        None
        if frequent_hashes.isEmpty()
        else _bloom_might_contain(frequent_hashes, key_hash)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most ``rows`` with no match in ``keys``, if joining the two would require a shuffle."""
    return (
        rows.filter(bloom_filter_predicate(rows, keys))
        if _exceed_broadcast_limit(rows, keys)
        else rows
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on the columns of ``keys``, avoiding a shuffle for most unmatched rows."""

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(keys, keys.columns, "left_anti")

    if not _exceed_broadcast_limit(rows, keys):
        return anti_join(rows)
    might_match = bloom_filter_predicate(rows, keys)
    return anti_join(rows.filter(might_match)).unionByName(rows.filter(~might_match))


def aggregate_cells_to_array(rows: DataFrame, cells: int, agg_expr: str) -> DataFrame:
    """Evaluate ``agg_expr`` per ``cell``, from 0 to ``cells - 1``, into a single array.

    Every cell is padded with one extra row whose other columns are null.
    """

    def collect_sorted(key: str, value: str) -> str:
        return f"sort_array(collect_list(struct({key}, {value}))).{value}"

    all_cells = rows.sparkSession.range(cells).toDF("cell")
    return (
        rows.unionByName(all_cells, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*aliased_columns(value=agg_expr))
        .groupBy(*aliased_columns(page=f"cell DIV {_CELLS_PER_PAGE}"))
        .agg(*aliased_columns(cells=collect_sorted("cell", "value")))
        .agg(*aliased_columns(cells=f"flatten({collect_sorted('page', 'cells')})"))
    )


def _exceed_broadcast_limit(*dfs: DataFrame) -> bool:
    return all(input_bytes(df) > broadcast_limit(df) for df in dfs)


def _bloom_might_contain(hashes: DataFrame, probe_hash: Column) -> Column:
    """Test ``probe_hash`` against a Bloom filter of ``hashes``. Each hash sets two bits of one word."""
    hashes = hashes.toDF("hash")
    (distinct_count,) = hashes.agg(F.approx_count_distinct("hash")).first()
    num_words = min(max(distinct_count * _BITS_PER_KEY // 64, _MIN_WORDS), _MAX_WORDS)

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 12), F.lit(num_words)).alias("cell")

    def bit_mask(value: Column) -> Column:
        first_bit, second_bit = (
            F.call_function("shiftleft", F.expr("1L"), part.bitwiseAND(63).cast("int"))
            for part in (value, F.shiftright(value, 6))
        )
        return first_bit.bitwiseOR(second_bit).alias("bits")

    masks = hashes.select(word_index(F.col("hash")), bit_mask(F.col("hash")))
    unset_bits = written(
        aggregate_cells_to_array(masks, num_words, "~coalesce(bit_or(bits), 0L)")
    ).scalar()
    return (
        F.get(unset_bits, word_index(probe_hash).cast("int"))
        .bitwiseAND(bit_mask(probe_hash))
        .eqNullSafe(0)
    )
