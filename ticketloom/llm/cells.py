"""Aggregate a large table into a bounded array of hash buckets that any expression can index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.steps import stored
from ticketloom.operators.sieves import aggregate_cells_to_array

# Bitmap filter sizing: bits per key, and the maximum number of 64-bit words.
_BITS_PER_KEY, _MAX_FILTER_WORDS = 32, 2**21


def cell_array(df: DataFrame, num_cells: int, agg_expr: str) -> Column:
    """Materialize ``aggregate_cells_to_array`` once and return it as a scalar subquery."""
    return stored(aggregate_cells_to_array(df, num_cells, agg_expr)).scalar()


def join_with_bitmap_filter(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join with a materialized ``small_df``, pre-filtering ``large_df`` by join key.

    A hashed bitmap of the keys drops most unmatched rows, so they do not need to be shuffled.
    """
    num_words = min(small_df.count() * _BITS_PER_KEY // 64 + 1, _MAX_FILTER_WORDS)
    cell_expr = f"pmod(shiftright(xxhash64({join_key}), 6), {num_words})"
    bit_expr = f"shiftleft(1L, int(xxhash64({join_key}) & 63))"
    bitmap = cell_array(
        small_df.select(*aliased_columns(cell=cell_expr, bit=bit_expr)),
        num_words,
        "bit_or(bit)",
    )
    return large_df.filter(
        F.get(bitmap, F.expr(cell_expr)).bitwiseAND(F.expr(bit_expr)) != 0
    ).join(small_df, join_key)
