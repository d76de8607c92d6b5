"""Common DataFrame transformations shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns

# Rows are replicated in blocks to keep array sizes bounded for any number of copies.
_COPIES_PER_BLOCK = 65_536


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given SQL order.

    Spark reduces each input partition to one row per key before the shuffle, so a hot key
    contributes at most one row per partition.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        df.withColumn("_place", F.expr(row_number_expr))
        .filter("_place = 1")
        .drop("_place")
    )


def checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows as a numeric string."""
    return str(
        df.selectExpr("sum(xxhash64(to_json(struct(*)))::DECIMAL(20))").first()[0]
    )


def top_n_with_rank(
    df: DataFrame, order: Sequence[Column], size: int, rank_col: str
) -> DataFrame:
    """Return the top ``size`` rows, ranked from 1. Only those rows go to a single partition."""
    top_rows = df.orderBy(*order).limit(size)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in column ``copies`` (at least 1), then drop that column."""
    block_size_expr = f"least({copies} - _done, {_COPIES_PER_BLOCK})"
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, {copies} - 1, {_COPIES_PER_BLOCK})) AS _done"
        )
        .selectExpr(
            "*", f"explode(array_repeat(true, int({block_size_expr}))) AS _copy"
        )
        .drop(copies, "_done", "_copy")
    )


def with_global_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
    """Add aggregates over the whole DataFrame as columns on every row. The input is read twice."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in aggregates.items()
    )
    global_aggregates = df.agg(F.expr(f"struct({fields})")).scalar()
    return df.withColumn("_overall", global_aggregates).selectExpr(
        *df.columns, "_overall.*"
    )


def with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Aggregate over the cube of ``dimensions``, which maps short names to columns.

    ``grain`` holds the grouped dimensions' short names joined by ``_``, or ``all`` for the grand
    total. It distinguishes a subtotal from a group whose value is null.
    """
    grain_parts = [
        f"if(grouping({column}) = 0, '{name}', NULL)"
        for name, column in dimensions.items()
    ]
    grain = f"coalesce(nullif(concat_ws('_', {', '.join(grain_parts)}), ''), 'all')"
    totals = df.cube(*dimensions.values()).agg(
        *aliased_columns(grain=grain, **aggregates)
    )
    return totals.selectExpr("grain", *dimensions.values(), *aggregates)
