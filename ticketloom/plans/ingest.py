"""Ingest CSV exports into typed warehouse tables and profile the stored data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.rows import union_by_name
from ticketloom.plans.together import parallel_map
from ticketloom.sources.csv_files import read_csv
from ticketloom.sources.csv_records import (
    accepted_records,
    records_for_table,
    rejected_records,
)
from ticketloom.sources.schemas import TIME_TYPES
from ticketloom.sources.warehouse import Warehouse

# Epoch seconds are grouped into buckets of 2 ** _SPAN_BITS, so each offset fits in two bytes.
_SPAN_BITS = 15


def load_csv_tables(
    location: str, tables: Sequence[str], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Load each CSV table from ``location`` into ``raw_<table>``, and return the stored tables."""

    def load_table(table: str) -> DataFrame:
        return warehouse.replace(
            f"raw_{table}", read_csv(warehouse.spark, location, table)
        )

    return dict(zip(tables, parallel_map(warehouse.spark, load_table, tables)))


def ingest_records(records: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    """Write valid records to ``ingested_<table>`` and rejected records to ``quarantine_<table>``."""
    outputs = [
        (f"ingested_{table}", accepted_records(records, table)),
        (f"quarantine_{table}", rejected_records(records_for_table(records, table))),
    ]
    return parallel_map(
        warehouse.spark, lambda output: warehouse.replace(*output), outputs
    )[0]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and character counts per column, in one scan per table."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_args = []
        for field in df.schema:
            stack_args.append(f"{len(column_metadata)}, string({field.name})")
            column_metadata.append(
                f"struct('{table}', '{field.name}', {field.dataType == StringType()})"
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) (place, value)"
            )
        )
    column_stats = (
        union_by_name(unpivoted_dfs)
        .groupBy("place", "value")
        .agg(*aliased_columns(holders="count(*)"))
        .groupBy("place")
        .agg(
            *aliased_columns(
                row_count="sum(holders)",
                null_count="sum(if(value IS NULL, holders, 0))",
                distinct_values="count(value)",
                chars="sum(length(value) * holders)",
            )
        )
    )
    metadata_df = column_stats.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(column_metadata)})) (place, c)"
    )
    return (
        metadata_df.join(column_stats, "place", "left")
        .fillna(0)
        .selectExpr(
            "c.col1 AS table_name",
            "c.col2 AS column_name",
            "row_count",
            "null_count",
            "distinct_values",
            "if(c.col3, chars, NULL) AS total_chars",
        )
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and null count, in one scan per table."""

    def build_metrics(position: int, field: StructField) -> str:
        data_type = field.dataType.simpleString()
        return f"{position} AS column_position, '{data_type}' AS data_type, {_row_and_null_counts(field)}"

    return union_by_name(
        _aggregate_per_column(table, df, build_metrics) for table, df in tables.items()
    )


def profile_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and the range of each timestamp or date column.

    Whole-second values are counted separately from fractional ones, to avoid shuffling one row
    per value.
    """

    def build_metrics(_: int, field: StructField) -> str:
        timestamp = f"CAST({field.name} AS TIMESTAMP_NTZ)"
        fractional_count = (
            f"count(DISTINCT if({_is_whole_second(field.name)}, NULL, {field.name}))"
        )
        min_max = f"min({timestamp}) AS earliest, max({timestamp}) AS latest"
        return f"{_row_and_null_counts(field)}, {fractional_count} AS distinct_values, {min_max}"

    partial_stats = []
    for table, df in tables.items():
        if time_cols := [
            field.name for field in df.schema if field.dataType in TIME_TYPES
        ]:
            partial_stats.append(
                _aggregate_per_column(table, df[time_cols], build_metrics)
            )
            partial_stats += [
                _count_distinct_whole_seconds(table, df, column) for column in time_cols
            ]
    sums = {
        name: f"sum({name})" for name in ("row_count", "null_count", "distinct_values")
    }
    totals = aliased_columns(**sums, earliest="min(earliest)", latest="max(latest)")
    return (
        union_by_name(partial_stats).groupBy("table_name", "column_name").agg(*totals)
    )


def _count_distinct_whole_seconds(table: str, df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's count of distinct whole-second values as ``distinct_values``."""
    return (
        df.filter(_is_whole_second(column))
        .selectExpr(f"bigint({_since_epoch(column)}) AS second")
        .groupBy(*aliased_columns(span=f"shiftright(second, {_SPAN_BITS})"))
        .agg(
            *aliased_columns(
                seconds=f"size(collect_set(smallint(second & {2**_SPAN_BITS - 1})))"
            )
        )
        .agg(
            *aliased_columns(table_name=f"'{table}'", column_name=f"'{column}'"),
            *aliased_columns(distinct_values="sum(seconds)"),
        )
    )


def _since_epoch(column: str) -> str:
    return f"(CAST({column} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def _is_whole_second(column: str) -> str:
    return f"{_since_epoch(column)} = CAST(bigint({_since_epoch(column)}) AS INTERVAL SECOND)"


def _row_and_null_counts(field: StructField) -> str:
    return f"count(*) AS row_count, count_if({field.name} IS NULL) AS null_count"


def _aggregate_per_column(
    table: str, df: DataFrame, build_metrics: Callable[[int, StructField], str]
) -> DataFrame:
    column_structs = [
        f"struct('{table}' AS table_name, '{field.name}' AS column_name, {build_metrics(position, field)})"
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.selectExpr(f"inline(array({', '.join(column_structs)}))")
