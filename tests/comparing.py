"""Helpers for comparing a job's output with its reference SQL or with another result."""

import io
import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.schemas import SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in in-process DuckDB, with the raw tables in ``source_dir`` exposed as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows, including duplicates, sorted deterministically by value."""
    table = _to_arrow(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for found, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert actual.num_rows == expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_join_row_counts(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the output row count of each join in the block. The list is populated on exit."""
    return _capture_metric(spark, "Join", "number of output rows")


def capture_shuffle_row_counts(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Capture the row count of each shuffle in the block. The list is populated on exit."""
    return _capture_metric(spark, "Exchange", "shuffle records written")


def capture_scan_row_counts(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the row count of each Parquet scan in the block. The list is populated on exit."""
    return _capture_metric(spark, "Scan parquet", "number of output rows")


@contextmanager
def _capture_metric(spark: SparkSession, step: str, metric: str) -> Iterator[list[int]]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_last_execution_id()
    yield counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        plan_graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        matches = re.findall(rf"{step}[^<]*</b>[^\"]*?{metric}: ([0-9,]+)", plan_graph)
        counts += [int(count.replace(",", "")) for count in matches]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
