"""Helpers for building small test tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.sources.schemas import SCHEMAS

Rows = Sequence[Mapping | tuple]

at = datetime.fromisoformat


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write all source tables to ``output_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_file(path: Path, table_name: str, rows: Rows) -> None:
    """Write source table rows to a Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def read_tables(source_dir: str) -> dict[str, list[dict]]:
    """Read all source tables as lists of dicts that a test can modify and write elsewhere."""
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a source table name or a DDL string."""
    struct_type = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving their order."""
    return df.toArrow().to_pylist()


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
