"""Schema enforcement for raw tables from any source."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ticketloom.functions.clock import parse_timestamp
from ticketloom.sources.schemas import SCHEMAS, TIME_TYPES


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema or format."""


def require_columns(actual_schema: StructType, table: str, location: str) -> None:
    """Raise ``SourceError`` if the schema found at ``location`` is missing a declared column."""
    missing_columns = [
        name for name in SCHEMAS[table].names if name not in actual_schema.names
    ]
    if missing_columns:
        raise SourceError(
            f"table {table} at {location} lacks {', '.join(missing_columns)}"
        )


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    An invalid timestamp or date string fails the job that reads it instead of becoming null.
    """
    if df.schema == SCHEMAS[table]:
        return df

    def build_cast_expr(field: StructField) -> str:
        is_string = isinstance(df.schema[field.name].dataType, StringType)
        value_expr = (
            parse_timestamp(field.name)
            if is_string and field.dataType in TIME_TYPES
            else field.name
        )
        return f"CAST({value_expr} AS {field.dataType.simpleString()}) AS {field.name}"

    return df.selectExpr(*map(build_cast_expr, SCHEMAS[table]))
