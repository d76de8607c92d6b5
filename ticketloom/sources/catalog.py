"""Read source tables from the Spark catalog and publish stored tables as views."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.declared import SourceError, cast_to_schema, require_columns
from ticketloom.sources.warehouse import Warehouse


def read_catalog_table(spark: SparkSession, identifier: str, table: str) -> DataFrame:
    """Read the catalog table or view ``identifier`` and cast it to the schema of ``table``."""
    try:
        df = spark.table(identifier)
    except AnalysisException as error:
        raise SourceError(f"no table {table} at {identifier}") from error
    require_columns(df.schema, table, identifier)
    return cast_to_schema(df, table)


def publish_view(warehouse: Warehouse, table: str, namespace: str) -> DataFrame:
    """Point the view ``<namespace>.<table>`` at a table that was just replaced, and read it.

    The view is replaced in one operation and no data is deleted, so running queries are unaffected.
    """
    (folder,) = warehouse.folders(table)
    view_name = f"{namespace}.{table}"
    escaped_path = folder.replace("`", "``")
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{escaped_path}`"
    )
    return warehouse.spark.table(view_name)
