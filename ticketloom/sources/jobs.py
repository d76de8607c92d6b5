"""Jobs that read, write and query whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.sources.keyed_table import current_rows
from ticketloom.sources.parquet import read_source
from ticketloom.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, source: str, table: str = "tickets") -> DataFrame:
    """Read one raw table with its declared schema."""
    return read_source(spark, source, table)


def replace_table(
    spark: SparkSession, source: str, target: str | None = None, table: str = "tickets"
) -> DataFrame:
    """Create or overwrite ``raw_<table>`` from the source, for querying alongside the marts."""
    return Warehouse(spark, target).replace(
        f"raw_{table}", read_source(spark, source, table)
    )


def query_warehouse(spark: SparkSession, target: str, sql: str) -> DataFrame:
    """Register each table in ``target`` as a temporary view of the same name and run ``sql``."""
    warehouse = Warehouse(spark, target)
    for table in warehouse.tables():
        current_rows(warehouse, table).createOrReplaceTempView(table)
    return spark.sql(sql)


def superseded_folders(spark: SparkSession, target: str) -> DataFrame:
    """List the folders in ``target`` that are no longer referenced by any table, for cleanup."""
    folders = F.lit(Warehouse(spark, target).superseded()).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(folders).alias("folder"))
