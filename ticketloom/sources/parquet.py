"""Read raw tables stored at ``<location>/<table>.parquet``, each a file or a folder of files."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ticketloom.sources.declared import SourceError, cast_to_schema, require_columns
from ticketloom.sources.schemas import SCHEMAS

# Matches a column in a Parquet schema string, such as "  optional int64 ticket_id;".
_PARQUET_COLUMN_PATTERN = re.compile(r"^  \w+ (\w+) (\w+)[ ;]", re.MULTILINE)


def has_source(spark: SparkSession, location: str, table: str) -> bool:
    """Return whether the raw table exists, without validating its columns."""
    try:
        spark.read.schema(SCHEMAS[table]).parquet(source_path(location, table))
    except AnalysisException:
        return False
    return True


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps and dates may be stored as strings."""
    return read_files(spark, table, source_path(location, table))


def read_files(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    """Read a table's files, checking for missing columns that Spark would read as null."""
    try:
        df = spark.read.schema(SCHEMAS[table]).parquet(*paths)
        if _footer_matches_schema(df):
            return df
        actual_schema = spark.read.parquet(*paths).schema
    except AnalysisException as error:
        raise SourceError(f"no table {table} at {paths[0]}") from error
    require_columns(actual_schema, table, paths[0])
    read_fields = [
        (
            actual_schema[field.name]
            if actual_schema[field.name].dataType == StringType()
            else field
        )
        for field in SCHEMAS[table]
    ]
    return cast_to_schema(
        spark.read.schema(StructType(read_fields)).parquet(*paths), table
    )


def list_files(spark: SparkSession, location: str, table: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's files without opening them."""
    try:
        files_df = spark.read.format("binaryFile").load(source_path(location, table))
    except AnalysisException as error:
        raise SourceError(
            f"no table {table} at {source_path(location, table)}"
        ) from error
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def stream_source(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's rows from the Parquet files that arrive anywhere under ``input_dir``."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        # By default Spark skips files more than a week older than the newest one it has seen.
        "maxFileAge": "10000d",
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_dir)


def source_path(location: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``location``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def _footer_matches_schema(df: DataFrame) -> bool:
    """Return whether the first file has every column, with exactly the string columns as binary.

    Schema inference reads the same footer, but launches a Spark job to do so.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path).getFileMetaData()
    physical_types = {
        name: dtype
        for dtype, name in _PARQUET_COLUMN_PATTERN.findall(
            footer.getSchema().toString()
        )
    }
    return all(
        name in physical_types
        and (physical_types[name] == "binary") == (declared_type == "string")
        for name, declared_type in df.dtypes
    )
