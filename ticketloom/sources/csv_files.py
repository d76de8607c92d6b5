"""Read and write CSV tables: UTF-8, a header, RFC 4180 quoting, and an empty field for null.

A table is ``<location>/<table>.csv``, a file or a folder of files. Quoted fields may contain line
breaks, so Spark cannot split a file across tasks. Large exports should be split into many files.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.expressions import case_when, aliased_columns, text_literal
from ticketloom.sources.declared import SourceError
from ticketloom.sources.schemas import SCHEMAS

_COMMON_OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}

READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    # Validate the header against the schema instead of ignoring it.
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]['T'HH:mm:ss[.SSSSSS]]",
    "enableDateTimeParsingFallback": False,
}

WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}


def read_csv(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Fail on an invalid header, record, number or time."""
    _check_files(spark, _path(location, table), table)
    reader = spark.read.schema(SCHEMAS[table]).options(**READ_OPTIONS)
    return reader.csv(_path(location, table))


def write_csv(df: DataFrame, location: str, table: str) -> None:
    """Write ``df`` as CSV to a new folder. All values except empty strings round-trip unchanged."""
    df.write.options(**WRITE_OPTIONS).csv(_path(location, table))


def _check_files(spark: SparkSession, path: str, table: str) -> None:
    """Reject missing headers, header case mismatches and unclosed quotes, which Spark accepts.

    An unclosed quote in a record's last field would consume the rest of the file. A valid file has
    an even number of quotes, so they are counted, which parallelises even within a large file.
    """
    lines_df = spark.read.text(path)
    columns_pattern = ",".join(f'"?{name}"?' for name in SCHEMAS[table].names)
    header_pattern = text_literal(f"^\N{BYTE ORDER MARK}?{columns_pattern}$")
    error_expr = case_when(
        [
            (
                "does not start with the declared header",
                f"NOT first_line RLIKE {header_pattern}",
            ),
            ("has a quote that never closes", "quotes % 2 = 1"),
        ]
    )
    file_count, error_message = (
        lines_df.selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
        )
        .groupBy("file")
        .agg(
            *aliased_columns(
                first_line="min_by(value, struct(block, line))",
                quotes="sum(octet_length(value) - octet_length(replace(value, '\"')))",
            )
        )
        .selectExpr("count(*)", f"min(concat(file, ' ', {error_expr}))")
        .first()
    )
    if error_message or file_count < len(lines_df.inputFiles()) or not file_count:
        raise SourceError(
            error_message or f"{path} has an empty file or none, and so lacks a header"
        )


def _path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.csv"
