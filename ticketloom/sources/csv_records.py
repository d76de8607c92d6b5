"""Strict parsing of individual CSV records stored as table rows.

Spark's ``from_csv`` is lenient with malformed quoting, numbers and dates. Here a record is
either fully valid or rejected with a reason, so no value silently becomes null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from ticketloom.functions.expressions import case_when, text_literal
from ticketloom.sources.schemas import SCHEMAS

# Tables that can be ingested as individual CSV records.
RECORD_TABLES = ("tickets", "fund_closes")

# Matches an RFC 4180 field and its comma, anchored at the end of the previous match. The
# quantifiers are possessive to avoid backtracking on very long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each data type to its required pattern and the rejection reason for an invalid value.
_FORMATS = {
    IntegerType(): (_INTEGER_PATTERN, "bad_number"),
    LongType(): (_INTEGER_PATTERN, "bad_number"),
    DateType(): (_DATE_PATTERN, "bad_time"),
    TimestampNTZType(): (f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?", "bad_time"),
}


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid records, each with the first rejection ``reason`` that applies."""
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {_rejection_reason(table)}" for table in RECORD_TABLES
    )
    parsed_df = _parse_and_validate(
        records_df, f"CASE source_table {when_clauses} ELSE 'unknown_source' END"
    )
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        *records_df.columns, "reason"
    )


def accepted_records(records_df: DataFrame, table: str) -> DataFrame:
    """Return the valid records for ``table``, with ``record_id`` and the table's typed columns."""
    cast_exprs = [
        f"try_cast(field_{index} AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(SCHEMAS[table])
    ]
    parsed_df = _parse_and_validate(
        records_for_table(records_df, table), _rejection_reason(table)
    )
    return parsed_df.filter("reason IS NULL").selectExpr("record_id", *cast_exprs)


def records_for_table(records_df: DataFrame, table: str) -> DataFrame:
    """Return the records whose ``source_table`` is ``table``."""
    return records_df.filter(f"source_table = {text_literal(table)}")


def _parse_and_validate(records_df: DataFrame, reason_expr: str) -> DataFrame:
    """Add the unquoted fields as ``field_0``, ``field_1``, etc., and any rejection ``reason``."""
    split_expr = (
        f"regexp_extract_all(concat(csv_text, ','), {text_literal(_FIELD_PATTERN)})"
    )
    indices = range(max(len(SCHEMAS[table]) for table in RECORD_TABLES))
    field_exprs = [
        f"{_unquote(f'get(as_written, {index})')} AS field_{index}" for index in indices
    ]
    return (
        records_df.selectExpr("*", f"{split_expr} AS as_written").selectExpr(
            "*", *field_exprs
        )
        # The generator blocks predicate pushdown, so filtering on reason does not repeat parsing.
        .selectExpr("*", f"explode(array({reason_expr})) AS reason")
    )


def _unquote(field_expr: str) -> str:
    unquoted_expr = (
        f"""replace(substring({field_expr}, 2, length({field_expr}) - 2), '""', '"')"""
    )
    return f"""nullif(if(startswith({field_expr}, '"'), {unquoted_expr}, {field_expr}), '')"""


def _rejection_reason(table: str) -> str:
    schema = SCHEMAS[table]
    is_well_formed = (
        f"size(as_written) = {len(schema)} AND array_join(as_written, ',') = csv_text"
    )
    value_checks = []
    for index, field in enumerate(schema):
        if field.dataType in _FORMATS:
            pattern, reason = _FORMATS[field.dataType]
            matches_format = f"field_{index} RLIKE " + text_literal(rf"\A{pattern}\z")
            is_castable = f"try_cast(field_{index} AS {field.dataType.simpleString()}) IS NOT NULL"
            is_invalid = f"field_{index} IS NOT NULL AND NOT ({matches_format} AND {is_castable})"
            value_checks.append((reason, is_invalid))
    return case_when(
        [
            ("malformed", f"({is_well_formed}) IS NOT TRUE"),
            ("header", f"field_0 = '{schema.names[0]}'"),
            ("missing_key", "field_0 IS NULL"),
            *sorted(value_checks, key=lambda check: check[0] != "bad_number"),
        ]
    )
