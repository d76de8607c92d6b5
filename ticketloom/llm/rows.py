"""Helpers for passing input columns through an operator without name collisions.

An operator packs the input columns into a single ``row`` struct and keeps its intermediate columns
at the top level, so the caller's column names cannot conflict with its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tiebreaker for sorting packed rows that works with any column types.
ROW_HASH = "xxhash64(string(row))"


def pack_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of ``docs`` into a ``row`` struct, with ``extra_cols`` at the top level."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns, then ``result_cols``, which replace any with the same name."""
    if result_cols:
        rows = rows.withColumn("row", F.col("row").dropFields(*result_cols))
    return rows.select("row.*", *result_cols)


def packed_column_names(rows: DataFrame) -> list[str]:
    """Return the packed column names in schema order."""
    return rows.schema["row"].dataType.names


def replace_text(rows: DataFrame, condition: Column, text: Column) -> DataFrame:
    """Replace the text of rows matching ``condition``, updating ``n_chars`` if it is present."""
    row = F.col("row").withField(
        "text", F.when(condition, text).otherwise(F.col("row.text"))
    )
    if "n_chars" in packed_column_names(rows):
        length = F.when(condition, F.char_length(text)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    return rows.withColumn("row", row)


def document_key() -> Column:
    """Return a non-null composite key that identifies documents despite null or duplicate ids.

    The key sorts by ``doc_id``, nulls last. Only rows with the same id and text share a key.
    """
    # Match the type read back from storage, so joining with stored keys needs no extra shuffle.
    stored_type = "struct<unnamed: boolean, doc_id: long, text_hash: long>"
    return F.expr("struct(doc_id IS NULL, doc_id, xxhash64(text))").cast(stored_type)
