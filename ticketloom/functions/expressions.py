"""Helpers for building Spark columns and SQL expressions from Python values."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per keyword, in order: ``agg(*aliased_columns(tickets="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(value: str) -> str:
    """Return a string literal, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def date_literal(value: date) -> str:
    """Return a ``DATE`` literal."""
    return f"DATE '{value.isoformat()}'"


def time_literal(value: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal. A plain date is treated as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def case_when(cases: Iterable[tuple[str, str]]) -> str:
    """Return the label of the first matching ``(label, condition)`` pair, or null if none match."""
    branches = " ".join(
        f"WHEN {cond} THEN {text_literal(label)}" for label, cond in cases
    )
    return f"CASE {branches} END"
