"""Checks for the unenforced key and grain constraints that the model relies on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.directory import with_entity
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name

# (table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("managers", "partner_id", "partners"),
    ("entities", "partner_id", "partners"),
    ("fund_closes", "partner_id", "partners"),
    ("investors", "entity_id", "entities"),
    ("investors", "relationship_manager_id", "managers"),
)

# Join keys used to match tickets. Duplicate values cause join fan-out.
MATCHING_KEYS = (
    ("investors", "email"),
    ("managers", "email"),
    ("partners", "partner_name"),
)

_VIOLATION_CONDITIONS = {
    "missing": "value IS NULL",
    "repeated": "value IS NOT NULL AND holders > 1",
    "orphan": "value IS NOT NULL AND is_known IS NULL",
}


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key check. ``tables`` maps source names to staged DataFrames."""
    results = []
    for name, df in tables.items():
        key = df.columns[0]
        results.append(
            _check_column(_count_by_value(df, key), name, key, ["missing", "repeated"])
        )
    for name, column, parent_table in FOREIGN_KEYS:
        parent_keys = _count_by_value(
            tables[parent_table], tables[parent_table].columns[0]
        )
        value_counts = _count_by_value(tables[name], column).join(
            parent_keys.selectExpr("value", "true AS is_known"), "value", "left"
        )
        results.append(_check_column(value_counts, name, column, ["missing", "orphan"]))
    for name, column in MATCHING_KEYS:
        results.append(
            _check_column(
                _count_by_value(tables[name], column), name, column, ["repeated"]
            )
        )
    return union_by_name(results)


def audit_grain(model_name: str, df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate ``grain`` keys in ``df``."""
    key_counts = df.groupBy(*grain).agg(*aliased_columns(size="count(*)"))
    return key_counts.agg(
        *aliased_columns(
            model=f"'{model_name}'",
            row_count="coalesce(sum(size), 0)",
            grain_keys="count(*)",
            repeated_keys="count_if(size > 1)",
            surplus_rows="coalesce(sum(size - 1), 0)",
            max_rows_per_key="coalesce(max(size), 0)",
        )
    )


def audit_manager_partners(
    investors: DataFrame, entities: DataFrame, managers: DataFrame
) -> DataFrame:
    """Count managed investors per employer, and those whose entity belongs to another partner.

    A manager's tickets are attributed to their employer, which is only correct when the two match.
    """
    employers = managers.selectExpr(
        "rm_id AS relationship_manager_id", "partner_id AS employer_id"
    )
    managed_investors = join_lookup(
        with_entity(investors, entities),
        employers,
        ["relationship_manager_id"],
        spread_by="investor_id",
        how="inner",
        profile=investors,
    )
    return managed_investors.groupBy("employer_id").agg(
        *aliased_columns(
            investors="count(*)",
            at_other_partner="count_if(partner_id != employer_id)",
            without_partner="count_if(partner_id IS NULL)",
        )
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(*aliased_columns(value=column)).agg(
        *aliased_columns(holders="count(*)")
    )


def _check_column(
    counts: DataFrame, table: str, column: str, kinds: Sequence[str]
) -> DataFrame:
    """Run a column's checks in one global aggregation, so even an empty table yields results."""
    checks = ", ".join(
        f"""struct('{table}' AS table_name, '{column}' AS column_name, '{kind}' AS check_kind,
                   coalesce(sum(if({_VIOLATION_CONDITIONS[kind]}, holders, 0)), 0) AS bad_rows,
                   count(if({_VIOLATION_CONDITIONS[kind]}, value, NULL)) AS bad_values,
                   coalesce(sum(holders), 0) AS table_rows)"""
        for kind in kinds
    )
    return counts.agg(*aliased_columns(checks=f"array({checks})")).selectExpr(
        "inline(checks)"
    )
