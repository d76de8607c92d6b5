"""Staging layer: clean each source table for matching, without dropping or merging rows.

Only join keys and display names are cleaned. Timestamps and dates may arrive as strings, and a
malformed value fails the job instead of being cast to null.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ticketloom.functions.text import normalised, trimmed
from ticketloom.sources.declared import cast_to_schema
from ticketloom.sources.schemas import SCHEMAS


def stage_tickets(tickets: DataFrame) -> DataFrame:
    """Normalise the email and the partner label, and add the normalised requester name."""
    return _stage_table(
        tickets,
        "tickets",
        keys={"requester_email", "partner_label"},
        names={"requester_name"},
        matched_name="requester_name",
    )


def stage_investors(investors: DataFrame) -> DataFrame:
    """Normalise the email, and add the normalised name used for fallback matching."""
    return _stage_table(
        investors,
        "investors",
        keys={"email"},
        names={"full_name"},
        matched_name="full_name",
    )


def stage_entities(entities: DataFrame) -> DataFrame:
    """Trim the entity name."""
    return _stage_table(entities, "entities", names={"entity_name"})


def stage_managers(managers: DataFrame) -> DataFrame:
    """Normalise the email, trim the name and rename it to ``rm_name``."""
    staged = _stage_table(managers, "managers", keys={"email"}, names={"name"})
    return staged.withColumnRenamed("name", "rm_name")


def stage_partners(partners: DataFrame) -> DataFrame:
    """Trim the partner name so that it matches the label rules."""
    return _stage_table(partners, "partners", names={"partner_name"})


def stage_closes(closes: DataFrame) -> DataFrame:
    """Trim the fund name. Cancelled closes are retained because they also generate tickets."""
    return _stage_table(closes, "fund_closes", names={"fund_name"})


def _stage_table(
    raw: DataFrame,
    table_name: str,
    names: Collection[str],
    keys: Collection[str] = (),
    matched_name: str | None = None,
) -> DataFrame:
    """Cast to the declared schema, trim the ``names`` columns and normalise the ``keys`` columns.

    A normalised copy of ``matched_name`` is added directly after it, with the suffix ``_norm``.
    """
    select_exprs = []
    for column in SCHEMAS[table_name].names:
        if column in keys:
            select_exprs.append(f"{normalised(column)} AS {column}")
        elif column in names:
            select_exprs.append(f"{trimmed(column)} AS {column}")
        else:
            select_exprs.append(column)
        if column == matched_name:
            select_exprs.append(f"{normalised(column)} AS {column}_norm")
    return cast_to_schema(raw, table_name).selectExpr(*select_exprs)
