"""Tickets exploded by tag, for topic analysis."""

from pyspark.sql import DataFrame

from ticketloom.functions.text import split_tags, trimmed
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name

# Requester attributes included in the mart alongside the IDs.
INVESTOR_DETAILS = ("full_name", "country")
MANAGER_DETAILS = ("rm_name",)

_TICKET_COLUMNS = (
    "ticket_id",
    "created_at",
    "status",
    "priority",
    "requester_type",
    "investor_id",
    "rm_id",
    "partner_id",
    "investor_resolved",
    "is_resolved",
    "resolution_hours",
)
_CONTEXT_COLUMNS = (
    "investor_name",
    "country",
    "partner_name",
    "partner_type",
    "rm_name",
)


def explode_tags(tickets: DataFrame) -> DataFrame:
    """Explode ``tags`` into one trimmed ``tag`` per row, retaining empty and duplicate tags."""
    exploded = tickets.selectExpr("*", f"explode({split_tags('tags')}) AS piece")
    return exploded.selectExpr("* EXCEPT (tags, piece)", f"{trimmed('piece')} AS tag")


def ticket_tags(enriched_tickets: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the tag mart: one row per tag of each resolved ticket, with requester and partner.

    ``enriched_tickets`` must include the ``INVESTOR_DETAILS`` and ``MANAGER_DETAILS`` columns. Tags
    are exploded last to avoid shuffling the exploded rows.
    """
    tagged = enriched_tickets.filter("tags IS NOT NULL")
    with_partner = join_lookup(
        tagged, partners, ["partner_id"], "ticket_id", profile=tagged
    )
    exploded = explode_tags(
        with_partner.withColumnRenamed("full_name", "investor_name")
    )
    return exploded.selectExpr(*_TICKET_COLUMNS, "tag", *_CONTEXT_COLUMNS)


def with_requester_details(
    resolved: DataFrame, investors: DataFrame, managers: DataFrame
) -> DataFrame:
    """Add investor and manager details to tickets that were resolved without them.

    Each row references an investor, a manager or neither, and is joined only to the relevant table.
    ``resolved`` is scanned once for each of the three cases, so it should be materialised.
    """
    tickets = resolved.select(*_TICKET_COLUMNS, "tags")

    def join_details(
        join_key: str, dimension: DataFrame, detail_columns: tuple[str, ...]
    ) -> DataFrame:
        matched = tickets.filter(f"{join_key} IS NOT NULL")
        return join_lookup(
            matched,
            dimension.select(join_key, *detail_columns),
            [join_key],
            spread_by="ticket_id",
        )

    return union_by_name(
        [
            tickets.filter("investor_id IS NULL AND rm_id IS NULL"),
            join_details("investor_id", investors, INVESTOR_DETAILS),
            join_details("rm_id", managers, MANAGER_DETAILS),
        ]
    )
