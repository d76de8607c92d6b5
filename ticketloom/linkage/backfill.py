"""Backfill platform ids for historical tickets using exact and fallback matching."""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import case_when
from ticketloom.linkage import names
from ticketloom.model.directory import with_entity
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.terms import IS_EMAIL_MATCH, STAFF
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name
from ticketloom.sources.scratch import written


def resolve_platform_ids(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return every ticket's ids and ``link_basis`` as (exact matches, tickets needing review).

    A match on email or on a unique name needs no review. Fallback matching runs only on the small
    share of remaining tickets. The fallbacks cover disjoint classes of ticket, so at most one of
    them finds a ticket's investor.
    """
    link_basis = case_when([("email", IS_EMAIL_MATCH), ("name", "investor_resolved")])
    required_columns = "* EXCEPT (subject, status, priority, created_at, resolved_at, tags, resolution_hours)"
    attributed = written(
        snapshot.attributed.selectExpr(required_columns, f"{link_basis} AS basis")
    )
    unmatched = attributed.filter("basis IS NULL")

    staff_tickets = unmatched.filter(f"requester_type = '{STAFF}'").selectExpr(
        "*", "lower(requester_name) AS requester_name_norm"
    )
    investors = snapshot.investors
    domains = snapshot.staff_domains
    fallbacks = {
        "staff_name": names.recover_staff_ticket_investors(
            staff_tickets, investors, domains
        ),
        "namesake_label": names.disambiguate_namesakes(
            unmatched, investors, snapshot.entities
        ),
        "near_name": names.near_name_candidates(unmatched, investors, only_sole=True),
    }
    fallback_matches = union_by_name(
        df.selectExpr("ticket_id", "investor_id", f"'{name}' AS basis").dropna()
        for name, df in fallbacks.items()
    )
    investor_partners = with_entity(investors, snapshot.entities).selectExpr(
        "investor_id", "partner_id AS found_partner_id"
    )
    with_partner = join_lookup(
        fallback_matches, investor_partners, ["investor_id"], spread_by="ticket_id"
    )
    review_tickets = unmatched.drop("investor_id", "basis").join(
        with_partner, "ticket_id", "left"
    )
    return (
        _select_export_columns(
            attributed.filter("basis IS NOT NULL"), "partner_id", needs_review=False
        ),
        _select_export_columns(
            review_tickets, "coalesce(found_partner_id, partner_id)", needs_review=True
        ),
    )


def _select_export_columns(
    tickets: DataFrame, partner_id_expr: str, needs_review: bool
) -> DataFrame:
    return tickets.selectExpr(
        "ticket_id",
        "requester_type",
        "investor_id AS platform_investor_id",
        "rm_id AS platform_rm_id",
        f"{partner_id_expr} AS partner_id",
        "coalesce(basis, 'none') AS link_basis",
        f"{needs_review} AS needs_review",
    )
