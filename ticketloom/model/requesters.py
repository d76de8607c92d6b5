"""Resolve the requester of each ticket in a single pass over the tickets.

Matching rules, in order of precedence:

1. The email matches an investor whose entity exists.
2. The email matches a relationship manager. The ticket is attributed to the manager's partner but
   not to an investor, since nothing identifies which investor it concerns.
3. The email is in a staff domain. The partner comes from the label alone. The requester name was
   entered by someone else, so it is ignored.
4. No email rule applies, but the name matches an investor. If several investors share the name,
   the match is flagged as ambiguous, no investor is assigned, and the partner comes from the label.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ticketloom.functions.clock import hour_boundaries_between
from ticketloom.functions.text import in_domains
from ticketloom.model.directory import INVESTOR_IDS, RequesterDirectory, with_entity
from ticketloom.model.labels import PartnerLabelResolver
from ticketloom.model.terms import (
    INVESTOR,
    IS_EMAIL_MATCH,
    MANAGER,
    NAME_MATCH,
    STAFF,
    UNRESOLVED,
)
from ticketloom.operators.joins import (
    LookupSkew,
    join_grouped_lookup,
    join_lookup,
    join_sparse_lookup,
)
from ticketloom.operators.rows import repeat_rows


def resolve_requesters(tickets: DataFrame, directory: RequesterDirectory) -> DataFrame:
    """Return one row per staged ticket and match, unranked. Unmatched tickets are dropped."""
    return repeat_rows(resolve_with_match_counts(tickets, directory), "copies")


def resolve_with_match_counts(
    tickets: DataFrame, directory: RequesterDirectory
) -> DataFrame:
    """Like ``resolve_requesters``, but count same-name duplicates in ``copies`` on a single row."""
    return attribute_tickets(tickets, directory).filter(
        f"requester_type != '{UNRESOLVED}'"
    )


def resolve_one_per_ticket(
    tickets: DataFrame, directory: RequesterDirectory
) -> DataFrame:
    """Return exactly one row per staged ticket, with its best match or marked ``unresolved``."""
    return attribute_tickets(tickets, directory.best_matches()).drop("copies")


def attribute_tickets(tickets: DataFrame, directory: RequesterDirectory) -> DataFrame:
    """Join tickets to all their matches in ``directory``, marking unmatched ones ``unresolved``."""
    evidence = _lookup_requester(tickets, directory)
    if directory.labels is None:
        evidence = evidence.selectExpr("*", "CAST(NULL AS STRING) AS label_partner_id")
    else:
        needs_label = f"requester_type IN ('{STAFF}', '{NAME_MATCH}')"
        evidence = directory.labels.read(evidence, needs_label, spread_by="ticket_id")

    requester_exprs = {
        **{
            c: f"if(requester_type = '{INVESTOR}', {c}, named_{c})"
            for c in directory.of_investor
        },
        **{column: column for column in directory.of_manager},
        "partner_id": f"CASE WHEN {IS_EMAIL_MATCH} THEN partner_id "
        "WHEN namesakes = 1 THEN named_partner_id ELSE label_partner_id END",
    }
    return _select_resolved_columns(
        evidence,
        tickets,
        requester_type="requester_type",
        **requester_exprs,
        investor_resolved=f"requester_type = '{INVESTOR}' OR namesakes <=> 1",
        is_ambiguous_match="coalesce(namesakes > 1, false)",
        copies="coalesce(holders, namesakes, 1)",
    )


def investor_matches(
    tickets: DataFrame, investors: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the ``resolve_requesters`` rows matched by investor email."""
    email_lookup = (
        with_entity(investors, entities)
        .filter("has_entity")
        .select("email", *INVESTOR_IDS)
    )
    return _match_by_email(tickets, email_lookup, investors, INVESTOR)


def manager_matches(tickets: DataFrame, managers: DataFrame) -> DataFrame:
    """Return the ``resolve_requesters`` rows matched by manager email."""
    return _match_by_email(
        tickets, managers.select("email", "rm_id", "partner_id"), managers, MANAGER
    )


def staff_matches(
    tickets: DataFrame, labels: PartnerLabelResolver, domains: Iterable[str]
) -> DataFrame:
    """Return the ``resolve_requesters`` rows matched by staff domain."""
    staff_tickets = tickets.filter(in_domains("requester_email", domains))
    labelled = labels.read(staff_tickets, needed="true", spread_by="ticket_id")
    return _select_resolved_columns(
        labelled, tickets, f"'{STAFF}'", partner_id="label_partner_id"
    )


def _match_by_email(
    tickets: DataFrame, email_lookup: DataFrame, people: DataFrame, requester_type: str
) -> DataFrame:
    """Inner join tickets to ``email_lookup``, which is a subset of ``people``.

    The lookup's first column must be the email, followed by the ID columns to add to each ticket.
    """
    _, *id_columns = email_lookup.columns
    matched = join_lookup(
        tickets,
        email_lookup.withColumnRenamed("email", "requester_email"),
        ["requester_email"],
        spread_by="ticket_id",
        how="inner",
        repeats=LookupSkew(
            people.selectExpr("email AS requester_email"), spread_by=id_columns[0]
        ),
    )
    overrides = dict(
        zip(id_columns, id_columns), investor_resolved=str(requester_type == INVESTOR)
    )
    return _select_resolved_columns(
        matched, tickets, f"'{requester_type}'", **overrides
    )


def _select_resolved_columns(
    evidence: DataFrame, tickets: DataFrame, requester_type: str, **overrides: str
) -> DataFrame:
    """Select the resolved ticket columns. IDs default to null and match flags to false."""
    derived_columns = {
        "requester_type": requester_type,
        **dict.fromkeys(
            ("investor_id", "rm_id", *INVESTOR_IDS), "CAST(NULL AS STRING)"
        ),
        "investor_resolved": "false",
        "is_ambiguous_match": "false",
        "is_resolved": "resolved_at IS NOT NULL",
        "resolution_hours": hour_boundaries_between("created_at", "resolved_at"),
        **overrides,
    }
    return evidence.selectExpr(
        *(column for column in tickets.columns if column != "requester_name_norm"),
        *(f"{expr} AS {name}" for name, expr in derived_columns.items()),
    )


def _lookup_requester(tickets: DataFrame, directory: RequesterDirectory) -> DataFrame:
    """Match by email, fall back to name for personal emails, and derive ``requester_type``."""
    is_staff = in_domains("requester_email", directory.staff_domains)
    is_private = f"holders IS NULL AND requester_email IS NOT NULL AND NOT {is_staff}"
    emails = directory.emails.withColumnRenamed("requester_type", "registered_as")
    if directory.repeats is None:
        by_email = join_grouped_lookup(
            tickets, emails, "requester_email", spread_by="ticket_id"
        )
    else:
        by_email = join_lookup(
            tickets,
            emails,
            ["requester_email"],
            spread_by="ticket_id",
            repeats=directory.repeats,
        )
    # Staged names are already trimmed, so lowercasing here avoids shuffling the normalised column.
    name_expr = (
        "lower(requester_name)"
        if "requester_name" in tickets.columns
        else "requester_name_norm"
    )
    by_name = join_sparse_lookup(
        by_email.selectExpr(
            "*", f"if({is_private}, {name_expr}, NULL) AS full_name_norm"
        ),
        directory.names,
        "full_name_norm",
        spread_by="ticket_id",
        profile=tickets.selectExpr("requester_name_norm AS full_name_norm"),
    )
    return by_name.selectExpr(
        "*",
        f"""CASE WHEN holders IS NOT NULL THEN coalesce(registered_as, '{UNRESOLVED}')
                 WHEN {is_staff} THEN '{STAFF}'
                 WHEN namesakes IS NOT NULL THEN '{NAME_MATCH}'
                 ELSE '{UNRESOLVED}' END AS requester_type""",
    )
