"""Data-quality checks for matching ticket requesters by email and name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import case_when, aliased_columns
from ticketloom.functions.names import has_title
from ticketloom.functions.text import in_domains, normalised, trimmed
from ticketloom.model.directory import (
    RequesterDirectory,
    count_investors_by_name,
    shared_names,
)
from ticketloom.model.requesters import attribute_tickets
from ticketloom.model.terms import IS_EMAIL_MATCH, REQUESTER_TYPES, UNRESOLVED
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name

_ALL_TYPES = f"array({', '.join(map(repr, REQUESTER_TYPES))})"


def audit_email_case(
    tickets: DataFrame, investors: DataFrame, managers: DataFrame
) -> DataFrame:
    """Count matched tickets before and after normalising emails in the three raw tables.

    Tickets and registered emails are unioned and grouped by raw email, then by normalised email,
    so high-volume addresses are partially aggregated before the shuffle.
    """
    email_counts = (
        union_by_name(
            [
                tickets.selectExpr("requester_email AS email", "true AS is_ticket"),
                investors.selectExpr("email", "false AS is_ticket"),
                managers.selectExpr("email", "false AS is_ticket"),
            ]
        )
        .groupBy("email")
        .agg(
            *aliased_columns(
                sent="count_if(is_ticket)",
                known="email IS NOT NULL AND any(NOT is_ticket)",
            )
        )
    )
    metrics = {
        "tickets": "sum(sent)",
        "null_emails": "sum(if(email IS NULL, sent, 0))",
        "mixed_case": "sum(if(email != lower(email), sent, 0))",
        "padded": f"sum(if(email != {trimmed('email')}, sent, 0))",
        "matched_raw": "sum(if(known, sent, 0))",
        "matched_normalised": "if(any(known), sum(sent), 0)",
    }
    return (
        email_counts.groupBy(*aliased_columns(address=normalised("email")))
        .agg(*aliased_columns(**metrics))
        .agg(
            *aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in metrics})
        )
        .selectExpr(
            "*", "matched_normalised - matched_raw AS matched_only_after_cleaning"
        )
    )


def audit_requester_mix(attributed: DataFrame) -> DataFrame:
    """Count tickets, and those with no investor, per requester type. Includes all five types."""
    type_counts = attributed.groupBy("requester_type").agg(
        *aliased_columns(
            tickets="count(*)",
            without_investor="count_if(NOT investor_resolved)",
            ambiguous="count_if(is_ambiguous_match)",
        )
    )
    all_types = attributed.sparkSession.sql(
        f"SELECT explode({_ALL_TYPES}) AS requester_type"
    )
    return (
        all_types.join(type_counts, "requester_type", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(tickets, sum(tickets) OVER ()) AS share",
            "try_divide(without_investor, sum(tickets) OVER ()) AS without_investor_share",
        )
    )


def audit_duplicate_names(investors: DataFrame) -> DataFrame:
    """Return the normalised names shared by multiple staged investors.

    Duplicates are rare, so a plain count finds them before the more expensive distinct counts run.
    """
    duplicates = shared_names(investors)
    return (
        join_lookup(
            investors,
            duplicates,
            ["full_name_norm"],
            spread_by="investor_id",
            how="inner",
        )
        .groupBy("full_name_norm")
        .agg(
            *aliased_columns(
                investors="count(*)",
                distinct_emails="count(DISTINCT email)",
                distinct_entities="count(DISTINCT entity_id)",
                first_investor_id="min(investor_id)",
            )
        )
    )


def audit_staff_names(
    tickets: DataFrame, investors: DataFrame, staff_domains: Iterable[str]
) -> DataFrame:
    """Measure how often names on staff tickets have a title and how often they match investors."""
    name_counts = (
        tickets.filter(in_domains("requester_email", staff_domains))
        .groupBy(*aliased_columns(full_name_norm="requester_name_norm"))
        .agg(*aliased_columns(tickets="count(*)"))
    )
    conditions = {
        "staff_tickets": "true",
        "titled": has_title("full_name_norm"),
        "name_matches": "holders > 0",
        "unique_name_matches": "holders = 1",
    }
    metrics = {
        name: f"sum(if({condition}, tickets, 0))"
        for name, condition in conditions.items()
    }
    return (
        name_counts.join(count_investors_by_name(investors), "full_name_norm", "left")
        .agg(*aliased_columns(**metrics))
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(titled, staff_tickets) AS titled_share",
            "try_divide(name_matches, staff_tickets) AS match_rate",
        )
    )


def audit_lost_and_repeated_tickets(
    tickets: DataFrame, investors: DataFrame, directory: RequesterDirectory
) -> DataFrame:
    """Return staged tickets that requester resolution drops or duplicates, with the cause."""
    is_match = f"requester_type != '{UNRESOLVED}'"
    type_index = f"if({is_match}, array_position({_ALL_TYPES}, requester_type), NULL)"
    violations = (
        attribute_tickets(tickets, directory.per_partner())
        .groupBy("ticket_id", "requester_email")
        .agg(
            *aliased_columns(
                model_rows=f"sum(if({is_match}, copies, 0))",
                mixes_classes=f"min({type_index}) != max({type_index})",
                by_email=f"any({IS_EMAIL_MATCH})",
                is_ambiguous="any(is_ambiguous_match)",
            )
        )
        .filter("model_rows != 1")
    )
    cause = case_when(
        [
            ("null_email", "requester_email IS NULL"),
            ("missing_entity", "model_rows = 0 AND is_investor"),
            ("no_match", "model_rows = 0"),
            ("several_classes", "mixes_classes"),
            ("shared_email", "by_email"),
            ("shared_name", "is_ambiguous"),
            ("shared_partner_name", "true"),
        ]
    )
    investor_emails = investors.selectExpr(
        "email AS requester_email", "true AS is_investor"
    ).distinct()
    return join_lookup(
        violations,
        investor_emails,
        ["requester_email"],
        spread_by="ticket_id",
        profile=tickets,
    ).selectExpr("ticket_id", "requester_email", "model_rows", f"{cause} AS cause")
