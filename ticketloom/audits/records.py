"""Single-table consistency and date checks."""

from datetime import date

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import date_literal, case_when, aliased_columns
from ticketloom.model.terms import IS_FINISHED, IS_BACKLOG


def audit_resolution_status(tickets: DataFrame) -> DataFrame:
    """Return tickets with an unknown status or an inconsistent resolution time."""
    violation = case_when(
        [
            ("unknown_status", f"({IS_BACKLOG} OR {IS_FINISHED}) IS NOT TRUE"),
            ("missing_resolved_at", f"{IS_FINISHED} AND resolved_at IS NULL"),
            ("unexpected_resolved_at", f"{IS_BACKLOG} AND resolved_at IS NOT NULL"),
            ("resolved_before_created", "resolved_at < created_at"),
        ]
    )
    return tickets.selectExpr(
        "ticket_id", "status", "created_at", "resolved_at", f"{violation} AS problem"
    ).filter("problem IS NOT NULL")


def compute_unresolved_share(tickets: DataFrame) -> DataFrame:
    """Return a one-row summary of tickets with no resolution time, which durations exclude."""
    return tickets.agg(
        *aliased_columns(tickets="count(*)", unresolved="count_if(resolved_at IS NULL)")
    ).selectExpr("*", "try_divide(unresolved, tickets) AS unresolved_share")


def audit_manager_books(investors: DataFrame) -> DataFrame:
    """Return one row with the share of self-managed investors and manager book size statistics.

    The median stores one counter per distinct size: at most about ``sqrt(2n)`` for ``n`` investors.
    """
    manager_counts = investors.groupBy("relationship_manager_id").agg(
        *aliased_columns(
            size="count(*)", book_size="nullif(count(relationship_manager_id), 0)"
        )
    )
    self_managed = "coalesce(sum(if(book_size IS NULL, size, 0)), 0)"
    return manager_counts.agg(
        *aliased_columns(
            investors="coalesce(sum(size), 0)",
            self_managed=self_managed,
            self_managed_share=f"{self_managed} / sum(size)",
            books="count(book_size)",
            median_book_size="median(book_size)",
            max_book_size="max(book_size)",
        )
    )


def audit_overdue_closes(closes: DataFrame, as_of: date) -> DataFrame:
    """Return staged closes scheduled before ``as_of`` that are still marked upcoming."""
    cutoff = date_literal(as_of)
    return closes.filter(
        f"close_status = 'upcoming' AND scheduled_close_date < {cutoff}"
    ).selectExpr(
        "close_id",
        "fund_name",
        "partner_id",
        "scheduled_close_date",
        "total_committed_aum",
        f"datediff({cutoff}, scheduled_close_date) AS days_overdue",
    )
