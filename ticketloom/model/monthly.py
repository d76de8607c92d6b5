"""Ticket load and fund close activity, aggregated by month and partner.

Closes relate to investors only through their partner, so both sides are aggregated to the
(month, partner) grain before the join. Joining earlier would duplicate each ticket for every close.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import month_start
from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import concat_distinct_names
from ticketloom.model.measures import (
    REQUESTER_COUNTS,
    TIMED_TICKETS,
    TOTAL_HOURS,
    count_tickets_if,
    with_row_weights,
)
from ticketloom.model.terms import CLOSE_STATUSES, IS_HIGH_OR_URGENT
from ticketloom.operators.rows import union_by_name, with_global_aggregates
from ticketloom.sources.scratch import checkpoint_dataframe

MONTH_PARTNER_KEYS = ["ticket_month", "partner_id"]

# High-volume threshold: the mean ticket count over (month, partner) groups that have tickets.
MEAN_TICKETS = "avg(nullif(total_tickets, 0))"

_LOAD_COUNTS = {
    "total_tickets": "sum(copies)",
    **REQUESTER_COUNTS,
    "high_or_urgent_tickets": count_tickets_if(IS_HIGH_OR_URGENT),
    "tickets_still_open": count_tickets_if("NOT is_resolved"),
}
_LOAD_SUMS = {
    **_LOAD_COUNTS,
    "timed_tickets": TIMED_TICKETS,
    "total_hours": TOTAL_HOURS,
}

_STATUS_COUNTS = {
    f"{status}_closes": f"count_if(close_status = '{status}')"
    for status in CLOSE_STATUSES
}


def monthly_ticket_load(resolved: DataFrame) -> DataFrame:
    """Aggregate requester type, priority and resolution metrics by month and partner.

    Groups with a null month or partner are retained.
    """
    return load_from_sums(aggregate_load_sums(resolved))


def aggregate_load_sums(resolved: DataFrame) -> DataFrame:
    """Aggregate ticket load into additive sums that support incremental updates."""
    return (
        with_row_weights(resolved)
        .groupBy(*aliased_columns(ticket_month=month_start("created_at")), "partner_id")
        .agg(*aliased_columns(**_LOAD_SUMS))
    )


def merge_load_sums(*partial_sums: DataFrame) -> DataFrame:
    """Merge ``aggregate_load_sums`` results, dropping groups with no remaining tickets."""
    totals = aliased_columns(**{name: f"sum({name})" for name in _LOAD_SUMS})
    return (
        union_by_name(partial_sums)
        .groupBy(*MONTH_PARTNER_KEYS)
        .agg(*totals)
        .filter("total_tickets > 0")
    )


def load_from_sums(sums: DataFrame) -> DataFrame:
    """Derive the ``monthly_ticket_load`` metrics from the output of ``aggregate_load_sums``."""
    avg_hours_expr = "try_divide(total_hours, timed_tickets) AS avg_resolution_hours"
    return sums.selectExpr(*MONTH_PARTNER_KEYS, *_LOAD_COUNTS, avg_hours_expr)


def monthly_close_activity(closes: DataFrame) -> DataFrame:
    """Aggregate staged closes by month and partner: count, AUM, dates, statuses and funds."""
    month = aliased_columns(close_month=month_start("scheduled_close_date"))
    return closes.groupBy(*month, "partner_id").agg(
        *aliased_columns(
            closes_in_month="count(*)",
            total_aum_closing_gbp="coalesce(sum(total_committed_aum), 0)",
            earliest_close_date="min(scheduled_close_date)",
            latest_close_date="max(scheduled_close_date)",
            **_STATUS_COUNTS,
            funds_with_closes=concat_distinct_names("fund_name"),
        )
    )


def align_monthly(load: DataFrame, activity: DataFrame) -> DataFrame:
    """Full outer join load and activity, so upcoming closes appear before any tickets exist.

    The join is deliberately not null-safe: rows with an unknown month or partner stay separate.
    """
    zero_fill_columns = [
        *_LOAD_COUNTS,
        "closes_in_month",
        "total_aum_closing_gbp",
        *_STATUS_COUNTS,
    ]
    closes = activity.withColumnRenamed("close_month", "ticket_month")
    return load.join(closes, MONTH_PARTNER_KEYS, "full").fillna(0, zero_fill_columns)


def flag_pressure(aligned: DataFrame) -> DataFrame:
    """Flag (month, partner) rows with above-average ticket volume or a close of any status."""
    return with_global_aggregates(
        checkpoint_dataframe(aligned), mean_tickets=MEAN_TICKETS
    ).selectExpr(
        *aligned.columns,
        "closes_in_month > 0 OR total_tickets > mean_tickets AS is_pressure_month",
    )


def ticket_volume_vs_closes(
    load: DataFrame, activity: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build the monthly mart from ``monthly_ticket_load`` and ``monthly_close_activity``."""
    rounded = load.withColumn(
        "avg_resolution_hours", F.expr("round(avg_resolution_hours, 1)")
    )
    aligned = align_monthly(rounded, activity)
    measures = [
        column for column in aligned.columns if column not in MONTH_PARTNER_KEYS
    ]
    enriched = aligned.join(partners, "partner_id", "left")
    return flag_pressure(
        enriched.selectExpr("ticket_month", *partners.columns, *measures)
    )


def sort_by_month(mart: DataFrame) -> DataFrame:
    """Sort the mart by month and partner name for display, since stored tables are unordered."""
    return mart.orderBy(
        F.asc_nulls_last("ticket_month"), F.asc_nulls_last("partner_name")
    )
