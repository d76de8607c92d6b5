"""Support workload metrics: backlog, arrival patterns and resolution times."""

from datetime import date

from pyspark.sql import DataFrame

from ticketloom.functions.clock import day_of, days_between
from ticketloom.functions.expressions import aliased_columns, time_literal
from ticketloom.model.terms import IS_HIGH_OR_URGENT
from ticketloom.operators.rows import with_subtotals

_HOURS_PER_WEEK = 7 * 24


def daily_backlog(attributed_tickets: DataFrame) -> DataFrame:
    """Count each partner's unresolved tickets at the end of every day, including inactive days.

    Each ticket produces at most two events rather than one row per day it stays open. The running
    total and gap filling then operate on one row per partner and day.
    """
    resolved_day_expr = (
        f"if(resolved_at IS NULL, NULL, {day_of('greatest(created_at, resolved_at)')})"
    )
    events_expr = f"stack(2, {day_of('created_at')}, true, {resolved_day_expr}, false) AS (day, enters)"
    partner_window = "OVER (PARTITION BY partner_id ORDER BY day)"
    return (
        attributed_tickets.filter("created_at IS NOT NULL")
        .selectExpr("partner_id", events_expr)
        .filter("day IS NOT NULL")
        .groupBy("partner_id", "day")
        .agg(*aliased_columns(entered="count_if(enters)", gone="count_if(NOT enters)"))
        .selectExpr(
            "*",
            f"sum(entered - gone) {partner_window} AS backlog",
            f"coalesce(datediff(lead(day) {partner_window}, day), 1) AS days_unchanged",
        )
        .selectExpr("*", "explode(sequence(0, days_unchanged - 1)) AS days_later")
        .selectExpr(
            "partner_id",
            "date_add(day, days_later) AS backlog_date",
            "if(days_later = 0, entered, 0) AS opened",
            "if(days_later = 0, gone, 0) AS resolved",
            "backlog",
        )
    )


def backlog_ageing(attributed_tickets: DataFrame, as_of: date) -> DataFrame:
    """Count tickets unresolved at the start of ``as_of``, by partner, priority and age bucket."""
    cutoff = time_literal(as_of)
    unresolved_tickets = attributed_tickets.filter(
        f"created_at < {cutoff} AND (resolved_at < {cutoff}) IS NOT TRUE"
    )
    return (
        unresolved_tickets.selectExpr(
            "partner_id", "priority", f"{days_between('created_at', cutoff)} AS age"
        )
        .groupBy("partner_id", "priority")
        .agg(
            *aliased_columns(
                backlog="count(*)",
                up_to_7_days="count_if(age <= 7)",
                from_8_to_30_days="count_if(age BETWEEN 8 AND 30)",
                over_30_days="count_if(age > 30)",
                oldest_days="max(age)",
            )
        )
    )


def weekday_hour_load(tickets: DataFrame) -> DataFrame:
    """Count tickets opened and resolved in each of the 168 hours of the week."""
    measures = {
        "opened": "count_if(opens)",
        "high_or_urgent": f"count_if(opens AND {IS_HIGH_OR_URGENT})",
        "resolved": "count_if(NOT opens)",
    }
    hourly_counts = (
        tickets.selectExpr(
            "priority", "stack(2, created_at, true, resolved_at, false) (at, opens)"
        )
        .groupBy(*aliased_columns(slot="weekday(at) * 24L + hour(at)"))
        .agg(*aliased_columns(**measures))
    )
    hour_slots = tickets.sparkSession.range(0, _HOURS_PER_WEEK, numPartitions=1).toDF(
        "slot"
    )
    return (
        hour_slots.join(hourly_counts, "slot", "left")
        .fillna(0)
        .selectExpr(
            "int(slot DIV 24) + 1 AS iso_weekday",
            "int(pmod(slot, 24)) AS hour_of_day",
            *measures,
            "try_divide(opened, sum(opened) OVER ()) AS opened_share",
        )
    )


def resolution_time_percentiles(attributed_tickets: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 resolution hours by partner and priority, with subtotals.

    Durations are whole hours, so tickets are pre-aggregated into a histogram. The percentile buffer
    holds one counter per distinct duration, bounded by the date range, rather than every ticket.
    """
    histogram = (
        attributed_tickets.filter("resolution_hours IS NOT NULL")
        .groupBy("partner_id", "priority", "resolution_hours")
        .agg(*aliased_columns(frequency="count(*)"))
    )
    return with_subtotals(
        histogram,
        {"partner": "partner_id", "priority": "priority"},
        tickets="sum(frequency)",
        hours="percentile(resolution_hours, array(0.5, 0.9, 0.99), frequency)",
    ).selectExpr(
        "* EXCEPT (hours)",
        "hours[0] AS median_hours",
        "hours[1] AS p90_hours",
        "hours[2] AS p99_hours",
    )
