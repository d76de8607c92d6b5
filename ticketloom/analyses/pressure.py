"""Analyses of past and upcoming periods of high load on the support team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import month_of, months_between
from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.monthly import MONTH_PARTNER_KEYS, MEAN_TICKETS
from ticketloom.operators.rows import top_n_with_rank, with_global_aggregates
from ticketloom.sources.scratch import checkpoint_dataframe

_SIGNALS = {
    "volume_signal": "total_tickets",
    "close_signal": "upcoming_closes",
    "capital_signal": "total_aum_closing_gbp",
}


def pressure_months(mart: DataFrame) -> DataFrame:
    """Return the monthly mart rows flagged as pressure months, with the threshold and cause."""
    cause_expr = """CASE WHEN closes_in_month = 0 THEN 'volume'
                    WHEN total_tickets > mean_tickets THEN 'both' ELSE 'close' END"""
    return (
        with_global_aggregates(mart, mean_tickets=MEAN_TICKETS)
        .filter("is_pressure_month")
        .selectExpr(
            *MONTH_PARTNER_KEYS,
            "partner_name",
            "total_tickets",
            "closes_in_month",
            "total_aum_closing_gbp",
            "mean_tickets",
            f"{cause_expr} AS cause",
        )
    )


def pressure_score(
    mart: DataFrame, volume_weight: float, close_weight: float, capital_weight: float
) -> DataFrame:
    """Score each partner-month by a weighted sum of tickets, upcoming closes and closing capital.

    Each measure is first min-max scaled across all rows; otherwise GBP amounts would dominate ticket
    counts regardless of the weights. If the weights sum to 1, the score is between 0 and 1.
    """
    weights = (volume_weight, close_weight, capital_weight)
    if min(weights) < 0:
        raise ValueError(f"weights must not be negative: {weights}")
    scaling_aggs, signal_exprs = {}, []
    for signal, measure in _SIGNALS.items():
        min_col = f"least_{measure}"
        range_col = f"span_{measure}"
        scaling_aggs[min_col] = f"double(min({measure}))"
        scaling_aggs[range_col] = f"double(max({measure})) - min({measure})"
        signal_exprs.append(
            f"coalesce(try_divide({measure} - {min_col}, {range_col}), 0) AS {signal}"
        )
    score = sum(F.col(signal) * weight for signal, weight in zip(_SIGNALS, weights))
    return (
        with_global_aggregates(mart, **scaling_aggs)
        .selectExpr(*MONTH_PARTNER_KEYS, *_SIGNALS.values(), *signal_exprs)
        .withColumn("pressure_score", score)
    )


def cancellation_effect(mart: DataFrame) -> DataFrame:
    """Aggregate the monthly mart's ticket volume by number of cancelled closes."""
    return mart.groupBy("cancelled_closes").agg(
        *aliased_columns(
            cells="count(*)",
            tickets="sum(total_tickets)",
            mean_tickets="sum(total_tickets) / count(*)",
            max_tickets="max(total_tickets)",
        )
    )


def top_closing_capital(
    close_activity: DataFrame, partners: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` partner-months by closing capital, each with its partner's total."""
    partner_months = close_activity.join(partners, "partner_id", "left").selectExpr(
        "close_month",
        "partner_id",
        "partner_name",
        "closes_in_month",
        "total_aum_closing_gbp",
        "sum(total_aum_closing_gbp) OVER (PARTITION BY partner_id) AS partner_total_gbp",
    )
    order_by = [
        F.desc("total_aum_closing_gbp"),
        F.asc_nulls_last("close_month"),
        F.asc_nulls_last("partner_id"),
    ]
    return top_n_with_rank(partner_months, order_by, limit, "capital_rank").orderBy(
        "capital_rank"
    )


def team_pressure_calendar(tickets: DataFrame, closes: DataFrame) -> DataFrame:
    """Aggregate all partners' tickets and closes by month, zero-filling gaps in their date range."""
    close_measures = {
        "closes": "count(*)",
        "upcoming_closes": "count_if(close_status = 'upcoming')",
        "partners_closing": "count(DISTINCT partner_id)",
        "closing_capital_gbp": "sum(total_committed_aum)",
    }
    monthly_tickets = _aggregate_by_month(tickets, "created_at", tickets="count(*)")
    monthly_closes = _aggregate_by_month(
        closes, "scheduled_close_date", **close_measures
    )
    active_months = checkpoint_dataframe(
        monthly_tickets.join(monthly_closes, "month_start", "full")
    )
    calendar = (
        active_months.agg(
            *aliased_columns(
                first="min(month_start)", last="max(month_start)", usual="avg(tickets)"
            )
        )
        .selectExpr(
            "*", f"explode(sequence(0, {months_between('first', 'last')})) AS step"
        )
        .selectExpr("add_months(first, step) AS month_start", "usual")
    )
    # The window is unpartitioned, but its input is only one row per calendar month.
    return (
        calendar.join(active_months, "month_start", "left")
        .fillna(0, ["tickets", *close_measures])
        .selectExpr(
            *active_months.columns,
            "tickets / usual AS volume_ratio",
            "tickets - lag(tickets) OVER (ORDER BY month_start) AS ticket_change",
        )
    )


def _aggregate_by_month(rows: DataFrame, time: str, **measures: str) -> DataFrame:
    dated_rows = rows.filter(f"{time} IS NOT NULL")
    return dated_rows.groupBy(*aliased_columns(month_start=month_of(time))).agg(
        *aliased_columns(**measures)
    )
