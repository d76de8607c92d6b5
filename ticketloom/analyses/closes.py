"""Daily analyses of the relationship between fund closes and tickets.

Both datasets can be skewed towards one partner, so tickets are never joined many-to-many with
closes. Each side is reduced to one row per partner and day, then combined on the partner's timeline.
"""

from pyspark.sql import DataFrame

from ticketloom.functions.clock import day_of
from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import first_per_key
from ticketloom.operators.timelines import next_events, with_range_sums
from ticketloom.sources.scratch import checkpoint_dataframe, written

# A spike day has at least SPIKE_MIN_TICKETS tickets and exceeds SPIKE_FACTOR times the baseline.
SPIKE_MIN_TICKETS = 3
SPIKE_FACTOR = 2

# The baseline is the mean ticket count for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 8

# A close within this many days before or after a spike is a possible cause.
NEARBY_DAYS = 7


def tickets_around_closes(
    attributed_tickets: DataFrame, closes: DataFrame
) -> DataFrame:
    """Compare ticket counts in the two weeks either side of each close with the prior four weeks."""
    valid_closes = closes.selectExpr(
        "close_id", "partner_id", "scheduled_close_date", "close_status"
    ).dropna(subset=["partner_id", "scheduled_close_date"])
    range_specs = {
        "baseline_tickets": ("tickets", -42, -15),
        "tickets_before": ("tickets", -14, -1),
        "tickets_after": ("tickets", 0, 13),
    }
    daily_counts = count_daily_tickets(attributed_tickets, "scheduled_close_date")
    return with_range_sums(
        valid_closes,
        daily_counts,
        "partner_id",
        "scheduled_close_date",
        spread_by="close_id",
        **range_specs,
    ).selectExpr(
        *valid_closes.columns,
        *range_specs,
        "try_divide(tickets_before + tickets_after, baseline_tickets) AS uplift",
    )


def ticket_next_close(attributed_tickets: DataFrame, closes: DataFrame) -> DataFrame:
    """Join each ticket to its partner's first close on or after the ticket's creation date."""
    tickets = written(
        attributed_tickets.select("ticket_id", "partner_id", "created_at")
    )
    tickets_with_day = tickets.selectExpr("*", f"{day_of('created_at')} AS day")
    close_cols = ("close_id", "scheduled_close_date", "close_status")
    schedule = closes.selectExpr(
        "partner_id", "scheduled_close_date AS day", *close_cols
    )
    first_close_per_day = first_per_key(schedule, ["partner_id", "day"], "close_id")
    next_closes = written(
        next_events(tickets_with_day, first_close_per_day, "partner_id", "day")
    )
    return join_lookup(
        tickets_with_day, next_closes, ["partner_id", "day"], spread_by="ticket_id"
    ).selectExpr(
        *tickets.columns,
        *close_cols,
        "datediff(scheduled_close_date, day) AS days_to_close",
    )


def close_investor_exposure(
    closes: DataFrame, investors: DataFrame, entities: DataFrame
) -> DataFrame:
    """For each upcoming close, count the partner's investors registered by the close date."""
    date_col = "scheduled_close_date"
    registrations = (
        investors.dropna(subset=["entity_id", "created_at"])
        .groupBy("entity_id", *aliased_columns(**{date_col: day_of("created_at")}))
        .agg(
            *aliased_columns(
                joined="count(*)", alone="count_if(relationship_manager_id IS NULL)"
            )
        )
        .join(entities, "entity_id")
        .selectExpr(
            "*",
            f"{date_col} = min({date_col}) OVER (PARTITION BY entity_id) AS is_first_day",
        )
    )
    measures = {
        "investors_reached": "sum(joined)",
        "entities_reached": "count_if(is_first_day)",
        "unverified_investors": "sum(if(kyc_status = 'approved', 0, joined))",
        "self_managed_investors": "sum(alone)",
    }
    daily_counts = registrations.groupBy("partner_id", date_col).agg(
        *aliased_columns(**measures)
    )
    upcoming_closes = closes.filter("close_status = 'upcoming'").select(
        "close_id", "partner_id", date_col
    )
    cumulative_specs = {name: (name, None, 0) for name in measures}
    exposure = with_range_sums(
        upcoming_closes,
        daily_counts,
        "partner_id",
        date_col,
        spread_by="close_id",
        **cumulative_specs,
    )
    return exposure.selectExpr(*upcoming_closes.columns, *measures)


def volume_spike_days(attributed_tickets: DataFrame, closes: DataFrame) -> DataFrame:
    """Find days when a partner's tickets spike above the weekday baseline, and count nearby closes."""
    lookback_days = 7 * BASELINE_WEEKS
    baseline_window = (
        "PARTITION BY partner_id, weekday(spike_date) ORDER BY unix_date(spike_date) "
        f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    )
    baseline_expr = (
        f"coalesce(sum(tickets) OVER ({baseline_window}), 0) / {BASELINE_WEEKS}"
    )
    spikes = checkpoint_dataframe(
        count_daily_tickets(attributed_tickets, "spike_date")
        .selectExpr("*", "min(spike_date) OVER (PARTITION BY partner_id) AS first_date")
        .selectExpr("*", f"{baseline_expr} AS usual_tickets")
        .filter(f"datediff(spike_date, first_date) >= {lookback_days}")
        .filter(
            f"tickets >= {SPIKE_MIN_TICKETS} AND tickets > {SPIKE_FACTOR} * usual_tickets"
        )
        .drop("first_date")
    )
    daily_closes = closes.groupBy(
        "partner_id", *aliased_columns(spike_date="scheduled_close_date")
    ).agg(
        *aliased_columns(
            closes="count(*)", cancelled="count_if(close_status = 'cancelled')"
        )
    )
    return with_range_sums(
        spikes,
        daily_closes,
        "partner_id",
        "spike_date",
        spread_by="spike_date",
        nearby_closes=("closes", -NEARBY_DAYS, NEARBY_DAYS),
        nearby_cancelled=("cancelled", -NEARBY_DAYS, NEARBY_DAYS),
    )


def count_daily_tickets(attributed_tickets: DataFrame, date_col: str) -> DataFrame:
    """Count tickets per partner and creation date (aliased as ``date_col``), dropping null keys."""
    return (
        attributed_tickets.groupBy(
            "partner_id", *aliased_columns(**{date_col: day_of("created_at")})
        )
        .agg(*aliased_columns(tickets="count(*)"))
        .dropna(subset=["partner_id", date_col])
    )
