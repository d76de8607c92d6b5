"""Job entry points, one per analysis.

``source`` points to the raw tables or, for analyses of the marts, a stored model.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketloom.analyses import closes, estimates, investors, pressure, topics, workload
from ticketloom.defaults import AS_OF, STAFF_DOMAINS
from ticketloom.model.snapshot import Snapshot


def top_investors(
    spark: SparkSession,
    source: str,
    size: int = 100,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Rank the investors who raise the most tickets."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.top_investors(snapshot.investor_summary, size)


def investor_patterns(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Summarise each investor's priority mix, unresolved share, resolution time and recency."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.investor_patterns(snapshot.investor_summary, as_of)


def tickets_by_kyc(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare tickets per investor by their entity's KYC status."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.tickets_by(snapshot.investor_summary, "kyc_status")


def tickets_by_management(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare tickets per investor between those with a manager and those without."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.tickets_by(snapshot.investor_summary, "is_rm_managed")


def ticket_concentration(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Measure how concentrated ticket volume is among each partner's investors."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.ticket_concentration(snapshot.investor_summary)


def onboarding_cohorts(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Track ticket volume by investor cohort and months since registration."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.onboarding_cohorts(snapshot.identified, snapshot.investors)


def manager_workload(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare each manager's ticket count with their investor count and those investors' tickets."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return investors.manager_workload(
        snapshot.identified, snapshot.investors, snapshot.managers
    )


def topic_volume(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Count tickets per tag, which also shows the tag vocabulary."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return topics.topic_volume(snapshot.senders, snapshot.entities)


def topic_trend(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Show how each tag's volume changes month by month."""
    return topics.topic_trend(
        Snapshot.read(spark, source, staff_domains).partner_matches
    )


def investor_topics(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Break each investor's tickets down by tag."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return topics.investor_topics(snapshot.senders, snapshot.investor_profiles)


def topic_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find topic pairs that co-occur on tickets more often than expected by chance."""
    return topics.topic_pairs(Snapshot.read(spark, source).tickets)


def pressure_months(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """List the months in which a partner puts the team under pressure, with the cause."""
    return pressure.pressure_months(
        Snapshot.read(spark, source, staff_domains).monthly_mart
    )


def pressure_score(
    spark: SparkSession,
    source: str,
    volume_weight: float = 0.4,
    close_weight: float = 0.3,
    capital_weight: float = 0.3,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Score each month and partner from 0 to 1 by tickets, upcoming closes and capital."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return pressure.pressure_score(
        snapshot.monthly_mart, volume_weight, close_weight, capital_weight
    )


def cancellation_effect(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare ticket volume by the number of cancelled closes per partner-month."""
    return pressure.cancellation_effect(
        Snapshot.read(spark, source, staff_domains).monthly_mart
    )


def top_closing_capital(spark: SparkSession, source: str, size: int = 20) -> DataFrame:
    """Rank the partner-months with the most closing capital."""
    snapshot = Snapshot.read(spark, source)
    return pressure.top_closing_capital(
        snapshot.close_activity, snapshot.partners, size
    )


def team_pressure_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Summarise team-wide tickets and closes by month, for capacity planning."""
    snapshot = Snapshot.read(spark, source)
    return pressure.team_pressure_calendar(snapshot.tickets, snapshot.closes)


def tickets_around_closes(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare a partner's ticket volume around each of its closes with the preceding weeks."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return closes.tickets_around_closes(snapshot.attributed, snapshot.closes)


def ticket_next_close(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Join each ticket to its partner's next close, so tickets near a close can be prioritised."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return closes.ticket_next_close(snapshot.attributed, snapshot.closes)


def close_investor_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Count the investors that each upcoming close may affect, and those likely to need help."""
    snapshot = Snapshot.read(spark, source)
    return closes.close_investor_exposure(
        snapshot.closes, snapshot.investors, snapshot.entities
    )


def volume_spike_days(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Detect spikes in daily ticket volume and count nearby closes that could explain them."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return closes.volume_spike_days(snapshot.attributed, snapshot.closes)


def daily_backlog(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Track each partner's unresolved tickets day by day."""
    return workload.daily_backlog(
        Snapshot.read(spark, source, staff_domains).attributed
    )


def backlog_ageing(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Bucket each partner's unresolved tickets by age as of a given date."""
    return workload.backlog_ageing(
        Snapshot.read(spark, source, staff_domains).attributed, as_of
    )


def weekday_hour_load(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets opened and resolved by weekday and hour, for shift planning."""
    return workload.weekday_hour_load(Snapshot.read(spark, source).tickets)


def resolution_time_percentiles(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compute exact p50, p90 and p99 resolution times by partner and priority."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return workload.resolution_time_percentiles(snapshot.attributed)


def approx_distinct_requesters(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Estimate the number of distinct requesters, per month and partner and in total."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return estimates.approx_distinct_requesters(snapshot.attributed)


def approx_resolution_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times per month and priority."""
    return estimates.approx_resolution_quantiles(Snapshot.read(spark, source).tickets)


def approx_heavy_requesters(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of the tickets with an email."""
    return estimates.approx_heavy_requesters(
        Snapshot.read(spark, source).tickets, min_share
    )
