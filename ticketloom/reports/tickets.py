"""Reports on the tickets in ``source``, regardless of requester."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.functions.clock import (
    day_of,
    hour_boundaries_between,
    month_of,
    month_start,
)
from ticketloom.functions.expressions import case_when, aliased_columns, text_literal
from ticketloom.functions.text import in_domains, split_tags
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.tags import explode_tags
from ticketloom.model.terms import IS_FINISHED, IS_HIGH_OR_URGENT, IS_BACKLOG
from ticketloom.operators.joins import join_lookup
from ticketloom.sources.csv_records import accepted_records
from ticketloom.sources.parquet import read_source
from ticketloom.sources.scratch import checkpoint_dataframe

_RESOLUTION_HOURS = hour_boundaries_between("created_at", "resolved_at")


def anonymised_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return tickets with user-entered text redacted, for sharing outside the team."""
    return _read_tickets(spark, source).selectExpr(
        "ticket_id",
        "CAST(NULL AS STRING) AS requester_email",
        "'withheld' AS subject",
        "status",
        "priority",
        "created_at AS raised_at",
        "true AS is_anonymous",
    )


def missed_resolution_targets(
    spark: SparkSession, source: str, urgent_hours: int = 8, high_hours: int = 24
) -> DataFrame:
    """Return urgent and high-priority tickets that took longer to resolve than their target."""
    return ticket_resolution_hours(spark, source).filter(
        f"(priority = 'urgent' AND resolution_hours > {urgent_hours:d})"
        f" OR (priority = 'high' AND resolution_hours > {high_hours:d})"
    )


def incomplete_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return tickets with a null email, creation time or tags, which some reports exclude."""
    required_columns = ("requester_email", "created_at", "tags")
    null_checks = {
        f"lacks_{column}": f"{column} IS NULL" for column in required_columns
    }
    return (
        _read_tickets(spark, source)
        .filter(" OR ".join(null_checks.values()))
        .select(
            "ticket_id",
            *aliased_columns(**null_checks, has_label="partner_label IS NOT NULL"),
        )
    )


def high_priority_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return urgent and high-priority tickets that are still open or pending."""
    backlog_df = _read_tickets(spark, source).filter(
        f"{IS_BACKLOG} AND {IS_HIGH_OR_URGENT}"
    )
    return backlog_df.selectExpr("ticket_id", "status", "priority", "created_at")


def tickets_mentioning(
    spark: SparkSession, source: str, text: str = "close"
) -> DataFrame:
    """Return tickets whose subject contains the literal ``text`` (case-sensitive)."""
    matching_df = _read_tickets(spark, source).filter(
        f"contains(subject, {text_literal(text)})"
    )
    return matching_df.selectExpr("ticket_id", "created_at", "subject")


def tickets_by_sender_type(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Count tickets per month from staff and external domains. Null emails count as neither."""
    is_staff = in_domains("requester_email", staff_domains)
    return _aggregate_by_month(
        _read_tickets(spark, source),
        from_staff=f"count_if({is_staff})",
        from_outside=f"count_if(requester_email IS NOT NULL AND NOT {is_staff})",
    )


def tickets_from_unknown_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Return tickets whose requester email matches no investor or manager."""
    snapshot = Snapshot.read(spark, source)
    emails_df = snapshot.investors.select("email").union(
        snapshot.managers.select("email")
    )
    known_emails_df = emails_df.distinct().selectExpr(
        "email AS requester_email", "true AS is_known"
    )
    joined_df = join_lookup(
        snapshot.tickets, known_emails_df, ["requester_email"], spread_by="ticket_id"
    )
    return joined_df.filter("is_known IS NULL").selectExpr(
        "ticket_id", "requester_email"
    )


def ticket_resolution_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of hour boundaries between each ticket's creation and resolution."""
    hours_expr = f"{_RESOLUTION_HOURS} AS resolution_hours"
    return _read_tickets(spark, source).selectExpr("ticket_id", "priority", hours_expr)


def resolution_speed_bands(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets by priority and resolution time band."""
    band_expr = case_when(
        [
            ("backdated", "resolution_hours < 0"),
            ("within a day", "resolution_hours <= 24"),
            ("within a week", "resolution_hours <= 168"),
            ("slower", "resolution_hours IS NOT NULL"),
            ("not timed", "true"),
        ]
    )
    hours_df = ticket_resolution_hours(spark, source)
    return hours_df.groupBy("priority", *aliased_columns(band=band_expr)).agg(
        *aliased_columns(tickets="count(*)")
    )


def mean_hours_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean resolution hours of finished tickets per priority."""
    agg_columns = aliased_columns(
        avg_resolution_hours=f"avg({_RESOLUTION_HOURS}) FILTER (WHERE {IS_FINISHED})"
    )
    return _read_tickets(spark, source).groupBy("priority").agg(*agg_columns)


def mean_hours_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean resolution hours per creation month, rounded to one decimal place."""
    return _aggregate_by_month(
        _read_tickets(spark, source),
        avg_resolution_hours=f"round(avg({_RESOLUTION_HOURS}), 1)",
    )


def tickets_by_status_and_priority(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets by raw status and priority values, to expose inconsistent spellings."""
    return (
        _read_tickets(spark, source)
        .groupBy("status", "priority")
        .agg(*aliased_columns(tickets="count(*)"))
    )


def tickets_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets per calendar day."""
    grouped_by_day = _read_tickets(spark, source).groupBy(
        *aliased_columns(ticket_date=day_of("created_at"))
    )
    return grouped_by_day.agg(*aliased_columns(tickets="count(*)"))


def busiest_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the day with the most tickets in each month, including ties."""
    daily_df = checkpoint_dataframe(
        tickets_by_day(spark, source).selectExpr(
            f"{month_of('ticket_date')} AS month_start", "*"
        )
    )
    monthly_max_df = daily_df.groupBy("month_start").agg(
        *aliased_columns(tickets="max(tickets)")
    )
    return daily_df.join(monthly_max_df, ["month_start", "tickets"])


def first_contact_by_address(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest ticket creation time for each requester email."""
    grouped_by_email = _read_tickets(spark, source).groupBy("requester_email")
    return grouped_by_email.agg(*aliased_columns(first_ticket_at="min(created_at)"))


def tags_of_all_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per ticket and tag, including tickets whose requester is unknown."""
    return explode_tags(_read_tickets(spark, source).select("ticket_id", "tags"))


def tag_list_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets by number of tags, to expose unusually long tag lists."""
    group_columns = aliased_columns(tags=f"array_size({split_tags('tags')})")
    return (
        _read_tickets(spark, source)
        .groupBy(*group_columns)
        .agg(*aliased_columns(tickets="count(*)"))
    )


def label_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct non-null partner labels, without normalisation."""
    return (
        read_source(spark, source, "tickets")
        .select("partner_label")
        .dropna()
        .distinct()
    )


def incoming_ticket_times(spark: SparkSession, source: str) -> DataFrame:
    """Preview the parsed timestamps of valid ticket CSV records without writing anything."""
    accepted_df = accepted_records(read_source(spark, source, "csv_records"), "tickets")
    return accepted_df.selectExpr("record_id", "created_at", "resolved_at")


def _read_tickets(spark: SparkSession, source: str) -> DataFrame:
    return Snapshot.read(spark, source).tickets


def _aggregate_by_month(tickets: DataFrame, **measures: str) -> DataFrame:
    return tickets.groupBy(
        *aliased_columns(ticket_month=month_start("created_at"))
    ).agg(*aliased_columns(**measures))
