"""Jobs that compute one table of the support model from the raw tables in ``source``.

A job with a ``target`` writes its table to that warehouse, overwriting any existing one, and returns
the written rows. If ``target`` is None, it uses a new directory in the session's shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.model import monthly, requesters, summaries, tables, terms
from ticketloom.model.snapshot import Snapshot
from ticketloom.sources.warehouse import Warehouse


def stage_tickets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the tickets with emails, names and partner labels normalised for matching."""
    return Snapshot.read(spark, source).store(tables.TICKETS, Warehouse(spark, target))


def stage_investors(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the investors with emails and names normalised for matching."""
    return Snapshot.read(spark, source).store(
        tables.INVESTORS, Warehouse(spark, target)
    )


def stage_entities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the investing entities with trimmed names."""
    return Snapshot.read(spark, source).store(tables.ENTITIES, Warehouse(spark, target))


def stage_managers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the relationship managers with emails normalised for matching."""
    return Snapshot.read(spark, source).store(tables.MANAGERS, Warehouse(spark, target))


def stage_partners(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the partners with trimmed names."""
    return Snapshot.read(spark, source).store(tables.PARTNERS, Warehouse(spark, target))


def stage_closes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the schedule of fund closes with trimmed fund names."""
    return Snapshot.read(spark, source).store(tables.CLOSES, Warehouse(spark, target))


def normalise_partner_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the mapping from each distinct partner label to its partner."""
    return Snapshot.read(spark, source).store(
        tables.PARTNER_LABELS, Warehouse(spark, target)
    )


def resolve_requesters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Write every match between a ticket and an investor, a manager or staff."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return snapshot.store(tables.RESOLVED, Warehouse(spark, target))


def investor_support_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Write each investor's ticket counts, priorities and resolution times."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return snapshot.store(tables.INVESTOR_MART, Warehouse(spark, target))


def ticket_volume_vs_closes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Write ticket volume and fund closes per month and partner, flagging high-pressure months."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return monthly.sort_by_month(
        snapshot.store(tables.MONTHLY_MART, Warehouse(spark, target))
    )


def ticket_tags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Write one row per ticket and tag, with the requester and the partner."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return snapshot.store(tables.TAG_MART, Warehouse(spark, target))


def partner_support_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Write each partner's total workload, including tickets from managers and staff."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    mart = summaries.partner_support_summary(
        snapshot.partner_matches, snapshot.partners
    )
    return Warehouse(spark, target).replace("mart_partner_support_summary", mart)


def resolve_one_per_ticket(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Classify every ticket exactly once, as ``unresolved`` if no requester matches."""
    return Snapshot.read(spark, source, staff_domains).attributed


def match_investor_email(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets sent from an investor's registered email address."""
    snapshot = Snapshot.read(spark, source)
    return requesters.investor_matches(
        snapshot.tickets, snapshot.investors, snapshot.entities
    )


def match_manager_email(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets sent from a relationship manager's email address."""
    snapshot = Snapshot.read(spark, source)
    return requesters.manager_matches(snapshot.tickets, snapshot.managers)


def match_staff_domain(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Return the tickets that staff raised for others, with the partner resolved from the label."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return requesters.staff_matches(
        snapshot.tickets, snapshot.labels, snapshot.staff_domains
    )


def match_investor_name(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Return the tickets from unregistered email addresses that match an investor by name."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    resolved = requesters.resolve_requesters(
        snapshot.tickets, snapshot.directory.per_partner()
    )
    return resolved.filter(f"requester_type = '{terms.NAME_MATCH}'")


def monthly_ticket_load(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Aggregate tickets per month and partner, by requester type, urgency and resolution."""
    return Snapshot.read(spark, source, staff_domains).ticket_load


def monthly_close_activity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate fund closes and their capital per month and partner."""
    return Snapshot.read(spark, source).close_activity


def align_monthly(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Combine ticket load and close activity for each month and partner present in either."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return monthly.align_monthly(snapshot.ticket_load, snapshot.close_activity)


def flag_pressure(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Return the pressure flag per month and partner, with the ticket and close counts it uses."""
    monthly_metrics = align_monthly(spark, source, staff_domains)
    return monthly.flag_pressure(
        monthly_metrics.select(
            *monthly.MONTH_PARTNER_KEYS, "total_tickets", "closes_in_month"
        )
    )
