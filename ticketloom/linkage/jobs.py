"""Jobs that look for missed links and duplicates in the raw tables in ``source``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.linkage import backfill, duplicates, labels, names, tags
from ticketloom.model.snapshot import Snapshot
from ticketloom.sources.scratch import written
from ticketloom.sources.warehouse import Warehouse


def recover_staff_ticket_investors(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Match staff tickets to investors after stripping titles and normalising name order."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return names.recover_staff_ticket_investors(
        snapshot.tickets, snapshot.investors, staff_domains
    )


def disambiguate_namesakes(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Resolve ambiguous name matches where the partner label identifies exactly one investor."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return names.disambiguate_namesakes(
        snapshot.attributed, snapshot.investors, snapshot.entities
    )


def near_name_candidates(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Suggest investors whose name is one edit away from the name on an unresolved ticket."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return names.near_name_candidates(snapshot.identified, snapshot.investors)


def backfill_platform_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Export the platform ids of all historical tickets for the help desk, with a list to review.

    Writes the CSV tables ``platform_id_import`` and ``platform_id_review`` to ``target``,
    overwriting any previous export, and returns their union.
    """
    warehouse = Warehouse(spark, target)
    exact_matches, review_tickets = backfill.resolve_platform_ids(
        Snapshot.read(spark, source, staff_domains)
    )
    review_tickets = written(review_tickets)
    warehouse.export("platform_id_import", exact_matches)
    warehouse.export("platform_id_review", review_tickets)
    return exact_matches.union(review_tickets)


def suggest_label_partners(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the rule with the closest keyword for each unrecognised partner label."""
    snapshot = Snapshot.read(spark, source)
    return labels.suggest_label_partners(
        snapshot.tickets, snapshot.label_rules, max_distance
    )


def double_submitted_tickets(
    spark: SparkSession, source: str, within_seconds: int = 600
) -> DataFrame:
    """Find duplicate tickets resubmitted within minutes, which inflate ticket counts."""
    return duplicates.double_submitted_tickets(
        Snapshot.read(spark, source).tickets, within_seconds
    )


def duplicate_investor_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group the investor accounts that belong to one person."""
    return duplicates.duplicate_investor_clusters(
        Snapshot.read(spark, source).investors
    )


def requester_address_groups(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Group the email addresses used by one investor or household, and count their tickets."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return duplicates.requester_address_groups(snapshot.identified)


def suggest_tag_corrections(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Suggest a frequent tag as the spelling correction for each rare tag."""
    return tags.suggest_tag_corrections(Snapshot.read(spark, source).tickets, min_share)
