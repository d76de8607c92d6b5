"""Jobs that run one data-quality check each on the raw tables in ``source``."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from ticketloom.audits import keys, labels, records, requesters
from ticketloom.defaults import AS_OF, STAFF_DOMAINS
from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.monthly import MONTH_PARTNER_KEYS
from ticketloom.model.snapshot import Snapshot
from ticketloom.operators.rows import union_by_name
from ticketloom.sources.scratch import written

_log = logging.getLogger(__name__)


def audit_keys(spark: SparkSession, source: str) -> DataFrame:
    """Validate the primary keys, foreign keys and matching keys of the six source tables."""
    snapshot = Snapshot.read(spark, source)
    return keys.audit_keys(
        {
            "tickets": snapshot.tickets,
            "investors": snapshot.investors,
            "entities": snapshot.entities,
            "managers": snapshot.managers,
            "partners": snapshot.partners,
            "fund_closes": snapshot.closes,
        }
    )


def audit_mart_grain(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Check that the resolved tickets and the three marts are unique at their documented grain."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    drop_cols = (
        "requester_email",
        "requester_name",
        "subject",
        "partner_label",
        "entity_id",
    )
    snapshot.use(
        "resolved",
        written(snapshot.resolved.drop(*drop_cols, "relationship_manager_id")),
    )
    grain_checks = [
        ("resolve_requesters", snapshot.resolved, ["ticket_id"]),
        ("investor_support_summary", snapshot.investor_summary, ["investor_id"]),
        ("ticket_volume_vs_closes", snapshot.monthly_mart, MONTH_PARTNER_KEYS),
        ("ticket_tags", snapshot.tag_mart, ["ticket_id", "tag"]),
    ]
    return union_by_name(keys.audit_grain(*check) for check in grain_checks)


def audit_manager_partners(spark: SparkSession, source: str) -> DataFrame:
    """Check that managers belong to the same partner as their investors' entities."""
    snapshot = Snapshot.read(spark, source)
    return keys.audit_manager_partners(
        snapshot.investors, snapshot.entities, snapshot.managers
    )


def audit_email_case(spark: SparkSession, source: str) -> DataFrame:
    """Count mixed-case and padded emails, and tickets that match only after normalisation."""
    snapshot = Snapshot.read(spark, source)
    return requesters.audit_email_case(
        snapshot.raw("tickets"), snapshot.raw("investors"), snapshot.raw("managers")
    )


def audit_requester_mix(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Count tickets by requester type, including how many have no matched investor."""
    return requesters.audit_requester_mix(
        Snapshot.read(spark, source, staff_domains).identified
    )


def audit_duplicate_names(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate investor names, which make name matching ambiguous."""
    return requesters.audit_duplicate_names(Snapshot.read(spark, source).investors)


def audit_staff_names(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Measure how often names on staff tickets match investors without further cleaning."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return requesters.audit_staff_names(
        snapshot.tickets, snapshot.investors, staff_domains
    )


def audit_lost_and_repeated_tickets(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """List every ticket that the model drops or duplicates, with the cause."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return requesters.audit_lost_and_repeated_tickets(
        snapshot.tickets, snapshot.investors, snapshot.directory
    )


def audit_partner_labels(spark: SparkSession, source: str) -> DataFrame:
    """Count missing and unrecognised labels, and the spelling variants of each partner."""
    snapshot = Snapshot.read(spark, source)
    return labels.audit_partner_labels(
        snapshot.raw("tickets"), snapshot.partners, snapshot.label_rules
    )


def label_partner_conflicts(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Compare the partner matched by email with the partner that the ticket's label maps to."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    return labels.label_partner_conflicts(
        snapshot.identified, snapshot.partners, snapshot.label_rules
    )


def audit_resolution_status(spark: SparkSession, source: str) -> DataFrame:
    """List tickets with an inconsistent status or resolution time.

    Also logs the null rate of ``resolved_at``, observed in the same scan that writes the result.
    """
    observation = Observation()
    metrics = aliased_columns(
        share="try_divide(count_if(resolved_at IS NULL), count(*))"
    )
    tickets = Snapshot.read(spark, source).tickets.observe(observation, *metrics)
    violations = written(records.audit_resolution_status(tickets))
    _log.warning("share of tickets without resolved_at: %s", observation.get["share"])
    return violations


def unresolved_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of tickets with no resolution time, which duration metrics exclude."""
    return records.compute_unresolved_share(Snapshot.read(spark, source).tickets)


def audit_manager_books(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the number of investors per manager and the share of self-managed investors."""
    return records.audit_manager_books(Snapshot.read(spark, source).investors)


def audit_overdue_closes(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """List closes still marked upcoming after their scheduled date, without reclassifying them."""
    return records.audit_overdue_closes(Snapshot.read(spark, source).closes, as_of)
