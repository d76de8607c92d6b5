"""Data-quality checks for free-text partner labels. Rules run once per distinct label."""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import case_when, aliased_columns
from ticketloom.functions.text import normalised
from ticketloom.model.labels import with_canonical_name
from ticketloom.model.terms import IS_EMAIL_MATCH
from ticketloom.operators.joins import join_lookup


def audit_partner_labels(
    tickets: DataFrame, partners: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count raw tickets and label variants by mapping outcome, with at most one row per rule."""
    label_counts = (
        tickets.groupBy(*aliased_columns(spelling="partner_label"))
        .agg(*aliased_columns(tickets="count(*)"))
        .selectExpr("*", f"{normalised('spelling')} AS label")
    )
    lookup = partners.selectExpr(
        "partner_name AS canonical_partner_name", "true AS has_partner"
    )
    outcome = case_when(
        [
            ("missing", "label IS NULL"),
            ("unrecognised", "canonical_partner_name IS NULL"),
            ("mapped", "has_partner"),
            ("no_partner", "true"),
        ]
    )
    mapped = with_canonical_name(label_counts, rules, "label", spread_by="spelling")
    return (
        join_lookup(
            mapped, lookup.distinct(), ["canonical_partner_name"], spread_by="spelling"
        )
        .groupBy(*aliased_columns(outcome=outcome), "canonical_partner_name")
        .agg(
            *aliased_columns(
                tickets="sum(tickets)",
                raw="count(spelling)",
                clean="count(DISTINCT label)",
            )
        )
        .selectExpr(
            "* EXCEPT (raw, clean)",
            "tickets / sum(tickets) OVER () AS share",
            "raw AS raw_spellings",
            "clean AS normalised_spellings",
        )
    )


def label_partner_conflicts(
    attributed: DataFrame, partners: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count email-matched tickets by matched partner and labelled partner, flagging conflicts."""
    label_counts = (
        attributed.filter(f"{IS_EMAIL_MATCH} AND partner_label IS NOT NULL")
        .groupBy("partner_id", "partner_label")
        .agg(*aliased_columns(tickets="count(*)"))
    )
    return (
        with_canonical_name(
            label_counts, rules, "partner_label", spread_by="partner_id"
        )
        .dropna(subset=["partner_id", "canonical_partner_name"])
        .groupBy("partner_id", "canonical_partner_name")
        .agg(*aliased_columns(tickets="sum(tickets)"))
        .join(partners, "partner_id", "left")
        .selectExpr(
            "partner_id AS email_partner_id",
            "canonical_partner_name",
            "tickets",
            "tickets / sum(tickets) OVER (PARTITION BY partner_id) AS share",
            "partner_name IS DISTINCT FROM canonical_partner_name AS is_conflict",
        )
    )
