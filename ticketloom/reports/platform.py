"""Reports on the investors, entities, managers and fund closes in ``source``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.clock import month_start
from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import concat_distinct_names, trimmed
from ticketloom.model.directory import with_entity
from ticketloom.model.snapshot import Snapshot
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name, with_global_aggregates
from ticketloom.sources.parquet import read_source

# Possible statuses of an entity's know-your-customer (KYC) check.
KYC_STATUSES = ("approved", "pending", "expired", "rejected")


def address_book(spark: SparkSession, source: str) -> DataFrame:
    """Return the name and registered email address of every investor and manager."""
    snapshot = Snapshot.read(spark, source)
    investors_df = snapshot.investors.selectExpr(
        "full_name AS name", "email", "investor_id"
    )
    return union_by_name(
        [
            investors_df,
            snapshot.managers.selectExpr("rm_name AS name", "email", "rm_id"),
        ]
    )


def investors_with_entities(spark: SparkSession, source: str) -> DataFrame:
    """Return the entity, partner and KYC status of every investor with a matching entity."""
    snapshot = Snapshot.read(spark, source)
    return join_lookup(
        snapshot.investors,
        snapshot.entities,
        ["entity_id"],
        spread_by="investor_id",
        how="inner",
    ).selectExpr("investor_id", "entity_id", "entity_name", "partner_id", "kyc_status")


def investors_with_managers(spark: SparkSession, source: str) -> DataFrame:
    """Return each investor with their relationship manager's name and email, if known."""
    snapshot = Snapshot.read(spark, source)
    managers_df = snapshot.managers.selectExpr(
        "rm_id AS relationship_manager_id", "rm_name", "email AS rm_email"
    )
    return join_lookup(
        snapshot.investors,
        managers_df,
        ["relationship_manager_id"],
        spread_by="investor_id",
    ).selectExpr("investor_id", "full_name", "rm_name", "rm_email")


def entity_headcounts(spark: SparkSession, source: str) -> DataFrame:
    """Count investors per entity, returning 0 for entities with none."""
    snapshot = Snapshot.read(spark, source)
    counts_df = snapshot.investors.groupBy("entity_id").agg(
        *aliased_columns(members="count(*)")
    )
    joined_df = snapshot.entities.join(counts_df, "entity_id", "left")
    return joined_df.selectExpr(
        "entity_id", "entity_name", "coalesce(members, 0) AS investors"
    )


def kyc_states_by_partner(spark: SparkSession, source: str) -> DataFrame:
    """Count each partner's entities by KYC status."""
    count_exprs = {
        status: f"count_if(kyc_status = '{status}')" for status in KYC_STATUSES
    }
    return (
        Snapshot.read(spark, source)
        .entities.groupBy("partner_id")
        .agg(*aliased_columns(**count_exprs))
    )


def entity_types_by_partner(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct entity types for each partner."""
    agg_columns = aliased_columns(entity_types=concat_distinct_names("entity_type"))
    return Snapshot.read(spark, source).entities.groupBy("partner_id").agg(*agg_columns)


def registrations_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count new investors per month and partner."""
    snapshot = Snapshot.read(spark, source)
    return (
        with_entity(snapshot.investors, snapshot.entities)
        .groupBy(*aliased_columns(month_start=month_start("created_at")), "partner_id")
        .agg(*aliased_columns(registrations="count(*)"))
    )


def registrations_beside_closes(spark: SparkSession, source: str) -> DataFrame:
    """Full outer join registration counts and fund close counts on month and partner."""
    activity_df = Snapshot.read(spark, source).close_activity
    closes_df = activity_df.selectExpr(
        "close_month AS month_start", "partner_id", "closes_in_month"
    )
    return registrations_by_month(spark, source).join(
        closes_df, ["month_start", "partner_id"], "full"
    )


def capital_by_fund(spark: SparkSession, source: str) -> DataFrame:
    """Sum the capital committed to each fund across all its closes."""
    closes_by_fund = Snapshot.read(spark, source).closes.groupBy("fund_id")
    return closes_by_fund.agg(
        *aliased_columns(committed_gbp="sum(total_committed_aum)")
    )


def last_close_by_fund(spark: SparkSession, source: str) -> DataFrame:
    """Return each fund's latest scheduled close date and highest close number."""
    closes_by_fund = Snapshot.read(spark, source).closes.groupBy("fund_id")
    return closes_by_fund.agg(
        *aliased_columns(
            last_close_date="max(scheduled_close_date)",
            last_close_number="max(close_number)",
        )
    )


def large_closes(spark: SparkSession, source: str) -> DataFrame:
    """Return the closes whose committed capital exceeds the overall mean."""
    closes_df = Snapshot.read(spark, source).closes.select(
        "close_id", "total_committed_aum"
    )
    with_mean_df = with_global_aggregates(
        closes_df, mean_gbp="avg(total_committed_aum)"
    )
    return with_mean_df.filter("total_committed_aum > mean_gbp")


def close_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return all closes sorted by date and then partner name, with nulls last."""
    snapshot = Snapshot.read(spark, source)
    sort_columns = ("scheduled_close_date", "partner_name", "close_id")
    return (
        join_lookup(
            snapshot.closes, snapshot.partners, ["partner_id"], spread_by="close_id"
        )
        .selectExpr(*sort_columns, "fund_name", "close_status")
        .orderBy(*map(F.asc_nulls_last, sort_columns))
    )


def padded_entity_names(spark: SparkSession, source: str) -> DataFrame:
    """Return entity names with leading or trailing spaces, and the correction to make upstream."""
    return _find_corrections(
        read_source(spark, source, "entities"), "entity_name", trimmed
    )


def mixed_case_investor_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return investor emails with uppercase letters, and the correction to make upstream."""
    return _find_corrections(
        read_source(spark, source, "investors"), "email", "lower({})".format
    )


def _find_corrections(
    df: DataFrame, column: str, clean: Callable[[str], str]
) -> DataFrame:
    corrected_df = df.selectExpr(df.columns[0], column, f"{clean(column)} AS corrected")
    return corrected_df.filter(f"corrected != {column}")
