"""Support workload summaries by investor and by partner."""

from pyspark.sql import DataFrame

from ticketloom.model.measures import (
    REQUESTER_COUNTS,
    TIMED_TICKETS,
    TOTAL_HOURS,
    WORKLOAD_COUNTS,
    MergeableAggregates,
    count_tickets_if,
    with_row_weights,
)
from ticketloom.model.senders import ResolvedTicketAggregator, SenderAggregator
from ticketloom.model.terms import NAME_MATCH
from ticketloom.operators.joins import join_lookup


def investor_support_summary(
    aggregator: SenderAggregator | ResolvedTicketAggregator, profiles: DataFrame
) -> DataFrame:
    """Summarise the workload for each row of ``investor_profiles``, even those without tickets.

    Only tickets attributed to the investor are counted. Manager and staff tickets are excluded.
    """
    workload = aggregator.per_investor(
        aggregator.tickets, [], _workload_aggregates(WORKLOAD_COUNTS)
    )
    return _with_workload(profiles, workload, "investor_id", WORKLOAD_COUNTS, "left")


def partner_support_summary(resolved: DataFrame, partners: DataFrame) -> DataFrame:
    """Summarise the workload for each partner across all requester types.

    Unknown and null partner IDs are included so that the totals reconcile.
    """
    count_exprs = {
        **REQUESTER_COUNTS,
        "tickets_from_personal": count_tickets_if(f"requester_type = '{NAME_MATCH}'"),
        **WORKLOAD_COUNTS,
    }
    workload = (
        with_row_weights(resolved)
        .groupBy("partner_id")
        .agg(*_workload_aggregates(count_exprs).of_tickets())
    )
    return _with_workload(partners, workload, "partner_id", count_exprs, "full")


def investor_profiles(
    investors: DataFrame, entities: DataFrame, partners: DataFrame, managers: DataFrame
) -> DataFrame:
    """Inner join investors to their entity and partner, and left join their manager."""
    enriched_entities = join_lookup(
        entities, partners, ["partner_id"], spread_by="entity_id", how="inner"
    )
    enriched_investors = join_lookup(
        investors,
        enriched_entities,
        ["entity_id"],
        spread_by="investor_id",
        how="inner",
    )
    return join_lookup(
        enriched_investors,
        managers.selectExpr("rm_id AS relationship_manager_id", "rm_id", "rm_name"),
        ["relationship_manager_id"],
        spread_by="investor_id",
        profile=investors,
    ).selectExpr(
        "investor_id",
        "full_name AS investor_name",
        "email AS investor_email",
        "country",
        "created_at AS investor_registered_at",
        *(column for column in entities.columns if column != "partner_id"),
        *partners.columns,
        "rm_id",
        "rm_name",
        "relationship_manager_id IS NOT NULL AS is_rm_managed",
    )


def _workload_aggregates(count_exprs: dict[str, str]) -> MergeableAggregates:
    return MergeableAggregates(
        sums={
            **count_exprs,
            "timed_tickets": TIMED_TICKETS,
            "total_hours": TOTAL_HOURS,
        },
        lowest={"first_ticket_at": "created_at"},
        highest={
            "last_ticket_at": "created_at",
            "max_resolution_hours": "resolution_hours",
        },
    )


def _with_workload(
    dimension: DataFrame,
    workload: DataFrame,
    join_key: str,
    count_exprs: dict[str, str],
    how: str,
) -> DataFrame:
    """Join workload metrics to ``dimension``. Both sides have one row per key, avoiding skew."""
    return dimension.join(workload, join_key, how).selectExpr(
        *dimension.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "first_ticket_at",
        "last_ticket_at",
        "round(try_divide(total_hours, timed_tickets), 1) AS avg_resolution_hours",
        "max_resolution_hours",
        "total_tickets IS NULL AS has_no_tickets",
    )
