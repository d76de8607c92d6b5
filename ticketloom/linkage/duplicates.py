"""Duplicate detection for tickets, investor accounts and requester addresses."""

from pyspark.sql import DataFrame

from ticketloom.functions.clock import whole_seconds_between
from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.components import connected_components, edges_by_shared_key
from ticketloom.operators.joins import join_lookup
from ticketloom.sources.scratch import written


def double_submitted_tickets(tickets: DataFrame, within_seconds: int) -> DataFrame:
    """Return staged tickets with the same requester and subject as one created shortly before.

    Tickets are bucketed into tumbling windows of ``within_seconds``, so matching tickets in a
    window always belong to one session. Sessions are built from windows, which avoids sorting the
    individual tickets of a high-volume requester. Only windows with duplicates are joined back.
    """
    keys = ["requester_email", "subject", "slot"]
    bucketed = tickets.filter(
        "requester_email != '' AND subject IS NOT NULL"
    ).selectExpr(
        "ticket_id",
        "requester_email",
        # Hash long subjects, such as pasted emails, to avoid shuffling the full text.
        "if(length(subject) < 64, subject, sha2(subject, 256)) AS subject",
        "created_at",
        f"window(created_at, '{within_seconds} seconds').start AS slot",
    )
    window_spec = "OVER (PARTITION BY requester_email, subject ORDER BY slot)"
    continues_session = f"earliest.created_at - lag(latest) {window_spec} <= INTERVAL {within_seconds} SECONDS"
    duplicate_buckets = written(
        bucketed.groupBy(*keys)
        .agg(
            *aliased_columns(
                earliest="min(struct(created_at, ticket_id))",
                latest="max(created_at)",
                size="count(*)",
            )
        )
        .selectExpr("*", f"{continues_session} AS follows")
        .selectExpr(
            "*", f"last(if(follows, NULL, earliest), true) {window_spec} AS original"
        )
        .filter("follows OR size > 1")
        .selectExpr(*keys, "original")
    )
    return (
        join_lookup(
            bucketed, duplicate_buckets, keys, spread_by="ticket_id", how="inner"
        )
        .filter("ticket_id != original.ticket_id")
        .selectExpr(
            "ticket_id",
            "original.ticket_id AS original_ticket_id",
            "requester_email",
            "created_at",
            f"{whole_seconds_between('original.created_at', 'created_at')} AS seconds_after_original",
        )
    )


def duplicate_investor_clusters(investors: DataFrame) -> DataFrame:
    """Cluster staged accounts linked transitively by email, login, or name within an entity."""
    identifiers = investors.selectExpr(
        "investor_id",
        """stack(3, 'email', email,
                    'login', user_id,
                    concat('name in ', nullif(entity_id, '')), full_name_norm) AS (kind, value)""",
    ).filter("kind IS NOT NULL AND value != ''")
    edges = edges_by_shared_key(identifiers, "investor_id", ["kind", "value"])
    members = written(connected_components(edges))
    clusters = members.groupBy("component").agg(
        *aliased_columns(cluster_id="min(node)", cluster_size="count(*)")
    )
    return join_lookup(members, clusters, ["component"], spread_by="node").selectExpr(
        "node AS investor_id", "cluster_id", "cluster_size"
    )


def requester_address_groups(attributed: DataFrame) -> DataFrame:
    """Group email addresses linked transitively by shared investors, with their ticket counts.

    Most investors use a single address and add no edges to the graph.
    """
    pair_counts = written(
        attributed.filter("investor_resolved AND requester_email != ''")
        .groupBy("requester_email", "investor_id")
        .agg(*aliased_columns(tickets="count(*)"))
    )
    components = connected_components(
        edges_by_shared_key(pair_counts, "requester_email", ["investor_id"])
    )
    with_component = written(
        join_lookup(
            pair_counts,
            components.toDF("requester_email", "component"),
            ["requester_email"],
            spread_by="investor_id",
        ).selectExpr(
            *pair_counts.columns, "coalesce(component, requester_email) AS component"
        )
    )
    group_totals = with_component.groupBy("component").agg(
        *aliased_columns(
            group_email="min(requester_email)",
            group_addresses="count(DISTINCT requester_email)",
            group_investors="count(DISTINCT investor_id)",
            group_tickets="sum(tickets)",
        )
    )
    address_totals = with_component.groupBy("requester_email", "component").agg(
        *aliased_columns(tickets="sum(tickets)")
    )
    return join_lookup(
        address_totals,
        group_totals,
        ["component"],
        spread_by="requester_email",
        profile=with_component,
    ).selectExpr(
        "requester_email",
        "group_email",
        "group_addresses",
        "group_investors",
        "tickets",
        "group_tickets",
    )
