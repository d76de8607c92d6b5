"""Sessionization of each requester's tickets into episodes of repeated contact.

Spark's streaming session windows either drop late tickets or re-emit every session in each batch,
so the episodes table serves as the state instead. Each micro-batch is pre-aggregated by requester
and tumbling window, then merged with the same requesters' nearby episodes, which lets a late ticket
bridge two of them. The window length equals the maximum gap, so a window never contains two
episodes, and even a hot key's window and episode counts are bounded by the time range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns, time_literal
from ticketloom.model.terms import IS_HIGH_OR_URGENT
from ticketloom.operators.rows import union_by_name
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.scratch import written
from ticketloom.sources.warehouse import CommitMetadata, Warehouse
from ticketloom.streaming.batches import TableStream

# An inactivity gap longer than this ends an episode.
MAX_GAP = "48 hours"

# Aggregations that merge partial episodes into one.
_EPISODE_AGGREGATIONS = {
    "first_ticket_at": "min(first_ticket_at)",
    "last_ticket_at": "max(last_ticket_at)",
    "tickets": "sum(tickets)",
    "high_or_urgent": "sum(high_or_urgent)",
}


def read_contact_episodes(warehouse: Warehouse) -> DataFrame:
    """Read the stored episodes that have at least two tickets."""
    return _get_episodes_table(warehouse).read().filter("tickets > 1")


def maintain_contact_episodes(tickets: DataFrame, warehouse: Warehouse) -> TableStream:
    """Build a stream that merges staged tickets into the episodes table."""
    table = _get_episodes_table(warehouse)
    contacts = tickets.filter(
        "requester_email != '' AND created_at IS NOT NULL"
    ).selectExpr(
        "requester_email",
        "created_at AS first_ticket_at",
        "created_at AS last_ticket_at",
        "1L AS tickets",
        f"if({IS_HIGH_OR_URGENT}, 1L, 0L) AS high_or_urgent",
    )

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        windowed = batch_df.groupBy(
            "requester_email", F.window("first_ticket_at", MAX_GAP)
        )
        partial_episodes = written(
            windowed.agg(*aliased_columns(**_EPISODE_AGGREGATIONS)).drop("window")
        )
        candidates = _filter_merge_candidates(table, partial_episodes)
        merged = _merge_into_episodes(union_by_name([partial_episodes, candidates]))
        tombstones = candidates.join(merged, table.keys, "left_anti").selectExpr(
            "*", "true AS gone"
        )
        table.merge(
            union_by_name([merged, tombstones]), delete_flag="gone", note=metadata
        )
        table.fold_if_due()

    return TableStream(contacts, warehouse, table.name, upsert_batch)


def _get_episodes_table(warehouse: Warehouse) -> KeyedTable:
    """Return the episodes table, which retains single-ticket episodes as they may grow later."""
    keys = ["requester_email", "first_ticket_at"]
    return KeyedTable(warehouse, "live_contact_episodes", keys, order="last_ticket_at")


def _filter_merge_candidates(
    table: KeyedTable, partial_episodes: DataFrame
) -> DataFrame:
    """Return stored episodes that could merge with ``partial_episodes``, skipping older files."""
    min_time, max_time = partial_episodes.selectExpr(
        "min(first_ticket_at)", "max(last_ticket_at)"
    ).first()
    if min_time is None or not table.version_number:
        return partial_episodes.limit(0)
    return table.read(
        only=partial_episodes.select("requester_email").distinct()
    ).filter(
        f"last_ticket_at >= {time_literal(min_time)} - INTERVAL {MAX_GAP} AND "
        f"first_ticket_at <= {time_literal(max_time)} + INTERVAL {MAX_GAP}"
    )


def _merge_into_episodes(partial_episodes: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY requester_email ORDER BY first_ticket_at"
    previous_end = f"max(last_ticket_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        partial_episodes.selectExpr(
            "*", f"first_ticket_at - {previous_end} > INTERVAL {MAX_GAP} AS is_new"
        )
        .selectExpr("*", f"count_if(is_new) OVER ({window_spec}) AS episode")
        .groupBy("requester_email", "episode")
        .agg(*aliased_columns(**_EPISODE_AGGREGATIONS))
        .drop("episode")
    )
