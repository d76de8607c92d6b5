"""Requester resolution for streaming tickets.

Each micro-batch uses the same logic as a snapshot, including hot key handling. The requester
directory is computed once at stream startup, so picking up changes requires a restart. A batch
shuffles roughly only the directory entries that its own senders need.
"""

from pyspark.sql import DataFrame

from ticketloom.model import monthly
from ticketloom.model.directory import RequesterDirectory
from ticketloom.model.requesters import attribute_tickets, resolve_with_match_counts
from ticketloom.sources.warehouse import CommitMetadata, Warehouse
from ticketloom.streaming.batches import TableStream

ATTRIBUTED_TICKETS_TABLE = "live_attributed_tickets"
MONTHLY_LOAD_TABLE = "live_monthly_load"


def append_attributed_tickets(
    tickets: DataFrame, directory: RequesterDirectory, warehouse: Warehouse
) -> TableStream:
    """Build a stream that appends staged tickets with their best match to ``ATTRIBUTED_TICKETS_TABLE``."""
    stored_directory = directory.stored()

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        best_matches = stored_directory.narrowed_to(batch_df).best_matches()
        warehouse.append(
            ATTRIBUTED_TICKETS_TABLE,
            attribute_tickets(batch_df, best_matches).drop("copies"),
            metadata,
        )
        warehouse.gather_if_due(ATTRIBUTED_TICKETS_TABLE)

    return TableStream(tickets, warehouse, ATTRIBUTED_TICKETS_TABLE, append_batch)


def maintain_monthly_load(
    tickets: DataFrame, directory: RequesterDirectory, warehouse: Warehouse
) -> TableStream:
    """Build a stream that aggregates staged tickets by month and partner into ``MONTHLY_LOAD_TABLE``."""
    partner_directory = directory.per_partner().stored()

    def aggregate_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        sums = monthly.aggregate_load_sums(
            resolve_with_match_counts(batch_df, partner_directory.narrowed_to(batch_df))
        )
        if warehouse.latest(MONTHLY_LOAD_TABLE):
            sums = monthly.merge_load_sums(sums, warehouse.read(MONTHLY_LOAD_TABLE))
        warehouse.replace(MONTHLY_LOAD_TABLE, sums, metadata)

    projected_tickets = tickets.drop("requester_name", "subject", "status", "tags")
    return TableStream(
        projected_tickets, warehouse, MONTHLY_LOAD_TABLE, aggregate_batch
    )
