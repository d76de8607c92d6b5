"""The live queue of tickets awaiting the team, maintained from the change feed."""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import normalised
from ticketloom.model.terms import IS_BACKLOG
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.warehouse import CommitMetadata, Warehouse
from ticketloom.streaming.batches import TableStream

_QUEUE_COLUMNS = ("requester_email", "status", "priority", "created_at", "updated_at")


def read_open_queue(warehouse: Warehouse) -> DataFrame:
    """Read the open ticket queue."""
    return _get_open_queue_table(warehouse).read()


def maintain_open_queue(updates: DataFrame, warehouse: Warehouse) -> TableStream:
    """Build a stream that keeps the latest version of each backlog ticket from the change feed.

    Completed tickets remain in the streaming state, so an out-of-order update cannot requeue one.
    """
    table = _get_open_queue_table(warehouse)
    latest_expr = f"max_by(struct({', '.join(_QUEUE_COLUMNS)}, is_deleted), struct(updated_at, update_id))"
    latest_tickets = (
        updates.selectExpr(
            "update_id",
            "ticket_id",
            "is_deleted",
            f"{normalised('requester_email')} AS requester_email",
            *_QUEUE_COLUMNS[1:],
        )
        .dropDuplicates(["update_id"])
        .groupBy("ticket_id")
        .agg(*aliased_columns(newest=latest_expr, versions="count(*)"))
        .selectExpr("ticket_id", "newest.*", "versions")
    )

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        is_open = f"{IS_BACKLOG} AND is_deleted IS NOT TRUE"
        changes = batch_df.selectExpr(
            "* EXCEPT (is_deleted)", f"({is_open}) IS NOT TRUE AS is_done"
        )
        table.merge(changes, delete_flag="is_done", note=metadata)
        table.fold_if_due()

    return TableStream(
        latest_tickets, warehouse, table.name, upsert_batch, output_mode="update"
    )


def _get_open_queue_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "live_open_queue", ["ticket_id"])
