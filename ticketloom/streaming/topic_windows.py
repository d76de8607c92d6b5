"""Ticket volume per topic over a seven-day sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import topics
from ticketloom.model.terms import IS_HIGH_OR_URGENT
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.warehouse import CommitMetadata, Warehouse
from ticketloom.streaming.batches import TableStream


def read_topic_windows(warehouse: Warehouse) -> DataFrame:
    """Read the stored ticket volumes, one row per window and tag."""
    return _get_topic_windows_table(warehouse).read()


def maintain_topic_windows(tickets: DataFrame, warehouse: Warehouse) -> TableStream:
    """Build a stream that counts timestamped tickets per topic in 7-day windows sliding daily."""
    table = _get_topic_windows_table(warehouse)
    volumes = (
        tickets.selectExpr(
            "created_at", "priority", f"explode({topics('tags')}) AS tag"
        )
        .groupBy(F.window("created_at", "7 days", "1 day"), "tag")
        .agg(
            *aliased_columns(
                tickets="count(*)", high_or_urgent=f"count_if({IS_HIGH_OR_URGENT})"
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        table.merge(batch_df, note=metadata)
        table.fold_if_due()

    return TableStream(
        volumes, warehouse, table.name, upsert_batch, output_mode="update"
    )


def _get_topic_windows_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "live_topic_windows", ["window_start", "tag"])
