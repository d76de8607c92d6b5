"""Streaming jobs that ingest Parquet files from the ``inbox`` directory.

Each job processes the files added since its last run against ``target``, stops, and returns its
output table. If ``every`` is set to a trigger interval, such as "1 minute", it keeps running
instead. ``source`` holds the raw tables that tickets are matched against.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.model.monthly import load_from_sums
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.staging import stage_tickets
from ticketloom.sources.parquet import stream_source
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import requesters
from ticketloom.streaming.contact_episodes import (
    read_contact_episodes,
    maintain_contact_episodes,
)
from ticketloom.streaming.open_queue import maintain_open_queue, read_open_queue
from ticketloom.streaming.topic_windows import (
    maintain_topic_windows,
    read_topic_windows,
)

# A large backlog is processed in micro-batches of this many files, each committed separately.
FILES_PER_BATCH = 10_000


def stream_resolve_requesters(
    spark: SparkSession,
    source: str,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Attribute incoming tickets to their requesters and append them to a warehouse table."""
    warehouse = Warehouse(spark, target)
    directory = Snapshot.read(spark, source, staff_domains).directory
    tickets = _stream_staged_tickets(spark, inbox, files_per_batch)
    requesters.append_attributed_tickets(tickets, directory, warehouse).run(every)
    return warehouse.read(requesters.ATTRIBUTED_TICKETS_TABLE)


def stream_monthly_load(
    spark: SparkSession,
    source: str,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Incrementally aggregate ticket load by month and partner."""
    warehouse = Warehouse(spark, target)
    directory = Snapshot.read(spark, source, staff_domains).directory
    tickets = _stream_staged_tickets(spark, inbox, files_per_batch)
    requesters.maintain_monthly_load(tickets, directory, warehouse).run(every)
    return load_from_sums(warehouse.read(requesters.MONTHLY_LOAD_TABLE))


def stream_open_queue(
    spark: SparkSession,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the open ticket queue from the change feed."""
    warehouse = Warehouse(spark, target)
    updates = stream_source(spark, inbox, "ticket_updates", files_per_batch)
    maintain_open_queue(updates, warehouse).run(every)
    return read_open_queue(warehouse)


def stream_topic_windows(
    spark: SparkSession,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count incoming tickets per topic over a seven-day sliding window."""
    warehouse = Warehouse(spark, target)
    tickets = _stream_staged_tickets(spark, inbox, files_per_batch)
    maintain_topic_windows(tickets, warehouse).run(every)
    return read_topic_windows(warehouse)


def stream_contact_episodes(
    spark: SparkSession,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each requester's incoming tickets into episodes of repeated contact."""
    warehouse = Warehouse(spark, target)
    tickets = _stream_staged_tickets(spark, inbox, files_per_batch)
    maintain_contact_episodes(tickets, warehouse).run(every)
    return read_contact_episodes(warehouse)


def _stream_staged_tickets(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    return stage_tickets(stream_source(spark, inbox, "tickets", files_per_batch))
