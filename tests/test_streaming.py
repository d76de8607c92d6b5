"""Streaming results match a brute-force computation, regardless of arrival order or crashes."""

import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.tables import at, read_tables, write_file
from ticketloom.definitions import get_definition_sql
from ticketloom.functions.text import SPACES
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import jobs


@pytest.fixture(scope="module")
def tables(awkward_source):
    return read_tables(awkward_source)


@pytest.fixture
def deliver(tables, tmp_path):
    """Stream a shuffled table to a job as two files, crashing right after the first is published.

    Spark has not yet committed that batch to the checkpoint, so it is replayed on restart.
    """
    original_publish = Warehouse._publish

    def publish_then_fail(warehouse, table, df, kept, note):
        version = original_publish(warehouse, table, df, kept, note)
        if "batch_id" in note:
            raise RuntimeError("killed")
        return version

    def run_with_restart(job, table):
        rows = random.Random(0).sample(tables[table], len(tables[table]))
        paths = str(tmp_path / "inbox"), str(tmp_path / "target")
        write_file(tmp_path / "inbox/1.parquet", table, rows[::2])
        with mock.patch.object(Warehouse, "_publish", publish_then_fail):
            with pytest.raises(StreamingQueryException, match="killed"):
                job(*paths)
        write_file(tmp_path / "inbox/2.parquet", table, rows[1::2])
        return job(*paths)

    return run_with_restart


def normalise_requester_email(row):
    return row["requester_email"] and row["requester_email"].strip(SPACES).lower()


def counts(tickets):
    return len(tickets), sum(
        ticket["priority"] in ("high", "urgent") for ticket in tickets
    )


def test_tickets_are_attributed_exactly_once(spark, awkward_source, deliver):
    result = deliver(
        partial(jobs.stream_resolve_requesters, spark, awkward_source), "tickets"
    )
    assert_results_equal(
        result, run_sql(awkward_source, get_definition_sql("resolve_one_per_ticket"))
    )


def test_monthly_load_counts_each_ticket_once(spark, awkward_source, deliver):
    result = deliver(
        partial(jobs.stream_monthly_load, spark, awkward_source), "tickets"
    )
    assert_results_equal(
        result, run_sql(awkward_source, get_definition_sql("monthly_ticket_load"))
    )


def test_open_queue_contains_tickets_whose_latest_version_is_unresolved(
    spark, tables, deliver
):
    versions_by_ticket = defaultdict(dict)
    for row in tables["ticket_updates"]:
        versions_by_ticket[row["ticket_id"]][row["updated_at"], row["update_id"]] = row
    expected = []
    for ticket_id, versions in versions_by_ticket.items():
        latest = versions[max(versions)]
        if latest["status"] in ("open", "pending") and not latest["is_deleted"]:
            values = map(latest.get, ("status", "priority", "created_at", "updated_at"))
            expected.append(
                (ticket_id, normalise_requester_email(latest), *values, len(versions))
            )

    result = deliver(partial(jobs.stream_open_queue, spark), "ticket_updates")
    assert expected and Counter(collect_sorted_rows(result)) == Counter(expected)


def test_ticket_is_counted_in_seven_sliding_windows_per_topic(spark, tables, deliver):
    windows = defaultdict(list)
    for ticket in tables["tickets"]:
        topics = {tag.strip(SPACES) for tag in (ticket["tags"] or "").split(",")} - {""}
        for topic in topics if ticket["created_at"] else ():
            for offset_days in range(7):
                start = datetime.combine(ticket["created_at"], time()) - timedelta(
                    offset_days
                )
                windows[start, start + timedelta(7), topic].append(ticket)

    result = deliver(partial(jobs.stream_topic_windows, spark), "tickets")
    assert sorted(collect_sorted_rows(result)) == sorted(
        (*key, *counts(tickets)) for key, tickets in windows.items()
    )


def test_contact_episodes_sessionise_tickets_by_inactivity_gap(spark, tables, deliver):
    episodes_by_email = defaultdict(list)
    valid_tickets = [
        ticket
        for ticket in tables["tickets"]
        if ticket["created_at"] and normalise_requester_email(ticket)
    ]
    for ticket in sorted(valid_tickets, key=lambda row: row["created_at"]):
        episodes = episodes_by_email[normalise_requester_email(ticket)]
        if not episodes or ticket["created_at"] - episodes[-1][-1][
            "created_at"
        ] > timedelta(hours=48):
            episodes.append([])
        episodes[-1].append(ticket)
    expected = [
        (email, episode[0]["created_at"], episode[-1]["created_at"], *counts(episode))
        for email, episodes in episodes_by_email.items()
        for episode in episodes
        if len(episode) > 1
    ]
    result = deliver(partial(jobs.stream_contact_episodes, spark), "tickets")
    assert sorted(collect_sorted_rows(result)) == sorted(expected)


def test_late_arriving_ticket_merges_two_stored_episodes(spark, tmp_path):
    def ingest_tickets(*days):
        rows = [
            {"requester_email": "a@m.test", "created_at": at(f"2024-01-0{d}")}
            for d in days
        ]
        write_file(tmp_path / f"inbox/{len(days)}.parquet", "tickets", rows)
        result = jobs.stream_contact_episodes(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return [(row[1].day, row[2].day, row[3]) for row in collect_sorted_rows(result)]

    assert ingest_tickets(1, 2, 6, 7) == [(1, 2, 2), (6, 7, 2)]
    assert ingest_tickets(4) == [(1, 7, 5)]


def test_empty_stream_returns_empty_table(spark, small_source, tmp_path):
    (tmp_path / "inbox").mkdir()
    paths = str(tmp_path / "inbox"), str(tmp_path / "target")
    assert jobs.stream_resolve_requesters(spark, small_source, *paths).count() == 0
    assert jobs.stream_monthly_load(spark, small_source, *paths).count() == 0
    assert jobs.stream_open_queue(spark, *paths).count() == 0
    assert jobs.stream_topic_windows(spark, *paths).count() == 0
    assert jobs.stream_contact_episodes(spark, *paths).count() == 0


def test_stream_uses_disk_backed_state_store_in_any_session(spark, tables, tmp_path):
    new_session = spark.newSession()
    write_file(tmp_path / "inbox/1.parquet", "tickets", tables["tickets"])
    jobs.stream_topic_windows(
        new_session, str(tmp_path / "inbox"), str(tmp_path / "target")
    )
    assert list(tmp_path.glob("target/*/checkpoint/state/**/*.changelog"))
    assert (
        new_session.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )
