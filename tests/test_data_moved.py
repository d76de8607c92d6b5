"""Tests for shuffle volume and storage size when tables are too large to broadcast."""

import re
import shutil
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import small_desk
from tests.comparing import get_physical_plan, capture_shuffle_row_counts
from tests.tables import at, write_tables
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.tables import RESOLVED, TICKETS
from ticketloom.model.tags import with_requester_details
from ticketloom.plans.ingest import profile_times
from ticketloom.sources.scratch import written
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming.jobs import stream_resolve_requesters

LARGE_ROW_COUNT = 3000


@pytest.fixture(scope="module")
def quiet_source(tmp_path_factory):
    """Write a source with many investors and few tickets. All names and emails are synthetic."""
    words = ["".join(letters) for letters in product("abcde", repeat=5)][
        :LARGE_ROW_COUNT
    ]
    investors = [
        (f"I{n}", None, f"{w}@a.test", f"Ana {w}", "E-1") for n, w in enumerate(words)
    ]
    tickets = [
        (1, f"{words[1]}@a.test", f"Ana {words[1]}"),
        (2, "private@b.test", f"Ana {words[2]}"),
        (3, f"{words[4]}@b.test", f"Dr Ana {words[4]}"),
    ]
    updated_at = at("2026-01-02")
    updates = [
        (1, updated_at, updated_at, False, 1, f"{words[3]}@a.test", f"Ana {words[3]}")
    ]
    tables = {
        name: small_desk.TABLES[name]
        for name in ("entities", "partners", "label_rules")
    }
    tables |= {"investors": investors, "tickets": tickets, "ticket_updates": updates}
    return write_tables(tmp_path_factory.mktemp("quiet"), **tables)


def count_full_shuffles(shuffle_counts):
    return sum(row_count >= LARGE_ROW_COUNT for row_count in shuffle_counts)


def get_investor_shuffle_keys(df):
    """Return the first key of each executed shuffle that has investor_id but not ticket_id."""
    df.collect()
    plan = get_physical_plan(df)
    final_plan = plan[: plan.index("== Initial Plan ==")]
    shuffles = re.findall(
        r"(\(\d+\)) Exchange\n(.+)\nArguments: hashpartitioning\((\w+)", plan
    )
    return [
        key
        for node_id, columns, key in shuffles
        if node_id in final_plan
        and "investor_id" in columns
        and "ticket_id" not in columns
    ]


def test_investor_entity_join_is_shared_by_both_lookups(
    spark, quiet_source, as_if_large
):
    shuffle_keys = get_investor_shuffle_keys(
        Snapshot.read(spark, quiet_source).resolved
    )
    assert sorted(shuffle_keys) == ["entity_id", "requester_email"]


def test_stored_tables_compress_random_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        "ids", spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS id")
    )
    (file,) = Path(*warehouse.folders("ids")).glob("*.parquet")
    column = pq.read_metadata(file).row_group(0).column(0)
    assert column.total_compressed_size < 0.6 * column.total_uncompressed_size


def test_best_match_selection_does_not_reshuffle_emails(
    spark, quiet_source, as_if_large
):
    plan = get_physical_plan(Snapshot.read(spark, quiet_source).attributed)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.+)", plan)
    lookup_inputs = [
        columns for columns in shuffle_inputs if "ticket_id" not in columns
    ]
    assert lookup_inputs and not any(
        "registered_as" in columns for columns in lookup_inputs
    )


def test_micro_batch_shuffles_only_its_own_requesters(
    spark, quiet_source, tmp_path, as_if_large
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(Path(quiet_source, "tickets.parquet"), inbox)
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        result_df = stream_resolve_requesters(
            spark, quiet_source, str(inbox), f"{tmp_path}/tables"
        )
    assert [row.investor_id for row in sorted(result_df.collect())] == [
        "I1",
        "I2",
        None,
    ]
    assert count_full_shuffles(shuffle_counts) == 1


def test_enrichment_does_not_shuffle_tickets_without_requester_ids(
    spark, small_source, request
):
    snapshot = Snapshot.read(spark, small_source)
    template_df = snapshot.resolved.filter(
        "investor_id IS NULL AND rm_id IS NULL"
    ).limit(1)
    tickets_df = written(template_df.crossJoin(spark.range(LARGE_ROW_COUNT)))
    request.getfixturevalue("as_if_large")
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        rows = with_requester_details(
            tickets_df, snapshot.investors, snapshot.managers
        ).collect()
    assert len(rows) == LARGE_ROW_COUNT
    assert count_full_shuffles(shuffle_counts) == 0


def test_ticket_shuffles_exclude_normalised_name(spark, small_source, as_if_large):
    plan = get_physical_plan(Snapshot.read(spark, small_source).resolved)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*ticket_id.*)", plan)
    assert shuffle_inputs and not any(
        "requester_name_norm" in cols for cols in shuffle_inputs
    )


def test_ticket_files_are_sorted_by_requester_email(spark, small_source, tmp_path):
    snapshot = Snapshot.read(spark, small_source)
    warehouse = Warehouse(spark, str(tmp_path))
    for table in (TICKETS, RESOLVED):
        assert not snapshot.store(table, warehouse).isEmpty()
        for file in Path(*warehouse.folders(table.name)).glob("*.parquet"):
            emails = pq.read_table(file)["requester_email"].drop_null().to_pylist()
            assert emails == sorted(emails)


def test_distinct_timestamp_counts_are_exact_without_full_shuffle(spark):
    epoch = datetime(1970, 1, 1)
    dst_start = datetime(2025, 3, 30)
    times = [dst_start + timedelta(seconds=4 * step) for step in range(LARGE_ROW_COUNT)]
    offsets = (-32768, -1, -0.5, -1e-6, 0, 1e-6, 0.5, 1, 32767, 32768)
    times += [
        *(epoch + timedelta(seconds=secs) for secs in offsets),
        datetime.min,
        datetime.max,
    ]
    rows = [(None, None), *((str(time), None) for time in times * 2)]
    df = spark.createDataFrame(rows, "at string, never timestamp_ntz").selectExpr(
        "CAST(at AS TIMESTAMP_NTZ) AS at", "CAST(at AS DATE) AS day", "never"
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        actual = profile_times({"log": df}).drop("earliest", "latest").collect()
    assert sorted(actual) == [
        ("log", "at", len(rows), 1, len(times)),
        ("log", "day", len(rows), 1, len({time.date() for time in times})),
        ("log", "never", len(rows), len(rows), 0),
    ]
    assert max(shuffle_counts) < LARGE_ROW_COUNT / 10
