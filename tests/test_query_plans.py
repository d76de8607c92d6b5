"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tests import small_desk
from tests.comparing import capture_join_row_counts, get_physical_plan
from tests.settings import session_settings
from tests.tables import write_tables
from ticketloom.cli import JOBS
from ticketloom.model.snapshot import Snapshot


def get_ticket_scan_schemas(plan):
    return re.findall(r"tickets\.parquet\]\n(?:.+\n)*?ReadSchema: (.+)", plan)


@pytest.mark.parametrize(
    "part", ["resolved", "attributed", "investor_summary", "tag_mart"]
)
def test_model_scans_tickets_once_without_python_udfs_or_cross_joins(
    spark, small_source, part
):
    plan = get_physical_plan(getattr(Snapshot.read(spark, small_source), part))
    assert len(get_ticket_scan_schemas(plan)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_small_lookup_avoids_ticket_shuffle(spark, small_source):
    plan = get_physical_plan(Snapshot.read(spark, small_source).resolved)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.+)", plan)
    assert shuffle_inputs and not any(
        "ticket_id" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "job", ["monthly_ticket_load", "top_investors", "daily_backlog"]
)
def test_salting_preserves_column_pruning_in_aggregates(
    spark, small_source, as_if_large, job
):
    (read_schema,) = set(
        get_ticket_scan_schemas(get_physical_plan(JOBS[job](spark, small_source)))
    )
    assert "subject" not in read_schema and "tags" not in read_schema


@pytest.mark.parametrize(
    "part", ["resolved", "attributed", "ticket_load", "investor_summary"]
)
def test_large_lookup_requires_one_full_ticket_shuffle(
    spark, small_source, as_if_large, part
):
    result_df = getattr(Snapshot.read(spark, small_source), part)
    result_df.collect()
    plan = get_physical_plan(result_df)
    final_plan = plan[: plan.index("== Initial Plan ==")]
    scan_ids = re.findall(
        r"(\(\d+\)) Scan parquet \nOutput \[\d+\]: .*requester_email", plan
    )
    assert sum(scan_id in final_plan for scan_id in scan_ids) == 1


def test_staging_preserves_predicate_pushdown(spark, small_source):
    plan = get_physical_plan(JOBS["audit_overdue_closes"](spark, small_source))
    assert "EqualTo(close_status,upcoming)" in plan
    assert "LessThan(scheduled_close_date,2026-01-01)" in plan


@pytest.mark.parametrize("job", ["match_manager_email", "match_staff_domain"])
def test_manager_and_staff_matching_skips_investor_scan(
    spark, small_source, as_if_large, job
):
    assert "investors.parquet" not in get_physical_plan(JOBS[job](spark, small_source))


def test_staff_matching_avoids_shuffle_with_auto_broadcast_disabled(spark, sample):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(JOBS["match_staff_domain"](spark, sample("sf0.01")))
    assert ") Exchange" not in plan


def test_tag_mart_does_not_materialise_tickets(spark, small_source, as_if_large):
    files = Snapshot.read(spark, small_source).tag_mart.inputFiles()
    assert all(small_source in file for file in files)


@pytest.mark.parametrize(
    "job", ["investor_support_summary", "topic_volume", "investor_topics"]
)
def test_shared_email_does_not_cause_join_fan_out(spark, tmp_path, job):
    ids = range(300)
    tables = {
        "investors": [
            (f"I{key}", None, "desk@a.test", f"Name {key}", "E-1") for key in ids
        ],
        "tickets": [
            (key, "desk@a.test", f"Sender {key}", *[None] * 5, "fees") for key in ids
        ],
    }
    with capture_join_row_counts(spark) as join_counts:
        JOBS[job](spark, write_tables(tmp_path, **small_desk.TABLES | tables)).collect()
    assert len(ids) <= max(join_counts) <= 2 * len(ids)
