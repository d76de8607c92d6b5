"""Tests for the support model on a small dataset with hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests import small_desk
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.tables import create_df, collect_records, write_tables
from ticketloom.analyses import jobs as analyses
from ticketloom.audits import jobs as audits
from ticketloom.linkage.tags import suggest_tag_corrections
from ticketloom.model import jobs, labels, staging
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.terms import INVESTOR, MANAGER, NAME_MATCH, STAFF, UNRESOLVED
from ticketloom.reports.platform import close_calendar
from ticketloom.sources.schemas import TICKETS


def count_rows_by(df, *columns):
    return Counter(collect_sorted_rows(df.selectExpr(*columns)))


def test_labels_follow_rule_order_and_allow_null_partner(spark, small_source):
    result_df = jobs.normalise_partner_labels(spark, small_source)
    assert collect_sorted_rows(result_df) == [
        ("alpha", "Alpha Wealth", "P1", False),
        ("beta", "Beta Capital", "P2", False),
        ("beta/alpha", "Alpha Wealth", "P1", False),
        ("delta", "Delta Advisors", None, False),
        ("zzz", None, None, True),
    ]


def test_resolve_requesters_returns_all_matches_and_drops_unmatched(
    spark, small_source
):
    result_df = jobs.resolve_requesters(spark, small_source)
    columns = (
        "ticket_id",
        "requester_type",
        "investor_id",
        "partner_id",
        "resolution_hours",
    )
    assert count_rows_by(result_df, *columns) == {
        (1, INVESTOR, "I1", "P1", 1): 1,
        (2, NAME_MATCH, "I1", "P1", 4): 1,
        (3, MANAGER, None, "P1", None): 1,
        (4, STAFF, None, "P1", None): 1,
        (5, STAFF, None, None, None): 1,
        (6, NAME_MATCH, None, "P2", None): 2,
        (7, INVESTOR, "I4", "P2", 0): 1,
        (7, MANAGER, None, "P2", 0): 1,
        (11, NAME_MATCH, "I5", None, None): 1,
    }


def test_resolve_one_per_ticket_keeps_highest_priority_match(spark, small_source):
    rows = collect_records(
        jobs.resolve_one_per_ticket(spark, small_source).orderBy("ticket_id")
    )
    assert [row["requester_type"] for row in rows] == [
        *(INVESTOR, NAME_MATCH, MANAGER, STAFF, STAFF, NAME_MATCH, INVESTOR),
        *(UNRESOLVED, UNRESOLVED, UNRESOLVED, NAME_MATCH),
    ]


@pytest.mark.parametrize("domains, staff", [(["h.test"], {2, 6, 8, 11}), ([], set())])
def test_staff_domains_are_configurable(spark, small_source, domains, staff):
    rows = collect_records(
        jobs.resolve_requesters(spark, small_source, staff_domains=domains)
    )
    type_by_id = {row["ticket_id"]: row["requester_type"] for row in rows}
    assert {
        ticket_id for ticket_id in type_by_id if type_by_id[ticket_id] == STAFF
    } == staff
    assert type_by_id[4] == NAME_MATCH and 9 not in type_by_id


def test_investor_mart_keeps_investors_without_tickets_and_drops_orphans(
    spark, small_source
):
    result_df = jobs.investor_support_summary(spark, small_source)
    columns = (
        "investor_id",
        "total_tickets",
        "avg_resolution_hours",
        "rm_name",
        "has_no_tickets",
    )
    assert collect_sorted_rows(result_df.select(*columns)) == [
        ("I1", 2, 2.5, "Rob Vale", False),
        ("I2", 0, None, None, True),
        ("I3", 0, None, "Dale Both", True),
        ("I4", 1, 0.0, None, False),
    ]


def test_monthly_mart_is_sorted_and_flags_high_volume_or_closes(spark, small_source):
    rows = collect_records(jobs.ticket_volume_vs_closes(spark, small_source))
    group_keys = [(row["ticket_month"].month, row["partner_id"]) for row in rows]
    assert group_keys == [
        (1, "P1"),
        (2, "P2"),
        (2, None),
        (2, None),
        (3, "P2"),
        (4, "P3"),
    ]
    measures = (
        "total_tickets",
        "total_aum_closing_gbp",
        "funds_with_closes",
        "is_pressure_month",
    )
    assert {(*key, *map(row.get, measures)) for key, row in zip(group_keys, rows)} == {
        (1, "P1", 4, 0, None, True),
        (2, "P2", 2, 100, "Fund B", True),
        (2, None, 2, 0, None, False),
        (2, None, 0, 50, None, True),
        (3, "P2", 2, 0, None, False),
        (4, "P3", 0, 4_000_000_000, "Fund A | Fund B", True),
    }


def test_tag_mart_keeps_empty_and_duplicate_tags(spark, small_source):
    counts = Counter(
        row["tag"] for row in collect_records(jobs.ticket_tags(spark, small_source))
    )
    assert counts == {"docs": 3, "id": 3, "a": 2, "kyc": 2, "KYC": 1, "": 1}


def test_partner_mart_counts_every_resolved_row(spark, small_source):
    result_df = jobs.partner_support_summary(spark, small_source).select(
        "partner_id", "total_tickets"
    )
    assert dict(collect_sorted_rows(result_df)) == {"P1": 4, "P2": 4, "P3": 0, None: 2}


@pytest.mark.parametrize(
    "weights, expected", [((), (0.4, 0.2, 0.6)), ((1, 0, 0), (1, 0.5, 0))]
)
def test_pressure_score_applies_weights(spark, small_source, weights, expected):
    rows = collect_records(analyses.pressure_score(spark, small_source, *weights))
    scores = {row["ticket_month"].month: row["pressure_score"] for row in rows}
    assert (scores[1], scores[3], scores[4]) == pytest.approx(expected)


def test_rankings_and_calendar_are_sorted(spark, small_source):
    top_investors = collect_records(analyses.top_investors(spark, small_source, size=3))
    assert [row["investor_id"] for row in top_investors] == ["I1", "I4", "I2"]
    top_capital = collect_records(analyses.top_closing_capital(spark, small_source))
    assert [row["partner_id"] for row in top_capital] == ["P3", "P2", None]
    calendar = collect_records(close_calendar(spark, small_source))
    assert [row["close_id"] for row in calendar] == ["C1", "C5", "C2", "C3", "C4"]


def test_close_is_overdue_only_after_scheduled_date(spark, small_source):
    overdue_df = audits.audit_overdue_closes(
        spark, small_source, as_of=date(2024, 4, 30)
    )
    assert collect_sorted_rows(overdue_df.select("close_id", "days_overdue")) == [
        ("C3", 15),
        ("C5", 70),
    ]


def test_status_audit_also_logs_unresolved_ratio(spark, small_source, caplog):
    with caplog.at_level("INFO", "ticketloom"):
        audit_df = audits.audit_resolution_status(spark, small_source)
    assert count_rows_by(audit_df, "ticket_id", "problem") == {
        (11, "missing_resolved_at"): 1
    }
    assert str(8 / 11) in caplog.text


def test_tag_corrections_map_rare_tags_to_frequent_tags(spark):
    tag_strings = (
        ["fees,feed"] * 10 + ["fees,tax"] * 10 + ["FEED, Fess,fee", "atx,,login", None]
    )
    tickets_df = create_df(spark, "tags string", list(zip(tag_strings)))
    suggestions_df = suggest_tag_corrections(tickets_df, min_share=0.1).select(
        "tag", "suggestion"
    )
    expected = {
        "FEED": "feed",
        "Fess": "fees",
        "fee": "fees",
        "atx": "tax",
        "login": None,
    }
    assert dict(collect_sorted_rows(suggestions_df)) == expected


def test_partner_matches_aggregate_shared_emails_and_names_into_counts(spark, tmp_path):
    ids = range(500)
    tables = {
        **small_desk.TABLES,
        "managers": [(f"R{key}", "P1", "Desk", "desk@a.test") for key in ids],
        "investors": [(f"I{key}", None, None, "Sam Lee", "E-1") for key in ids],
        "tickets": [(1, "desk@a.test", "Desk"), (2, "sam@h.test", "Sam Lee")],
    }
    snapshot = Snapshot.read(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(
        snapshot.partner_matches.select("ticket_id", "copies")
    ) == [(1, 500), (2, 500)]
    assert snapshot.resolved.count() == 1000


def test_staging_is_idempotent(spark, awkward_source):
    snapshot = Snapshot.read(spark, awkward_source)
    assert_results_equal(staging.stage_tickets(snapshot.tickets), snapshot.tickets)
    assert_results_equal(
        staging.stage_investors(snapshot.investors), snapshot.investors
    )


def test_staging_casts_strings_and_rejects_malformed_timestamps(spark):
    def stage_timestamp(created_at):
        string_schema = ", ".join(f"{name} string" for name in TICKETS.names)
        raw_df = create_df(
            spark, string_schema, [{"ticket_id": "1", "created_at": created_at}]
        )
        return staging.stage_tickets(raw_df).selectExpr("string(created_at)").first()[0]

    assert stage_timestamp("2024-03-31T01:30") == "2024-03-31 01:30:00"
    with pytest.raises(
        SparkRuntimeException, match="created_at is no time or date: 2024-02-30"
    ):
        stage_timestamp("2024-02-30")


def test_joined_rules_match_inlined_rules(spark, awkward_source, monkeypatch):
    inlined = Snapshot.read(spark, awkward_source)
    expected = inlined.partner_labels, inlined.resolved
    monkeypatch.setattr(labels, "MAX_INLINE_RULES", 2)
    joined = Snapshot.read(spark, awkward_source)
    assert_results_equal(joined.partner_labels, expected[0])
    assert_results_equal(joined.resolved, expected[1])
