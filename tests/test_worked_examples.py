"""Expected results calculated by hand from each job's rules, independently of its SQL definition.

All people and addresses are fictional.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from tests import small_desk
from tests.comparing import collect_sorted_rows
from tests.tables import at, write_tables
from ticketloom.cli import JOBS
from ticketloom.model.terms import INVESTOR, MANAGER, NAME_MATCH, STAFF, UNRESOLVED

START = at("2024-06-03 12:00")


class Example(NamedTuple):
    """A job's expected rows on the ``small_desk`` dataset, with optional ``tables`` overrides."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"
    tables: dict | None = None


def after(days=0, seconds=0):
    return START + timedelta(days, seconds)


def tickets(*timestamps, email="rob@a.test"):
    """Build ticket rows with the same subject, raised by partner P1's manager by default."""
    return [
        (key, email, None, "help", None, None, created_at)
        for key, created_at in enumerate(timestamps)
    ]


def close(close_id, days, status="upcoming"):
    return (close_id, None, None, "P1", 1, after(days).date(), status)


def version(update_id, days, *record, deleted=None):
    return (update_id, after(days), START, deleted, *record)


EXAMPLES = {
    "stage_entities": Example([("One Ltd",), ("Two Trust",)], "entity_name"),
    "stage_managers": Example(
        [("R1", "P1", "Rob Vale", "rob@a.test")], where="rm_id = 'R1'"
    ),
    "stage_partners": Example(
        [("P1", "Alpha Wealth", "wealth")], where="partner_id = 'P1'"
    ),
    "stage_closes": Example(
        [("Fund B", "cancelled")], "fund_name close_status", "close_id = 'C1'"
    ),
    "monthly_ticket_load": Example(
        [(at("2024-01-01"), "P1", 4, 1, 1, 1, 2, 2, 2.5)], where="partner_id = 'P1'"
    ),
    "monthly_close_activity": Example(
        [(3, 4 * 10**9, date(2024, 4, 30), 2, "Fund A | Fund B")],
        "closes_in_month total_aum_closing_gbp latest_close_date upcoming_closes funds_with_closes",
        "partner_id = 'P3'",
    ),
    "audit_duplicate_names": Example([("sam lee", 2, 2, 2, "I2")]),
    "audit_email_case": Example([(11, 1, 1, 1, 2, 4, 2)]),
    "audit_keys": Example(
        [
            ("investors", "entity_id", "orphan", 1, 1, 5),
            ("investors", "relationship_manager_id", "missing", 3, 0, 5),
            ("fund_closes", "partner_id", "missing", 1, 0, 5),
        ],
        where="bad_rows > 0",
    ),
    "audit_lost_and_repeated_tickets": Example(
        [
            (6, "sam@h.test", 2, "shared_name"),
            (7, "both@b.test", 2, "several_classes"),
            (8, "nobody@h.test", 0, "no_match"),
            (9, None, 0, "null_email"),
            (10, "orphan@m.test", 0, "missing_entity"),
        ]
    ),
    "audit_manager_books": Example([(5, 3, 0.6, 2, 1.0, 1)]),
    "audit_mart_grain": Example(
        [
            ("resolve_requesters", 10, 8, 2, 2, 2),
            ("investor_support_summary", 4, 4, 0, 0, 1),
            ("ticket_volume_vs_closes", 6, 5, 1, 1, 2),
            ("ticket_tags", 12, 9, 3, 3, 2),
        ]
    ),
    "audit_partner_labels": Example(
        [
            ("missing", None, 5, 5 / 11, 0, 0),
            ("unrecognised", None, 1, 1 / 11, 1, 1),
            ("no_partner", "Delta Advisors", 1, 1 / 11, 1, 1),
            ("mapped", "Alpha Wealth", 2, 2 / 11, 2, 2),
            ("mapped", "Beta Capital", 2, 2 / 11, 2, 1),
        ]
    ),
    "audit_requester_mix": Example(
        [(INVESTOR, 2, 0, 0), (MANAGER, 1, 1, 0), (STAFF, 2, 2, 0)]
        + [(NAME_MATCH, 3, 1, 1), (UNRESOLVED, 3, 3, 0)],
        "requester_type tickets without_investor ambiguous",
    ),
    "audit_staff_names": Example([(2, 1, 1, 1, 0.5, 0.5)]),
    "label_partner_conflicts": Example([("P1", "Beta Capital", 1, 1.0, True)]),
    "cancellation_effect": Example([(0, 5, 8, 1.6, 4), (1, 1, 2, 2.0, 2)]),
    "investor_patterns": Example(
        [
            ("I1", 2, 0.0, 0.5, 0.0, 0.5, 0.0, 2.5, 726, 1),
            ("I4", 1, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 671, 0),
        ]
    ),
    "manager_workload": Example(
        [
            ("R1", "Rob Vale", "P1", 1, 1, 1, 2, 3.0),
            ("R2", "Dale Both", "P2", 1, 0, 0, 0, 0.0),
        ]
    ),
    "onboarding_cohorts": Example(
        [
            (date(2023, 1, 1), 12 + n, 5, count, 1, count / 5)
            for n, count in enumerate([2, 1, 1])
        ]
    ),
    "pressure_months": Example(
        [
            ("P1", 2.5, "volume"),
            ("P2", 2.5, "close"),
            ("P3", 2.5, "close"),
            (None, 2.5, "close"),
        ],
        "partner_id mean_tickets cause",
    ),
    "resolution_time_percentiles": Example(
        [
            ("all", None, None, 3, 1.0, 3.4, 3.94),
            ("partner", "P1", None, 2, 2.5, 3.7, 3.97),
        ]
        + [("priority", None, "high", 2, 0.5, 0.9, 0.99)],
        where="tickets > 1",
    ),
    "team_pressure_calendar": Example(
        [
            (date(2024, 1, 1), 4, 0, 0, 0, 0, 12 / 11, None),
            (date(2024, 2, 1), 3, 2, 1, 1, 150, 9 / 11, -1),
            (date(2024, 3, 1), 4, 0, 0, 0, 0, 12 / 11, 1),
            (date(2024, 4, 1), 0, 3, 2, 1, 4 * 10**9, 0.0, -4),
        ]
    ),
    "tickets_by_kyc": Example([("approved", 2, 1, 2, 1.0), ("pending", 2, 1, 1, 0.5)]),
    "tickets_by_management": Example([(True, 2, 1, 2, 1.0), (False, 2, 1, 1, 0.5)]),
    "topic_pairs": Example([("id", "kyc", 1, 2, 2, 2.5)]),
    "topic_trend": Example(
        [(at("2024-01-01"), "id", 1, 1 / 6, 1), (at("2024-02-01"), "id", 2, 0.5, 1)],
        where="tag = 'id'",
    ),
    "topic_volume": Example(
        [("docs", 3, 2, 2), ("id", 3, 2, 1), ("kyc", 2, 2, 1), ("a", 2, 1, 0)]
        + [("KYC", 1, 1, 0), ("", 1, 1, 0)],
        "tag occurrences tickets investors",
    ),
    "investor_topics": Example(
        [
            ("I1", "kyc", "Ana Ray", 2, 2, 2 / 3, 1),
            ("I1", "id", "Ana Ray", 2, 1, 1 / 3, 2),
            ("I4", "docs", "Dale Both", 1, 1, 1.0, 1),
        ]
    ),
    "weekday_hour_load": Example(
        [(5, 10, 2, 2, 1, 2 / 11), (5, 11, 0, 0, 1, 0.0), (6, 13, 0, 0, 1, 0.0)],
        where="resolved > 0",
    ),
    "disambiguate_namesakes": Example([(6, "P2", 2, 1, "I3")]),
    "recover_staff_ticket_investors": Example(
        [(4, "ana ray", 1, "I1"), (5, "ana ray", 1, "I1")]
    ),
    "requester_address_groups": Example(
        [
            (address, "ana@h.test", 2, 1, 1, 2)
            for address in ("ana@h.test", "ana@m.test")
        ]
        + [(address, address, 1, 1, 1, 1) for address in ("both@b.test", "oli@h.test")]
    ),
    "backfill_platform_ids": Example(
        [
            (2, NAME_MATCH, "I1", None, "P1", "name", False),
            (3, MANAGER, None, "R1", "P1", "email", False),
            (5, STAFF, "I1", None, "P1", "staff_name", True),
            (6, NAME_MATCH, "I3", None, "P2", "namesake_label", True),
            (9, UNRESOLVED, None, None, None, "none", True),
        ],
        where="ticket_id IN (2, 3, 5, 6, 9)",
    ),
    "near_name_candidates": Example(
        [(1, "I1", 1), (2, "I2", 2), (2, "I3", 2)],
        "ticket_id investor_id candidates",
        tables={
            "tickets": [(1, None, "Naa Ray"), (2, "x", "Sam Le"), (3, None, "Ana Ray")]
        },
    ),
    "suggest_label_partners": Example(
        [
            ("alpah ltd", 2, "alpha", "Alpha Wealth", 2),
            ("deta", 1, "beta", "Beta Capital", 1),
        ]
        + [("al", 1, None, None, None)],
        tables={
            "tickets": [
                {"ticket_id": key, "partner_label": label}
                for key, label in enumerate(
                    ["Alpah Ltd", "alpah ltd", "deta", "al", "beta"]
                )
            ]
        },
    ),
    "duplicate_investor_clusters": Example(
        [(key, "A", 4) for key in "ABCD"],
        tables={
            "investors": [
                ("A", "u1", "x@m.test"),
                ("B", "u2", " X@m.test"),
                ("E", "", "", "Bo"),
            ]
            + [("C", "u2", None, "Bo", "E-1"), ("D", "", "", "bo", "E-1")]
        },
    ),
    # A ticket 600 seconds after the previous one is a duplicate; one microsecond later it is not.
    "double_submitted_tickets": Example(
        [(1, 0, 0), (2, 0, 600), (3, 0, 1200), (5, 4, 0)],
        "ticket_id original_ticket_id seconds_after_original",
        tables={
            "tickets": tickets(
                *(after(0, s) for s in (0, 0, 600, 1200, 1800.000001, 1801))
            )
        },
    ),
    # One ticket on each side of every boundary of the three windows.
    "tickets_around_closes": Example(
        [("C1", 2, 2, 2, 2.0), ("C2", 0, 1, 0, None)],
        "close_id baseline_tickets tickets_before tickets_after uplift",
        tables={
            "tickets": tickets(
                *map(after, (-43, -42, -15, -14, -1, 0, 13, 14, 99)), None
            ),
            "fund_closes": [close("C1", 0), close("C2", 100)],
        },
    ),
    # Day 55 has too little history, day 57 too few tickets, and day 63 exactly twice the baseline.
    "volume_spike_days": Example(
        [("P1", after(56).date(), 16, 0.125, 2, 1)],
        tables={
            "tickets": tickets(
                *map(after, [0, *[55] * 5, *[56] * 16, 57, 57, *[63] * 4])
            ),
            "fund_closes": [close("A", 48), close("B", 49, "cancelled")]
            + [close("C", 63), close("D", 64)],
        },
    ),
    # The top decile of 11 investors rounds up to 2; the top investor has exactly half the tickets.
    "ticket_concentration": Example(
        [
            ("P1", 11, 6, 5 / 6, 1, 2 * (4 + 8 * 6) / (2 * 11 * 6)),
            ("P2", 1, 0, None, None, None),
        ],
        tables={
            "investors": [
                (f"I{n}", "", f"{n}@m.test", "", f"E-{1 + n // 11}") for n in range(12)
            ],
            "tickets": list(enumerate(f"{n}@m.test" for n in (0, 0, 0, 1, 1, 2))),
        },
    ),
    "ticket_status_history": Example(
        [
            (1, "open", after(0), after(2), 2, False),
            (2, "closed", after(2), after(2), 1, False),
            (3, "pending", after(2), after(3), 1, True),
            (4, "deleted", after(3), after(4), 1, False),
            (5, "open", after(4), None, 1, False),
        ],
        "spell_number state valid_from valid_to versions is_reopening",
        tables={
            "ticket_updates": [
                version(
                    update_id, day, 1, None, None, None, status, deleted=update_id == 5
                )
                for update_id, day, status in [
                    (4, 2, "pending"),
                    (3, 2, "closed"),
                    (9, 0, "open"),
                ]
                + [(2, 1, "open"), (2, 1, "open"), (5, 3, "closed"), (6, 4, "open")]
            ]
        },
    ),
    "ticket_next_close": Example(
        [(0, "C1", 3), (1, "C1", 0), (2, None, None), (3, None, None)],
        "ticket_id close_id days_to_close",
        tables={
            "tickets": tickets(after(-3), after(0), after(1), None),
            "fund_closes": [close("C2", 0), close("C1", 0, "cancelled")],
        },
    ),
    "close_investor_exposure": Example(
        [("C1", 0, 0, 0), ("C2", 2, 1, 1)],
        "close_id investors_reached entities_reached self_managed_investors",
        tables={
            "fund_closes": [
                close("C1", -520),
                close("C2", -519),
                close("C3", 0, "completed"),
            ]
        },
    ),
    # The second ticket's resolved_at precedes its created_at, so it leaves the backlog the day it enters.
    "daily_backlog": Example(
        [
            (after(n).date(), *counts)
            for n, counts in enumerate([(1, 0, 1), (0, 0, 1), (1, 2, 0)])
        ],
        "backlog_date opened resolved backlog",
        tables={
            "tickets": [
                {"ticket_id": 1, "created_at": after(0), "resolved_at": after(2)},
                {"ticket_id": 2, "created_at": after(2), "resolved_at": after(-9)},
            ]
        },
    ),
    # A new investor with the same name invalidates Ana's name match, Sam's entity is deleted, and
    # the orphaned investor's entity is inserted.
    "refresh_investor_mart": Example(
        [("I1", 1, "Rob"), ("I2", 0, None), ("I5", 1, None), ("I6", 0, None)],
        "investor_id total_tickets rm_name",
        tables={
            "investor_updates": [version(1, 0, "I6", None, None, "Ana Ray", "E-1")],
            "entity_updates": [
                version(1, 0, "E-2", deleted=True),
                version(2, 0, "E-9", "", "P3"),
            ],
            "manager_updates": [
                version(1, 1, "R1", "P1", "Rob"),
                version(2, 0, "R1", "P1", "Old"),
            ],
            "ticket_updates": [version(1, 0, 11, deleted=True)],
        },
    ),
    # Ana's entity changes partner on day 1, and her email address changes on day 2.
    "attribute_tickets_as_raised": Example(
        [(0, "I1", "P1", "approved"), (1, "I1", "P3", "expired")]
        + [(2, None, None, None), (3, None, None, None)],
        "ticket_id investor_id partner_id kyc_status",
        tables={
            "tickets": tickets(
                after(1, -1e-6), after(1), after(2), None, email="ana@m.test"
            ),
            "entity_updates": [version(1, 1, "E-1", "One", "P3", "trust", "expired")],
            "investor_updates": [
                version(1, 2, "I1", None, "new@m.test", "Ana Ray", "E-1")
            ],
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, small_source, tmp_path_factory):
    """Run the selected jobs concurrently to save time, returning a future for each job's rows."""

    def run_job(job, data_dir):
        _, columns, predicate, overrides = EXAMPLES[job]
        source = (
            write_tables(data_dir, **small_desk.TABLES | overrides)
            if overrides
            else small_source
        )
        return collect_sorted_rows(
            JOBS[job](spark, source).filter(predicate).select(columns.split())
        )

    items = [item for item in request.session.items if item.path == request.path]
    jobs = [item.callspec.params["job"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job)) for job in jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    actual = results[job].result()
    expected = EXAMPLES[job].rows
    assert len(actual) == len(expected), actual
    for row in expected:
        assert (
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            in actual
        )
