"""Tests that approximate aggregates stay within their stated error bounds."""

import bisect
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.comparing import collect_sorted_rows, run_sql
from ticketloom.analyses import jobs
from ticketloom.definitions import get_definition_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def source(request, sample, awkward_source, empty_source):
    return {"sample": sample("sf0.01"), "awkward": awkward_source}.get(
        request.param, empty_source
    )


@pytest.fixture(scope="module")
def tickets(source):
    return run_sql(source, get_definition_sql("resolve_one_per_ticket")).to_pylist()


def get_created_month(ticket):
    return datetime(ticket["created_at"].year, ticket["created_at"].month, 1)


def test_approx_distinct_requesters_are_within_five_percent(spark, source, tickets):
    emails_by_group = defaultdict(list)
    for ticket in tickets:
        if ticket["created_at"] and ticket["requester_email"]:
            month = get_created_month(ticket)
            partner_id = ticket["partner_id"]
            emails_by_group["month_partner", month, partner_id].append(
                ticket["requester_email"]
            )
            emails_by_group["month", month, None].append(ticket["requester_email"])
            emails_by_group["partner", None, partner_id].append(
                ticket["requester_email"]
            )
            emails_by_group["all", None, None].append(ticket["requester_email"])

    for *group, count, estimate in collect_sorted_rows(
        jobs.approx_distinct_requesters(spark, source)
    ):
        emails = emails_by_group.pop(tuple(group))
        assert count == len(emails)
        assert estimate == pytest.approx(len(set(emails)), rel=0.05)
    assert not emails_by_group


def test_approx_quantiles_are_observed_values_within_rank_error(spark, source, tickets):
    waits_by_group = defaultdict(list)
    for ticket in tickets:
        created_at = ticket["created_at"]
        resolved_at = ticket["resolved_at"]
        if created_at and resolved_at and resolved_at >= created_at:
            wait = (resolved_at - created_at) // timedelta(seconds=1)
            waits_by_group[get_created_month(ticket), ticket["priority"]].append(wait)

    for month, priority, count, *quantiles in collect_sorted_rows(
        jobs.approx_resolution_quantiles(spark, source)
    ):
        waits = sorted(waits_by_group.pop((month, priority)))
        assert count == len(waits) and quantiles == sorted(quantiles)
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(waits, wait) + 1,
                bisect.bisect_right(waits, wait) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
    assert not waits_by_group


@pytest.mark.parametrize("min_share", [0.002, 0.1])
def test_heavy_hitters_match_exact_counts(spark, source, tickets, min_share):
    counts = Counter(
        ticket["requester_email"] for ticket in tickets if ticket["requester_email"]
    )
    expected = [
        (email, n) for email, n in counts.items() if n / counts.total() >= min_share
    ]
    assert sorted(
        collect_sorted_rows(jobs.approx_heavy_requesters(spark, source, min_share))
    ) == sorted(expected)
