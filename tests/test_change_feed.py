"""Test that change feed merges give the same tables regardless of batching, replays or crashes."""

from unittest import mock

import pytest
from tests.comparing import assert_results_equal, run_sql
from tests.tables import at
from ticketloom.definitions import get_definition_sql
from ticketloom.plans import jobs
from ticketloom.plans.monthly_refresh import IncrementalMonthlyMart
from ticketloom.sources.parquet import read_source
from ticketloom.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def test_incremental_refresh_matches_full_rebuild_after_crash_and_replay(
    spark, awkward_source, tmp_path
):
    mart = IncrementalMonthlyMart(Warehouse(spark, str(tmp_path)), awkward_source)
    assert_results_equal(
        mart.build(),
        run_sql(awkward_source, get_definition_sql("ticket_volume_vs_closes")),
    )

    updates_df = read_source(spark, awkward_source, "ticket_updates")
    mart.tickets.merge(updates_df.filter("update_id > 5000"))
    with mock.patch.object(
        mart.warehouse, "replace", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        mart.refresh()
    mart.tickets.stored.fold_if_due()

    expected = run_sql(awkward_source, get_definition_sql("refresh_monthly_mart"))
    mart.tickets.merge(updates_df.filter("update_id <= 5000"))
    assert_results_equal(mart.refresh(), expected)
    assert mart.is_built
    assert_results_equal(
        jobs.refresh_monthly_mart(spark, awkward_source, str(tmp_path)), expected
    )

    mart.tickets.start(read_source(spark, awkward_source, "tickets"))
    assert not mart.is_built
