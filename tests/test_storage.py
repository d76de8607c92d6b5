"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest

from tests.comparing import collect_sorted_rows
from ticketloom.sources import scratch
from ticketloom.sources.jobs import query_warehouse, superseded_folders
from ticketloom.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_replace_does_not_affect_existing_readers(spark, warehouse):
    previous_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", previous_df.selectExpr("id + 5 AS later"))

    assert collect_sorted_rows(
        Warehouse(spark, warehouse.location).read("numbers")
    ) == [(5,), (6,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    [(superseded_dir,)] = collect_sorted_rows(
        superseded_folders(spark, warehouse.location)
    )
    assert all(superseded_dir in file for file in previous_df.inputFiles())


def test_failed_write_preserves_data_and_metadata(spark, warehouse):
    warehouse.replace("numbers", spark.range(2), {"step": 1})
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("numbers", failing_df, {"step": 2})
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]
    assert warehouse.note("numbers") == {"step": 1}


def test_concurrent_write_is_rejected(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with mock.patch.object(warehouse, "latest", return_value=None):
        with pytest.raises(RuntimeError, match="another job"):
            warehouse.replace("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == 1


def test_stored_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.append("numbers", spark.range(3))
    warehouse.append("numbers", spark.range(5))
    total_df = query_warehouse(spark, warehouse.location, "SELECT sum(id) FROM numbers")
    assert collect_sorted_rows(total_df) == [(13,)]
    with pytest.raises(LookupError):
        warehouse.read("letters")


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    assert scratch.new_scratch_path(session, "step").startswith("hdfs:///shared/")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_checkpoint_dir(make_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session("yarn", None))


def test_compaction_merges_small_appends_without_rewriting_large_batch(
    spark, monkeypatch
):
    monkeypatch.setattr("ticketloom.sources.warehouse.MAX_FOLDERS", 4)
    warehouse = Warehouse(spark)
    warehouse.append("log", spark.range(100_000))
    (initial_dir,) = warehouse.folders("log")
    for batch_id in range(12):
        warehouse.append("log", spark.range(1, numPartitions=1), {"batch_id": batch_id})
        warehouse.gather_if_due("log")
        assert len(warehouse.folders("log")) <= 4 and warehouse.note("log") == {
            "batch_id": batch_id
        }
    assert (
        warehouse.folders("log")[0] == initial_dir
        and warehouse.read("log").count() == 100_012
    )
