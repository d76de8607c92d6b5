"""Test weighted shard assignment and minimal data movement when rebalancing."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    sort_rows,
    with_conflicting_columns,
)
from ticketloom.llm import jobs, sharding
from ticketloom.llm.sharding import Shard, build_uniform_tree
from ticketloom.llm.tables import read_table

TREE = build_uniform_tree(24)
NUM_ROWS = 48_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(NUM_ROWS).toDF("doc_id")


def reweight_tree(**weights):
    return [
        shard._replace(weight=weights.get(f"shard_{shard.number}", 1.0))
        for shard in TREE
    ]


def test_row_counts_are_proportional_to_weights(ids):
    tree = reweight_tree(shard_0=4.0, shard_5=0.0, shard_23=0.5)
    counts_df = (
        ids.select(sharding.shard_placement(F.col("doc_id"), tree).alias("at"))
        .groupBy("at")
        .count()
    )
    counts = Counter(
        {tuple(placement): row_count for placement, row_count in counts_df.collect()}
    )
    for region, rack, shard_id, weight in tree:
        expected = NUM_ROWS * weight / sum(shard.weight for shard in tree)
        assert abs(counts[region, rack, shard_id] - expected) <= 4 * expected**0.5


def test_adding_region_moves_rows_only_to_new_region(ids):
    moved = sharding.moved_documents(ids, TREE, build_uniform_tree(25)).collect()
    assert {row.destination.shard for row in moved} == {24}
    assert len(moved) == pytest.approx(NUM_ROWS / 25, rel=0.1)


def test_reweighting_within_rack_does_not_affect_other_racks(ids):
    moved = sharding.moved_documents(
        ids, TREE, reweight_tree(shard_4=1.5, shard_6=0.5)
    ).collect()
    assert {(row.origin.rack, row.destination.rack) for row in moved} == {
        ("rack-1", "rack-1")
    }


def test_increasing_weight_moves_rows_only_to_subtrees_containing_shard(ids):
    moved = sharding.moved_documents(ids, TREE, reweight_tree(shard_4=3.0)).collect()
    assert {row.destination.region for row in moved} == {"region-0"}
    assert {
        row.destination.rack for row in moved if row.origin.region == "region-0"
    } == {"rack-1"}
    assert {row.destination.shard for row in moved if row.origin.rack == "rack-1"} == {
        4
    }


@pytest.mark.parametrize("weights", [[], [0.0], [1.0, -1.0]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.shard_placement(
            F.lit(1),
            [Shard("r", "k", *id_and_weight) for id_and_weight in enumerate(weights)],
        )


def test_writes_each_row_once_with_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 40),
        (3, "again"),
        (3, "again"),
        (None, "a"),
        (None, "b"),
    ]
    sharded_df = sharding.assign_shards(
        create_partitioned_df(spark, rows), build_uniform_tree(5, 2, 2)
    )
    manifest = sharding.write_shards(
        sharded_df, str(tmp_path / "out"), rows_per_file=25
    ).collect()
    actual, slots_by_shard = [], defaultdict(list)
    for entry in sorted(manifest, key=lambda row: row.first_slot):
        table = pq.ParquetFile(entry.file.removeprefix("file:")).read().to_pydict()
        assert len(table["slot"]) == entry.rows <= 25
        actual += zip(table["doc_id"], table["text"])
        slots_by_shard[entry.shard] += table["slot"]
    assert sort_rows(actual) == sort_rows(rows)
    assert len(slots_by_shard) == 5 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert_extra_columns_preserved(
        sharding.assign_shards(docs_df, TREE), replaced=["shard", "slot"]
    )
    assert sharding.assign_shards(docs_df.limit(0), TREE).isEmpty()


def test_rows_are_shuffled_once(spark, sample, as_if_large):
    plan = get_physical_plan(
        sharding.assign_shards(read_table(spark, sample("sf0.001"), "documents"), TREE)
    )
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: .*\brow#", plan)) == 1


def test_job_rebalances_only_to_new_shard_without_python_udfs(spark, sample):
    sharded_df = jobs.assign_shards(spark, sample("sf0.01"))
    rows = sharded_df.collect()
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert not re.search("Python|Arrow", get_physical_plan(sharded_df))
