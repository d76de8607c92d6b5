"""Weighted rendezvous hashing over regions, racks and shards, using only DataFrame functions.

Each document is routed down from the root of the tree. At each level, every child is scored as
``ln(u) / weight``, where ``u`` is a uniform hash of the child's name and the document's id, and the
highest score is selected. Children are therefore selected in proportion to their weights, and a
child's score is independent of its siblings. Changing a weight only moves documents into, out of or
within the subtrees that contain it; adding a region only moves documents into that region.

The method follows Weil et al., "CRUSH: controlled, scalable, decentralized placement of
replicated data" (2006).
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.prefix_sums import PrefixSums
from ticketloom.llm.rows import ROW_HASH, pack_rows, unpack_rows

_LEVELS = ("region", "rack", "number")
_NODE = "array<struct<name: string, weight: double{}>>"
_TREE_SCHEMA = _NODE.format(
    ", children: " + _NODE.format(", children: " + _NODE.format(""))
)


class Shard(NamedTuple):
    """A leaf of the tree. Racks and regions sum their shards' weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_placement(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct of ``region``, ``rack`` and ``shard`` for ``key``. Null keys are placed too.

    Raises:
        ValueError: if a shard number is duplicated, a weight is negative or no weight is positive.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be unique")
    if any(shard.weight < 0 for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError("weights cannot be negative, and one must be positive")

    def select_leaf(path: list[Column], children: Column) -> Column:
        def score_child(child: Column) -> Column:
            key_hash = F.xxhash64(F.lit(seed), key.cast("string"), *path, child["name"])
            return (
                F.log((F.shiftrightunsigned(key_hash, 11) + 1) / 2.0**53)
                / child["weight"]
            )

        def visit_child(child: Column) -> Column:
            child_path = [*path, child["name"]]
            if len(child_path) < len(_LEVELS):
                return select_leaf(child_path, child["children"])
            region, rack, shard = child_path
            return F.struct(
                region.alias("region"),
                rack.alias("rack"),
                shard.cast("int").alias("shard"),
            )

        scores = F.transform(
            children, lambda child, i: F.struct(score_child(child), i.alias("at"))
        )
        # A one-element array binds the selected child to a variable, so scores are computed once.
        return F.transform(F.array(children[F.array_max(scores)["at"]]), visit_child)[0]

    regions = _build_tree_nodes(
        sorted(shard for shard in tree if shard.weight), _LEVELS
    )
    return select_leaf([], F.from_json(F.lit(json.dumps(regions)), _TREE_SCHEMA))


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add or replace the ``region``, ``rack``, ``shard`` and ``slot`` columns of ``docs``.

    ``slot`` is a contiguous, zero-based row number within the shard, in a pseudorandom order
    suitable for training. Rows with the same id, including null, share a shard and get consecutive
    slots. Placement ignores the text, which may be null, empty or long. Empty input returns an
    empty result.
    """
    rows = pack_rows(
        docs,
        place=shard_placement(F.col("doc_id"), tree, seed),
        draw=F.xxhash64("doc_id", F.lit(seed)),
    ).select("row", "draw", "place.*")
    slots = PrefixSums(rows, group="shard", key="draw", amount="1").apply(ties=ROW_HASH)
    return unpack_rows(
        slots.withColumnRenamed("before", "slot"), "region", "rack", "shard", "slot"
    )


def moved_documents(
    docs: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``origin`` and ``destination`` for documents whose placement changes."""
    return docs.select(
        "doc_id",
        shard_placement(F.col("doc_id"), old_tree, seed).alias("origin"),
        shard_placement(F.col("doc_id"), new_tree, seed).alias("destination"),
    ).filter("origin != destination")


def write_shards(
    sharded_docs: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new ``output_dir`` and return a file manifest.

    Each file holds a sorted, contiguous range of slots, so one shard can be written in parallel.
    """
    partition_cols = ["region", "rack", "shard", "slots_from"]
    chunked = sharded_docs.withColumn(
        "slots_from", F.col("slot") - F.col("slot") % rows_per_file
    )
    ordered = chunked.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.partitionBy(*partition_cols).parquet(output_dir)
    written_docs = sharded_docs.sparkSession.read.schema(chunked.schema).parquet(
        output_dir
    )
    file_path = written_docs.metadataColumn("_metadata").file_path.alias("file")
    return written_docs.groupBy("region", "rack", "shard", file_path).agg(
        *aliased_columns(rows="count(*)", first_slot="min(slot)", last_slot="max(slot)")
    )


def _build_tree_nodes(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    """Build nested nodes with a name, weight and children. ``shards`` must be sorted."""
    groups = [
        (name, list(group)) for name, group in groupby(shards, attrgetter(levels[0]))
    ]
    return [
        {
            "name": str(name),
            "weight": float(sum(shard.weight for shard in group)),
            "children": _build_tree_nodes(group, levels[1:]) if levels[1:] else None,
        }
        for name, group in groups
    ]
