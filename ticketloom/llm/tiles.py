"""Compare document sketches in tiles of bounded size, without materializing a row per pair.

Within each comparison group (the ``arena`` column), probe nodes are compared with all other nodes.
A comparison group of any size is split into blocks, probes first. A tile pairs a probe block with
one other block, so each shingle set is shuffled once per tile rather than once per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.minhash import (
    estimated_similarity,
    is_similar,
    similarity_lower_bound,
)
from ticketloom.llm.steps import stored
from ticketloom.operators.joins import join_lookup

# Target block size and fixed overhead per node, both measured in shingles.
_BLOCK_SHINGLES = 1_000_000
_NODE_SHINGLES = 10_000

_TILE_KEYS = ("arena", "asking_block", "answering_block")


def links_in_arenas(seats: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect each probe's cluster to every cluster it matches.

    Args:
        seats: distinct comparison group memberships, with ``arena``, ``node``, ``group`` (the
            node's cluster), ``n_shingles`` and ``is_probe``. The probe's cluster becomes ``a``.
        nodes: each ``node`` with its ``bands``, ``signature`` and ``shingles``.
    """
    seats = stored(seats)

    def count_blocks(condition: str) -> str:
        weight = f"sum(if({condition}, n_shingles + {_NODE_SHINGLES}, 0))"
        return f"least(ceil({weight} / {_BLOCK_SHINGLES}), count_if({condition}))"

    block_counts = seats.groupBy("arena").agg(
        *aliased_columns(
            probing=count_blocks("is_probe"), rest=count_blocks("!is_probe")
        )
    )
    block_id = "if(is_probe, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), rest))"
    members = join_lookup(seats, block_counts, ["arena"], spread_by="node", how="inner")
    tile_rows = (
        join_lookup(
            members, nodes, ["node"], spread_by="arena", how="inner", profile=seats
        )
        .selectExpr("*", f"{block_id} AS block")
        .selectExpr(
            "*", "explode(sequence(0, probing + if(is_probe, rest, 0) - 1)) AS partner"
        )
        .selectExpr(
            "arena",
            "least(block, partner) AS asking_block",
            "greatest(block, partner) AS answering_block",
            "block <= partner AS asks",
            "block >= partner AS answers",
            "group",
            "bands",
            "signature",
            "shingles",
        )
    )
    tiles = tile_rows.repartitionByRange(*_TILE_KEYS).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(
        lambda tile: _find_similar_pairs_in_tile(tile, percent), "a long, b long"
    )


def _find_similar_pairs_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Find edges by filtering pairs on LSH band, estimated similarity, then exact similarity."""
    is_probe, is_target, clusters, sets = (
        tile[name].to_numpy().copy()
        for name in ("asks", "answers", "group", "shingles")
    )
    bands, signatures = (
        np.stack(tile[name].to_numpy()) for name in ("bands", "signature")
    )
    components = clusters.copy()
    edges = []
    min_estimate = similarity_lower_bound(percent / 100)
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (bands == bands[probe]).any(axis=1))
        estimates = estimated_similarity(signatures[probe], signatures[candidates])
        for target in candidates[
            np.argsort(-estimates)[: (estimates >= min_estimate).sum()]
        ]:
            if components[target] != components[probe] and is_similar(
                sets[probe], sets[target], percent
            ):
                edges.append((clusters[probe], clusters[target]))
                components[components == components[target]] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
