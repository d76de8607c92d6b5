"""Connected components by iterative graph contraction.

In each iteration, every node selects its minimum neighbour under a new pseudo-random ordering as
its parent, and is labelled with the lower of its parent and grandparent. Nodes with the same label
are merged. A star collapses in one iteration and a path roughly halves in length, so the iteration
count is logarithmic in the size of the largest component. Fully contracted components drop out of
the graph, which keeps later iterations small. Each iteration is materialised to shared storage.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.joins import join_lookup
from ticketloom.sources.scratch import written


def edges_by_shared_key(
    members: DataFrame, node: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with equal ``keys``.

    Each node is linked to the minimum node for its key, so ``n`` nodes produce ``n - 1`` edges.
    """
    hubs = written(
        members.groupBy(*keys)
        .agg(*aliased_columns(_hub=f"min({node})", _members="count(*)"))
        .filter("_members > 1")
    )
    joined = join_lookup(members, hubs, keys, spread_by=node, how="inner")
    return joined.selectExpr("_hub AS a", f"{node} AS b").filter("a != b")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge ``(a, b)`` to another node.

    The component ID is one of its node IDs, not necessarily the minimum.
    """
    edges = _materialise_edges(input_edges)
    label_maps: list[DataFrame] = []
    while not edges.isEmpty():
        label_maps.append(written(_merge_neighbours(edges, seed=len(label_maps))))
        edges = _materialise_edges(_relabel(edges, label_maps[-1]))

    components = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        final_labels = components.toDF("label", "final")
        components = join_lookup(
            label_map, final_labels, ["label"], spread_by="node"
        ).selectExpr("node", "coalesce(final, label) AS label")
    return components.toDF("node", "component")


def _materialise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return written(canonical_edges.distinct())


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS name)"

    parents = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(*aliased_columns(chosen=f"min({build_sort_key('neighbour')}).name"))
    )
    grandparents = parents.toDF("chosen", "onward")
    return join_lookup(parents, grandparents, ["chosen"], spread_by="node").selectExpr(
        "node",
        f"least({build_sort_key('chosen')}, {build_sort_key('onward')}).name AS label",
    )


def _relabel(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    labelled = edges
    for endpoint in ("a", "b"):
        labels = label_map.toDF(endpoint, f"label_{endpoint}")
        labelled = join_lookup(
            labelled, labels, [endpoint], spread_by="a, b", profile=edges
        )
    return labelled.selectExpr("label_a AS a", "label_b AS b")
