"""Near-duplicate document clustering with b-bit MinHash LSH and exact Jaccard verification.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further
work. Nodes that match on an LSH band share a bucket. Candidate pairs from a bucket are filtered by
the similarity estimated from their packed signatures, then verified on their full shingle sets.

A cluster only needs enough edges to be connected, so not every pair in a bucket is compared:

1. Each member is compared with the bucket's hub, the member with the most bucket collisions. This
   connects a large cluster of near-duplicates in linear time.
2. If a bucket still spans several clusters, the members outside its largest cluster are compared
   with the members of the other clusters. This covers every candidate that could merge clusters.

Large buckets are salted and compared in tiles, and each step is materialized to shared storage.

Null texts and texts without words never match. Rows with the same id and text count as one
document. Ids do not otherwise affect matching, so they may be null or duplicated.
"""

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.batches import map_texts
from ticketloom.llm.minhash import choose_lsh_bands, shingle_sets, compute_sketches
from ticketloom.llm.rows import ROW_HASH, document_key, pack_rows, unpack_rows
from ticketloom.llm.steps import stored
from ticketloom.llm.tiles import links_in_arenas
from ticketloom.operators.components import connected_components
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import first_per_key

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

_SKETCH_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, signature array<long>"
)

# A batch's shingles are scanned once per MinHash value, so they should fit in the CPU cache.
_BATCH_BYTES = 512 * 1024


def find_near_duplicates(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are connected if the Jaccard similarity of their shingles is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.
    """
    return _assign_representatives(docs, percent, shingle_words).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, unchanged."""
    assignments = _assign_representatives(docs, percent, shingle_words)
    duplicate_keys = stored(assignments.filter("key != leader").select("key"))
    rows = first_per_key(pack_rows(docs, key=document_key()), ["key"], ROW_HASH)
    return unpack_rows(rows.join(duplicate_keys, "key", "left_anti"))


def _assign_representatives(
    docs: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its cluster's smallest key)."""
    texts = docs.select(document_key().alias("key"), "text")
    sketches = stored(_build_sketches(texts, percent, shingle_words))
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                key="min(key)", bands="first(bands)", signature="first(signature)"
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = stored(
        _with_shingle_sets(_find_candidates(nodes), texts, shingle_words)
    )
    features = candidates.select("node", "bands", "signature", "shingles")

    hub_edges = links_in_arenas(_hub_comparison_groups(candidates), features, percent)
    initial_clusters = stored(_assign_initial_clusters(candidates, hub_edges))
    cross_edges = links_in_arenas(
        _cross_cluster_comparison_groups(initial_clusters), features, percent
    )
    components = stored(connected_components(cross_edges)).toDF("group", "merged")
    merged = join_lookup(initial_clusters, components, ["group"], spread_by="node")
    clusters = stored(
        merged.selectExpr("digest", "key", "coalesce(merged, group) AS group")
    )

    representatives = stored(
        clusters.groupBy("group").agg(*aliased_columns(leader="min(key)"))
    )
    assigned = join_lookup(
        clusters, representatives, ["group"], spread_by="digest"
    ).select("digest", "leader")
    digest_lookup = stored(
        nodes.join(assigned, "digest", "left").selectExpr(
            "digest", "coalesce(leader, key) AS leader"
        )
    )
    members = sketches.select("key", "n_shingles", "digest")
    return join_lookup(members, digest_lookup, ["digest"], spread_by="key").selectExpr(
        "key", "n_shingles", "coalesce(leader, key) AS leader"
    )


def _build_sketches(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    lsh_params = choose_lsh_bands(percent / 100)

    def sketch_batch(batch: list[bytes]) -> Sequence[Sequence]:
        sets = shingle_sets(batch, shingle_words)
        sketches = zip(
            *compute_sketches(
                [shingles for shingles in sets if len(shingles)], *lsh_params
            )
        )
        rows = [
            (
                (len(shingles), xxhash.xxh3_128_digest(shingles), *next(sketches))
                if len(shingles)
                else (0, None, None, None)
            )
            for shingles in sets
        ]
        return list(zip(*rows))

    rows = map_texts(
        pack_rows(texts), sketch_batch, _SKETCH_SCHEMA, batch_bytes=_BATCH_BYTES
    )
    return unpack_rows(rows, *rows.columns[1:])


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets`` and a collision count, ``mates``."""
    postings = nodes.selectExpr("node", "explode(bands) AS bucket")
    shared_buckets = stored(
        postings.groupBy("bucket")
        .agg(*aliased_columns(mates="count(*) - 1"))
        .filter("mates > 0")
    )
    return (
        join_lookup(postings, shared_buckets, ["bucket"], spread_by="node", how="inner")
        .groupBy("node")
        .agg(*aliased_columns(buckets="collect_list(bucket)", mates="sum(mates)"))
        .join(nodes, "node")
    )


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    rows = map_texts(
        pack_rows(first_per_key(texts, ["key"], "key").join(candidates, "key")),
        lambda batch: [shingle_sets(batch, shingle_words)],
        "shingles array<long>",
    )
    return unpack_rows(rows, "shingles").withColumn("n_shingles", F.size("shingles"))


def _hub_comparison_groups(candidates: DataFrame) -> DataFrame:
    """Build a comparison group per hub, in which the hub probes the members of all its buckets."""
    postings = candidates.selectExpr(
        "node", "n_shingles", "mates", "explode(buckets) AS bucket"
    )
    hubs = stored(
        postings.groupBy("bucket").agg(
            *aliased_columns(arena="max(struct(mates, node)).node")
        )
    )
    return (
        join_lookup(postings, hubs, ["bucket"], spread_by="node", how="inner")
        .selectExpr(
            "arena", "node", "node AS group", "n_shingles", "node = arena AS is_probe"
        )
        .distinct()
    )


def _assign_initial_clusters(candidates: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Set each node's initial ``group`` to its matching hub with the most collisions, or itself."""
    edges = stored(hub_edges)
    hubs = candidates.selectExpr("node AS a", "mates")
    best_hubs = (
        join_lookup(edges, hubs, ["a"], spread_by="b", how="inner")
        .groupBy(*aliased_columns(node="b"))
        .agg(*aliased_columns(hub="max(struct(mates, a)).a"))
    )
    return candidates.join(best_hubs, "node", "left").selectExpr(
        "node", "digest", "key", "n_shingles", "buckets", "coalesce(hub, node) AS group"
    )


def _cross_cluster_comparison_groups(clusters: DataFrame) -> DataFrame:
    """Build a comparison group for each cluster that is the largest in a multi-cluster bucket.

    The probes are the members of those buckets that belong to other clusters.
    """
    postings = clusters.selectExpr(
        "node", "group", "n_shingles", "explode(buckets) AS bucket"
    )
    mixed_buckets = stored(
        postings.groupBy("bucket", "group")
        .agg(*aliased_columns(members="count(*)"))
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                groups="count(*)", arena="max(struct(members, group)).group"
            )
        )
        .filter("groups > 1")
    )
    return (
        join_lookup(postings, mixed_buckets, ["bucket"], spread_by="node", how="inner")
        .selectExpr(
            "arena", "node", "group", "n_shingles", "group != arena AS is_probe"
        )
        .distinct()
    )
