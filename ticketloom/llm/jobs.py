"""Jobs that run an operator on a corpus directory and return a report with one row per document.

A corpus directory contains ``documents.parquet`` and, for jobs that need them, ``labels.parquet``
and ``benchmark.parquet``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm import (
    decontamination,
    fingerprints,
    language,
    licences,
    lines,
    mixing,
    near_duplicates,
    sharding,
    token_counts,
    toxicity,
)
from ticketloom.llm.steps import stored
from ticketloom.llm.tables import (
    IS_HELD_OUT,
    SOURCE_WEIGHTS,
    read_table,
    train_toxicity_model,
)
from ticketloom.llm.vocabularies import read_pieces

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def plan_source_mixture(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Plan how many words to sample from each document, cycling ``weights`` over the sources."""
    docs = read_table(spark, source, "documents")
    sizes_df = stored(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    plan_df = mixing.plan_mixture(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, weights), share, max_epochs
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "epochs",
        "partial",
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the documents that are not held out, then predict every document's language."""
    docs = read_table(spark, source, "documents")
    model = language.fit_languages(docs.filter(f"NOT {IS_HELD_OUT}"))
    return language.identify_languages(
        docs.select("doc_id", _held_out_column(), "text"), model
    )


def assign_shards(
    spark: SparkSession,
    source: str,
    regions: int = 2,
    racks_per_region: int = 3,
    shards_per_rack: int = 4,
) -> DataFrame:
    """Assign each document a shard and a slot, and report its shard after scaling out by one.

    Placement depends only on the id and the shard tree, recorded as ``key`` in the ``law`` column.
    The extra shard starts a new region, so documents never move between existing shards. ``size``
    includes 8 bytes for the id, and a null text counts as 0 bytes.
    """
    num_shards = regions * racks_per_region * shards_per_rack
    tree, expanded_tree = (
        sharding.build_uniform_tree(count, racks_per_region, shards_per_rack)
        for count in (num_shards, num_shards + 1)
    )
    records_df = read_table(spark, source, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    expanded_shard = sharding.shard_placement(F.col("doc_id"), expanded_tree)[
        "shard"
    ].alias("grown_shard")
    return sharding.assign_shards(records_df, tree).select(
        *records_df.columns, "shard", "slot", expanded_shard, "region", "rack"
    )


def count_tokens(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per document by greedy matching. The default vocabulary is in TOKENIZER_DIR."""
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    automaton = token_counts.build_automaton(read_pieces(vocabulary))
    return token_counts.count_tokens(_read_texts(spark, source), automaton)


def find_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, source), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(spans)) AS n_spans",
    )


def find_near_duplicates(
    spark: SparkSession, source: str, percent: int = near_duplicates.SIMILAR_PERCENT
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.find_near_duplicates(_read_texts(spark, source), percent)


def score_toxicity(
    spark: SparkSession, source: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train on the labels that are not held out, then score every document for toxicity."""
    docs = _read_texts(spark, source).select("doc_id", _held_out_column(), "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, source), threshold)


def remove_repeated_lines(
    spark: SparkSession, source: str, percent: int = lines.SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Remove from each document the near-duplicates of earlier lines in the corpus."""
    return lines.remove_repeated_lines(_read_texts(spark, source), percent)


def scan_licences(
    spark: SparkSession, source: str, catalogue: str | None = None
) -> DataFrame:
    """Scan each document for the built-in licences and any in the ``catalogue`` directory."""
    catalogue_df = licences.build_builtin_catalogue(spark)
    if catalogue:
        catalogue_df = catalogue_df.union(licences.read_catalogue(spark, catalogue))
    return licences.scan_licences(_read_texts(spark, source), catalogue_df)


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Build a Merkle tree for each document, for detecting and locating edits in later versions."""
    return fingerprints.fingerprint_documents(_read_texts(spark, source))


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _held_out_column() -> Column:
    return F.expr(IS_HELD_OUT).alias("held_out")
