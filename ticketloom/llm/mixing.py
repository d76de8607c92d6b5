"""Weighted mixing of data sources, using only DataFrame functions.

Each source gets a word budget and is repeated for as many full epochs as the budget allows. The
remainder is filled with documents in pseudorandom hash order, truncating the last one so that every
source contributes exactly its budget.

Null text has no words, and a null source is treated as a separate source. Every row is a document,
even if its ID is null or duplicated. Empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.prefix_sums import PrefixSums
from ticketloom.llm.rows import ROW_HASH, pack_rows, unpack_rows, replace_text

WORD = r"[^\x20\x09-\x0D]+"

# Zero-width match between a word and the whitespace that follows it.
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with nulls last."""
    source_index = F.expr("row_number() OVER (ORDER BY source NULLS LAST)") - 1
    weight = F.array(*(F.lit(float(value)) for value in weights))[
        source_index % len(weights)
    ]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate ``share`` of all words by weight, returning ``source_size`` and ``target`` per source.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight (water-filling). Sources are sorted by how soon they reach their cap. Assuming that
    the first few are capped gives a candidate level of words per unit of weight for the rest. No
    candidate exceeds the true level and one equals it, so the maximum is used. The window
    processes only one row per source.

    Args:
        sizes: ``source`` and ``size`` columns, with any number of rows per source.
        weights: ``source`` and ``weight`` columns. Weights are summed per source, and a source
            without a positive weight is allocated nothing.
    """
    sources = (
        sizes.selectExpr("source", "size", "0D AS weight")
        .union(weights.selectExpr("source", "0L AS size", "double(weight)"))
        .groupBy("source")
        .agg(
            *aliased_columns(
                source_size="sum(size)", weight="greatest(sum(weight), 0D)"
            )
        )
        .selectExpr("*", f"if(weight > 0, source_size * {max_epochs}, 0) AS cap")
    )
    order_by = "ORDER BY try_divide(cap, weight), source"
    capped_total = f"sum(cap) OVER ({order_by} ROWS UNBOUNDED PRECEDING) - cap"
    uncapped_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    level = f"try_divide(sum(source_size) OVER () * {float(share)}D - ({capped_total}), {uncapped_weight})"
    return sources.selectExpr("*", f"{level} AS level").selectExpr(
        "source",
        "source_size",
        "least(double(cap), weight * max(level) OVER ()) AS target",
    )


def plan_mixture(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how much each document contributes to the mixture.

    ``doc_sizes`` has ``doc_id``, ``source`` and a ``size`` in any unit, where null counts as 0. The
    following columns are added or overwritten: ``source_size`` and ``target`` for the source;
    ``epochs``, the number of full copies; ``partial``, the size of one additional, truncated copy;
    and ``taken``, the total size of all copies.
    """
    plan = _build_mixture_plan(
        doc_sizes, F.col("size"), weights, share, max_epochs, seed
    )
    return unpack_rows(plan, "source_size", "target", "taken", "epochs", "partial")


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture by word count, with the same columns as ``docs``.

    Each sampled copy of a document is a row with the original ID. At most one row per source is
    truncated, at a word boundary. Documents without words contribute nothing and are dropped.
    """
    plan = _build_mixture_plan(docs, word_count(), weights, share, max_epochs, seed)
    copy_lengths = "array_append(array_repeat(size, int(epochs)), partial)"
    copies = plan.selectExpr("row", "size", f"explode({copy_lengths}) AS words").filter(
        "words > 0"
    )
    first_words = F.slice(F.split("row.text", _WORD_END), 1, F.col("words").cast("int"))
    return unpack_rows(
        replace_text(copies, F.expr("words < size"), F.array_join(first_words, ""))
    )


def _build_mixture_plan(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share cannot be negative, and at least one epoch is needed"
        )
    packed_docs = pack_rows(
        docs,
        source=F.col("source"),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id"),
    )
    prefix_sums = PrefixSums(packed_docs, group="source", key="draw", amount="size")
    sizes = prefix_sums.ranges.selectExpr("source", "amount AS size")
    targets = compute_source_targets(
        sizes, weights, share, max_epochs
    ).withColumnRenamed("source", "of")
    ranges = prefix_sums.ranges.join(targets, F.expr("source <=> of")).drop("of")
    return (
        prefix_sums.apply(ties=ROW_HASH, ranges=ranges)
        .selectExpr(
            "*", "bigint(round(target)) AS budget", "greatest(source_size, 1) AS epoch"
        )
        .selectExpr(
            "*",
            "budget DIV epoch AS epochs",
            "greatest(least(budget % epoch - before, size), 0) AS partial",
        )
        .selectExpr("*", "epochs * size + partial AS taken")
    )
