"""Spelling corrections for tags. The topic reports assume a clean tag vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.tags import explode_tags
from ticketloom.operators.edits import one_edit_pairs
from ticketloom.operators.rows import (
    first_per_key,
    union_by_name,
    with_global_aggregates,
)
from ticketloom.sources.scratch import written


def suggest_tag_corrections(tickets: DataFrame, min_share: float) -> DataFrame:
    """For each rare tag, suggest a frequent tag that differs from it by case or by one edit.

    A tag is frequent if it accounts for at least ``min_share`` of all non-empty tag occurrences.
    Case-only matches rank above one-edit matches, with ties going to the more frequent tag.
    ``suggestion`` is null if there is no match.
    """
    tags = explode_tags(tickets).filter("tag != ''")
    tag_counts = written(
        tags.groupBy("tag").agg(*aliased_columns(occurrences="count(*)"))
    )
    with_total = with_global_aggregates(tag_counts, total="sum(occurrences)")
    is_frequent = F.col("occurrences") / F.col("total") >= min_share
    rare_tags = with_total.filter(~is_frequent).selectExpr(
        "tag", "occurrences", "lower(tag) AS typed"
    )
    frequent_tags = with_total.filter(is_frequent).selectExpr(
        "tag AS suggestion", "occurrences AS volume", "lower(tag) AS known"
    )
    candidates = [
        rare_tags.join(frequent_tags, F.expr("typed = known")),
        one_edit_pairs(rare_tags, frequent_tags, "typed", "known"),
    ]
    best_matches = first_per_key(
        union_by_name(candidates), ["tag"], "typed != known, volume DESC, suggestion"
    )
    return rare_tags.drop("typed").join(
        best_matches.select("tag", "suggestion"), "tag", "left"
    )
