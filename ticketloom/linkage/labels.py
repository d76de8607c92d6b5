"""Fuzzy matching of unrecognised partner labels, for maintaining the label rules."""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.labels import partners_by_name, with_canonical_name
from ticketloom.operators.joins import join_lookup


def suggest_label_partners(
    tickets: DataFrame, rules: DataFrame, max_distance: int
) -> DataFrame:
    """For each unrecognised label, suggest the rule whose keyword is closest to one of its words.

    Edit distance is computed only for keywords whose length is within ``max_distance`` of the
    word's length.
    """
    label_counts = tickets.groupBy("partner_label").agg(
        *aliased_columns(tickets="count(*)")
    )
    unrecognised = with_canonical_name(
        label_counts, rules, "partner_label", "partner_label"
    ).filter("partner_label IS NOT NULL AND canonical_partner_name IS NULL")
    # Add a null placeholder word so that labels with no suggestion stay in the output.
    words = "concat(array(string(NULL)), array_except(split(partner_label, ' '), array('')))"
    words_by_length = unrecognised.selectExpr(
        "partner_label", "tickets", f"explode({words}) AS word"
    ).selectExpr("*", "length(word) AS size")
    length_range = (
        f"sequence(length(keyword) - {max_distance}, length(keyword) + {max_distance})"
    )
    rules_by_length = rules.selectExpr("*", f"explode({length_range}) AS size")

    suggestion = "struct(distance, rule_id, keyword, canonical_partner_name)"
    return (
        join_lookup(
            words_by_length, rules_by_length, ["size"], spread_by="partner_label"
        )
        .selectExpr("*", f"levenshtein(word, keyword, {max_distance}) AS distance")
        .filter("word IS NULL OR distance >= 0")
        .groupBy("partner_label", "tickets")
        .agg(*aliased_columns(best=f"min(if(word IS NULL, NULL, {suggestion}))"))
        .selectExpr(
            "* EXCEPT (best)",
            "best.keyword",
            "best.canonical_partner_name",
            "best.distance",
        )
    )


def accept_suggestions(
    labels: DataFrame, suggestions: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return the label table with the suggestions applied to its unrecognised labels."""
    unrecognised = labels.filter("is_unrecognised_label")
    accepted = (
        suggestions.select("partner_label", "canonical_partner_name")
        .dropna()
        .join(unrecognised, "partner_label", "left_semi")
    )
    corrected = join_lookup(
        accepted,
        partners_by_name(partners),
        ["canonical_partner_name"],
        spread_by="partner_label",
    ).selectExpr("*", "false AS is_unrecognised_label")
    return labels.join(accepted, "partner_label", "left_anti").unionByName(corrected)
