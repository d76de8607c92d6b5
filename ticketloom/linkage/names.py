"""Fallback strategies for matching requester names to investors."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ticketloom.functions.names import given_name_first, strip_title
from ticketloom.functions.text import in_domains
from ticketloom.model.directory import (
    count_investors_by_name,
    shared_names,
    with_entity,
)
from ticketloom.model.terms import UNRESOLVED
from ticketloom.operators.edits import one_edit_pairs
from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.sources.scratch import written


def recover_staff_ticket_investors(
    tickets: DataFrame, investors: DataFrame, staff_domains: Iterable[str]
) -> DataFrame:
    """Match staff tickets by name after stripping titles and putting the given name first."""
    cleaned = (
        tickets.filter(in_domains("requester_email", staff_domains))
        .selectExpr("ticket_id", f"{strip_title('requester_name_norm')} AS bare_name")
        .selectExpr("ticket_id", f"{given_name_first('bare_name')} AS cleaned_name")
    )
    name_counts = count_investors_by_name(
        investors.filter("full_name_norm != ''")
    ).toDF("cleaned_name", "candidates", "investor_id")
    return join_lookup(
        cleaned, name_counts, ["cleaned_name"], spread_by="ticket_id"
    ).selectExpr(
        "ticket_id",
        "cleaned_name",
        "coalesce(candidates, 0) AS candidates",
        "investor_id",
    )


def disambiguate_namesakes(
    attributed: DataFrame, investors: DataFrame, entities: DataFrame
) -> DataFrame:
    """Resolve each ambiguous ticket whose name is unique within the partner on its label."""
    ambiguous = written(
        attributed.filter("is_ambiguous_match").selectExpr(
            "ticket_id", "partner_id", "lower(requester_name) AS full_name_norm"
        )
    )
    duplicate_names = shared_names(investors)
    investor_names = investors.select("investor_id", "full_name_norm", "entity_id")
    namesakes = join_lookup(
        investor_names, duplicate_names, ["full_name_norm"], "investor_id", how="inner"
    )
    counts_by_partner = count_investors_by_name(
        with_entity(namesakes, entities), "partner_id"
    )

    with_name_counts = join_lookup(
        ambiguous, duplicate_names, ["full_name_norm"], spread_by="ticket_id"
    )
    with_partner_counts = join_lookup(
        with_name_counts,
        counts_by_partner,
        ["full_name_norm", "partner_id"],
        "ticket_id",
        profile=ambiguous,
    )
    return with_partner_counts.selectExpr(
        "ticket_id",
        "partner_id",
        "namesakes",
        "coalesce(holders, 0) AS at_partner",
        "investor_id",
    )


def near_name_candidates(
    attributed: DataFrame, investors: DataFrame, only_sole: bool = False
) -> DataFrame:
    """Return every investor whose name is one edit away from the name on an unresolved ticket.

    Distinct names are compared, and only the matches are joined back to tickets and investors.
    With ``only_sole``, only names with exactly one candidate investor are joined back.
    """
    requester_col = "requester_name_norm"
    investor_col = "full_name_norm"
    unresolved = written(
        attributed.filter(f"requester_type = '{UNRESOLVED}'").selectExpr(
            "ticket_id", f"lower(requester_name) AS {requester_col}"
        )
    )
    fuzzy_matches = one_edit_pairs(
        unresolved.select(requester_col).distinct(),
        written(count_investors_by_name(investors).drop("investor_id")),
        requester_col,
        investor_col,
    )
    fuzzy_matches = written(
        fuzzy_matches.selectExpr(
            "*", f"sum(holders) OVER (PARTITION BY {requester_col}) AS candidates"
        )
    )
    if only_sole:
        fuzzy_matches = fuzzy_matches.filter("candidates = 1")
    return join_lookup(
        join_lookup(
            unresolved,
            fuzzy_matches,
            [requester_col],
            spread_by="ticket_id",
            how="inner",
        ),
        investors.select(investor_col, "investor_id"),
        [investor_col],
        spread_by="ticket_id",
        how="inner",
        repeats=LookupSkew(investors, spread_by="investor_id"),
    ).selectExpr("ticket_id", "investor_id", requester_col, investor_col, "candidates")
