"""Match probabilities for tickets that exact matching does not link to an investor.

Implements probabilistic record linkage following Fellegi and Sunter (1969):

1. Each field (given name, surname and email address) agrees with an investor's fully, partially or
   not at all. Agreement rates for true matches are estimated from the exactly matched tickets.
2. A blocking rule (the ``clue`` column) specifies one comparison level per field. Its weight is the
   agreement rate among true matches divided by the rate among non-matches. A candidate accumulates
   the weights of all rules they satisfy, so a mismatched field leaves only the low-weight rules.
3. Candidates are also weighted by their ticket volume, whether the label matches their partner, and
   whether they had registered by the ticket's month. These weights are estimated the same way.
4. The requester may not be an investor at all. That prior is estimated by expectation maximisation,
   separately for staff and non-staff addresses.

Candidates with the same blocking key, partner and registration month are scored as a group. The
cost of a very common name is therefore bounded by partners times months, with no candidate dropped.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import month_of
from ticketloom.functions.expressions import case_when, aliased_columns
from ticketloom.functions.names import name_words
from ticketloom.model.directory import with_entity
from ticketloom.model.labels import with_canonical_name
from ticketloom.model.terms import INVESTOR, MANAGER, NAME_MATCH, STAFF
from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.operators.rows import first_per_key, union_by_name
from ticketloom.operators.sieves import (
    frequent_key_predicate,
    bloom_filter_predicate,
    prefilter_by_keys,
)
from ticketloom.sources.scratch import written

# Comparison levels per field, strictest first, each mapped to the expression that must match.
_COMPARISON_LEVELS = {
    "given": {
        "given": "if(length(given) > 1, given, NULL)",
        "initial": "left(given, 1)",
    },
    "surname": {
        "surname": "surname",
        "start_of_surname": "left(surname, 4)",
        "end_of_surname": "right(surname, 5)",
    },
    "address": {"address": "email", "mailbox": "mailbox"},
}
_LEVEL_EXPRESSIONS = {
    level: expr
    for levels in _COMPARISON_LEVELS.values()
    for level, expr in levels.items()
}


def _is_discriminative(
    given: str | None, surname: str | None, address: str | None
) -> bool:
    """Return whether agreement at these levels makes a candidate likelier than a random person."""
    return bool(address or surname == "surname" or (surname and given == "given"))


# Each rule has one comparison level per field, or None if the field need not match.
BLOCKING_RULES = [
    levels
    for levels in product(*([*levels, None] for levels in _COMPARISON_LEVELS.values()))
    if _is_discriminative(*levels)
]

_EM_ITERATIONS = 200


@dataclass(frozen=True)
class _AgreementRates:
    """Rates at which a ticket agrees with its true investor, and with a random one by chance."""

    label_agrees: float
    registered: float
    registered_by_chance: float


def learn_requester_linkage(
    attributed: DataFrame,
    investors: DataFrame,
    entities: DataFrame,
    partners: DataFrame,
    label_rules: DataFrame,
) -> DataFrame:
    """Return the most likely investor for each staff, ambiguous and unresolved ticket.

    The result has one row per ticket, with the best candidate's ``investor_id``, their
    ``match_probability``, their highest-weight blocking rule (``clue``), and the number of
    ``candidates`` satisfying that rule. A ticket with no match has 0 candidates and nulls for the
    rest.
    """
    tickets = _prepare_tickets(attributed, label_rules)
    known_links = written(
        tickets.where(f"requester_type = '{INVESTOR}'")
        .groupBy("investor_id", "label", "month")
        .agg(*aliased_columns(tickets="count(*)"))
    )
    investor_features = _prepare_investors(investors, entities, partners, known_links)
    unmatched_tickets = tickets.where("investor_id IS NULL")

    shares, name_match_count = _estimate_agreement_shares(tickets, investor_features)
    ticket_keys = written(_build_weighted_blocking_keys(unmatched_tickets, shares))
    query_columns = ["key", "label", "month"]
    groups = _group_candidates(investor_features, ticket_keys)
    rates = _estimate_agreement_rates(known_links, investor_features)
    ticket_keys = prefilter_by_keys(ticket_keys, groups.select("key"))
    scores = written(
        _score_candidates(
            ticket_keys.select(*query_columns).distinct(),
            groups,
            investor_features,
            rates,
        )
    )
    scored_keys = join_lookup(
        ticket_keys, scores, query_columns, spread_by="ticket_id", how="inner"
    )
    best_candidates = written(_select_best_candidates(scored_keys, investor_features))

    links = unmatched_tickets.select("ticket_id", "requester_type").join(
        best_candidates, "ticket_id", "left"
    )
    prior_odds = _learn_prior_odds(links, name_match_count)
    return links.selectExpr(
        "ticket_id",
        "requester_type",
        f"get(array{tuple('+'.join(filter(None, rule)) for rule in BLOCKING_RULES)}, clue) AS clue",
        "coalesce(candidates, 0) AS candidates",
        "investor_id",
        f"own_evidence / (evidence + 1 / {prior_odds}) AS match_probability",
    )


def _prepare_tickets(attributed: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Select the linkage columns for all non-manager tickets, both matched and unmatched.

    A null label or month becomes an empty string so that it can be used as a join key.
    """
    non_manager_tickets = attributed.where(f"requester_type != '{MANAGER}'")
    return written(
        with_canonical_name(
            non_manager_tickets, label_rules, "partner_label", spread_by="ticket_id"
        ).selectExpr(
            "ticket_id",
            "requester_type",
            "investor_id",
            "lower(requester_name) AS name",
            f"if(requester_type != '{STAFF}', requester_email, NULL) AS email",
            "coalesce(canonical_partner_name, '') AS label",
            f"coalesce(string({month_of('created_at')}), '') AS month",
        )
    )


def _prepare_investors(
    investors: DataFrame,
    entities: DataFrame,
    partners: DataFrame,
    known_links: DataFrame,
) -> DataFrame:
    """Return each investor with their partner name, registration month and prior ``weight``.

    ``person`` is a numeric surrogate key that sorts like ``investor_id`` but is much cheaper to
    shuffle.
    """
    with_partner = with_entity(
        investors, join_lookup(entities, partners, ["partner_id"], "entity_id")
    )
    ticket_counts = known_links.groupBy("investor_id").agg(
        *aliased_columns(tickets="sum(tickets)")
    )
    features = with_partner.join(ticket_counts, "investor_id", "left").selectExpr(
        "investor_id",
        "full_name_norm AS name",
        "email",
        "partner_name",
        f"string({month_of('created_at')}) AS joined",
        "coalesce(tickets, 0) + 1 AS weight",
    )
    sorted_features = features.orderBy("investor_id")
    return written(
        _with_comparison_values(
            sorted_features.selectExpr("*", "monotonically_increasing_id() AS person")
        )
    )


def _with_comparison_values(df: DataFrame) -> DataFrame:
    """Replace ``name`` and ``email`` with a ``parts`` struct of one nullable value per level."""
    other_columns = [column for column in df.columns if column not in ("name", "email")]
    mailbox = "regexp_replace(substring_index(email, '@', 1), '[0-9._-]', '')"
    struct_fields = ", ".join(
        f"{expr} AS {level}" for level, expr in _LEVEL_EXPRESSIONS.items()
    )
    return (
        df.selectExpr(*other_columns, "email", f"{name_words('name')} AS words")
        .selectExpr(
            *other_columns,
            "nullif(email, '') AS email",
            f"nullif({mailbox}, '') AS mailbox",
            "if(size(words) > 1, words[0], NULL) AS given",
            "try_element_at(words, -1) AS surname",
        )
        .selectExpr(*other_columns, f"struct({struct_fields}) AS parts")
    )


def _blocking_keys() -> str:
    """Build a SQL array with one hash of ``parts`` per blocking rule, null if any input is null."""
    rule_columns = [
        ", ".join(f"parts.{level}" for level in rule if level)
        for rule in BLOCKING_RULES
    ]
    keys = (
        f"if(concat({cols}) IS NULL, NULL, xxhash64({i}, {cols}))"
        for i, cols in enumerate(rule_columns)
    )
    return f"array({', '.join(keys)})"


def _estimate_agreement_shares(
    tickets: DataFrame, investor_features: DataFrame
) -> tuple[dict, int]:
    """Estimate, per field, the share of true matches by strictest agreeing level (or None).

    Name agreement is estimated from email matches and email agreement from name matches. Also
    returns the number of name matches. Add-one smoothing keeps every share above 0.
    """
    links = (
        tickets.where("investor_id IS NOT NULL")
        .groupBy("investor_id", "requester_type", "name", "email")
        .agg(*aliased_columns(tickets="count(*)"))
    )
    requester_features = written(_with_comparison_values(links)).withColumnRenamed(
        "parts", "typed"
    )
    best_level_exprs = {}
    for field, levels in _COMPARISON_LEVELS.items():
        training_type = NAME_MATCH if field == "address" else INVESTOR
        is_excluded = f"requester_type != '{training_type}' OR concat(typed.{field}, parts.{field}) IS NULL"
        agreements = [(level, f"typed.{level} = parts.{level}") for level in levels]
        best_level_exprs[field] = case_when([("", is_excluded), *agreements])
    linked_investors = prefilter_by_keys(
        investor_features, requester_features.select("investor_id")
    )
    patterns = (
        join_lookup(
            requester_features,
            linked_investors,
            ["investor_id"],
            spread_by="typed",
            how="inner",
        )
        .groupBy("requester_type", *aliased_columns(**best_level_exprs))
        .agg(*aliased_columns(tickets="sum(tickets)"))
        .collect()
    )

    def count_tickets(column: str, value: str | None) -> int:
        return sum(pattern.tickets for pattern in patterns if pattern[column] == value)

    shares = {}
    for field, levels in _COMPARISON_LEVELS.items():
        counts = {level: count_tickets(field, level) + 1 for level in (*levels, None)}
        shares[field] = {
            level: counts[level] / sum(counts.values()) for level in counts
        }
    return shares, count_tickets("requester_type", NAME_MATCH)


def _build_weighted_blocking_keys(tickets: DataFrame, shares: dict) -> DataFrame:
    """Return one row per ticket and blocking rule, with its ``key`` and ``share`` of true matches.

    Missing values do not count as disagreement. The share of an unavailable level, such as the
    given name when the ticket has only an initial, carries over to the next available level.
    """
    level_shares = {}
    for field, levels in shares.items():
        carryover = "0"
        for level, share in levels.items():
            level_shares[f"{field}_{level}"] = adjusted_share = (
                f"({share}D + {carryover})"
            )
            carryover = f"if(parts.{level} IS NULL, {adjusted_share}, 0)"
    rule_shares = (
        " * ".join(map("{}_{}".format, _COMPARISON_LEVELS, rule))
        for rule in BLOCKING_RULES
    )
    return (
        _with_comparison_values(
            tickets.select("ticket_id", "label", "month", "name", "email")
        )
        .select("*", *aliased_columns(**level_shares))
        .selectExpr("*", f"posexplode({_blocking_keys()}) AS (clue, key)")
        .where("key IS NOT NULL")
        .selectExpr("*", f"array({', '.join(rule_shares)})[clue] AS share")
        .select("ticket_id", "label", "month", "clue", "key", "share")
    )


def _group_candidates(
    investor_features: DataFrame, ticket_keys: DataFrame
) -> DataFrame:
    """Group investors who may match a ticket by blocking key, partner and registration month."""
    investor_keys = investor_features.selectExpr(
        "* EXCEPT (parts)", f"explode({_blocking_keys()}) AS key"
    )
    return written(
        investor_keys.where("key IS NOT NULL")
        .where(bloom_filter_predicate(investor_keys, ticket_keys.select("key")))
        .groupBy("key", "partner_name", "joined")
        .agg(
            *aliased_columns(
                members="count(*)",
                weight="sum(weight)",
                top_weight="max(weight)",
                top_id="min_by(person, struct(-weight, person))",
            )
        )
    )


def _estimate_agreement_rates(
    known_links: DataFrame, investor_features: DataFrame
) -> _AgreementRates:
    """Estimate agreement rates from known links, with add-one smoothing to avoid 0 and 1."""

    def smoothed_ratio(numerator: str, denominator: str) -> str:
        return f"(coalesce(sum({numerator}), 0) + 1) / (coalesce(sum({denominator}), 0) + 2)"

    def agreement_rate(condition: str, is_comparable: str) -> str:
        denominator = f"if({is_comparable} AND ({condition}) IS NOT NULL, tickets, 0)"
        return smoothed_ratio(
            f"if({is_comparable} AND {condition}, tickets, 0)", denominator
        )

    match_rates = known_links.join(
        prefilter_by_keys(investor_features, known_links.select("investor_id")),
        "investor_id",
    ).agg(
        *aliased_columns(
            label_agrees=agreement_rate("label = partner_name", "label != ''"),
            registered=agreement_rate("joined <= month", "month != ''"),
        )
    )
    registrations = investor_features.selectExpr("joined AS month", "1 AS joiners")
    chance_rate = (
        union_by_name([known_links.select("month", "tickets"), registrations])
        .where("month != ''")
        .groupBy("month")
        .agg(*aliased_columns(tickets="sum(tickets)", joiners="count(joiners)"))
        .selectExpr(
            "tickets",
            "try_divide(sum(joiners) OVER (ORDER BY month), sum(joiners) OVER ()) AS on_board",
        )
        .agg(
            *aliased_columns(registered=smoothed_ratio("tickets * on_board", "tickets"))
        )
    )
    return _AgreementRates(
        *match_rates.withColumn("by_chance", chance_rate.scalar()).first()
    )


def _score_candidates(
    queries: DataFrame,
    groups: DataFrame,
    investor_features: DataFrame,
    rates: _AgreementRates,
) -> DataFrame:
    """Compute the total candidate ``mass`` and the top candidate for each key, label and month.

    A candidate's mass is their prior weight times the likelihood ratios for the label and month.
    """
    partner_share = "(count(*) + 1) / (sum(count(*)) OVER () + 2)"
    label_priors = investor_features.groupBy(
        *aliased_columns(label="partner_name")
    ).agg(*aliased_columns(chance=partner_share))
    label_factor = f"""CASE WHEN chance IS NULL OR partner_name IS NULL THEN 1
        WHEN label = partner_name THEN {rates.label_agrees}D / chance
        ELSE {1 - rates.label_agrees}D / (1 - chance) END"""
    timing_factor = f"""CASE WHEN month = '' OR joined IS NULL THEN 1
        WHEN joined <= month THEN {rates.registered / rates.registered_by_chance}D
        ELSE {(1 - rates.registered) / (1 - rates.registered_by_chance)}D END"""
    queries_with_priors = written(
        join_lookup(queries, written(label_priors), ["label"], spread_by="key")
    )
    lookup_skew = LookupSkew(groups, spread_by="partner_name, joined")
    return (
        join_lookup(
            queries_with_priors,
            groups,
            ["key"],
            spread_by="label, month",
            how="inner",
            repeats=lookup_skew,
        )
        .selectExpr("*", f"{label_factor} * {timing_factor} AS factor")
        .groupBy(*queries.columns)
        .agg(
            *aliased_columns(
                candidates="sum(members)",
                mass="sum(weight * factor)",
                person="min_by(top_id, struct(-top_weight * factor, top_id))",
                own_mass="max(top_weight * factor)",
            )
        )
    )


def _select_best_candidates(
    scored_keys: DataFrame, investor_features: DataFrame
) -> DataFrame:
    """Return each ticket's best candidate, their ``own_evidence`` and the total ``evidence``.

    The top candidate of each blocking rule is shortlisted, then scored on every rule they satisfy.
    """
    investor_count, total_weight = investor_features.selectExpr(
        "count(*)", "coalesce(sum(weight), 1)"
    ).first()
    u_probability = f"(candidates - {_estimate_frequency_discounts(investor_features)}[clue]) / {max(investor_count, 1)}"
    matched_rules = "filter(clues, each -> array_contains(keys, each.key))"
    shortlist = written(
        scored_keys.selectExpr(
            "*", f"share / ({u_probability}) / {total_weight} AS worth"
        )
        .groupBy("ticket_id")
        .agg(
            *aliased_columns(
                evidence="sum(worth * mass)",
                clues="sort_array(collect_list(struct(worth, clue, candidates, key)))",
                nominees="collect_set(struct(person, own_mass))",
            )
        )
        .selectExpr("ticket_id", "evidence", "clues", "inline(nominees)")
    )
    shortlisted_investors = prefilter_by_keys(
        investor_features.where("investor_id IS NOT NULL"), shortlist.select("person")
    )
    scored = (
        join_lookup(
            shortlist,
            shortlisted_investors,
            ["person"],
            spread_by="ticket_id",
            how="inner",
        )
        .selectExpr("*", f"explode(array({_blocking_keys()})) AS keys")
        .selectExpr("*", f"{matched_rules} AS credited")
        .selectExpr(
            "ticket_id",
            "investor_id",
            "array_max(credited).clue AS clue",
            "array_max(credited).candidates AS candidates",
            "evidence",
            "own_mass * aggregate(credited.worth, 0D, (a, b) -> a + b) AS own_evidence",
        )
    )
    return first_per_key(scored, ["ticket_id"], "own_evidence DESC, investor_id")


def _estimate_frequency_discounts(investor_features: DataFrame) -> str:
    """Build a SQL array of per-rule candidate count discounts, used to estimate non-match rates.

    When few keys are shared, a single occurrence says little about a key's frequency among
    non-matches. Uses absolute discounting (Ney, Essen and Kneser, 1994), estimated from the number
    of keys that occur once and twice.
    """
    singleton_count = "(count_if(holders = 1) + 1)"
    doubleton_count = "(count_if(holders = 2) + 1)"

    # If an address or mailbox is unique, so is every blocking key that includes it.
    is_unique = {None: F.lit(False)}
    for level in _COMPARISON_LEVELS["address"]:
        is_shared = frequent_key_predicate(investor_features, f"parts.{level}", 1)
        is_unique[level] = F.lit(True) if is_shared is None else ~is_shared
    keys = (
        investor_features.withColumn(
            "is_sole", F.array(*(is_unique[address] for *_, address in BLOCKING_RULES))
        )
        .selectExpr("is_sole", f"posexplode({_blocking_keys()}) AS (clue, key)")
        .where("key IS NOT NULL")
    )
    key_counts = (
        keys.where("NOT is_sole[clue]")
        .groupBy("clue", "key")
        .agg(*aliased_columns(holders="count(*)"))
    )
    discounts = dict(
        union_by_name(
            [
                key_counts,
                keys.where("is_sole[clue]").selectExpr("clue", "1L AS holders"),
            ]
        )
        .groupBy("clue")
        .agg(
            *aliased_columns(
                discount=f"{singleton_count} / ({singleton_count} + 2 * {doubleton_count})"
            )
        )
        .collect()
    )
    return f"array({', '.join(f'{discounts.get(i, 0)}D' for i in range(len(BLOCKING_RULES)))})"


def _learn_prior_odds(links: DataFrame, name_match_count: int) -> str:
    """Build a SQL expression for the prior odds that a ticket belongs to any investor.

    Odds are estimated separately for staff tickets. The other unmatched tickets are those from
    personal addresses that name matching missed, so their estimate also includes the
    ``name_match_count`` tickets it did match. Only a histogram of the evidence, with log-scale bins
    of width 0.1, is collected to the driver.
    """
    is_staff = f"requester_type = '{STAFF}'"
    bins = aliased_columns(
        is_staff=is_staff, evidence="coalesce(exp(round(ln(evidence), 1)), 0)"
    )
    histogram = (
        links.groupBy(*bins)
        .agg(*aliased_columns(tickets="count(*)"))
        .toArrow()
        .to_pandas()
    )
    staff_odds, non_staff_odds = (
        _estimate_mixture_odds(
            segment.evidence.to_numpy(), segment.tickets.to_numpy(), known_match_count
        )
        for segment, known_match_count in [
            (histogram[histogram.is_staff], 0),
            (histogram[~histogram.is_staff], name_match_count),
        ]
    )
    return f"if({is_staff}, {staff_odds}D, {non_staff_odds}D)"


def _estimate_mixture_odds(
    evidence: np.ndarray, ticket_counts: np.ndarray, known_match_count: int
) -> float:
    """Estimate match odds by EM from the evidence and known matches, with add-one smoothing."""
    odds = 1.0
    for _ in range(_EM_ITERATIONS):
        expected_matches = float(
            ticket_counts @ (odds * evidence / (1 + odds * evidence))
        )
        odds = (expected_matches + known_match_count + 1) / (
            float(ticket_counts.sum()) - expected_matches + 1
        )
    return odds
