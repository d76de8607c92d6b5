"""Resolve the free-text partner label of a ticket using ordered keyword rules.

The rule with the lowest ``rule_id`` whose keyword is a substring of the label determines the
partner. Keywords are matched literally.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import map_first_keyword
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import first_per_key

# Up to this many rules are inlined as one expression to avoid a shuffle. Larger sets use a join.
MAX_INLINE_RULES = 200


@dataclass(frozen=True)
class PartnerLabelResolver:
    """Resolves ticket labels to partners using keyword rules or a stored label table.

    Attributes:
        partners: maps each join key (``meaning``) to one or more ``label_partner_id`` values.
        rules: the rules that map a label to its join key. If None, the label itself is the key.
    """

    partners: DataFrame
    rules: DataFrame | None = None

    @classmethod
    def by_rules(cls, partners: DataFrame, rules: DataFrame) -> Self:
        """Build a resolver from keyword rules, which also handle previously unseen spellings."""
        return cls(
            partners_by_name(partners).toDF("meaning", "label_partner_id"), rules
        )

    @classmethod
    def by_table(cls, labels: DataFrame) -> Self:
        """Build a resolver from the output of ``normalise_partner_labels``, possibly edited."""
        return cls(
            labels.selectExpr(
                "partner_label AS meaning", "partner_id AS label_partner_id"
            )
        )

    def lowest(self) -> Self:
        """Keep the lowest partner id per label, with the match count in ``label_partners``."""
        aggregates = aliased_columns(
            label_partner_id="min(label_partner_id)", label_partners="count(*)"
        )
        return replace(self, partners=self.partners.groupBy("meaning").agg(*aggregates))

    def read(self, tickets: DataFrame, needed: str, spread_by: str) -> DataFrame:
        """Left-join tickets to each partner of their label, matching only where ``needed`` is true."""
        labelled = tickets.selectExpr(
            "*", f"if({needed}, partner_label, NULL) AS meaning"
        )
        if self.rules is not None:
            labelled = with_canonical_name(labelled, self.rules, "meaning", spread_by)
            labelled = labelled.selectExpr(
                *tickets.columns, "canonical_partner_name AS meaning"
            )
        return join_lookup(
            labelled, self.partners, ["meaning"], spread_by, profile=labelled
        )


def normalise_partner_labels(
    tickets: DataFrame, partners: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per distinct staged ticket label and partner matching its canonical name."""
    labels = tickets.select("partner_label").dropna().distinct()
    return join_lookup(
        with_canonical_name(labels, rules, "partner_label", spread_by="partner_label"),
        partners_by_name(partners),
        ["canonical_partner_name"],
        spread_by="partner_label",
    ).selectExpr(
        "partner_label",
        "canonical_partner_name",
        "partner_id",
        "canonical_partner_name IS NULL AS is_unrecognised_label",
    )


def partners_by_name(partners: DataFrame) -> DataFrame:
    """Return the staged partners keyed by canonical name, which may not be unique."""
    return partners.selectExpr("partner_name AS canonical_partner_name", "partner_id")


def with_canonical_name(
    df: DataFrame, rules: DataFrame, label: str, spread_by: str
) -> DataFrame:
    """Add ``canonical_partner_name`` for the column ``label``; null where no rule matches."""
    sorted_rules = rules.orderBy("rule_id").take(MAX_INLINE_RULES + 1)
    if len(sorted_rules) > MAX_INLINE_RULES:
        return join_lookup(
            df, _first_matching_rules(df, rules, label), [label], spread_by
        )
    names_by_keyword: dict[str, str] = {}
    for rule in sorted_rules:
        names_by_keyword.setdefault(rule.keyword, rule.canonical_partner_name)
    return df.selectExpr(
        "*", f"{map_first_keyword(label, names_by_keyword)} AS canonical_partner_name"
    )


def _first_matching_rules(df: DataFrame, rules: DataFrame, label: str) -> DataFrame:
    """Match any number of rules by joining them to each label's keyword-length substrings."""
    keyword_lengths = rules.agg(
        *aliased_columns(sizes="collect_set(length(keyword))")
    ).scalar()
    substrings = (
        df.select(label)
        .distinct()
        .withColumn("sizes", keyword_lengths)
        .selectExpr(label, "explode(sizes) AS size")
        .filter(f"size <= length({label})")
        .selectExpr("*", f"explode(sequence(1, length({label}) - size + 1)) AS start")
        .selectExpr(label, f"substring({label}, start, size) AS keyword")
    )
    deduplicated_rules = first_per_key(rules, ["keyword"], "rule_id")
    return (
        join_lookup(
            substrings, deduplicated_rules, ["keyword"], spread_by=label, how="inner"
        )
        .groupBy(label)
        .agg(
            *aliased_columns(
                canonical_partner_name="min_by(canonical_partner_name, rule_id)"
            )
        )
    )
