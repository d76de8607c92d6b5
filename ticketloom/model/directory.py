"""Lookup tables for resolving the requester of a ticket.

All joins between investors, entities and managers happen here, on the smaller tables, so that
tickets need only one lookup by email and one by name.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import in_domains
from ticketloom.model.labels import PartnerLabelResolver
from ticketloom.model.terms import INVESTOR, MANAGER, STAFF
from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.operators.rows import first_per_key, union_by_name
from ticketloom.operators.sieves import prefilter_by_keys
from ticketloom.sources.scratch import written

# The id columns that a ticket inherits from its matched investor.
INVESTOR_IDS = ("investor_id", "entity_id", "partner_id", "relationship_manager_id")


def with_entity(investors: DataFrame, entities: DataFrame) -> DataFrame:
    """Left-join investors to their entities; ``has_entity`` is null if there is no match."""
    entity_lookup = entities.selectExpr("*", "true AS has_entity")
    return join_lookup(investors, entity_lookup, ["entity_id"], spread_by="investor_id")


def count_investors_by_name(investors: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the ``holders`` of each normalised name, with ``investor_id`` if there is only one."""
    return investors.groupBy("full_name_norm", *extra_keys).agg(
        *aliased_columns(
            holders="count(*)", investor_id="if(count(*) = 1, min(investor_id), NULL)"
        )
    )


def shared_names(investors: DataFrame) -> DataFrame:
    """Return the names shared by multiple investors, with their count in ``namesakes``.

    The result is materialised so that the join planner knows how small it is.
    """
    counts = investors.groupBy("full_name_norm").agg(
        *aliased_columns(namesakes="count(*)")
    )
    return written(counts.filter("namesakes > 1"))


@dataclass(frozen=True)
class RequesterDirectory:
    """The lookup tables used to match tickets to requesters.

    Attributes:
        emails: one row per registered ``requester_email`` and match, representing ``holders``
            people. An investor without an entity has a null ``requester_type``: the address
            does not resolve the requester, but still prevents a name match.
        names: one row per normalised investor name, with the number of ``namesakes`` and, where
            that is 1, the investor's ids.
        repeats: skew handling for ``emails``, set while the rows per address are unbounded.
        labels: the partner label resolver. If None, labels are not used to assign partners.
        of_investor, of_manager: the columns that a ticket inherits from its requester.
        entries: the source rows of both lookups, if built directly from the staged tables.
    """

    emails: DataFrame
    names: DataFrame
    staff_domains: tuple[str, ...]
    repeats: LookupSkew | None = None
    labels: PartnerLabelResolver | None = None
    of_investor: tuple[str, ...] = INVESTOR_IDS
    of_manager: tuple[str, ...] = ("rm_id",)
    entries: DataFrame | None = None

    @classmethod
    def of(
        cls,
        investors: DataFrame,
        entities: DataFrame,
        managers: DataFrame,
        staff_domains: Iterable[str],
        extra_investor_cols: Iterable[str] = (),
        extra_manager_cols: Iterable[str] = (),
    ) -> Self:
        """Build the lookups from staged tables. Tickets inherit the ids and any extra columns."""
        domains = tuple(staff_domains)
        investor_cols = (*INVESTOR_IDS, *extra_investor_cols)
        manager_cols = ("rm_id", *extra_manager_cols)
        # inline() makes both lookups read the same columns from the join, so its shuffles are reused.
        shared_cols = "investor_id, email, full_name_norm, has_entity"
        enriched_investors = with_entity(investors, entities).selectExpr(
            f"* EXCEPT ({shared_cols})", f"inline(array(struct({shared_cols})))"
        )
        type_expr = f"if(has_entity, '{INVESTOR}', NULL) AS requester_type"
        addresses = investors.select("email").union(managers.select("email"))
        matches = [
            enriched_investors.selectExpr(
                "email", "full_name_norm", type_expr, *investor_cols
            ),
            managers.selectExpr(
                "email", f"'{MANAGER}' AS requester_type", "partner_id", *manager_cols
            ),
            addresses.filter(in_domains("email", domains))
            .distinct()
            .selectExpr("email", f"'{STAFF}' AS requester_type"),
        ]
        entries = union_by_name(matches).selectExpr(
            "email AS requester_email",
            "requester_type",
            *manager_cols,
            *investor_cols,
            "1L AS holders",
            "full_name_norm",
        )
        emails = entries.drop("full_name_norm")
        names = _aggregate_by_name(enriched_investors, investor_cols)
        skew = LookupSkew(
            addresses.toDF("requester_email"), spread_by="investor_id, rm_id"
        )
        return cls(
            emails, names, domains, skew, None, investor_cols, manager_cols, entries
        )

    def stored(self) -> Self:
        """Materialise the matches for reuse across several batches of tickets."""
        if self.entries is None:
            return replace(self, emails=written(self.emails), names=written(self.names))
        entries = written(self.entries)
        emails = entries.drop("full_name_norm")
        names = _aggregate_by_name(entries, self.of_investor)
        return replace(self, emails=emails, names=names, entries=entries)

    def narrowed_to(self, tickets: DataFrame) -> Self:
        """Prefilter the lookups, dropping most emails and names not in the staged ``tickets``."""
        emails = prefilter_by_keys(self.emails, tickets.select("requester_email"))
        names = prefilter_by_keys(
            self.names, tickets.selectExpr("requester_name_norm AS full_name_norm")
        )
        return replace(self, emails=emails, names=names, entries=None)

    def with_labels(self, label_resolver: PartnerLabelResolver) -> Self:
        """Fall back to a ticket's partner label when its sender does not determine the partner."""
        return replace(self, labels=label_resolver)

    def best_matches(self) -> Self:
        """Keep one match per key, ranked investor, manager, staff, with ties going to the lowest id."""
        order = "requester_type IS NULL, investor_id NULLS LAST, rm_id NULLS LAST"
        emails = first_per_key(self.emails, ["requester_email"], order)
        label_resolver = self.labels and self.labels.lowest()
        return replace(
            self, emails=emails, labels=label_resolver, repeats=None, entries=None
        )

    def per_partner(self) -> Self:
        """Pre-aggregate the email lookup by address, requester type and partner.

        This preserves per-partner totals while avoiding join fan-out on addresses with many
        holders. The ids of the individual holders become null.
        """
        null_cols = [
            name
            for name in (*self.of_manager, *self.of_investor)
            if name != "partner_id"
        ]
        emails = self.emails.groupBy(
            "requester_email", "requester_type", "partner_id"
        ).agg(
            *aliased_columns(
                holders="sum(holders)",
                **dict.fromkeys(null_cols, "CAST(NULL AS STRING)"),
            )
        )
        return replace(self, emails=emails, repeats=None, entries=None)


def _aggregate_by_name(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    unique_match_exprs = {
        f"named_{col}": f"if(count(*) = 1, min({col}), NULL)" for col in columns
    }
    return df.groupBy("full_name_norm").agg(
        *aliased_columns(namesakes="count(*)", **unique_match_exprs)
    )
