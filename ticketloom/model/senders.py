"""Per-investor aggregates that avoid a many-to-many join between tickets and people.

One email address can map to many investors and many tickets. Tickets are therefore pre-aggregated
by sender and then by contact (a registered email, or the requester name for personal emails).
Only those aggregates are joined to investors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketloom.functions.clock import hour_boundaries_between
from ticketloom.functions.expressions import aliased_columns
from ticketloom.functions.text import in_domains
from ticketloom.model.directory import count_investors_by_name, with_entity
from ticketloom.model.labels import PartnerLabelResolver
from ticketloom.model.measures import MergeableAggregates, with_row_weights
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name
from ticketloom.sources.scratch import written

_CONTACT_KEYS = ["is_private", "contact"]


class SenderAggregator:
    """Aggregates staged ``tickets`` as if their requesters had already been resolved."""

    def __init__(
        self,
        tickets: DataFrame,
        investors: DataFrame,
        managers: DataFrame,
        labels: PartnerLabelResolver,
        staff_domains: Sequence[str],
    ):
        hours_expr = f"{hour_boundaries_between('created_at', 'resolved_at')} AS resolution_hours"
        self.tickets = with_row_weights(tickets).selectExpr("*", hours_expr)
        self._investors = investors
        self._managers = managers
        self._labels = labels
        self._addresses = investors.select("email").union(managers.select("email"))
        self._is_staff = in_domains("requester_email", staff_domains)

    def per_investor(
        self, df: DataFrame, group_keys: list[str], aggregates: MergeableAggregates
    ) -> DataFrame:
        """Aggregate ``df``, derived from the tickets, by ``investor_id`` and ``group_keys``.

        Results are valid only for investors whose entity exists. The caller must drop the rest.
        """
        by_contact = self._per_sender(df, group_keys, aggregates).groupBy(
            *_CONTACT_KEYS, *group_keys
        )
        contact_totals = by_contact.agg(
            *aggregates.of_parts(weight="if(is_private, label_partners, 1)")
        )
        matches = self._reached(
            self._investors_by_contact(self._investors), contact_totals
        )
        attributed = matches.filter("investor_id IS NOT NULL")
        return attributed.groupBy("investor_id", *group_keys).agg(
            *aggregates.of_parts()
        )

    def volumes(
        self, df: DataFrame, group_keys: list[str], entities: DataFrame
    ) -> DataFrame:
        """Count resolved rows (``occurrences``), tickets and investors by ``group_keys``.

        ``is_first`` must be true for exactly one row per ticket in each group.
        """
        aggregates = MergeableAggregates(
            {"rows": "count(*)", "tickets": "count_if(is_first)"}
        )
        contact_totals = written(
            self._per_sender(df, group_keys, aggregates)
            .groupBy(*_CONTACT_KEYS, "is_staff", *group_keys)
            .agg(
                *aggregates.of_parts(),
                *aliased_columns(per_label="sum(rows * label_partners)"),
            )
        )
        valid_investors = with_entity(self._investors, entities).filter("has_entity")
        manager_contacts = (
            self._managers.groupBy("email").count().selectExpr("false", "*", "NULL")
        )
        contacts = self._investors_by_contact(valid_investors).union(manager_contacts)
        matches = union_by_name(
            [
                self._reached(contacts, contact_totals).selectExpr(
                    "*", "holders * if(is_private, per_label, rows) AS occurrences"
                ),
                contact_totals.filter("is_staff").selectExpr(
                    "*", "per_label AS occurrences"
                ),
            ]
        )
        # Use grouping sets to aggregate by contact and by investor in a single pass.
        grouping_sets = [[*group_keys, *_CONTACT_KEYS], [*group_keys, "investor_id"]]
        return (
            matches.groupingSets(
                grouping_sets, *group_keys, *_CONTACT_KEYS, "investor_id"
            )
            .agg(
                *aliased_columns(occurrences="sum(occurrences)", tickets="max(tickets)")
            )
            .groupBy(*group_keys)
            .agg(
                *aliased_columns(
                    occurrences="sum(occurrences) FILTER (WHERE contact IS NOT NULL)",
                    tickets="sum(tickets) FILTER (WHERE contact IS NOT NULL)",
                    investors="count(investor_id)",
                )
            )
        )

    def _per_sender(
        self, df: DataFrame, group_keys: list[str], aggregates: MergeableAggregates
    ) -> DataFrame:
        """Aggregate by email, name and label, then add the contact keys and ``label_partners``."""
        spread_by = "requester_name_norm, partner_label"
        senders = (
            df.filter("requester_email IS NOT NULL")
            .groupBy(
                "requester_email", "requester_name_norm", "partner_label", *group_keys
            )
            .agg(*aggregates.of_tickets())
        )
        addresses = self._addresses.distinct()
        registered = addresses.selectExpr(
            "email AS requester_email", "true AS is_known"
        )
        classified = join_lookup(
            senders, registered, ["requester_email"], spread_by, profile=self.tickets
        ).selectExpr("*", f"{self._is_staff} AS is_staff")
        labelled = self._labels.lowest().read(
            classified, "is_known IS NULL OR is_staff", spread_by
        )
        is_private = "is_known IS NULL AND NOT is_staff"
        return labelled.fillna(1, ["label_partners"]).selectExpr(
            "*",
            f"{is_private} AS is_private",
            f"if({is_private}, requester_name_norm, requester_email) AS contact",
        )

    def _reached(self, contacts: DataFrame, contact_totals: DataFrame) -> DataFrame:
        """Join contacts to their totals. Only email keys can repeat enough to cause skew."""
        skew_profile = self._addresses.selectExpr("false", "email").toDF(*_CONTACT_KEYS)
        return join_lookup(
            contacts,
            contact_totals,
            _CONTACT_KEYS,
            "investor_id",
            how="inner",
            profile=skew_profile,
        )

    def _investors_by_contact(self, investor_emails: DataFrame) -> DataFrame:
        """Return one row per investor email and per name. Shared names have no ``investor_id``."""
        addresses = investor_emails.selectExpr("false", "email", "1L", "investor_id")
        names = count_investors_by_name(self._investors).selectExpr("true", "*")
        return addresses.union(names).toDF(*_CONTACT_KEYS, "holders", "investor_id")


class ResolvedTicketAggregator:
    """Computes the same aggregates as ``SenderAggregator`` from already resolved ``tickets``."""

    def __init__(self, resolved: DataFrame):
        self.tickets = with_row_weights(resolved)

    def per_investor(
        self, df: DataFrame, group_keys: list[str], aggregates: MergeableAggregates
    ) -> DataFrame:
        """See ``SenderAggregator.per_investor``."""
        return (
            df.filter("investor_resolved")
            .groupBy("investor_id", *group_keys)
            .agg(*aggregates.of_tickets())
        )

    def volumes(
        self, df: DataFrame, group_keys: list[str], entities: DataFrame
    ) -> DataFrame:
        """See ``SenderAggregator.volumes``. ``entities`` is unused, as resolution applied it."""
        return df.groupBy(*group_keys).agg(
            *aliased_columns(
                occurrences="sum(copies)",
                tickets="count(DISTINCT ticket_id)",
                investors="count(DISTINCT investor_id)",
            )
        )
