"""The full model over one set of raw tables, with each part built lazily on first access."""

from collections.abc import Callable, Iterable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.model import monthly, requesters, staging, summaries, tables, tags
from ticketloom.model.directory import RequesterDirectory
from ticketloom.model.labels import PartnerLabelResolver, normalise_partner_labels
from ticketloom.model.senders import ResolvedTicketAggregator, SenderAggregator
from ticketloom.sources.parquet import has_source, read_source
from ticketloom.sources.warehouse import Warehouse


class Snapshot:
    """Wires the model's transformations together. ``raw`` loads a source table by name."""

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        staff_domains: Iterable[str] = STAFF_DOMAINS,
    ):
        self.raw = raw
        self.staff_domains = tuple(staff_domains)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        staff_domains: Iterable[str] = STAFF_DOMAINS,
    ) -> Self:
        """Load a snapshot from the raw Parquet tables or the stored model at ``source``.

        A stored model serves its eleven tables as they were built and ignores ``staff_domains``.
        It includes neither the raw tables nor the label rules, so any part that depends on them
        fails.
        """
        warehouse = Warehouse(spark, source)
        if warehouse.latest(tables.RESOLVED.name) and not has_source(
            spark, source, "tickets"
        ):
            return cls.stored(warehouse, tables.ALL_TABLES)
        return cls(partial(read_source, spark, source), staff_domains)

    @classmethod
    def stored(
        cls, warehouse: Warehouse, reused_tables: Iterable[tables.ModelTable]
    ) -> Self:
        """Build a snapshot from a stored model's ``reused_tables`` and staff domains."""
        domains = warehouse.note(tables.RESOLVED.name).get(
            "staff_domains", STAFF_DOMAINS
        )
        snapshot = cls(
            partial(read_source, warehouse.spark, warehouse.location), domains
        )
        for table in reused_tables:
            snapshot.use(table.part, warehouse.read(table.name))
        snapshot.labels = PartnerLabelResolver.by_table(snapshot.partner_labels)
        return snapshot

    def store(self, table: tables.ModelTable, warehouse: Warehouse) -> DataFrame:
        """Overwrite a model table and use the stored copy for downstream steps."""
        metadata = {"staff_domains": self.staff_domains}
        df = getattr(self, table.part)
        if table.clustered_by:
            df = df.sortWithinPartitions(*table.clustered_by)
        stored = warehouse.replace(table.name, df, metadata)
        self.use(table.part, stored)
        return stored

    def use(self, part: str, stored: DataFrame) -> None:
        """Override ``part`` with a stored copy so that parts built later do not recompute it."""
        setattr(self, part, stored)
        if part == "resolved":
            self.partner_matches, self.senders = stored, ResolvedTicketAggregator(
                stored
            )

    @cached_property
    def tickets(self) -> DataFrame:
        return staging.stage_tickets(self.raw("tickets"))

    @cached_property
    def investors(self) -> DataFrame:
        return staging.stage_investors(self.raw("investors"))

    @cached_property
    def entities(self) -> DataFrame:
        return staging.stage_entities(self.raw("entities"))

    @cached_property
    def managers(self) -> DataFrame:
        return staging.stage_managers(self.raw("managers"))

    @cached_property
    def partners(self) -> DataFrame:
        return staging.stage_partners(self.raw("partners"))

    @cached_property
    def closes(self) -> DataFrame:
        return staging.stage_closes(self.raw("fund_closes"))

    @cached_property
    def label_rules(self) -> DataFrame:
        return self.raw("label_rules")

    @cached_property
    def partner_labels(self) -> DataFrame:
        return normalise_partner_labels(self.tickets, self.partners, self.label_rules)

    @cached_property
    def people(self) -> RequesterDirectory:
        return RequesterDirectory.of(
            self.investors, self.entities, self.managers, self.staff_domains
        )

    @cached_property
    def labels(self) -> PartnerLabelResolver:
        return PartnerLabelResolver.by_rules(self.partners, self.label_rules)

    @cached_property
    def directory(self) -> RequesterDirectory:
        return self.people.with_labels(self.labels)

    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved tickets, with one row per ticket and requester match."""
        return requesters.resolve_requesters(self.tickets, self.directory)

    @cached_property
    def senders(self) -> SenderAggregator | ResolvedTicketAggregator:
        """Per-investor aggregator that avoids joining individual tickets to people."""
        return SenderAggregator(
            self.tickets, self.investors, self.managers, self.labels, self.staff_domains
        )

    @cached_property
    def partner_matches(self) -> DataFrame:
        """Ticket matches for per-partner aggregation, which does not need individual requesters."""
        return requesters.resolve_with_match_counts(
            self.tickets, self.directory.per_partner()
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """Exactly one row per ticket, with its best requester match if any."""
        return requesters.resolve_one_per_ticket(self.tickets, self.directory)

    @cached_property
    def identified(self) -> DataFrame:
        """Like ``attributed``, but without partner label resolution, for requester analysis."""
        return requesters.resolve_one_per_ticket(self.tickets, self.people)

    @cached_property
    def investor_profiles(self) -> DataFrame:
        return summaries.investor_profiles(
            self.investors, self.entities, self.partners, self.managers
        )

    @cached_property
    def investor_summary(self) -> DataFrame:
        return summaries.investor_support_summary(self.senders, self.investor_profiles)

    @cached_property
    def ticket_load(self) -> DataFrame:
        return monthly.monthly_ticket_load(self.partner_matches)

    @cached_property
    def close_activity(self) -> DataFrame:
        return monthly.monthly_close_activity(self.closes)

    @cached_property
    def monthly_mart(self) -> DataFrame:
        return monthly.ticket_volume_vs_closes(
            self.ticket_load, self.close_activity, self.partners
        )

    @cached_property
    def tag_mart(self) -> DataFrame:
        if isinstance(self.senders, ResolvedTicketAggregator):
            enriched = tags.with_requester_details(
                self.resolved, self.investors, self.managers
            )
        else:
            directory_args = (
                self.investors,
                self.entities,
                self.managers,
                self.staff_domains,
            )
            directory = RequesterDirectory.of(
                *directory_args, tags.INVESTOR_DETAILS, tags.MANAGER_DETAILS
            )
            enriched = requesters.resolve_requesters(
                self.tickets, directory.with_labels(self.labels)
            )
        return tags.ticket_tags(enriched, self.partners)
