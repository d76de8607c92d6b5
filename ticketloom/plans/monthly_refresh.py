"""Incremental refresh of the stored monthly mart, resolving only changed tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.model import monthly
from ticketloom.model.directory import RequesterDirectory
from ticketloom.model.requesters import resolve_with_match_counts
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.staging import stage_tickets
from ticketloom.model.tables import MONTHLY_MART
from ticketloom.operators.rows import union_by_name
from ticketloom.plans.fed_table import FedTable
from ticketloom.plans.premises import Premises
from ticketloom.plans.together import parallel_map
from ticketloom.sources.scratch import written
from ticketloom.sources.warehouse import CommitMetadata, Warehouse

_LOAD_SUMS_TABLE = "refresh_load_sums"
_DIRECTORY_TABLES = ("investors", "entities", "managers", "partners", "label_rules")


class IncrementalMonthlyMart:
    """An incrementally maintained monthly mart over the raw tables in ``source``.

    The stored state is the current tickets, additive load sums for each group, and the directory
    used to compute them. A refresh subtracts the previous versions of changed tickets from the
    sums and adds the new versions. The sums' commit metadata records which tickets version they
    reflect, so an interrupted or repeated refresh never double-counts.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        staff_domains: Sequence[str] = STAFF_DOMAINS,
    ):
        self.warehouse = warehouse
        self.tickets = FedTable(warehouse, prefix="refresh", unused=("subject", "tags"))
        self._snapshot = Snapshot.read(warehouse.spark, source, staff_domains)
        self._premises = Premises(
            warehouse.spark, source, _DIRECTORY_TABLES, staff_domains
        )

    @property
    def is_built(self) -> bool:
        """Whether the sums exist and derive from the same snapshot as the stored tickets."""
        return self.tickets.stems_from(
            self.warehouse.note(_LOAD_SUMS_TABLE).get("tickets_version")
        )

    def build(self) -> DataFrame:
        """Build the full mart from the snapshot. Rerun when the directory or the rules change."""
        dependency_metadata = self._premises.record()
        self.tickets.start(self._snapshot.raw("tickets"))
        directory = self._snapshot.people.per_partner()
        lookup_dfs = {
            "refresh_emails": directory.emails,
            "refresh_names": directory.names,
        }
        parallel_map(
            self.warehouse.spark,
            lambda item: self.warehouse.replace(*item),
            lookup_dfs.items(),
        )
        matches_df = resolve_with_match_counts(
            self._snapshot.tickets, self._directory()
        )
        self._store_sums(monthly.aggregate_load_sums(matches_df), dependency_metadata)
        return self._publish()

    def refresh(self) -> DataFrame:
        """Apply the changes merged into ``tickets`` and the current closes, and return the mart.

        Raises:
            StalePremises: if the directory, the rules or the staff domains have changed.
        """
        metadata = self.warehouse.note(_LOAD_SUMS_TABLE)
        dependency_metadata = self._premises.confirm(metadata)
        if self.tickets.stored.version_number > metadata["tickets_version"]:
            changes_df = self._signed_changes(since=metadata["tickets_version"])
            matches_df = resolve_with_match_counts(changes_df, self._directory())
            signed_df = matches_df.selectExpr(
                "* EXCEPT (copies)", "copies * sign AS copies"
            )
            sums_df = monthly.merge_load_sums(
                self.warehouse.read(_LOAD_SUMS_TABLE),
                monthly.aggregate_load_sums(signed_df),
            )
            self._store_sums(sums_df, dependency_metadata)
        return self._publish()

    def _signed_changes(self, since: int) -> DataFrame:
        """Stage the changed tickets, with ``sign`` -1 for old versions and 1 for new versions."""
        signed_dfs = [
            stage_tickets(tickets_df).selectExpr("*", f"{sign} AS sign")
            for sign, tickets_df in zip((-1, 1), self.tickets.changes_since(since))
        ]
        return written(union_by_name(signed_dfs))

    def _directory(self) -> RequesterDirectory:
        emails_df, names_df = map(
            self.warehouse.read, ("refresh_emails", "refresh_names")
        )
        return RequesterDirectory(
            emails_df,
            names_df,
            self._snapshot.staff_domains,
            labels=self._snapshot.labels,
        )

    def _store_sums(
        self, sums_df: DataFrame, dependency_metadata: CommitMetadata
    ) -> None:
        metadata = {
            **dependency_metadata,
            "tickets_version": self.tickets.stored.version_number,
        }
        self.warehouse.replace(_LOAD_SUMS_TABLE, sums_df, metadata)

    def _publish(self) -> DataFrame:
        """Rewrite the whole mart from the sums, since any change can shift the threshold."""
        mart_df = monthly.ticket_volume_vs_closes(
            monthly.load_from_sums(self.warehouse.read(_LOAD_SUMS_TABLE)),
            self._snapshot.close_activity,
            self._snapshot.partners,
        )
        return self.warehouse.replace(MONTHLY_MART.name, mart_df)
