"""Jobs that load, build and maintain the tables of the warehouse ``target``.

Without a target, they use a new folder in the session's shared storage. Every job is safe to
rerun after an interruption.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketloom.defaults import STAFF_DOMAINS
from ticketloom.linkage.labels import accept_suggestions, suggest_label_partners
from ticketloom.model import tables
from ticketloom.model.as_raised import resolve_as_of_creation
from ticketloom.model.monthly import sort_by_month
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.staging import stage_tickets
from ticketloom.model.terms import STAFF
from ticketloom.plans import history, ingest
from ticketloom.plans.build import build_model, rebuild_after_labels
from ticketloom.plans.fed_table import FedTable, with_feed_applied
from ticketloom.plans.investor_refresh import RefreshedInvestorMart
from ticketloom.plans.monthly_refresh import IncrementalMonthlyMart
from ticketloom.plans.together import parallel_map
from ticketloom.sources import catalog
from ticketloom.sources.csv_records import rejected_records
from ticketloom.sources.parquet import read_source
from ticketloom.sources.schemas import EXPORT_TABLES, MODEL_INPUTS
from ticketloom.sources.warehouse import Warehouse


def build_support_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
    last_layer: str = "mart",
    one_row_per_ticket: bool = False,
) -> DataFrame:
    """Rebuild the eleven tables of the support model and return their sizes.

    All sources are validated first, so a missing table or column leaves the target unchanged.
    With ``one_row_per_ticket``, the marts count every ticket once instead of once per match.
    """
    raw_dfs = parallel_map(spark, partial(read_source, spark, source), MODEL_INPUTS)
    snapshot = Snapshot(dict(zip(MODEL_INPUTS, raw_dfs)).__getitem__, staff_domains)
    if one_row_per_ticket:
        snapshot.use("resolved", snapshot.attributed)
    return build_model(snapshot, Warehouse(spark, target), last_layer)


def build_named_tables(
    spark: SparkSession,
    sources: Sequence[str],
    namespace: str,
    target: str,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Build the model from catalog tables, publish it as views, and describe their columns.

    ``sources`` names the tickets, investors, entities, managers, partners, fund closes and label
    rules, in that order. The data is written to ``target``, and each of the eleven tables gets a
    view of the same name in ``namespace``. Nothing else in the catalog is modified.
    """
    if len(sources) != len(MODEL_INPUTS):
        raise ValueError(f"name one source for each of {', '.join(MODEL_INPUTS)}")
    raw_dfs = {
        table: catalog.read_catalog_table(spark, name, table)
        for table, name in zip(MODEL_INPUTS, sources)
    }
    warehouse = Warehouse(spark, target)
    table_names = [table.name for table in tables.ALL_TABLES]
    build_model(Snapshot(raw_dfs.__getitem__, staff_domains), warehouse)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    views = parallel_map(
        spark,
        lambda name: catalog.publish_view(warehouse, name, namespace),
        table_names,
    )
    return ingest.describe_columns(dict(zip(table_names, views)))


def profile_model_times(spark: SparkSession, target: str) -> DataFrame:
    """Profile nulls, distinct values and range for the stored model's timestamp and date columns."""
    warehouse = Warehouse(spark, target)
    return ingest.profile_times(
        {table.name: warehouse.read(table.name) for table in tables.ALL_TABLES}
    )


def rebuild_stored_model(spark: SparkSession, target: str) -> DataFrame:
    """Re-resolve the stored tickets against the stored label table, e.g. after a manual edit.

    The resolved tickets and the marts are overwritten. The result has one row per ticket.
    """
    return rebuild_after_labels(Warehouse(spark, target)).attributed


def rebuild_from_stored_labels(
    spark: SparkSession, source: str, target: str | None = None, max_distance: int = 2
) -> DataFrame:
    """Apply suggested matches for misspelt labels to the stored label table and rebuild the model.

    If ``target`` has no complete model, one is built from ``source`` first. Otherwise ``source``
    supplies only the label rules. The result has each ticket's current and previous partner.
    """
    warehouse = Warehouse(spark, target)
    if not all(warehouse.latest(table.name) for table in tables.ALL_TABLES):
        build_support_model(spark, source, warehouse.location)
    previous_snapshot = Snapshot.stored(warehouse, tables.ALL_TABLES)
    rules_df = read_source(spark, source, "label_rules")
    suggestions_df = suggest_label_partners(
        previous_snapshot.tickets, rules_df, max_distance
    )
    corrected_df = accept_suggestions(
        previous_snapshot.partner_labels, suggestions_df, previous_snapshot.partners
    )
    warehouse.replace(tables.PARTNER_LABELS.name, corrected_df)

    uses_label = f"requester_type = '{STAFF}' OR is_ambiguous_match"
    attributed_df = rebuild_stored_model(spark, warehouse.location)
    return (
        previous_snapshot.labels.lowest()
        .read(attributed_df, uses_label, spread_by="ticket_id")
        .selectExpr(
            "ticket_id",
            "partner_label",
            "requester_type",
            "investor_id",
            "rm_id",
            "is_ambiguous_match",
            "partner_id",
            f"if({uses_label}, label_partner_id, partner_id) AS previous_partner_id",
        )
    )


def build_model_from_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
) -> DataFrame:
    """Load the CSV exports and label rules in ``source``, and rebuild the model from them."""
    warehouse = Warehouse(spark, target)
    raw_dfs = ingest.load_csv_tables(source, MODEL_INPUTS, warehouse)
    return build_model(Snapshot(raw_dfs.__getitem__, staff_domains), warehouse)


def load_csv_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the six CSV exports in ``source`` into raw tables and profile their columns."""
    return ingest.profile_columns(
        ingest.load_csv_tables(source, EXPORT_TABLES, Warehouse(spark, target))
    )


def profile_sources(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, nulls, distinct values and characters in every column of the six sources."""
    return ingest.profile_columns(
        {table: read_source(spark, source, table) for table in EXPORT_TABLES}
    )


def validate_csv_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV records, each with its rejection reason."""
    rejected_df = rejected_records(read_source(spark, source, "csv_records"))
    return Warehouse(spark, target).replace("quarantine_csv_records", rejected_df)


def ingest_ticket_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse ticket CSV records into a typed table and quarantine the invalid ones."""
    records_df = read_source(spark, source, "csv_records")
    return ingest.ingest_records(records_df, "tickets", Warehouse(spark, target))


def ingest_close_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse fund close CSV records into a typed table and quarantine the invalid ones."""
    records_df = read_source(spark, source, "csv_records")
    return ingest.ingest_records(records_df, "fund_closes", Warehouse(spark, target))


def upsert_ticket_updates(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into the stored tickets, loading the snapshot on the first run."""
    table = FedTable(Warehouse(spark, target))
    if not table.note:
        table.start(read_source(spark, source, "tickets"))
    table.catch_up(source, batches)
    return table.read()


def refresh_monthly_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
    start_over: bool = False,
) -> DataFrame:
    """Apply the change feed to the stored monthly mart, resolving only the changed tickets.

    The first run builds the mart from the snapshot, and every run reloads the fund closes. Fails if
    the directory, rules or staff domains have changed, unless ``start_over`` forces a full rebuild.
    """
    mart = IncrementalMonthlyMart(Warehouse(spark, target), source, staff_domains)
    if start_over or not mart.is_built:
        mart.build()
    mart.tickets.catch_up(source)
    return sort_by_month(mart.refresh())


def refresh_investor_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staff_domains: Sequence[str] = STAFF_DOMAINS,
    start_over: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Apply all four change feeds to the stored investor mart, recomputing only affected investors.

    The first run builds the mart from the snapshot. Later runs fail if the partners, rules or
    staff domains have changed, unless ``start_over`` forces a full rebuild.
    """
    mart = RefreshedInvestorMart(Warehouse(spark, target), source, staff_domains)
    if start_over or not mart.is_built:
        mart.build()
    parallel_map(
        spark, lambda table: table.catch_up(source, batches), mart.copies.values()
    )
    return mart.refresh()


def attribute_tickets_as_raised(
    spark: SparkSession, source: str, staff_domains: Sequence[str] = STAFF_DOMAINS
) -> DataFrame:
    """Attribute each current ticket using the directory as of the ticket's creation time."""
    snapshot = Snapshot.read(spark, source, staff_domains)
    current_df = with_feed_applied(
        snapshot.raw("tickets"), snapshot.raw("ticket_updates")
    )
    return resolve_as_of_creation(
        stage_tickets(current_df), snapshot.raw, snapshot.labels, staff_domains
    )


def ticket_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store how long each ticket stayed in each status, with reopenings flagged."""
    intervals_df = history.ticket_status_history(
        read_source(spark, source, "ticket_updates")
    )
    return Warehouse(spark, target).replace("ticket_status_history", intervals_df)
