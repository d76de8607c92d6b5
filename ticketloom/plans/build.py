"""Full refresh of the support model's warehouse tables."""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.snapshot import Snapshot
from ticketloom.model.tables import LAYERS, PARTNER_LABELS, RESOLVED
from ticketloom.operators.rows import union_by_name
from ticketloom.plans.together import parallel_map
from ticketloom.sources.warehouse import Warehouse


def build_model(
    snapshot: Snapshot, warehouse: Warehouse, last_layer: str = "mart"
) -> DataFrame:
    """Overwrite the model's tables layer by layer, and return their row and column counts.

    Each table is replaced atomically. An interrupted build leaves all tables readable, though
    some may be stale, and rerunning it brings all of them up to date.
    """
    layers = list(LAYERS)
    if last_layer not in layers:
        raise ValueError(
            f"unknown layer {last_layer!r}; choose one of {', '.join(layers)}"
        )
    sizes = []
    for layer in layers[: layers.index(last_layer) + 1]:
        tables = LAYERS[layer]
        stored_dfs = parallel_map(
            warehouse.spark, lambda table: snapshot.store(table, warehouse), tables
        )
        sizes += [
            _table_size(table.name, layer, df) for table, df in zip(tables, stored_dfs)
        ]
    return union_by_name(sizes)


def rebuild_after_labels(warehouse: Warehouse) -> Snapshot:
    """Rebuild the resolved tickets and marts using only the stored staging and label tables."""
    snapshot = Snapshot.stored(warehouse, [*LAYERS["staging"], PARTNER_LABELS])
    snapshot.store(RESOLVED, warehouse)
    parallel_map(
        warehouse.spark, lambda mart: snapshot.store(mart, warehouse), LAYERS["mart"]
    )
    return snapshot


def _table_size(table: str, layer: str, df: DataFrame) -> DataFrame:
    return df.agg(
        *aliased_columns(
            table_name=f"'{table}'",
            layer=f"'{layer}'",
            row_count="count(*)",
            column_count=str(len(df.columns)),
        )
    )
