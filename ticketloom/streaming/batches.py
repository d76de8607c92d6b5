"""Exactly-once writes of streaming micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketloom.sources.warehouse import CommitMetadata, Warehouse

# Streams accept arbitrarily late tickets, so their state must be able to spill to disk. State store
# settings already configured on the session take precedence.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TableStream:
    """A stream of ``rows`` that maintains a table through ``apply(batch_df, metadata)``.

    Spark replays the last micro-batch after a failure. ``apply`` commits the metadata to ``table``
    atomically with the data, so the stored batch ID reliably shows whether a batch was committed.
    """

    rows: DataFrame
    warehouse: Warehouse
    table: str
    apply: Callable[[DataFrame, CommitMetadata], None]
    output_mode: str = "append"

    def run(self, trigger_interval: str | None = None) -> None:
        """Process available data and stop, or keep running at an interval such as "1 minute"."""
        query = self._start(
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.warehouse.latest(self.table):
            self.apply(self._no_rows(), {})

    def _start(self, trigger: dict) -> StreamingQuery:
        """Start the query, then restore the session config; the query keeps its own copy."""
        conf = self.warehouse.spark.conf
        unset_keys = [
            key for key in _ROCKSDB_STATE_STORE_CONF if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
        try:
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    f"{self.warehouse.location}/{self.table}/checkpoint",
                )
                .foreachBatch(self._apply_once)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = self.warehouse.note(self.table).get("batch_id", -1)
        if batch_id > last_committed_id:
            self.apply(batch_df, {"batch_id": batch_id})
        elif batch_id == last_committed_id:
            # Spark only commits the stream's state if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.table} is ahead of its stream; was the checkpoint lost?"
            )

    def _no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.rows.schema
        ]
        return self.warehouse.spark.range(0).select(*null_columns)
