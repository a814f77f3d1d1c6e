"""A streaming sink that commits each micro-batch to a warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmend.sources.warehouse import ROWS_PER_FILE, Transaction, Warehouse

# Spark local property holding the streaming query id, which is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class WarehouseSink:
    """A streaming sink backed by a warehouse. Restarting with the same ``name`` resumes from the checkpoint.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes all available data and stops.
    Every ``compact_every`` batches, it compacts small files in the tables it writes.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None
    compact_every: int = 100

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, in a transaction that also records the batch id.

        Spark replays a batch if the query stopped before checkpointing it; the recorded id is used to
        skip batches that are already committed. If the checkpoint was lost, the stream fails with a
        ``StreamMismatchError`` rather than guessing which files it has processed.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if self.warehouse.snapshot().has_batch(self.name, query_id, batch_id):
                # Consume the batch anyway: a stateful query updates its state only when the batch is evaluated.
                batch.write.format("noop").mode("append").save()
                return
            with self.warehouse.transaction() as transaction:
                process_batch(transaction, batch)
                transaction.record_batch(self.name, query_id, batch_id)
                if (batch_id + 1) % self.compact_every == 0:
                    for table in transaction.written_tables():
                        transaction.compact(table, below_rows=ROWS_PER_FILE // 20)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option(
                "checkpointLocation", f"{self.warehouse.location}/streams/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )
