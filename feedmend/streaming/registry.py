"""Incrementally maintain the file registry as files are uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmend.jobs.registry import profile_arrivals, upsert_arrivals
from feedmend.operators.joins import semi_join
from feedmend.plans import registry
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint
from feedmend.sources.warehouse import Transaction
from feedmend.streaming.sink import WarehouseSink

ARRIVALS_TABLE = "upload_arrivals"


def maintain_registry(uploads: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Profile a stream of uploads and upsert them into ``file_registry``.

    A state table tracks the latest upload per path, so that a late-arriving upload never
    overwrites a newer one.
    """
    return sink.start(uploads, _upsert_arrivals)


def _upsert_arrivals(transaction: Transaction, batch: DataFrame) -> None:
    incoming = checkpoint(profile_arrivals(batch))
    transaction.create(ARRIVALS_TABLE, incoming.schema)
    existing = semi_join(transaction.read(ARRIVALS_TABLE), incoming, ["file_path"])
    merged = checkpoint(registry.merge_arrivals(existing.unionByName(incoming)))
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(ARRIVALS_TABLE, merged, ["file_path"]),
        lambda: upsert_arrivals(transaction, merged),
    )
