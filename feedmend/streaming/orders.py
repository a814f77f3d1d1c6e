"""Incrementally maintain order lines, order totals and revenue as files arrive.

These streams have no watermark: lines can arrive years late and must still be counted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from feedmend.jobs.orders import SHOP_LINES_TABLE, known_keys
from feedmend.operators.joins import semi_join
from feedmend.plans import lines, orders, references
from feedmend.reports import sales
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint, scratch_table
from feedmend.sources.warehouse import Transaction
from feedmend.streaming.sink import WarehouseSink

RECON_ORDERS_TABLE = "recon_orders"
MONTHLY_REVENUE_TABLE = "monthly_revenue"


def _load_known_keys(sink: WarehouseSink) -> references.KnownKeys:
    """Materialize the lookup keys once instead of per batch. Restart the stream to pick up new keys."""
    write_tasks = (
        partial(scratch_table, keys) for keys in known_keys(sink.warehouse.snapshot())
    )
    return references.KnownKeys(*run_concurrently(sink.warehouse.spark, *write_tasks))


def append_shop_lines(order_feed: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Append accepted lines from a stream of shop files to ``shop_lines``. Rejected lines are not retried."""
    resolved = references.resolve_shop_lines(order_feed, _load_known_keys(sink))

    def append_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.create(SHOP_LINES_TABLE, batch.schema)
        transaction.append(SHOP_LINES_TABLE, batch)

    return sink.start(
        lines.shop_lines(resolved).select(*lines.SHOP_LINE_COLUMNS), append_batch
    )


def maintain_recon_orders(recon_feed: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Maintain the accounting system's order totals in ``recon_orders``, upserting only the orders that change.

    The table itself holds the state. A stateful stream would retain every order indefinitely, and would run
    without adaptive query execution, which the lookup joins need to handle skewed customer keys.
    """
    lookup_keys = _load_known_keys(sink)

    def upsert_batch(transaction: Transaction, batch: DataFrame) -> None:
        typed_lines = lines.recon_lines(
            references.resolve_recon_lines(batch, lookup_keys)
        )
        batch_totals = checkpoint(
            orders.aggregate_running_orders(
                typed_lines.withColumn("line_count", lit(1))
            )
        )
        transaction.create(RECON_ORDERS_TABLE, batch_totals.schema)
        existing = semi_join(
            transaction.read(RECON_ORDERS_TABLE), batch_totals, ["order_id"]
        )
        transaction.upsert(
            RECON_ORDERS_TABLE,
            orders.aggregate_running_orders(existing.unionByName(batch_totals)),
            ["order_id"],
        )

    return sink.start(recon_feed, upsert_batch)


def maintain_monthly_revenue(
    stored_orders: DataFrame, sink: WarehouseSink
) -> StreamingQuery:
    """Overwrite ``monthly_revenue`` with the revenue for all months after each batch of loaded orders."""

    def overwrite_revenue(transaction: Transaction, revenue: DataFrame) -> None:
        transaction.replace(MONTHLY_REVENUE_TABLE, revenue)

    return sink.start(
        sales.monthly_revenue(stored_orders), overwrite_revenue, "complete"
    )
