"""Incrementally load the feed files that the registry lists as pending.

New rows and file statuses are committed atomically, so an interrupted load is safe to
rerun. Files that are already processed or not registered are skipped.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmend.jobs.common import REGISTRY_TABLE, Counts, LoadClock, log_counts
from feedmend.jobs.masters import write_customers, write_products
from feedmend.jobs.orders import (
    LineIngestor,
    delete_rows_for_files,
    known_keys,
    write_orders_by_file,
)
from feedmend.jobs.registry import write_outcomes
from feedmend.operators.conform import union_all, union_labelled
from feedmend.operators.joins import distinct_non_null_keys, semi_join
from feedmend.plans import registry
from feedmend.schemas import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
    Feed,
)
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint, scratch_table
from feedmend.sources.warehouse import Transaction, Warehouse

_NO_VALID_MASTER_MESSAGE = "No record has a usable id"
_NO_VALID_LINE_MESSAGE = "No line has an order id, a known customer and a known product"


def get_pending_file_names(warehouse: Warehouse) -> list[str]:
    """Return the names of the pending files, so that readers can skip all other exports."""
    names_df = (
        registry.pending(warehouse.read(REGISTRY_TABLE)).select("file_name").distinct()
    )
    return [name for (name,) in names_df.toLocalIterator()]


def load_pending_masters(
    warehouse: Warehouse,
    customer_feed: DataFrame,
    product_feed: DataFrame,
    clock: LoadClock,
) -> None:
    """Replace the customers and products of the pending files. IDs are not deduplicated across files."""
    with warehouse.transaction() as transaction:
        files_df = _get_pending_files(
            transaction, {CUSTOMER_FEED: customer_feed, PRODUCT_FEED: product_feed}
        )

        def load_feed(
            write_fn: Callable[..., DataFrame], feed_df: DataFrame, feed: Feed
        ) -> DataFrame:
            feed_files_df = files_df.filter(col("entity_type") == feed.entity)
            return write_fn(
                transaction,
                semi_join(feed_df, feed_files_df, [SOURCE_FILE_COLUMN]),
                feed_files_df,
                clock,
            ).select(SOURCE_FILE_COLUMN)

        loaded_dfs = run_concurrently(
            transaction.spark,
            lambda: load_feed(write_customers, customer_feed, CUSTOMER_FEED),
            lambda: load_feed(write_products, product_feed, PRODUCT_FEED),
        )
        _update_file_statuses(
            transaction,
            files_df,
            union_all(loaded_dfs),
            _NO_VALID_MASTER_MESSAGE,
            clock,
        )


def load_pending_orders(
    warehouse: Warehouse, order_feed: DataFrame, recon_feed: DataFrame, clock: LoadClock
) -> Counts:
    """Replace the orders and items of the pending files. An order that spans files gets one header per file."""
    with warehouse.transaction() as transaction:
        files_df = _get_pending_files(
            transaction, {ORDER_FEED: order_feed, RECON_FEED: recon_feed}
        )
        ingestor = LineIngestor(known_keys(transaction))
        lines_df = checkpoint(
            ingestor.both(
                *(
                    semi_join(feed_df, files_df, [SOURCE_FILE_COLUMN])
                    for feed_df in (order_feed, recon_feed)
                )
            )
        )
        run_concurrently(
            transaction.spark,
            lambda: write_orders_by_file(
                transaction, lines_df, files_df.select(SOURCE_FILE_COLUMN), clock
            ),
            lambda: delete_rows_for_files(
                transaction, files_df.select(SOURCE_FILE_COLUMN)
            ),
            lambda: _update_file_statuses(
                transaction, files_df, lines_df, _NO_VALID_LINE_MESSAGE, clock
            ),
        )
    return log_counts("load_pending_orders", ingestor.counts())


def _get_pending_files(
    transaction: Transaction, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the pending files present in the feeds, each with its feed's ``entity_type``.

    The result is materialized so that Spark knows it is small and filters the feeds without a shuffle.
    """
    pending_df = registry.pending(transaction.read(REGISTRY_TABLE)).select(
        col("file_name").alias(SOURCE_FILE_COLUMN)
    )
    files_by_entity = {
        feed.entity: distinct_non_null_keys(feed_df, SOURCE_FILE_COLUMN)
        for feed, feed_df in feeds.items()
    }
    return scratch_table(
        semi_join(
            union_labelled(files_by_entity, "entity_type"),
            pending_df,
            [SOURCE_FILE_COLUMN],
        )
    )


def _update_file_statuses(
    transaction: Transaction,
    files_df: DataFrame,
    loaded_df: DataFrame,
    error_message: str,
    clock: LoadClock,
) -> None:
    """Mark each file as processed if any of its rows were loaded, otherwise as failed with ``error_message``."""
    succeeded_df = distinct_non_null_keys(loaded_df, SOURCE_FILE_COLUMN).withColumn(
        "succeeded", lit(True)
    )
    results_df = (
        union_all([files_df.withColumn("succeeded", lit(False)), succeeded_df])
        .groupBy(col(SOURCE_FILE_COLUMN).alias("file_name"))
        .agg(
            F.min("entity_type").alias("entity_type"),
            F.max("succeeded").alias("succeeded"),
        )
        .withColumn("message", lit(error_message))
    )
    pending_df = registry.pending(transaction.read(REGISTRY_TABLE))
    write_outcomes(
        transaction,
        registry.match_outcomes_by_name(pending_df, results_df, clock.column()),
    )
