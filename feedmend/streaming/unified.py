"""Stream all four feeds into the unified tables used by reports and batch loads.

The first micro-batch containing a source file replaces the rows stored under that file name; later batches
are merged in. The result matches a batch load regardless of how the files are split into micro-batches.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedmend.jobs.common import (
    CLAIMS_TABLE,
    LoadClock,
    conform_to_feed,
    replace_records,
    log_counts,
    stage_rows,
)
from feedmend.jobs.masters import write_crosswalk
from feedmend.jobs.orders import delete_rows_for_files, known_keys
from feedmend.jobs.quarantine import ingest_lines
from feedmend.operators.joins import distinct_non_null_keys, semi_join, anti_join
from feedmend.plans import products
from feedmend.plans.references import KnownKeys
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
from feedmend.streaming.customers import build_candidates, merge_candidates
from feedmend.streaming.sink import WarehouseSink

CUSTOMER_CANDIDATES_TABLE = "streamed_customers"
PRODUCT_CANDIDATES_TABLE = "streamed_products"


def stream_unified_load(
    warehouse: Warehouse, streams: Mapping[str, DataFrame], clock: LoadClock
) -> None:
    """Load all available data from ``streams``, keyed by feed name, and then stop.

    A warehouse supports a single writer, so the feeds are processed sequentially, customers and products first.
    Each batch is committed separately. Rejected lines are counted in the log and quarantined
    for ``replay_rejected_lines``. Rerunning the job resumes from its checkpoints.
    """

    @cache
    def load_known_keys() -> KnownKeys:
        """Load the lookup keys once per run, since customers and products finish before any order lines."""
        checkpoint_tasks = (
            partial(checkpoint, keys) for keys in known_keys(warehouse.snapshot())
        )
        return KnownKeys(*run_concurrently(warehouse.spark, *checkpoint_tasks))

    batch_handlers: dict[Feed, Callable[..., None]] = {
        CUSTOMER_FEED: _merge_customers,
        PRODUCT_FEED: _merge_products,
        **{
            feed: partial(_merge_order_lines, feed=feed, known=load_known_keys)
            for feed in (RECON_FEED, ORDER_FEED)
        },
    }
    for feed, handler in batch_handlers.items():
        if feed.name in streams:
            sink = WarehouseSink(warehouse, f"unified-{feed.name}")
            sink.start(
                streams[feed.name], partial(handler, clock=clock)
            ).awaitTermination()


def read_streamed_files(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the files streamed to ``customers``, ``products`` or ``orders``, each with its first-seen ``version``."""
    return warehouse.read(_files_table_name(table))


def _files_table_name(table: str) -> str:
    return f"files_streamed_to_{table}"


def _register_new_files(
    transaction: Transaction, batch: DataFrame, table: str
) -> DataFrame:
    """Record and return the batch's source file names that have not been streamed to ``table`` before."""
    batch_files = distinct_non_null_keys(batch, SOURCE_FILE_COLUMN).withColumn(
        "version", lit(transaction.version)
    )
    transaction.create(_files_table_name(table), batch_files.schema)
    new_files = scratch_table(
        anti_join(
            batch_files,
            transaction.read(_files_table_name(table)),
            [SOURCE_FILE_COLUMN],
        )
    )
    transaction.append(_files_table_name(table), new_files)
    return new_files.select(SOURCE_FILE_COLUMN)


def _delete_file_rows(transaction: Transaction, files: DataFrame, *tables: str) -> None:
    for table in filter(transaction.__contains__, tables):
        transaction.delete(table, files)


def _merge_customers(
    transaction: Transaction, batch: DataFrame, clock: LoadClock
) -> None:
    _delete_file_rows(
        transaction, _register_new_files(transaction, batch, "customers"), "customers"
    )
    key = [SOURCE_FILE_COLUMN, "customer_id"]
    candidates = build_candidates(conform_to_feed(batch, CUSTOMER_FEED), clock.day)
    result = merge_candidates(transaction, CUSTOMER_CANDIDATES_TABLE, candidates)
    replace_records(
        transaction,
        "customers",
        stage_rows("customers", result.current),
        result.rivals.select(key),
        key,
        clock,
    )


def _merge_products(
    transaction: Transaction, batch: DataFrame, clock: LoadClock
) -> None:
    _delete_file_rows(
        transaction,
        _register_new_files(transaction, batch, "products"),
        "products",
        CLAIMS_TABLE,
    )
    batch = conform_to_feed(batch, PRODUCT_FEED)

    def merge_records() -> None:
        key = [SOURCE_FILE_COLUMN, "product_id"]
        incoming = products.identify(batch)
        transaction.create(PRODUCT_CANDIDATES_TABLE, incoming.schema)
        existing = semi_join(transaction.read(PRODUCT_CANDIDATES_TABLE), incoming, key)
        best_per_id = checkpoint(
            products.deduplicate_by_id(existing.unionByName(incoming))
        )
        transaction.upsert(PRODUCT_CANDIDATES_TABLE, best_per_id, key)
        staged = stage_rows("products", products.standardize(best_per_id))
        replace_records(
            transaction, "products", staged, best_per_id.select(key), key, clock
        )

    def merge_key_mappings() -> None:
        # Treat the whole stream as one load, so that its key mappings rank by row_id rather than by batch.
        load_number = (
            transaction.read(_files_table_name("products"))
            .agg(F.min("version"))
            .first()[0]
        )
        key = [SOURCE_FILE_COLUMN, "source_key"]
        mappings = products.get_key_mappings(batch, lit(load_number))
        transaction.create(CLAIMS_TABLE, mappings.schema)
        existing = semi_join(transaction.read(CLAIMS_TABLE), mappings, key)
        transaction.upsert(
            CLAIMS_TABLE,
            products.deduplicate_key_mappings(existing.unionByName(mappings), key),
            key,
        )
        write_crosswalk(transaction)

    run_concurrently(transaction.spark, merge_records, merge_key_mappings)


def _merge_order_lines(
    transaction: Transaction,
    batch: DataFrame,
    feed: Feed,
    known: Callable[[], KnownKeys],
    clock: LoadClock,
) -> None:
    delete_rows_for_files(
        transaction,
        _register_new_files(transaction, batch, "orders"),
        "orders",
        "order_items",
    )
    log_counts(
        "stream_unified_load", ingest_lines(transaction, {feed: batch}, clock, known())
    )
