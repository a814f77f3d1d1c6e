"""Load order lines, resolving them against the customers and products in the warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if

from feedmend.jobs.common import (
    CROSSWALK_TABLE,
    Counts,
    LoadClock,
    conform_to_feed,
    build_table_records,
    replace_records,
    log_counts,
    stage_rows,
)
from feedmend.operators.joins import semi_join
from feedmend.plans import lines, orders, references
from feedmend.plans.cleaning_rules import STRICT_RULES, CleaningRules
from feedmend.plans.references import KnownKeys
from feedmend.schemas import (
    ORDER_FEED,
    ORDER_ITEMS_SCHEMA,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
    get_business_columns,
)
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint
from feedmend.sources.warehouse import Snapshot, Transaction, Warehouse

RECON_LINES_TABLE = "recon_lines"
SHOP_LINES_TABLE = "shop_lines"
# Auxiliary tables that quarantine loads maintain alongside the two order tables.
LINES_TABLE = "order_lines"
QUARANTINE_TABLES = {feed: f"rejected_{feed.name}" for feed in (RECON_FEED, ORDER_FEED)}
_SIDE_TABLES = (LINES_TABLE, *QUARANTINE_TABLES.values())


def known_keys(snapshot: Snapshot) -> KnownKeys:
    """Return the customer and product keys that order lines may reference.

    Item numbers resolve through the crosswalk if their product still exists. Those missing from the
    crosswalk, such as for products imported from elsewhere, fall back to the product records.
    """
    customers_df = snapshot.read("customers")
    products_df = snapshot.read("products")
    if CROSSWALK_TABLE not in snapshot:
        return KnownKeys.of(customers_df, products_df)
    crosswalk_df = semi_join(
        snapshot.read(CROSSWALK_TABLE), products_df, ["product_id"]
    )
    return KnownKeys.of(
        customers_df, products_df, crosswalk_df
    ).with_stored_item_numbers(products_df)


def delete_rows_for_files(
    transaction: Transaction, files_df: DataFrame, *extra_tables: str
) -> None:
    """Delete the source files' rows from ``order_lines``, the quarantine tables and ``extra_tables``.

    This prevents stale rejected rows from being replayed after a file is reloaded.
    """
    if tables := [
        table for table in (*_SIDE_TABLES, *extra_tables) if table in transaction
    ]:
        run_concurrently(
            transaction.spark,
            *(partial(transaction.delete, table, files_df) for table in tables),
        )


class LineIngestor:
    """Parses raw feeds into typed lines and counts rejected rows in the same pass."""

    def __init__(self, known: KnownKeys, rules: CleaningRules = STRICT_RULES):
        self._known = known
        self._rules = rules
        self._observations: list[tuple[str, Observation]] = []

    def recon(self, recon_feed: DataFrame, *extra_columns: str) -> DataFrame:
        resolved_df = references.resolve_recon_lines(
            conform_to_feed(recon_feed, RECON_FEED, *extra_columns), self._known
        )
        typed_df = lines.recon_lines(
            self._counted("recon", resolved_df, *references.rejection_counts()),
            self._rules,
        )
        return self._counted(
            "recon",
            typed_df,
            count_if(lines.has_total_mismatch()).alias("totals_disagreeing"),
        )

    def shop(self, order_feed: DataFrame, *extra_columns: str) -> DataFrame:
        resolved_df = references.resolve_shop_lines(
            conform_to_feed(order_feed, ORDER_FEED, *extra_columns), self._known
        )
        return lines.shop_lines(
            self._counted("shop", resolved_df, *references.rejection_counts()),
            self._rules,
        )

    def both(
        self, order_feed: DataFrame, recon_feed: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Return the union of the lines from both feeds, keeping ``extra_columns``."""
        tasks = partial(self.recon, recon_feed, *extra_columns), partial(
            self.shop, order_feed, *extra_columns
        )
        return lines.union_lines(
            *run_concurrently(order_feed.sparkSession, *tasks), *extra_columns
        )

    def counts(self) -> Counts:
        """Return the observed counts. Call only after the lines have been written or checkpointed."""
        return {
            f"{feed}_{name}": count
            for feed, observation in sorted(
                self._observations, key=lambda entry: entry[0]
            )
            for name, count in observation.get.items()
        }

    def _counted(self, feed: str, df: DataFrame, *metrics: Column) -> DataFrame:
        observation = Observation()
        self._observations.append((feed, observation))
        return df.observe(observation, *metrics)


def stage_recon_lines(warehouse: Warehouse, recon_feed: DataFrame) -> Counts:
    """Write the typed lines from the accounting system to the ``recon_lines`` table."""
    with warehouse.transaction() as transaction:
        ingestor = LineIngestor(known_keys(transaction))
        transaction.replace(
            RECON_LINES_TABLE,
            ingestor.recon(recon_feed).select(*lines.RECON_LINE_COLUMNS),
        )
    return log_counts("stage_recon_lines", ingestor.counts())


def stage_shop_lines(warehouse: Warehouse, order_feed: DataFrame) -> Counts:
    """Write the typed lines from the shops to the ``shop_lines`` table."""
    with warehouse.transaction() as transaction:
        ingestor = LineIngestor(known_keys(transaction))
        transaction.replace(
            SHOP_LINES_TABLE, ingestor.shop(order_feed).select(*lines.SHOP_LINE_COLUMNS)
        )
    return log_counts("stage_shop_lines", ingestor.counts())


def refresh_orders(
    warehouse: Warehouse, order_feed: DataFrame, recon_feed: DataFrame, clock: LoadClock
) -> Counts:
    """Rebuild ``orders`` and ``order_items`` from the two feeds. Customers and products are unchanged."""
    with warehouse.transaction() as transaction:
        ingestor = LineIngestor(known_keys(transaction))
        write_all_orders(transaction, ingestor.both(order_feed, recon_feed), clock)
    return log_counts("refresh_orders", ingestor.counts())


def append_order_items(
    warehouse: Warehouse, order_feed: DataFrame, recon_feed: DataFrame, clock: LoadClock
) -> Counts:
    """Append the lines from both feeds to ``order_items``, which must exist. Existing rows are unchanged."""
    with warehouse.transaction() as transaction:
        last_id = transaction.last_id("order_items")
        ingestor = LineIngestor(known_keys(transaction))
        items_df = checkpoint(
            ingestor.both(order_feed, recon_feed).select(
                *get_business_columns(ORDER_ITEMS_SCHEMA), *lines.LINE_SORT_COLUMNS
            )
        )
        transaction.append(
            "order_items",
            build_table_records(
                "order_items", items_df, lines.LINE_SORT_COLUMNS, clock, after=last_id
            ),
        )
    return log_counts("append_order_items", ingestor.counts())


def write_all_orders(
    transaction: Transaction,
    lines_df: DataFrame,
    clock: LoadClock,
    *,
    cascade_status: bool = False,
) -> None:
    """Overwrite both order tables from the combined lines, with one order per ID across files."""
    lines_df = checkpoint(lines_df)
    transaction.drop(*_SIDE_TABLES)

    def write_headers() -> None:
        headers_df = stage_rows(
            "orders",
            orders.aggregate_orders(lines_df, cascade_status=cascade_status),
            "first_line",
        )
        transaction.replace(
            "orders", build_table_records("orders", headers_df, ["first_line"], clock)
        )

    def write_items() -> None:
        transaction.replace(
            "order_items",
            build_table_records(
                "order_items", lines_df, lines.LINE_SORT_COLUMNS, clock
            ),
        )

    run_concurrently(transaction.spark, write_headers, write_items)


def write_orders_by_file(
    transaction: Transaction,
    lines_df: DataFrame,
    files_df: DataFrame,
    clock: LoadClock,
    file_keys: Sequence[str] = (SOURCE_FILE_COLUMN,),
) -> None:
    """Replace the source files' orders and items, aggregating per file. ``lines_df`` must be checkpointed."""

    def write_headers() -> None:
        headers_df = stage_rows(
            "orders", orders.aggregate_orders(lines_df, file_keys), *file_keys
        )
        replace_records(
            transaction, "orders", headers_df, files_df, [*file_keys, "order_id"], clock
        )

    def write_items() -> None:
        replace_records(
            transaction,
            "order_items",
            lines_df,
            files_df,
            [*file_keys, *lines.LINE_SORT_COLUMNS],
            clock,
        )

    run_concurrently(transaction.spark, write_headers, write_items)


def drop_orphans(warehouse: Warehouse) -> Counts:
    """Delete orders that reference unknown customers, and any items left without an order."""
    with warehouse.transaction() as transaction:
        headers_df = transaction.read("orders")
        items_df = transaction.read("order_items")
        valid_df, orphans_df = orders.split_by_known_customer(
            headers_df, transaction.read("customers")
        )
        deleted_counts = run_concurrently(
            transaction.spark,
            lambda: transaction.delete("orders", orphans_df.select("order_record_id")),
            lambda: transaction.delete(
                "order_items",
                orders.find_orphan_items(items_df, valid_df).select(
                    "order_item_record_id"
                ),
            ),
        )
    return log_counts(
        "drop_orphans", dict(zip(("orders_dropped", "items_dropped"), deleted_counts))
    )
