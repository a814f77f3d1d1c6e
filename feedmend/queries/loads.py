"""Dry runs of the load jobs. Each query runs a load against a temporary warehouse and returns its output.

The tables in the input folder are read but never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmend.jobs import full_load as rebuild
from feedmend.jobs import incremental, masters, orders, quarantine
from feedmend.operators.conform import union_labelled
from feedmend.operators.numbering import get_max_id
from feedmend.plans.references import KnownKeys
from feedmend.queries.common import CLOCK
from feedmend.schemas import (
    CUSTOMERS_SCHEMA,
    FEEDS,
    PRODUCTS_SCHEMA,
    SOURCE_FILE_COLUMN,
    get_business_columns,
    get_record_id_column,
)
from feedmend.sources.landing import write_landing_feeds, read_landed_feed
from feedmend.sources.scratch import create_scratch_folder
from feedmend.sources.tables import TableFolder
from feedmend.sources.warehouse import Warehouse


def _with_is_new(tables: TableFolder, warehouse: Warehouse, table: str) -> DataFrame:
    record_id_column = get_record_id_column(table)
    is_new = col(record_id_column) > get_max_id(tables.read(table), record_id_column)
    return warehouse.read(table).drop("loaded_at").withColumn("is_new", is_new)


def _read_line_feeds(tables: TableFolder) -> tuple[DataFrame, DataFrame]:
    return tables.read_for_parsing("order_feed"), tables.read_for_parsing("recon_feed")


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four feeds as JSON and CSV landing files, rebuild all tables from them, and return the orders."""
    tables = TableFolder(spark, folder)
    landing_folder = create_scratch_folder(spark, "landing")
    write_landing_feeds(spark, tables.feeds(), landing_folder)
    warehouse = tables.trial_warehouse()
    landed_feeds = {
        feed.name: read_landed_feed(spark, f"{landing_folder}/{feed.name}", feed)
        for feed in FEEDS
    }
    rebuild.full_load(warehouse, landed_feeds, CLOCK)
    return warehouse.read("orders").drop("loaded_at")


def keyed_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables using the tolerant rules with key constraints enforced, and return the orders."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse()
    rebuild.keyed_full_load(warehouse, tables.feeds(), CLOCK)
    return warehouse.read("orders").drop("loaded_at")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer feed into an empty customers table and return the result."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse()
    masters.load_customers(warehouse, tables.read_as_written("customer_feed"), CLOCK)
    return warehouse.read("customers").select(
        *dict.fromkeys([SOURCE_FILE_COLUMN, *get_business_columns(CUSTOMERS_SCHEMA)])
    )


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product feed into an empty products table and return the result."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse()
    masters.load_products(warehouse, tables.read_as_written("product_feed"), CLOCK)
    return warehouse.read("products").select(
        *dict.fromkeys([SOURCE_FILE_COLUMN, *get_business_columns(PRODUCTS_SCHEMA)])
    )


def load_recon_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the typed recon lines that reference stored customers and products."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products")
    orders.stage_recon_lines(warehouse, tables.read_for_parsing("recon_feed"))
    return warehouse.read(orders.RECON_LINES_TABLE)


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the typed shop lines that reference stored customers and products."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products")
    orders.stage_shop_lines(warehouse, tables.read_for_parsing("order_feed"))
    return warehouse.read(orders.SHOP_LINES_TABLE)


def build_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both order tables from the two line feeds, and return the orders."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products", "orders", "order_items")
    orders.refresh_orders(warehouse, *_read_line_feeds(tables), CLOCK)
    return warehouse.read("orders").drop("order_record_id", "loaded_at")


def append_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Append the lines of both feeds to the stored order items, and return the whole table."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products", "order_items")
    orders.append_order_items(warehouse, *_read_line_feeds(tables), CLOCK)
    return warehouse.read("order_items").drop("loaded_at")


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the pending order files and return all orders with an ``is_new`` flag."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse(
        "customers", "products", "orders", "order_items", "file_registry"
    )
    incremental.load_pending_orders(warehouse, *_read_line_feeds(tables), CLOCK)
    return _with_is_new(tables, warehouse, "orders")


def incremental_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the pending customer and product files and return all records with an ``is_new`` flag."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products", "file_registry")
    incremental.load_pending_masters(
        warehouse, tables.read("customer_feed"), tables.read("product_feed"), CLOCK
    )
    columns_by_table = {
        "customers": (
            "customer_record_id",
            "customer_id",
            SOURCE_FILE_COLUMN,
            "customer_name",
            "source_customer_id_int",
        ),
        "products": (
            "product_record_id",
            "product_id",
            SOURCE_FILE_COLUMN,
            "product_name",
            "source_item_id_int",
        ),
    }
    output_columns = (
        "record_id",
        "business_id",
        SOURCE_FILE_COLUMN,
        "display_name",
        "source_number",
        "is_new",
    )
    records_by_table = {
        table: _with_is_new(tables, warehouse, table)
        .select(*columns, "is_new")
        .toDF(*output_columns)
        for table, columns in columns_by_table.items()
    }
    return union_labelled(records_by_table, "table_name")


def replay_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lines and quarantine rejects, then load pending customers and products and replay the rejects."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products", "file_registry")
    quarantine.load_with_quarantine(warehouse, *_read_line_feeds(tables), CLOCK)
    incremental.load_pending_masters(
        warehouse, tables.read("customer_feed"), tables.read("product_feed"), CLOCK
    )
    known_keys = KnownKeys.of(warehouse.read("customers"), warehouse.read("products"))
    return quarantine.replay_rejected_lines(warehouse, CLOCK, known_keys).select(
        "feed",
        "row_id",
        SOURCE_FILE_COLUMN,
        "first_reason",
        "outcome",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "line_item_total_value",
        "original_line_identifier",
    )


DROP_ORPHAN_ITEMS_SQL = """
WITH kept AS (
    SELECT * FROM stored_orders
    WHERE customer_id IN (SELECT customer_id FROM stored_customers)
       OR (SELECT count(customer_id) FROM stored_orders) = 0
)
SELECT 'orders' AS table_name, order_record_id AS record_id, order_id, customer_id FROM kept
UNION ALL
SELECT 'order_items', order_item_record_id, order_id, customer_id
FROM stored_order_items WHERE order_id IN (SELECT order_id FROM kept)
"""


def drop_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Drop stored orders with unknown customers and items without an order, and return the remaining records."""
    warehouse = TableFolder(spark, folder).trial_warehouse(
        "customers", "orders", "order_items"
    )
    orders.drop_orphans(warehouse)
    remaining_by_table = {
        table: warehouse.read(table).select(
            col(get_record_id_column(table)).alias("record_id"),
            "order_id",
            "customer_id",
        )
        for table in ("orders", "order_items")
    }
    return union_labelled(remaining_by_table, "table_name")
