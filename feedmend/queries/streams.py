"""Run each stream to completion as a backfill, replaying a table in micro-batches into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from feedmend.jobs.common import REGISTRY_TABLE
from feedmend.jobs.orders import SHOP_LINES_TABLE
from feedmend.operators.joins import lookup
from feedmend.queries.common import CLOCK
from feedmend.queries.uploads import REGISTRY_LISTING_COLUMNS
from feedmend.schemas import (
    FEEDS,
    ORDERS_SCHEMA,
    SOURCE_FILE_COLUMN,
    UNIFIED_TABLE_SCHEMAS,
    get_business_columns,
)
from feedmend.sources.scratch import create_scratch_folder
from feedmend.sources.tables import TableFolder
from feedmend.streaming import customers, files, orders, registry, unified
from feedmend.streaming.sink import WarehouseSink


def _prepare_backfill(
    spark: SparkSession, folder: str, table: str, *seed_tables: str
) -> tuple[DataFrame, WarehouseSink]:
    """Return a stream that replays ``table`` and a sink whose warehouse is seeded with ``seed_tables``."""
    tables = TableFolder(spark, folder)
    stream_df = files.replay_table(
        tables.read_for_parsing(table), create_scratch_folder(spark, "arrivals")
    )
    return stream_df, WarehouseSink(tables.trial_warehouse(*seed_tables), table)


def stream_unified_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the four feeds into copies of the stored tables and return both existing and new orders."""
    tables = TableFolder(spark, folder)
    order_keys = ["order_id", SOURCE_FILE_COLUMN]
    warehouse = tables.trial_warehouse(*UNIFIED_TABLE_SCHEMAS)
    streams = {
        feed.name: files.replay_parquet(spark, tables.path(feed.name), batches=2)
        for feed in FEEDS
    }
    unified.stream_unified_load(warehouse, streams, CLOCK)
    item_counts_df = (
        warehouse.read("order_items")
        .groupBy(*order_keys)
        .agg(count("*").alias("items"))
    )
    streamed_files_df = unified.read_streamed_files(warehouse, "orders")
    orders_df = lookup(
        lookup(warehouse.read("orders"), item_counts_df, order_keys),
        streamed_files_df,
        [SOURCE_FILE_COLUMN],
    )
    derived_columns = zeroifnull("items").alias("line_count"), col(
        "version"
    ).isNotNull().alias("is_new")
    return orders_df.select(*get_business_columns(ORDERS_SCHEMA), *derived_columns)


def stream_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted shop order lines in micro-batches and return the result."""
    stream_df, sink = _prepare_backfill(
        spark, folder, "order_feed", "customers", "products"
    )
    orders.append_shop_lines(stream_df, sink).awaitTermination()
    return sink.warehouse.read(SHOP_LINES_TABLE).select(
        "row_id",
        SOURCE_FILE_COLUMN,
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "line_item_total_value",
        "line_item_discount",
        "line_item_tax",
        "line_item_shipping_fee",
        "line_status",
        "original_line_identifier",
    )


def stream_recon_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate reconciliation lines into orders and return the result."""
    stream_df, sink = _prepare_backfill(
        spark, folder, "recon_feed", "customers", "products"
    )
    orders.maintain_recon_orders(stream_df, sink).awaitTermination()
    return sink.warehouse.read(orders.RECON_ORDERS_TABLE).select(
        "order_id",
        "customer_id",
        "order_date",
        "payment_status",
        "delivery_status",
        "line_count",
        "order_total_value_gross",
        "discount_total",
        "order_total_value_net",
        "amount_paid_total",
    )


def stream_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customer feed in micro-batches and return the deduplicated customers."""
    stream_df, sink = _prepare_backfill(spark, folder, "customer_feed")
    customers.maintain_customers(stream_df, sink, CLOCK.day).awaitTermination()
    return sink.warehouse.read(customers.CURRENT_CUSTOMERS_TABLE).select(
        SOURCE_FILE_COLUMN,
        "customer_id",
        "source_customer_id_int",
        "customer_name",
        "email",
        "phone",
        "status",
        "segment",
        "total_spent",
    )


def stream_upload_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploads into the file registry in micro-batches and return the registry."""
    stream_df, sink = _prepare_backfill(spark, folder, "uploads", REGISTRY_TABLE)
    registry.maintain_registry(stream_df, sink).awaitTermination()
    return sink.warehouse.read(REGISTRY_TABLE).select(*REGISTRY_LISTING_COLUMNS)


STREAM_MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS sale_month, count(*) AS order_rows, sum(order_total_value_net) AS revenue
FROM stored_orders
WHERE order_date IS NOT NULL AND coalesce(order_status, '') NOT IN ('CANCELLED', 'RETURNED')
GROUP BY sale_month
"""


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate streamed orders into monthly revenue and return the result."""
    # A stream keeps one state store per shuffle partition. With one row per month, a few partitions are enough.
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", "4")
    orders_df = (
        TableFolder(stream_session, folder)
        .read("orders")
        .select("order_date", "order_status", "order_total_value_net")
    )
    stream_df = files.replay_table(orders_df, create_scratch_folder(spark, "arrivals"))
    sink = WarehouseSink(TableFolder(spark, folder).trial_warehouse(), "orders")
    orders.maintain_monthly_revenue(stream_df, sink).awaitTermination()
    return sink.warehouse.read(orders.MONTHLY_REVENUE_TABLE)
