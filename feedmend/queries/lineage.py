"""Lineage queries that break down the stored tables by source file."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.reports import lineage
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.sources.tables import TableFolder

COUNTED_ITEM_COLUMNS = ("customer_id", "product_id", "quantity")
ORDER_NUMERIC_COLUMNS = (
    "shipping_cost_total",
    "tax_total",
    "discount_total",
    "order_total_value_gross",
    "order_total_value_net",
    "amount_paid_total",
)
ORDER_TEXT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "payment_method",
    "payment_status",
    "delivery_status",
)

ROWS_FROM_SOURCE_SQL = """
SELECT * EXCLUDE (loaded_at) FROM stored_order_items
WHERE source_file_name = (SELECT arg_max(source_file_name, order_item_record_id) FROM stored_order_items)
"""


def rows_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order items from the most recently loaded file."""
    tables = TableFolder(spark, folder)
    file_name = lineage.get_last_loaded_file(
        tables.read("order_items"), "order_item_record_id"
    )
    return lineage.rows_from_source(
        tables.read_around("order_items", file_name), file_name
    ).drop("loaded_at")


PREVIEW_SOURCE_FILES_SQL = """
SELECT source_file_name, side, place::INTEGER AS place, order_item_record_id, order_id, product_id, customer_id,
       quantity, line_item_total_value
FROM (
    SELECT *, 'head' AS side, row_number() OVER (PARTITION BY source_file_name ORDER BY order_item_record_id) AS place
    FROM stored_order_items QUALIFY place <= 50
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY source_file_name ORDER BY order_item_record_id DESC) AS place
    FROM stored_order_items QUALIFY place <= 5
)
"""


def preview_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 and last 5 order items of each source file."""
    previews = lineage.preview_files(
        TableFolder(spark, folder).read("order_items"), "order_item_record_id"
    )
    item_columns = (
        "order_item_record_id",
        "order_id",
        "product_id",
        "customer_id",
        "quantity",
        "line_item_total_value",
    )
    return previews.select(SOURCE_FILE_COLUMN, "side", "place", *item_columns)


SOURCE_VALUE_COUNTS_SQL = """
SELECT source_file_name, column_name,
       row_number() OVER (
           PARTITION BY source_file_name, column_name ORDER BY count(*) DESC, value_text NULLS LAST
       )::INTEGER AS place,
       value_text, count(*) AS value_count
FROM (SELECT source_file_name, customer_id, product_id, quantity::VARCHAR AS quantity FROM stored_order_items)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (customer_id, product_id, quantity))
GROUP BY source_file_name, column_name, value_text QUALIFY place <= 20
"""


def source_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent customers, products and quantities in each source file's order items."""
    return lineage.value_counts_by_file(
        TableFolder(spark, folder).read("order_items"), COUNTED_ITEM_COLUMNS
    )


SOURCE_FILE_STATISTICS_SQL = f"""
SELECT source_file_name, column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM stored_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(ORDER_NUMERIC_COLUMNS)}))
GROUP BY source_file_name, column_name
UNION ALL BY NAME
SELECT source_file_name, column_name, sum(n)::BIGINT AS value_count, count(v) AS distinct_count,
       first(v ORDER BY n DESC, v) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT source_file_name, column_name, v, count(v) AS n
    FROM stored_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(ORDER_TEXT_COLUMNS)}))
    GROUP BY source_file_name, column_name, v
)
GROUP BY source_file_name, column_name
"""


def source_file_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for order amounts, keys and statuses per source file."""
    orders = TableFolder(spark, folder).read("orders")
    return lineage.statistics_by_file(orders, ORDER_NUMERIC_COLUMNS, ORDER_TEXT_COLUMNS)


SOURCE_CONTRIBUTIONS_SQL = """
SELECT file_id, file_name, processing_status, upload_timestamp,
       (SELECT count(*) FROM stored_customers WHERE source_file_name = file_name) AS customer_rows,
       (SELECT count(*) FROM stored_products WHERE source_file_name = file_name) AS product_rows,
       (SELECT count(*) FROM stored_orders WHERE source_file_name = file_name) AS order_rows,
       (SELECT count(*) FROM stored_order_items WHERE source_file_name = file_name) AS item_rows
FROM file_registry
"""


def source_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each registered file contributed to each unified table."""
    tables = TableFolder(spark, folder)
    return lineage.source_contributions(
        tables.read("file_registry"), tables.unified_tables()
    )
