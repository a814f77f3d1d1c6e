"""Sales metrics and order listings computed from the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmend.plans import orders
from feedmend.reports import questions, sales
from feedmend.sources.tables import TableFolder

_VALID_ORDERS_SUBQUERY = "(SELECT * FROM stored_orders WHERE coalesce(order_status, '') NOT IN ('CANCELLED', 'RETURNED'))"


def _read_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return list(map(TableFolder(spark, folder).read, table_names))


SALES_KPIS_SQL = f"""
SELECT coalesce(sum(order_total_value_net), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       coalesce(avg(order_total_value_net), 0) AS avg_order_value
FROM {_VALID_ORDERS_SUBQUERY}
"""


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total revenue, order count and average order value."""
    return sales.sales_kpis(*_read_tables(spark, folder, "orders"))


MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS sale_month, sum(order_total_value_net) AS revenue
FROM {_VALID_ORDERS_SUBQUERY} WHERE order_date IS NOT NULL GROUP BY sale_month
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net revenue per calendar month, in chronological order."""
    return (
        sales.monthly_revenue(*_read_tables(spark, folder, "orders"))
        .drop("order_rows")
        .orderBy("sale_month")
    )


PRODUCT_REVENUE_SQL = f"""
SELECT product_name, sum(line_item_total_value - coalesce(line_item_discount, 0)) AS revenue
FROM stored_order_items JOIN stored_products USING (product_id) JOIN {_VALID_ORDERS_SUBQUERY} USING (order_id)
GROUP BY product_name
"""


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net revenue per product name."""
    return sales.product_revenue(
        *_read_tables(spark, folder, "order_items", "products", "orders")
    )


TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST, product_name NULLS LAST)::INTEGER AS place, *
FROM ({PRODUCT_REVENUE_SQL}) QUALIFY place <= 10
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 product names by net revenue."""
    return sales.top_products(
        *_read_tables(spark, folder, "order_items", "products", "orders")
    )


ORDER_ITEM_DETAILS_SQL = """
SELECT order_item_record_id, i.order_id, i.product_id, product_name, i.customer_id, customer_name, quantity,
       unit_price, line_item_total_value, order_date, order_status, payment_method, payment_status, delivery_status,
       i.source_file_name AS item_source_file, o.source_file_name AS order_source_file
FROM stored_order_items i
LEFT JOIN stored_orders o ON o.order_id = i.order_id AND o.source_file_name = i.source_file_name
LEFT JOIN stored_products p ON p.product_id = i.product_id
LEFT JOIN stored_customers c ON c.customer_id = i.customer_id
"""


def order_item_details(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order item with its order header, product name and customer name."""
    return sales.order_item_details(
        *_read_tables(spark, folder, "order_items", "orders", "products", "customers")
    )


RECENT_ORDER_ITEMS_SQL = f"""
{ORDER_ITEM_DETAILS_SQL}
ORDER BY order_date DESC NULLS LAST, order_item_record_id DESC, order_record_id, product_record_id, customer_record_id
LIMIT 1000
"""


def recent_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1,000 most recent order items with their details."""
    return sales.recent_order_items(
        *_read_tables(spark, folder, "order_items", "orders", "products", "customers")
    )


_HEADERS_WITH_ITEMS_SUBQUERY = """(
    SELECT * FROM stored_orders SEMI JOIN stored_order_items USING (order_id, source_file_name)
    QUALIFY row_number() OVER (PARTITION BY order_id, source_file_name ORDER BY order_record_id) = 1
)"""
ORDER_STATUS_MIX_SQL = f"""
SELECT order_status, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share
FROM {_HEADERS_WITH_ITEMS_SUBQUERY} WHERE order_status IS NOT NULL GROUP BY order_status
"""


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status."""
    return sales.order_status_mix(*_read_tables(spark, folder, "orders", "order_items"))


PAYMENT_METHOD_MIX_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_method)::INTEGER AS place, payment_method,
       count(*) AS order_count
FROM {_HEADERS_WITH_ITEMS_SUBQUERY} WHERE payment_method IS NOT NULL GROUP BY payment_method QUALIFY place <= 10
"""


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 payment methods by order count."""
    return sales.payment_method_mix(
        *_read_tables(spark, folder, "orders", "order_items")
    )


RECENT_ORDER_MIX_SQL = f"""
SELECT facet, facet_value, count(*) AS order_count
FROM (
    SELECT DISTINCT ON (order_id, order_source_file) order_status, payment_method FROM ({RECENT_ORDER_ITEMS_SQL})
    ORDER BY order_date DESC NULLS LAST, order_status NULLS LAST, payment_method NULLS LAST
)
UNPIVOT (facet_value FOR facet IN (order_status, payment_method)) GROUP BY facet, facet_value
"""


def recent_order_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status and by payment method for the 1,000 most recent order items."""
    return sales.order_mix_from_details(recent_order_items(spark, folder))


VALID_ORDERS_SQL = f"SELECT * FROM {_VALID_ORDERS_SUBQUERY}"


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored orders that count as sales, excluding cancelled and returned orders."""
    return orders.filter_valid_orders(*_read_tables(spark, folder, "orders"))


QUERY_UNIFIED_TABLES_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(coalesce(order_total_value_net, 0)) AS revenue,
       max(order_date) AS last_order
FROM {_VALID_ORDERS_SUBQUERY}
WHERE customer_id IS NOT NULL AND order_date >= TIMESTAMP '2023-01-01' AND order_date < TIMESTAMP '2023-07-01'
GROUP BY customer_id
"""

CUSTOMER_REVENUE_QUESTION = """
SELECT customer_id, count(*) AS order_count, sum(revenue) AS revenue, max(last_order) AS last_order
FROM (
    SELECT customer_id, sum(zeroifnull(order_total_value_net)) AS revenue, max(order_date) AS last_order
    FROM orders
    WHERE order_date >= :start AND order_date < :end AND customer_id IS NOT NULL
      AND (order_status IS NULL OR order_status NOT IN ('CANCELLED', 'RETURNED'))
    GROUP BY customer_id, order_id
)
GROUP BY customer_id
"""


def query_unified_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterized ad hoc query for revenue per customer in the first half of 2023."""
    query_params = {"start": datetime(2023, 1, 1), "end": datetime(2023, 7, 1)}
    return questions.ask(
        spark, TableFolder(spark, folder).read, CUSTOMER_REVENUE_QUESTION, query_params
    )
