"""Queries for browsing the stored customers and products."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.operators.conform import union_labelled
from feedmend.reports import catalog
from feedmend.sources.tables import TableFolder

# Saved filters: name -> (allowed segments, allowed statuses).
CUSTOMER_FILTERS = {
    "valued": (["PREMIUM", "VIP"], ["ACTIVE", "PENDING"]),
    "suspended": ([], ["SUSPENDED"]),
}
# Saved search pattern and the categories to search.
SEARCH_TERM = "lamp|kettle|^folding|steel.*[0-9]"
SEARCHED_CATEGORIES = (catalog.ALL_CATEGORIES, "Kitchen")

TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM stored_customers
UNION ALL SELECT 'products', count(*) FROM stored_products
UNION ALL SELECT 'orders', count(*) FROM stored_orders
UNION ALL SELECT 'order_items', count(*) FROM stored_order_items
"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each unified table."""
    return catalog.table_counts(TableFolder(spark, folder).unified_tables())


_CUSTOMER_FACETS_SQL = """
SELECT 'segment' AS facet, segment AS facet_value FROM stored_customers
UNION ALL SELECT 'status', status FROM stored_customers
"""
CUSTOMER_MIX_SQL = f"""
SELECT facet, facet_value, count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY facet) AS share
FROM ({_CUSTOMER_FACETS_SQL}) WHERE facet_value IS NOT NULL GROUP BY facet, facet_value
"""


def customer_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of customers by segment and by status."""
    return catalog.customer_mix(TableFolder(spark, folder).read("customers"))


FACET_VALUES_SQL = f"""
SELECT facet, facet_value, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INTEGER AS place
FROM ({_CUSTOMER_FACETS_SQL} UNION SELECT 'category', category FROM stored_products) WHERE facet_value IS NOT NULL
"""


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted distinct values for the segment, status and category filters."""
    tables = TableFolder(spark, folder)
    return catalog.facet_values(tables.read("customers"), tables.read("products"))


FILTER_CUSTOMERS_SQL = """
SELECT filter_name, customer_record_id, customer_id, customer_name, email, address_city, address_state, segment,
       status, total_spent
FROM (
    SELECT 'valued' AS filter_name, * FROM stored_customers
    WHERE segment IN ('PREMIUM', 'VIP') AND status IN ('ACTIVE', 'PENDING')
    UNION ALL SELECT 'suspended', * FROM stored_customers WHERE status = 'SUSPENDED'
)
"""


def filter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers matching each saved filter."""
    customers = TableFolder(spark, folder).read("customers")
    matches_by_filter = {
        name: catalog.filter_customers(customers, *criteria)
        for name, criteria in CUSTOMER_FILTERS.items()
    }
    return union_labelled(matches_by_filter, "filter_name").select(
        "filter_name",
        "customer_record_id",
        "customer_id",
        "customer_name",
        "email",
        "address_city",
        "address_state",
        "segment",
        "status",
        "total_spent",
    )


SEARCH_PRODUCTS_SQL = f"""
WITH found AS (
    SELECT product_record_id, product_id, product_name, category, brand, price, stock_quantity
    FROM stored_products WHERE regexp_matches(product_name, '{SEARCH_TERM}', 'i')
)
SELECT 'All' AS category_filter, * FROM found UNION ALL SELECT 'Kitchen', * FROM found WHERE category = 'Kitchen'
"""


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products matching the saved search in each searched category."""
    products = TableFolder(spark, folder).read("products")
    matches_by_category = {
        category: catalog.search_products(products, SEARCH_TERM, category)
        for category in SEARCHED_CATEGORIES
    }
    columns = (
        "product_record_id",
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "stock_quantity",
    )
    return union_labelled(matches_by_category, "category_filter").select(
        "category_filter", *columns
    )


TOP_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS place, category, count(*) AS product_count
FROM stored_products WHERE category IS NOT NULL GROUP BY category QUALIFY place <= 10
"""


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by product count."""
    return catalog.top_categories(TableFolder(spark, folder).read("products"))


TOP_STOCK_SQL = """
SELECT row_number() OVER (ORDER BY stock_quantity DESC, product_record_id)::INTEGER AS place, product_record_id,
       product_id, product_name, stock_quantity
FROM stored_products WHERE stock_quantity IS NOT NULL QUALIFY place <= 10
"""


def top_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten product records by stock quantity."""
    return catalog.top_stock(TableFolder(spark, folder).read("products"))
