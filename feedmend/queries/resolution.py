"""Deduplication, reference resolution and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmend.operators.conform import union_labelled
from feedmend.plans import customers, identity, lines, orders, products
from feedmend.queries.common import (
    read_resolved_order_feed,
    read_resolved_recon_feed,
    read_stored_keys,
    read_typed_lines,
)
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.sources.tables import TableFolder


def dedupe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record's per-file deduplication outcome and the record that superseded it, if any."""
    return customers.get_dedupe_outcomes(
        TableFolder(spark, folder).read_for_parsing("customer_feed")
    )


def first_seen_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customer records by ID and email across all files."""
    customers_df = customers.with_key_columns(
        TableFolder(spark, folder).read_for_parsing("customer_feed")
    )
    return customers.deduplicate_across_files(customers_df).select(
        "customer_id", "row_id", SOURCE_FILE_COLUMN, "email"
    )


def product_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each item number and product ID in the product feed to its canonical product."""
    return products.build_crosswalk(TableFolder(spark, folder).read("product_feed"))


DISTINCT_KEYS_SQL = """
SELECT 'customers' AS kind, customer_id AS key, customer_id AS id FROM stored_customers WHERE customer_id <> ''
UNION SELECT 'products', product_id, product_id FROM stored_products WHERE product_id <> ''
UNION SELECT 'item_numbers', source_item_id_int::VARCHAR, arg_max(product_id, product_record_id)
FROM stored_products WHERE source_item_id_int IS NOT NULL GROUP BY source_item_id_int
"""


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct lookup keys (customer IDs, product IDs and item numbers) and the ID each resolves to."""
    keys_by_kind = read_stored_keys(TableFolder(spark, folder))._asdict()
    return union_labelled(
        {
            kind: keys_df.withColumn("key", keys_df.key.cast("string"))
            for kind, keys_df in keys_by_kind.items()
        },
        "kind",
    )


def resolve_recon_references(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the order, customer and product IDs of each reconciliation line. Unresolved IDs are null."""
    return read_resolved_recon_feed(TableFolder(spark, folder)).select(
        "row_id", "order_id", "customer_id", "product_id"
    )


def resolve_order_references(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the order, customer and product IDs of each shop order line and flag whether it can be loaded."""
    return read_resolved_order_feed(TableFolder(spark, folder)).select(
        "row_id",
        "order_id",
        "source_order_id_int",
        "customer_id",
        "customer_known",
        "product_id",
        col("rejection").isNull().alias("accepted"),
    )


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union the typed order and reconciliation lines into the common schema used for order aggregation."""
    return lines.union_lines(*read_typed_lines(TableFolder(spark, folder)))


def order_status_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each order's status from its lines, using the delivery status for reconciliation lines."""
    return orders.derive_cascaded_statuses(union_feeds(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stored customer record to an identity cluster based on shared IDs, emails and phone numbers."""
    clusters_df = identity.build_identity_clusters(
        TableFolder(spark, folder).read("customers")
    )
    return clusters_df.select(
        "customer_record_id", "customer_id", "cluster_id", "cluster_size"
    )


def golden_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per identity cluster from the stored customers."""
    return identity.build_golden_customers(TableFolder(spark, folder).read("customers"))


FUZZY_CUSTOMER_MATCHES_SQL = """
WITH named AS (
    SELECT customer_record_id AS record_id, customer_id, address_postal_code[1:5] AS zip5,
           string_split(lower(customer_name), '') AS letters
    FROM stored_customers
    WHERE customer_name NOT IN ('', 'UNKNOWN') AND regexp_matches(address_postal_code, '^[0-9]{5}')
), pairs AS (
    -- DuckDB measures edits in bytes, so each pair's letters are recoded as single bytes first.
    SELECT l.record_id AS left_record_id, r.record_id AS right_record_id,
           l.customer_id AS left_customer_id, r.customer_id AS right_customer_id, l.zip5,
           levenshtein(
               array_to_string([chr(list_position(l.letters || r.letters, c)) FOR c IN l.letters], ''),
               array_to_string([chr(list_position(l.letters || r.letters, c)) FOR c IN r.letters], '')
           )::INTEGER AS name_distance
    FROM named l JOIN named r ON l.zip5 = r.zip5 AND l.record_id < r.record_id AND l.customer_id <> r.customer_id
)
SELECT * FROM pairs WHERE name_distance <= 2
"""


def fuzzy_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored customers with the same postal code and a name edit distance of at most 2."""
    return identity.find_fuzzy_matches(TableFolder(spark, folder).read("customers"))


GOLDEN_PRODUCTS_SQL = """
SELECT product_id, count(*) AS record_count,
       arg_max(product_name, product_record_id) FILTER (product_name NOT IN ('', 'UNKNOWN')) AS product_name,
       arg_max(category, product_record_id) FILTER (category NOT IN ('', 'UNKNOWN')) AS category,
       arg_max(brand, product_record_id) FILTER (brand NOT IN ('', 'UNKNOWN')) AS brand,
       arg_max(price, product_record_id) FILTER (price <> 0) AS price,
       arg_max(stock_quantity, product_record_id) AS stock_quantity,
       arg_max(is_active, product_record_id) AS is_active,
       list_sort(list_distinct(list(source_item_id_int))) AS item_numbers
FROM stored_products GROUP BY product_id
"""


def golden_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per stored product ID."""
    return identity.build_golden_products(TableFolder(spark, folder).read("products"))
