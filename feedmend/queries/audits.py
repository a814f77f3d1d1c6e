"""Data quality audits of the feeds and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.plans import lines
from feedmend.queries.common import (
    read_resolved_order_feed,
    read_resolved_recon_feed,
    read_typed_lines,
)
from feedmend.reports import audits
from feedmend.sources.tables import TableFolder


def resolution_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per file, the lines that load and the lines rejected for each missing key."""
    tables = TableFolder(spark, folder)
    resolved_feeds = {
        "order_feed": read_resolved_order_feed(tables),
        "recon_feed": read_resolved_recon_feed(tables),
    }
    return audits.resolution_funnel(resolved_feeds)


def unmatched_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent unmatched client and item references."""
    return audits.unmatched_references(
        read_resolved_recon_feed(TableFolder(spark, folder))
    )


def line_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return recon feed lines whose reported total differs from quantity times price."""
    return audits.line_total_audit(
        TableFolder(spark, folder).read_for_parsing("recon_feed")
    )


def line_total_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines flagged by ``line_total_audit`` in each file."""
    return audits.count_findings_per_file(line_total_audit(spark, folder))


def raw_line_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return recon feed lines with a total mismatch in the raw values, before any cleaning."""
    return audits.raw_line_total_audit(
        TableFolder(spark, folder).read_for_parsing("recon_feed")
    )


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'customer_id_repeated' AS rule_name, customer_record_id AS record_id, customer_id AS offending_value
FROM stored_customers QUALIFY customer_record_id > min(customer_record_id) OVER (PARTITION BY customer_id)
UNION ALL SELECT 'email_repeated', customer_record_id, email
FROM stored_customers WHERE email IS NOT NULL
QUALIFY customer_record_id > min(customer_record_id) OVER (PARTITION BY email)
UNION ALL SELECT 'product_id_repeated', product_record_id, product_id
FROM stored_products QUALIFY product_record_id > min(product_record_id) OVER (PARTITION BY product_id)
UNION ALL SELECT 'order_id_repeated', order_record_id, order_id
FROM stored_orders QUALIFY order_record_id > min(order_record_id) OVER (PARTITION BY order_id)
UNION ALL SELECT 'order_without_customer', order_record_id, customer_id
FROM stored_orders ANTI JOIN stored_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL SELECT 'item_without_order', order_item_record_id, order_id
FROM stored_order_items ANTI JOIN stored_orders USING (order_id)
UNION ALL SELECT 'item_without_product', order_item_record_id, product_id
FROM stored_order_items ANTI JOIN stored_products USING (product_id)
UNION ALL SELECT 'item_without_customer', order_item_record_id, customer_id
FROM stored_order_items ANTI JOIN stored_customers USING (customer_id) WHERE customer_id IS NOT NULL
"""


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored records that violate a primary key, foreign key or unique email constraint."""
    return audits.constraint_violations(TableFolder(spark, folder).unified_tables())


ORDER_TOTAL_AUDIT_SQL = """
WITH headers AS (
    SELECT order_id, source_file_name, count(*) AS n, round(sum(coalesce(order_total_value_gross, 0)), 6) AS gross
    FROM stored_orders GROUP BY ALL
), items AS (
    SELECT order_id, source_file_name, count(*) AS n, round(sum(coalesce(line_item_total_value, 0)), 6) AS gross
    FROM stored_order_items GROUP BY ALL
)
SELECT order_id, source_file_name,
       CASE WHEN h.n IS NULL THEN 'no_header' WHEN i.n IS NULL THEN 'no_items' WHEN h.n > 1 THEN 'repeated_header'
            WHEN round(abs(h.gross - i.gross), 6) > 0.005 THEN 'total_mismatch' END AS finding,
       coalesce(h.n, 0) AS header_count, coalesce(i.n, 0) AS item_count, h.gross AS header_gross, i.gross AS item_gross
FROM headers h FULL JOIN items i USING (order_id, source_file_name) WHERE finding IS NOT NULL
"""


def order_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored orders whose header and line items do not reconcile."""
    tables = TableFolder(spark, folder)
    return audits.order_total_audit(tables.read("orders"), tables.read("order_items"))


def repeated_charge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipping, tax and discount amounts duplicated on every line of a shop order."""
    return audits.repeated_charge_audit(
        TableFolder(spark, folder).read_for_parsing("order_feed")
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the amount due with the amount paid for each order in the recon feed."""
    return audits.payment_reconciliation(
        lines.recon_lines(read_resolved_recon_feed(TableFolder(spark, folder)))
    )


def cross_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare quantities and totals for orders present in both the order feed and the recon feed."""
    recon_lines, shop_lines = read_typed_lines(TableFolder(spark, folder))
    return audits.cross_feed_reconciliation(shop_lines, recon_lines)


def redundant_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often redundant column pairs in the feeds fill each other's missing values or conflict."""
    tables = TableFolder(spark, folder)
    return audits.redundant_field_conflicts(
        {name: tables.read_for_parsing(name) for name in audits.REDUNDANT_COLUMNS}
    )


def email_dedupe_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report customers dropped entirely by email deduplication and the shop lines orphaned as a result."""
    tables = TableFolder(spark, folder)
    return audits.email_dedupe_losses(
        tables.read_for_parsing("customer_feed"), tables.read_for_parsing("order_feed")
    )
