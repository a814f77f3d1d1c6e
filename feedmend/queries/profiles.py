"""Data profiling queries for the raw feeds and the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmend.operators.conform import union_labelled
from feedmend.reports import profiles, sketches
from feedmend.schemas import FEEDS, UNIFIED_TABLE_SCHEMAS
from feedmend.sources.tables import TableFolder

NUMERIC_COLUMNS = {
    "product_feed": "price list_price cost weight stock_quantity stock_level reorder_level rating".split(),
    "order_feed": "quantity qty unit_price price total_amount order_total shipping_cost tax discount".split(),
    "recon_feed": "amount_paid quantity_ordered unit_cost total_value discount_applied shipping_fee tax_amount".split(),
}
KEY_AND_CATEGORY_COLUMNS = {
    "customer_feed": """cust_id customer_name full_name email email_address city state status customer_status gender
        segment preferred_payment""".split(),
    "product_feed": """product_id item_id product_name item_name category product_category brand manufacturer
        supplier_id is_active color size""".split(),
    "order_feed": "order_id ord_id customer_id cust_id product_id item_id status order_status payment_method".split(),
    "recon_feed": """client_reference transaction_ref item_reference payment_status delivery_status customer_segment
        region product_line""".split(),
}
ITEM_AMOUNT_COLUMNS = (
    """quantity unit_price line_item_total_value line_item_discount line_item_tax
    line_item_shipping_fee""".split()
)
ORDER_LINE_KEYS = (
    "order_id cust_id customer_id product_id item_id payment_method".split()
)


def _build_unpivot_sql(columns_by_feed: Mapping[str, Sequence[str]]) -> str:
    """Build SQL that unpivots to one row per cell. An empty feed yields one row per column, with null ``row_id``."""
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, column_name, row_id, v FROM unnest({list(columns)}) listed(column_name) LEFT JOIN "
        f"(FROM {feed} UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(columns)}))) USING (column_name)"
        for feed, columns in columns_by_feed.items()
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five and last five raw records of each feed."""
    tables = TableFolder(spark, folder)
    return profiles.preview_feeds({feed.name: tables.read(feed.name) for feed in FEEDS})


PROFILE_RAW_FEEDS_SQL = f"""
SELECT feed, column_name, sum(n)::BIGINT AS total_rows, sum(n - filled)::BIGINT AS null_count,
       100 * sum(n - filled) / nullif(sum(n), 0) AS null_pct, count(v) AS distinct_count,
       first(v ORDER BY filled DESC, v) AS top_value, nullif(max(filled), 0) AS top_count
FROM (
    SELECT feed, column_name, v, count(row_id) AS n, count(v) AS filled
    FROM ({_build_unpivot_sql({feed.name: feed.columns for feed in FEEDS})}) GROUP BY ALL
)
GROUP BY feed, column_name
"""


def profile_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of each column in the four feeds."""
    return profiles.profile_feeds(TableFolder(spark, folder).feeds())


_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, *, (SELECT count(*) FROM stored_{table}) AS total "
    f"FROM (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM stored_{table}) "
    "UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))"
    for table in UNIFIED_TABLE_SCHEMAS
)
STORED_NULL_REPORT_SQL = f"""
SELECT table_name, column_name, null_count, 100 * null_count / total AS null_pct,
       row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name)::INTEGER AS place
FROM ({_NULL_COUNTS_SQL}) WHERE null_count > 0
"""


def stored_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of each unified table that contain nulls, ranked by descending null count."""
    return profiles.null_report(TableFolder(spark, folder).unified_tables())


DUPLICATE_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, source_file_name, count(*) AS total_rows,
           count(*) FILTER (in_file > 1) AS repeats_in_file, count(*) FILTER (in_feed > 1) AS repeats_in_feed
    FROM (
        SELECT source_file_name,
               row_number() OVER (PARTITION BY source_file_name, {", ".join(feed.columns)} ORDER BY row_id) AS in_file,
               row_number() OVER (PARTITION BY {", ".join(feed.columns)} ORDER BY row_id) AS in_feed
        FROM {feed.name}
    )
    GROUP BY source_file_name
    """ for feed in FEEDS)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records in each file that are exact duplicates of an earlier record."""
    return profiles.duplicate_rows(TableFolder(spark, folder).feeds())


NUMERIC_SUMMARY_SQL = rf"""
WITH parsed AS (
    SELECT feed, column_name,
           TRY_CAST(regexp_extract(v, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE) AS n
    FROM ({_build_unpivot_sql(NUMERIC_COLUMNS)})
)
SELECT feed, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(n) THEN n END AS x FROM parsed) GROUP BY feed, column_name
"""


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric feed columns."""
    feeds = {
        name: TableFolder(spark, folder).read_for_parsing(name)
        for name in NUMERIC_COLUMNS
    }
    return profiles.numeric_summary(feeds, NUMERIC_COLUMNS)


VALUE_FREQUENCIES_SQL = f"""
SELECT feed, column_name,
       row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, v NULLS LAST)::INTEGER AS place,
       v AS raw_value, count(*) AS value_count, count(*) OVER (PARTITION BY feed, column_name) AS cardinality
FROM ({_build_unpivot_sql(KEY_AND_CATEGORY_COLUMNS)}) WHERE row_id IS NOT NULL
GROUP BY feed, column_name, v QUALIFY place <= 10
"""


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values and the cardinality of each key and categorical column in the feeds."""
    return profiles.value_frequencies(
        TableFolder(spark, folder).feeds(), KEY_AND_CATEGORY_COLUMNS
    )


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the stored order item amounts."""
    return sketches.approx_numeric_summary(
        TableFolder(spark, folder).read("order_items"), ITEM_AMOUNT_COLUMNS
    )


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each column in the four feeds."""
    tables = TableFolder(spark, folder)
    estimates = {
        feed.name: sketches.approx_cardinality(tables.read(feed.name), feed.columns)
        for feed in FEEDS
    }
    return union_labelled(estimates, "feed")


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values with a frequency of about 1% or more in each key column of the shop lines."""
    return sketches.approx_frequent_values(
        TableFolder(spark, folder).read_for_parsing("order_feed"), ORDER_LINE_KEYS
    )
