"""Revenue metrics and order reports over the unified tables.

Business keys are not unique across files. As in a plain SQL join, a record counts once per matching row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    min_by,
    substring,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from feedmend.functions.numbers import sum_money
from feedmend.operators.joins import lookup, semi_join
from feedmend.operators.ranking import deduplicate_by_key, top_n, top_n_per_group
from feedmend.operators.statistics import cells, value_counts, with_share
from feedmend.plans.orders import filter_valid_orders
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.sources.scratch import checkpoint

HEADER_KEY = ["order_id", SOURCE_FILE_COLUMN]

_ITEM_DETAIL_COLUMNS = ("quantity", "unit_price", "line_item_total_value")
_HEADER_DETAIL_COLUMNS = (
    "order_date",
    "order_status",
    "payment_method",
    "payment_status",
    "delivery_status",
)


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Compute total revenue, distinct order count and average value per order record for valid orders."""
    net_value = col("order_total_value_net")
    return filter_valid_orders(orders).agg(
        zeroifnull(sum_money(net_value)).alias("total_revenue"),
        count_distinct("order_id").alias("total_orders"),
        zeroifnull(try_divide(sum_money(net_value), count(net_value))).alias(
            "avg_order_value"
        ),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute the record count and net revenue of valid orders per calendar month. Also supports streaming input."""
    dated_orders_df = filter_valid_orders(orders).dropna(subset=["order_date"])
    monthly_df = dated_orders_df.groupBy(
        trunc(col("order_date").cast("date"), "month").alias("sale_month")
    ).agg(
        count("*").alias("order_rows"),
        sum_money(col("order_total_value_net")).alias("revenue"),
    )
    return monthly_df.withColumn(
        "sale_month", substring(col("sale_month").cast("string"), 1, len("yyyy-MM"))
    )


def product_revenue(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Sum the line totals of valid orders, net of discounts, per product name.

    Duplicate orders and products are pre-aggregated into counts and used as multipliers to avoid join fan-out.
    """
    header_counts_df = (
        filter_valid_orders(orders).groupBy("order_id").agg(count("*").alias("headers"))
    )
    product_counts_df = products.groupBy("product_id", "product_name").agg(
        count("*").alias("records")
    )
    net_value = col("line_item_total_value") - zeroifnull("line_item_discount")
    sales_df = lookup(
        items.select("order_id", "product_id", net_value.alias("net")),
        header_counts_df,
        ["order_id"],
        "inner",
    )
    product_totals_df = sales_df.groupBy("product_id").agg(
        sum_money(col("net") * col("headers")).alias("net")
    )
    return (
        lookup(product_counts_df, product_totals_df, ["product_id"], "inner")
        .groupBy("product_name")
        .agg(sum_money(col("net") * col("records")).alias("revenue"))
    )


def top_products(
    items: DataFrame, products: DataFrame, orders: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top product names, ranked by revenue rounded to the cent."""
    order_by = [F.round("revenue", 2).desc_nulls_last(), asc_nulls_last("product_name")]
    return top_n(product_revenue(items, products, orders), order_by, limit)


def _get_join_specs(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> list[tuple[DataFrame, list[str]]]:
    """Return the (lookup table, join keys) pairs for order items. Each table's first column is its record ID."""
    return [
        (
            orders.select("order_record_id", *HEADER_KEY, *_HEADER_DETAIL_COLUMNS),
            HEADER_KEY,
        ),
        (
            products.select("product_record_id", "product_id", "product_name"),
            ["product_id"],
        ),
        (
            customers.select("customer_record_id", "customer_id", "customer_name"),
            ["customer_id"],
        ),
    ]


def _select_detail_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "order_item_record_id",
        "order_id",
        "product_id",
        "product_name",
        "customer_id",
        "customer_name",
        *_ITEM_DETAIL_COLUMNS,
        *_HEADER_DETAIL_COLUMNS,
        col(SOURCE_FILE_COLUMN).alias("item_source_file"),
        when(col("order_record_id").isNotNull(), col(SOURCE_FILE_COLUMN)).alias(
            "order_source_file"
        ),
    )


def order_item_details(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each item with its product name, customer name and the order header from the same source file."""
    for lookup_df, join_keys in _get_join_specs(orders, products, customers):
        items = items.join(lookup_df, join_keys, "left")
    return _select_detail_columns(items)


def recent_order_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest ``limit`` rows of ``order_item_details`` without computing the full result.

    Every item produces at least one row, so only the latest ``limit`` items are needed, along
    with at most ``limit`` matches per item from each lookup table.
    """
    date_desc = desc_nulls_last("order_date")
    order_by: list[Column | str] = [date_desc, desc("order_item_record_id")]
    dates_df = orders.groupBy(*HEADER_KEY).agg(F.max("order_date").alias("order_date"))
    projected_df = items.select(
        "order_item_record_id",
        *HEADER_KEY,
        "product_id",
        "customer_id",
        *_ITEM_DETAIL_COLUMNS,
    )
    joined_df = recent_df = checkpoint(
        lookup(projected_df, dates_df, HEADER_KEY)
        .orderBy(*order_by)
        .limit(limit)
        .drop("order_date")
    )
    for lookup_df, join_keys in _get_join_specs(orders, products, customers):
        record_id_column = lookup_df.columns[0]
        rank_by = (
            [date_desc, record_id_column]
            if "order_date" in lookup_df.columns
            else [record_id_column]
        )
        matches_df = top_n_per_group(
            semi_join(lookup_df, recent_df, join_keys), join_keys, rank_by, limit
        ).drop("place")
        order_by.append(record_id_column)
        joined_df = (
            joined_df.join(matches_df, join_keys, "left")
            .orderBy(*order_by)
            .limit(limit)
        )
    return _select_detail_columns(joined_df)


def order_mix_from_details(details_df: DataFrame) -> DataFrame:
    """Count the orders in a subset of ``order_item_details`` by status and by payment method, deduplicated per file."""
    facets = ["order_status", "payment_method"]
    order_by = [desc_nulls_last("order_date"), *map(asc_nulls_last, facets)]
    headers_df = deduplicate_by_key(
        details_df, ["order_id", "order_source_file"], order_by
    )
    return value_counts(cells(headers_df, facets).dropna()).toDF(
        "facet", "facet_value", "order_count"
    )


def _count_orders_by(orders: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Count orders with items in the same file, grouped by their first header's ``column`` and excluding nulls."""
    headers_df = orders.groupBy(*HEADER_KEY).agg(
        min_by(column, "order_record_id").alias(column)
    )
    matched_df = headers_df.join(items.select(*HEADER_KEY).distinct(), HEADER_KEY)
    return (
        matched_df.dropna(subset=[column])
        .groupBy(column)
        .agg(count("*").alias("order_count"))
    )


def order_status_mix(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order count and share for each status, counting each order once per source file."""
    return with_share(
        checkpoint(_count_orders_by(orders, items, "order_status")), "order_count"
    )


def payment_method_mix(
    orders: DataFrame, items: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top payment methods by order count, counting each order once per source file."""
    return top_n(
        _count_orders_by(orders, items, "payment_method"),
        [desc("order_count"), "payment_method"],
        limit,
    )
