"""Counts, filters, searches and rankings for browsing customers and products."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from feedmend.operators.conform import union_labelled
from feedmend.operators.numbering import running_total
from feedmend.operators.ranking import top_n
from feedmend.operators.statistics import cells, value_counts, with_share

ALL_CATEGORIES = "All"
CUSTOMER_FACETS = ("segment", "status")
PRODUCT_FACETS = ("category",)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_labelled(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def customer_mix(customers_df: DataFrame) -> DataFrame:
    """Compute the distribution of customer records by segment and by status, ignoring nulls."""
    counts_df = value_counts(cells(customers_df, CUSTOMER_FACETS).dropna()).toDF(
        "facet", "facet_value", "customer_count"
    )
    return with_share(counts_df, "customer_count", within=["facet"])


def facet_values(customers_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """List the distinct segment, status and category filter values, with their sort position in ``place``."""
    values_df = (
        cells(customers_df, CUSTOMER_FACETS)
        .union(cells(products_df, PRODUCT_FACETS))
        .toDF("facet", "facet_value")
    )
    ranked_df = running_total(
        values_df.dropna().distinct().withColumn("one", lit(1)),
        ["facet"],
        ["facet_value"],
        "one",
    )
    return ranked_df.select(
        "facet", "facet_value", col("running_total").cast("int").alias("place")
    )


def filter_customers(
    customers_df: DataFrame, segments: Sequence[str] = (), statuses: Sequence[str] = ()
) -> DataFrame:
    """Filter customers by segment and status. An empty sequence disables that filter."""
    for column, allowed_values in (("segment", segments), ("status", statuses)):
        if allowed_values:
            customers_df = customers_df.filter(col(column).isin(*allowed_values))
    return customers_df


def search_products(
    products_df: DataFrame, pattern: str = "", category: str = ALL_CATEGORIES
) -> DataFrame:
    """Filter products by category and by a case-insensitive search for the regex ``pattern`` in the name."""
    if category != ALL_CATEGORIES:
        products_df = products_df.filter(col("category") == category)
    return (
        products_df.filter(col("product_name").rlike(f"(?id){pattern}"))
        if pattern
        else products_df
    )


def top_categories(products_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by product record count."""
    counts_df = (
        products_df.dropna(subset=["category"])
        .groupBy("category")
        .agg(count("*").alias("product_count"))
    )
    return top_n(counts_df, [desc("product_count"), "category"], limit)


def top_stock(products_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top product records by stock quantity, breaking ties by lowest record ID."""
    known_stock_df = products_df.filter(col("stock_quantity").isNotNull())
    columns = ("product_record_id", "product_id", "product_name", "stock_quantity")
    return top_n(
        known_stock_df.select(*columns),
        [desc("stock_quantity"), "product_record_id"],
        limit,
    )
