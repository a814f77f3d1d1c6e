"""Resolve the foreign keys of raw order lines against known customers and products.

Both ``resolve_`` functions keep every line. They derive ``order_id``, ``customer_id`` and
``product_id``, and add ``rejection``: the reason the line cannot be loaded, or null if it is valid.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, max_by, when

from feedmend.functions.identifiers import (
    canonical_order_id,
    clean_id,
    client_ref_to_customer_id,
    extract_item_number,
    extract_order_number,
)
from feedmend.functions.numbers import parse_whole_number
from feedmend.functions.text import first_filled, is_blank
from feedmend.operators.conform import with_large_expressions
from feedmend.operators.joins import (
    chain_lookups,
    distinct_non_null_keys,
    lookup,
    anti_join,
)
from feedmend.plans.customers import with_customer_id

MISSING_ORDER, UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT = REJECTIONS = (
    "missing_order",
    "unknown_customer",
    "unknown_product",
)
# Feed columns that key resolution overwrites, if present.
RESOLVED_COLUMNS = ("order_id", "cust_id", "customer_id", "product_id")


class KnownKeys(NamedTuple):
    """Lookup tables for resolving order line references. Each maps a unique ``key`` to an ``id``."""

    customers: DataFrame
    products: DataFrame
    item_numbers: DataFrame

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        products: DataFrame,
        crosswalk: DataFrame | None = None,
    ) -> "KnownKeys":
        """Build the lookup tables from the unified customers and products tables.

        Item numbers come from ``crosswalk`` if provided, otherwise from the latest product record for each number.
        """
        item_numbers = (
            _item_lookup_from_products(products)
            if crosswalk is None
            else _item_lookup_from_crosswalk(crosswalk)
        )
        return cls(
            _build_id_lookup(customers, "customer_id"),
            _build_id_lookup(products, "product_id"),
            item_numbers,
        )

    def with_stored_item_numbers(self, products: DataFrame) -> "KnownKeys":
        """Add mappings from the product records for item numbers missing from the crosswalk."""
        missing_mappings = anti_join(
            _item_lookup_from_products(products), self.item_numbers, ["key"]
        )
        return self._replace(
            item_numbers=self.item_numbers.unionByName(missing_mappings)
        )


def _build_id_lookup(table: DataFrame, column: str) -> DataFrame:
    return (
        distinct_non_null_keys(table.filter(col(column) != ""), column)
        .select(column, column)
        .toDF("key", "id")
    )


def _item_lookup_from_products(products: DataFrame) -> DataFrame:
    with_item_number = products.dropna(subset=["source_item_id_int"])
    return (
        with_item_number.groupBy("source_item_id_int")
        .agg(max_by("product_id", "product_record_id"))
        .toDF("key", "id")
    )


def _item_lookup_from_crosswalk(crosswalk: DataFrame) -> DataFrame:
    key = col("source_key")
    numeric_mappings = crosswalk.filter(key.rlike(r"^(?:0|-?[1-9][0-9]*)\z")).select(
        key.try_cast("long"), "product_id"
    )
    return numeric_mappings.toDF("key", "id").dropna()


def _with_first_matching_id(
    lines: DataFrame, output_column: str, *lookups: tuple[Column, DataFrame]
) -> DataFrame:
    """Add ``output_column`` with the id from the first ``(key, table)`` lookup that matches."""
    join_keys = {f"_key{index}": key for index, (key, _) in enumerate(lookups)}
    match_columns = [f"_hit{index}" for index in range(len(lookups))]
    lines = with_large_expressions(lines, join_keys)
    for key, match_column, (_, table) in zip(join_keys, match_columns, lookups):
        lines = lookup(lines, table.toDF(key, match_column), [key])
    return lines.withColumn(output_column, coalesce(*match_columns)).drop(
        *join_keys, *match_columns
    )


def _rejection_reason(
    raw_order_id: Column, customer_column: str, product_column: str
) -> Column:
    """Return the rejection reason, or null. Checks the raw order id so that filtering on the result does not clean it twice."""
    return (
        when(is_blank(raw_order_id), MISSING_ORDER)
        .when(isnull(customer_column), UNKNOWN_CUSTOMER)
        .when(isnull(product_column), UNKNOWN_PRODUCT)
    )


def resolve_recon_lines(feed: DataFrame, known: KnownKeys) -> DataFrame:
    """Resolve the references in the accounting feed.

    ``CLI_0082`` is looked up as ``CUST_0082`` and then unchanged. An item reference is looked up as a product
    id and then as an item number, with or without ``ITM_``. Unmatched references resolve to null.
    """
    reference = col("_reference")

    def resolve_customer(lines: DataFrame) -> DataFrame:
        cleaned = lines.withColumn("_reference", clean_id(col("client_reference")))
        lookups = (client_ref_to_customer_id(reference), known.customers), (
            reference,
            known.customers,
        )
        return _with_first_matching_id(cleaned, "customer_id", *lookups).drop(
            "_reference"
        )

    def resolve_product(lines: DataFrame) -> DataFrame:
        cleaned = lines.withColumn("_reference", clean_id(col("item_reference")))
        lookups = (reference, known.products), (
            extract_item_number(reference),
            known.item_numbers,
        )
        return _with_first_matching_id(cleaned, "product_id", *lookups).drop(
            "_reference"
        )

    lines = chain_lookups(
        feed,
        (["client_reference"], resolve_customer, [known.customers]),
        (["item_reference"], resolve_product, [known.products, known.item_numbers]),
    )
    raw_order_id = col("transaction_ref")
    return lines.withColumns(
        {
            "order_id": clean_id(raw_order_id),
            "rejection": _rejection_reason(raw_order_id, "customer_id", "product_id"),
        }
    )


def resolve_shop_lines(feed: DataFrame, known: KnownKeys) -> DataFrame:
    """Resolve the references in the shop feed, which has a string and a numeric form of each key.

    The product is looked up by its id, then by ``item_id`` as an item number, then by ``item_id`` as a
    product id. ``customer_id`` is kept even if unmatched; ``customer_known`` flags whether it matched.
    """

    def resolve_product(lines: DataFrame) -> DataFrame:
        return _with_first_matching_id(
            lines,
            "_product",
            (clean_id(col("product_id")), known.products),
            (parse_whole_number(col("item_id")), known.item_numbers),
            (col("item_id"), known.products),
        )

    lines = chain_lookups(
        feed,
        (
            ["product_id", "item_id"],
            resolve_product,
            [known.products, known.item_numbers],
        ),
    )
    lines = _with_first_matching_id(
        with_customer_id(lines), "_customer", (col("customer_id"), known.customers)
    )
    raw_order_ids = col("order_id"), col("ord_id")
    resolution_fields = {
        "customer_known": col("_customer").isNotNull(),
        "product_id": col("_product"),
        "rejection": _rejection_reason(
            first_filled(*raw_order_ids), "_customer", "_product"
        ),
    }
    order_keys = {
        "order_id": canonical_order_id(*raw_order_ids),
        "source_order_id_int": extract_order_number(*raw_order_ids),
    }
    return with_large_expressions(
        lines.withColumns(resolution_fields).drop("_customer", "_product"), order_keys
    )


def rejection_counts() -> list[Column]:
    """Return aggregates that count total lines, rejected lines per reason, and accepted lines."""
    rejection = col("rejection")
    return [
        count("*").alias("total_rows"),
        *(count_if(rejection == reason).alias(reason) for reason in REJECTIONS),
        count_if(rejection.isNull()).alias("resolved"),
    ]
