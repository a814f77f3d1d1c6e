"""Parse resolved lines from the accounting (recon) and shop feeds into typed order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructField, StructType

from feedmend.functions.categories import standardize_category
from feedmend.functions.dates import parse_timestamp
from feedmend.functions.numbers import round_money
from feedmend.functions.text import first_filled
from feedmend.operators.conform import union_all, with_large_expressions
from feedmend.plans.cleaning_rules import STRICT_RULES, CleaningRules
from feedmend.schemas import (
    DOUBLE,
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    SOURCE_FILE_COLUMN,
    STRING,
    LONG,
)
from feedmend.vocabularies import ORDER_STATUSES, PAYMENT_STATUSES, UNKNOWN

_TYPED_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "line_item_total_value",
    "line_item_discount",
    "line_item_tax",
    "line_item_shipping_fee",
    "amount_paid",
)
RECON_LINE_COLUMNS = (
    "row_id",
    SOURCE_FILE_COLUMN,
    "order_id",
    *_TYPED_COLUMNS,
    "payment_status",
    "delivery_status",
    "notes",
    "original_line_identifier",
)
SHOP_LINE_COLUMNS = (
    "row_id",
    SOURCE_FILE_COLUMN,
    "order_id",
    "source_order_id_int",
    *_TYPED_COLUMNS,
    "line_status",
    "payment_method",
    "shipping_address_full",
    "tracking_number",
    "notes",
    "original_line_identifier",
)
# Sort order of combined lines: the accounting feed first, then arrival order within each feed.
LINE_SORT_COLUMNS = ("feed_no", "row_id")
_COLUMN_TYPES = {
    field.name: field.dataType for field in (*ORDERS_SCHEMA, *ORDER_ITEMS_SCHEMA)
}
_COLUMN_TYPES |= {
    "feed_no": LONG,
    "row_id": LONG,
    "amount_paid": DOUBLE,
    "line_status": STRING,
}
COMBINED_LINES_SCHEMA = StructType(
    [
        StructField(name, _COLUMN_TYPES[name])
        for name in dict.fromkeys(
            [*RECON_LINE_COLUMNS, *SHOP_LINE_COLUMNS, *LINE_SORT_COLUMNS]
        )
    ]
)

# Line totals may differ by the absolute tolerance plus the relative tolerance times the expected total.
TOTAL_ABSOLUTE_TOLERANCE = 1e-8
TOTAL_RELATIVE_TOLERANCE = 1e-5


def _filter_accepted(resolved: DataFrame) -> DataFrame:
    return resolved.filter(col("rejection").isNull())


def _parse_amounts(rules: CleaningRules, **source_columns: str) -> dict[str, Column]:
    return {
        name: rules.number(col(source), 0.0) for name, source in source_columns.items()
    }


def parse_recon_total_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Parse an accounting line's quantity, unit price and reported total. The total is used only for validation."""
    return {
        "quantity": rules.whole_number(col("quantity_ordered"), 1),
        "unit_price": rules.number(col("unit_cost"), 0.0),
        "given_total": rules.number(col("total_value")),
    }


def computed_total() -> Column:
    """Return quantity times unit price for a typed line."""
    return col("quantity") * col("unit_price")


def exceeds_tolerance(actual: Column, expected: Column) -> Column:
    """Check whether a line total differs from ``expected`` by more than the rounding tolerance."""
    return F.abs(
        actual - expected
    ) > TOTAL_ABSOLUTE_TOLERANCE + TOTAL_RELATIVE_TOLERANCE * F.abs(expected)


def has_total_mismatch() -> Column:
    """Check whether quantity times unit price differs from ``given_total``; null if the line has no reported total."""
    return exceeds_tolerance(computed_total(), col("given_total"))


def recon_lines(resolved: DataFrame, rules: CleaningRules = STRICT_RULES) -> DataFrame:
    """Parse the lines accepted by ``resolve_recon_lines``. The result includes all ``RECON_LINE_COLUMNS``."""
    return parse_recon_lines(_filter_accepted(resolved), rules)


def parse_recon_lines(
    resolved: DataFrame, rules: CleaningRules = STRICT_RULES
) -> DataFrame:
    """Parse accounting lines like ``recon_lines``, without filtering out rejected lines."""
    parsed = {
        "order_date": parse_timestamp(col("transaction_date")),
        **parse_recon_total_fields(rules),
        **_parse_amounts(
            rules, line_item_discount="discount_applied", line_item_tax="tax_amount"
        ),
        **_parse_amounts(
            rules, line_item_shipping_fee="shipping_fee", amount_paid="amount_paid"
        ),
        "notes": rules.text(col("notes_comments")),
    }
    derived = {
        "line_item_total_value": computed_total(),
        "payment_status": standardize_category(col("payment_status"), PAYMENT_STATUSES),
        "delivery_status": standardize_category(col("delivery_status"), ORDER_STATUSES),
        "original_line_identifier": concat_ws(
            "_", "transaction_ref", lit("RECON"), "item_reference", "row_no"
        ),
    }
    return with_large_expressions(resolved, parsed).withColumns(derived)


def shop_lines(resolved: DataFrame, rules: CleaningRules = STRICT_RULES) -> DataFrame:
    """Parse the lines accepted by ``resolve_shop_lines``. The result includes all ``SHOP_LINE_COLUMNS``."""
    return parse_shop_lines(_filter_accepted(resolved), rules)


def parse_shop_lines(
    resolved: DataFrame, rules: CleaningRules = STRICT_RULES
) -> DataFrame:
    """Parse shop lines like ``shop_lines``, without filtering out rejected lines.

    Redundant columns are coalesced before parsing, so an unparseable value does not trigger the fallback.
    """
    fallback_columns = {
        "order_datetime": "order_date",
        "quantity": "qty",
        "unit_price": "price",
        "order_status": "status",
    }
    coalesced = {
        name: first_filled(col(name), col(fallback))
        for name, fallback in fallback_columns.items()
    }
    parsed = {
        "order_date": parse_timestamp(col("order_datetime")),
        "quantity": rules.whole_number(col("quantity"), 1),
        "given_total": rules.number(col("total_amount")),
        **_parse_amounts(rules, unit_price="unit_price", line_item_discount="discount"),
        **_parse_amounts(
            rules, line_item_tax="tax", line_item_shipping_fee="shipping_cost"
        ),
        "payment_method": rules.text(col("payment_method"), "lower", UNKNOWN),
        "shipping_address_full": rules.text(col("shipping_address")),
        "tracking_number": rules.text(col("tracking_number")),
        "notes": rules.text(col("notes")),
    }
    item_id = first_filled(col("item_id"), lit("NO_ITEM_ID"))
    derived = {
        "line_item_total_value": coalesce("given_total", computed_total()),
        "line_status": standardize_category(col("order_status"), ORDER_STATUSES),
        "original_line_identifier": concat_ws(
            "_", "order_id", lit("UNSTR"), "product_id", item_id, "row_no"
        ),
    }
    typed_lines = resolved
    for expressions in (coalesced, parsed, derived):
        typed_lines = with_large_expressions(typed_lines, expressions)
    return typed_lines.withColumn("amount_paid", round_money(amount_due()))


def amount_due() -> Column:
    """Return the amount due for a typed line: total minus discount, plus tax and shipping."""
    net = col("line_item_total_value") - col("line_item_discount")
    return net + col("line_item_tax") + col("line_item_shipping_fee")


def union_lines(recon: DataFrame, shop: DataFrame, *extra_columns: str) -> DataFrame:
    """Union the typed lines of both feeds, including ``extra_columns``. Columns missing from a feed are filled with null."""
    feeds = (
        recon.select(*RECON_LINE_COLUMNS, *extra_columns),
        shop.select(*SHOP_LINE_COLUMNS, *extra_columns),
    )
    return union_all(
        lines.withColumn("feed_no", lit(feed_no)) for feed_no, lines in enumerate(feeds)
    )
