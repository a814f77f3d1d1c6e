"""Aggregate order lines into orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmend.functions.numbers import round_money, sum_money
from feedmend.functions.text import fill_null
from feedmend.operators.joins import semi_join, anti_join
from feedmend.plans.lines import LINE_SORT_COLUMNS
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.vocabularies import ORDER_STATUSES, UNKNOWN, VOID_ORDER_STATUSES

# Columns that take the first non-null value among an order's lines, with the default to use if all are null.
_FIRST_VALUE_DEFAULTS = {
    "customer_id": None,
    SOURCE_FILE_COLUMN: None,
    "payment_method": UNKNOWN,
    "payment_status": UNKNOWN,
    "delivery_status": UNKNOWN,
    "shipping_address_full": None,
    "tracking_number": None,
    "source_order_id_int": None,
}
_TOTAL_SOURCE_COLUMNS = {
    "shipping_cost_total": "line_item_shipping_fee",
    "tax_total": "line_item_tax",
    "discount_total": "line_item_discount",
    "order_total_value_gross": "line_item_total_value",
    "amount_paid_total": "amount_paid",
}
# All possible line statuses, in tie-breaking order.
_STATUS_CANDIDATES = (*sorted({*ORDER_STATUSES.values(), UNKNOWN}), None)


def is_revenue_status(order_status: Column) -> Column:
    """Check whether an order with this status counts as revenue. A null status does."""
    return order_status.isNull() | ~order_status.isin(*VOID_ORDER_STATUSES)


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Filter out cancelled and returned orders."""
    return orders.filter(is_revenue_status(col("order_status")))


def _count_statuses(status: Column) -> Column:
    """Count the lines per candidate status. Fixed counters allow partial aggregation before the shuffle and also count nulls."""
    return array(
        *(count_if(status.eqNullSafe(candidate)) for candidate in _STATUS_CANDIDATES)
    )


def _most_frequent_status(counts: Column) -> Column:
    return element_at(
        lit(list(_STATUS_CANDIDATES)),
        array_position(counts, array_max(counts)).cast("int"),
    )


def _round_totals_with_net(totals: dict[str, Column]) -> dict[str, Column]:
    """Add the net total and round all totals. Net is gross minus discount, excluding tax and shipping."""
    net = totals["order_total_value_gross"] - totals["discount_total"]
    return {
        name: round_money(total)
        for name, total in {**totals, "order_total_value_net": net}.items()
    }


def _cascaded_status() -> Column:
    return coalesce("delivery_status", "line_status")


def _first_non_null(name: str) -> Column:
    """Return an aggregate for the column's first non-null value in line sort order."""
    return F.min(when(col(name).isNotNull(), struct(*LINE_SORT_COLUMNS, name)))[name]


def aggregate_orders(
    lines: DataFrame, per: Sequence[str] = (), *, cascade_status: bool = False
) -> DataFrame:
    """Aggregate combined lines by ``order_id``, and also by file if ``per`` lists the columns that identify one.

    The order status is the most frequent line status. Accounting lines have a null status unless
    ``cascade_status`` is set, in which case their delivery status is used. Sort the result by
    ``first_line`` to get arrival order.
    """
    sort_key = struct(*LINE_SORT_COLUMNS)
    first_values = (
        fill_null(_first_non_null(name), default).alias(name)
        for name, default in _FIRST_VALUE_DEFAULTS.items()
        if name not in per
    )
    totals = _round_totals_with_net(
        {
            total: sum_money(col(amount))
            for total, amount in _TOTAL_SOURCE_COLUMNS.items()
        }
    )
    # Spark uses a sort aggregate here. File names and ids share prefixes, so a leading hash speeds up key comparisons.
    orders = lines.groupBy(
        xxhash64(*per, "order_id").alias("_hash"), *per, "order_id"
    ).agg(
        *first_values,
        *(total.alias(name) for name, total in totals.items()),
        F.min("order_date").alias("order_date"),
        count("*").alias("line_count"),
        F.min(sort_key).alias("first_line"),
        _count_statuses(
            _cascaded_status() if cascade_status else col("line_status")
        ).alias("tally"),
        array_join(sort_array(collect_set("notes")), "; ").alias("notes"),
    )
    derived = {
        "order_status": _most_frequent_status(col("tally")),
        "notes": nullif("notes", lit("")),
    }
    return orders.withColumns(derived).drop("_hash", "tally")


def aggregate_running_orders(partial_orders: DataFrame) -> DataFrame:
    """Aggregate accounting lines, each with a ``line_count``, into orders that can be updated incrementally.

    Each order keeps its first ``row_id`` and its unrounded sums under the line-level column names,
    so the output can be re-aggregated with later lines.
    """
    amount_columns = ("line_item_total_value", "line_item_discount", "amount_paid")
    aggregated = partial_orders.groupBy("order_id").agg(
        *(
            min_by(name, "row_id").alias(name)
            for name in ("customer_id", "payment_status", "delivery_status")
        ),
        *(F.min(name).alias(name) for name in ("row_id", "order_date")),
        F.sum("line_count").alias("line_count"),
        *(sum_money(col(name)).alias(name) for name in amount_columns),
    )
    totals = {
        total: col(amount)
        for total, amount in _TOTAL_SOURCE_COLUMNS.items()
        if amount in amount_columns
    }
    return aggregated.withColumns(_round_totals_with_net(totals))


def derive_cascaded_statuses(lines: DataFrame) -> DataFrame:
    """Derive each order's most frequent delivery or line status, so that cancelled deliveries do not count as revenue."""
    status_counts = lines.groupBy("order_id").agg(
        _count_statuses(_cascaded_status()).alias("tally"),
        count("*").alias("line_count"),
    )
    statuses = status_counts.select(
        "order_id",
        _most_frequent_status(col("tally")).alias("order_status"),
        array_max("tally").alias("votes"),
        "line_count",
    )
    return statuses.withColumn(
        "counts_as_revenue", is_revenue_status(col("order_status"))
    )


def split_by_known_customer(
    orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into ``(matched, unmatched)`` by customer. If every ``customer_id`` is null, all count as matched."""
    if orders.dropna(subset=["customer_id"]).isEmpty():
        return orders, orders.limit(0)
    return semi_join(orders, customers, ["customer_id"]), anti_join(
        orders, customers, ["customer_id"]
    )


def find_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items with no matching order in any file."""
    return anti_join(items, orders, ["order_id"])
