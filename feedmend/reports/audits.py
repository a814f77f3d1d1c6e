"""Data quality checks for records that were dropped, duplicated or left unreconciled during loading."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_sum,
    when,
    zeroifnull,
)

from feedmend.functions.dates import parse_date
from feedmend.functions.identifiers import canonical_order_id
from feedmend.functions.numbers import (
    amounts_differ,
    parse_number,
    parse_plain_number,
    round_money,
    sum_money,
)
from feedmend.functions.text import clean_text
from feedmend.operators.conform import union_all, union_labelled, with_large_expressions
from feedmend.operators.joins import lookup, semi_join, anti_join
from feedmend.operators.statistics import cells, get_most_frequent_values, value_counts
from feedmend.plans import customers, lines
from feedmend.plans.references import rejection_counts
from feedmend.schemas import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    SOURCE_FILE_COLUMN,
    get_record_id_column,
)
from feedmend.sources.scratch import checkpoint

# Uniqueness constraints: rule name -> (table, column).
UNIQUE_RULES = {
    "customer_id_repeated": ("customers", "customer_id"),
    "email_repeated": ("customers", "email"),
    "product_id_repeated": ("products", "product_id"),
    "order_id_repeated": ("orders", "order_id"),
}
# Foreign key constraints: rule name -> (child table, column, parent table).
REFERENCE_RULES = {
    "order_without_customer": ("orders", "customer_id", "customers"),
    "item_without_order": ("order_items", "order_id", "orders"),
    "item_without_product": ("order_items", "product_id", "products"),
    "item_without_customer": ("order_items", "customer_id", "customers"),
}
ORDER_CHARGES = ("shipping_cost", "tax", "discount")

ColumnPair = tuple[str, str, Callable[[Column], Column]]


def _normalize_text(text: Column) -> Column:
    return when(text.rlike("[!-~]"), clean_text(text, "upper"))


# Redundant column pairs per feed, each with the parser applied before comparison.
REDUNDANT_COLUMNS: dict[str, Sequence[ColumnPair]] = {
    ORDER_FEED.name: (
        ("quantity", "qty", parse_number),
        ("unit_price", "price", parse_number),
        ("order_datetime", "order_date", parse_date),
        ("order_status", "status", _normalize_text),
    ),
    CUSTOMER_FEED.name: (
        ("registration_date", "reg_date", parse_date),
        ("email", "email_address", _normalize_text),
        ("customer_status", "status", _normalize_text),
    ),
    PRODUCT_FEED.name: (
        ("stock_quantity", "stock_level", parse_number),
        ("category", "product_category", _normalize_text),
    ),
}


def resolution_funnel(resolved_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count loaded and rejected lines per feed and file, attributing each rejection to the first applicable reason."""
    outcomes_by_feed = {
        name: df.select(SOURCE_FILE_COLUMN, "rejection")
        for name, df in resolved_feeds.items()
    }
    return (
        union_labelled(outcomes_by_feed, "feed")
        .groupBy("feed", SOURCE_FILE_COLUMN)
        .agg(*rejection_counts())
    )


def unmatched_references(resolved_recon_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent raw client and item references that could not be resolved."""
    unmatched_exprs = {
        "client": when(col("customer_id").isNull(), col("client_reference")),
        "item": when(col("product_id").isNull(), col("item_reference")),
    }
    counts_df = value_counts(
        cells(resolved_recon_df, unmatched_exprs).filter(col("value") != "")
    )
    ranked_df = get_most_frequent_values(counts_df, limit).select(
        "column_name", "place", "value", "frequency"
    )
    return ranked_df.toDF("kind", "place", "raw_reference", "line_count")


def line_total_audit(recon_feed_df: DataFrame) -> DataFrame:
    """Find raw reconciliation lines whose reported total differs from quantity times unit price."""
    return _select_total_columns(
        recon_feed_df.withColumns(lines.parse_recon_total_fields()).filter(
            lines.has_total_mismatch()
        )
    )


def raw_line_total_audit(recon_feed_df: DataFrame) -> DataFrame:
    """Run a stricter ``line_total_audit`` for initial profiling, treating anything but a plain decimal as 0."""
    source_columns = {
        "quantity": "quantity_ordered",
        "unit_price": "unit_cost",
        "given_total": "total_value",
    }
    parsed_df = recon_feed_df.withColumns(
        {
            name: zeroifnull(parse_plain_number(col(source)))
            for name, source in source_columns.items()
        }
    )
    return _select_total_columns(
        parsed_df.filter(
            lines.exceeds_tolerance(col("given_total"), lines.computed_total())
        )
    )


def _select_total_columns(flagged_df: DataFrame) -> DataFrame:
    computed_total = lines.computed_total().alias("computed_total")
    return flagged_df.select(
        "row_id",
        SOURCE_FILE_COLUMN,
        "quantity",
        "unit_price",
        computed_total,
        "given_total",
    )


def count_findings_per_file(findings_df: DataFrame) -> DataFrame:
    """Count audit findings per source file."""
    return findings_df.groupBy(SOURCE_FILE_COLUMN).agg(
        count("*").alias("flagged_lines")
    )


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find records that violate a primary key, foreign key or unique email constraint. Nulls are ignored."""

    def select_non_null(table: str, column: str) -> DataFrame:
        return (
            tables[table]
            .select(get_record_id_column(table), column)
            .toDF("record_id", "offending_value")
            .dropna()
        )

    keys = ["rule_name", "offending_value"]
    values_df = union_labelled(
        {rule: select_non_null(*target) for rule, target in UNIQUE_RULES.items()},
        "rule_name",
    )
    counts_df = values_df.groupBy(*keys).agg(
        F.min("record_id").alias("first_id"), count("*").alias("records")
    )
    non_unique_df = lookup(
        values_df, counts_df.filter(col("records") > 1), keys, "inner"
    )
    duplicates_df = non_unique_df.filter(col("record_id") > col("first_id")).select(
        *values_df.columns
    )

    orphans_by_rule = {
        rule: anti_join(
            select_non_null(table, column),
            select_non_null(parent, column),
            ["offending_value"],
        )
        for rule, (table, column, parent) in REFERENCE_RULES.items()
    }
    return duplicates_df.unionByName(union_labelled(orphans_by_rule, "rule_name"))


def _total(column: str) -> Column:
    return round_money(sum_money(col(column))).alias(column)


def order_total_audit(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find orders in each file whose header and items are inconsistent, as happens after duplicate or failed loads."""
    keys = ["order_id", SOURCE_FILE_COLUMN]
    header_amounts_df = orders_df.select(
        *keys, zeroifnull("order_total_value_gross").alias("header_gross")
    )
    item_amounts_df = items_df.select(
        *keys, zeroifnull("line_item_total_value").alias("item_gross")
    )
    totals_df = (
        union_all([header_amounts_df, item_amounts_df])
        .groupBy(*keys)
        .agg(
            count("header_gross").alias("header_count"),
            count("item_gross").alias("item_count"),
            _total("header_gross"),
            _total("item_gross"),
        )
    )
    finding = (
        when(col("header_count") == 0, "no_header")
        .when(col("item_count") == 0, "no_items")
        .when(col("header_count") > 1, "repeated_header")
        .when(amounts_differ(col("header_gross"), col("item_gross")), "total_mismatch")
    )
    return totals_df.select(
        *keys, finding.alias("finding"), *totals_df.columns[len(keys) :]
    ).dropna(subset=["finding"])


def repeated_charge_audit(order_feed_df: DataFrame) -> DataFrame:
    """Find order-level charges duplicated across lines and compute how much summing them overstates the order."""
    keyed_df = order_feed_df.withColumn(
        "order_id", canonical_order_id(col("order_id"), col("ord_id"))
    )
    amounts_df = keyed_df.select(
        "order_id", *(parse_number(col(name)).alias(name) for name in ORDER_CHARGES)
    )

    def summarize_charge(name: str) -> Column:
        nonzero_charge = when(col(name) != 0, col(name))
        min_amount = round_money(F.min(nonzero_charge))
        max_amount = round_money(F.max(nonzero_charge))
        return struct(
            count(nonzero_charge).alias("line_count"),
            when(min_amount == max_amount, min_amount).alias("amount"),
        ).alias(name)

    per_order_df = amounts_df.groupBy("order_id").agg(
        *map(summarize_charge, ORDER_CHARGES)
    )
    charges_df = per_order_df.unpivot(
        "order_id", list(ORDER_CHARGES), "charge", "lines"
    ).select("order_id", "charge", "lines.*")
    duplicated_df = charges_df.dropna().filter(col("line_count") > 1)
    return duplicated_df.withColumn(
        "overstated_by", round_money(col("amount") * (col("line_count") - 1))
    )


def payment_reconciliation(recon_lines_df: DataFrame) -> DataFrame:
    """Compare amounts due and paid per reconciliation order and classify it as settled, underpaid or overpaid."""
    orders_df = (
        recon_lines_df.withColumn("amount_due", lines.amount_due())
        .groupBy("order_id")
        .agg(
            *(
                min_by(name, "row_id").alias(name)
                for name in ("customer_id", "payment_status")
            ),
            _total("amount_due"),
            _total("amount_paid"),
        )
    )
    due = col("amount_due")
    paid = col("amount_paid")
    finding = (
        when(~amounts_differ(due, paid), "settled")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return orders_df.withColumn("finding", finding)


def cross_feed_reconciliation(
    shop_lines_df: DataFrame, recon_lines_df: DataFrame
) -> DataFrame:
    """Compare quantities and totals per product for orders present in both feeds."""
    keys = ["order_id", "product_id"]
    feed_dfs = (
        df.select(*keys, "quantity", "line_item_total_value").toDF(
            *keys, f"{prefix}_quantity", f"{prefix}_value"
        )
        for prefix, df in (("order", shop_lines_df), ("recon", recon_lines_df))
    )
    quantity_sums = (
        try_sum(name).alias(name) for name in ("order_quantity", "recon_quantity")
    )
    totals_df = checkpoint(
        union_all(feed_dfs)
        .groupBy(*keys)
        .agg(*quantity_sums, _total("order_value"), _total("recon_value"))
    )
    coverage_df = totals_df.groupBy("order_id").agg(
        least(count("order_value"), count("recon_value")).alias("both")
    )
    finding = (
        when(col("recon_value").isNull(), "order_only")
        .when(col("order_value").isNull(), "recon_only")
        .when(col("order_quantity") != col("recon_quantity"), "quantity_differs")
        .when(amounts_differ(col("order_value"), col("recon_value")), "value_differs")
        .otherwise("matched")
    )
    return semi_join(
        totals_df, coverage_df.filter(col("both") > 0), ["order_id"]
    ).withColumn("finding", finding)


def redundant_field_conflicts(
    feeds: Mapping[str, DataFrame],
    pairs_by_feed: Mapping[str, Sequence[ColumnPair]] = REDUNDANT_COLUMNS,
) -> DataFrame:
    """Count the rows in which each redundant column pair is missing, partially populated, equal or conflicting."""
    return union_labelled(
        {
            name: _count_pair_outcomes(feeds[name], pairs)
            for name, pairs in pairs_by_feed.items()
        },
        "feed",
    )


def _count_pair_outcomes(feed: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    def summarize_pair(first_name: str, second_name: str) -> Column:
        first = col(first_name)
        second = col(second_name)
        both_present_count = count(first == second)
        match_count = count_if(first == second)
        return struct(
            lit(first_name).alias("first_column"),
            lit(second_name).alias("second_column"),
            count_if(coalesce(first, second).isNull()).alias("both_missing"),
            (count(first) - both_present_count).alias("first_only"),
            (count(second) - both_present_count).alias("second_only"),
            match_count.alias("agreeing"),
            (both_present_count - match_count).alias("conflicting"),
        )

    parsed_df = with_large_expressions(
        feed, {name: parser(col(name)) for *names, parser in pairs for name in names}
    )
    pair_counts = array(*(summarize_pair(first, second) for first, second, _ in pairs))
    return parsed_df.agg(pair_counts.alias("pairs")).select(inline("pairs"))


def email_dedupe_losses(
    customer_feed_df: DataFrame, order_feed_df: DataFrame
) -> DataFrame:
    """Find customers that email deduplication drops from every file and count the shop order lines lost as a result."""
    deduped_df = customers.get_id_dedupe_survivors(
        customers.with_key_columns(customer_feed_df)
    )
    is_retained = coalesce("email_holder.row_id", "row_id") == col("row_id")
    surviving_customer = struct(
        "email", col("email_holder.customer_id").alias("surviving_customer_id")
    )
    outcomes_df = deduped_df.groupBy("customer_id").agg(
        bool_or(is_retained).alias("kept"),
        min_by(surviving_customer, "row_id").alias("first_loss"),
    )
    line_counts_df = (
        customers.with_customer_id(order_feed_df)
        .groupBy("customer_id")
        .agg(count("*").alias("lost_lines"))
    )
    dropped_df = lookup(
        outcomes_df.filter(~col("kept")), line_counts_df, ["customer_id"]
    )
    return dropped_df.select(
        "customer_id", "first_loss.*", zeroifnull("lost_lines").alias("lost_lines")
    )
