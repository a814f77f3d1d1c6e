"""Rebuild all four unified tables from the four raw feeds in a single transaction.

``feeds`` maps the name of each feed in ``schemas.FEEDS`` to its DataFrame. The file registry is not modified.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from feedmend.jobs.common import (
    CROSSWALK_TABLE,
    Counts,
    LoadClock,
    conform_to_feed,
    build_table_records,
    log_counts,
    stage_rows,
)
from feedmend.jobs.masters import write_claims
from feedmend.jobs.orders import LineIngestor, write_all_orders
from feedmend.plans import customers, products
from feedmend.plans.cleaning_rules import TOLERANT_RULES
from feedmend.plans.references import KnownKeys
from feedmend.reports.audits import constraint_violations
from feedmend.schemas import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    RECON_FEED,
    UNIFIED_TABLE_SCHEMAS,
)
from feedmend.session import run_concurrently
from feedmend.sources.warehouse import Transaction, Warehouse

Unifier = Callable[[DataFrame], DataFrame]


class ConstraintError(ValueError):
    """Raised when a load would violate a primary key, foreign key or unique email constraint."""


def full_load(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], clock: LoadClock
) -> Counts:
    """Rebuild the tables using the strict cleaning rules. IDs are unique within each file."""
    with warehouse.transaction() as transaction:
        known = _write_masters(
            transaction,
            feeds,
            lambda feed: customers.build_customers(feed, clock.day),
            products.unify,
            clock,
        )
        ingestor = LineIngestor(known)
        write_all_orders(
            transaction,
            ingestor.both(feeds[ORDER_FEED.name], feeds[RECON_FEED.name]),
            clock,
        )
    return log_counts("full_load", ingestor.counts())


def keyed_full_load(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], clock: LoadClock
) -> Counts:
    """Rebuild the tables using the tolerant cleaning rules, for a database that enforces constraints.

    IDs and emails are deduplicated across files, keeping the first occurrence, and every order has a status.
    The new tables are validated before the commit, so a ``ConstraintError`` leaves the existing ones unchanged.
    """

    def unify_customers(feed: DataFrame) -> DataFrame:
        return customers.standardize(
            customers.deduplicate_across_files(
                customers.with_key_columns(feed, TOLERANT_RULES)
            ),
            clock.day,
            TOLERANT_RULES,
        )

    def unify_products(feed: DataFrame) -> DataFrame:
        return products.standardize(
            products.first_seen(products.identify(feed)), TOLERANT_RULES
        )

    with warehouse.transaction() as transaction:
        ingestor = LineIngestor(
            _write_masters(transaction, feeds, unify_customers, unify_products, clock),
            TOLERANT_RULES,
        )
        lines_df = ingestor.both(feeds[ORDER_FEED.name], feeds[RECON_FEED.name])
        write_all_orders(transaction, lines_df, clock, cascade_status=True)
        enforce_constraints(transaction)
    return log_counts("keyed_full_load", ingestor.counts())


def enforce_constraints(transaction: Transaction) -> None:
    """Raise ``ConstraintError`` with violation counts per rule if the unified tables violate any constraint."""
    violations_df = constraint_violations(
        {table: transaction.read(table) for table in UNIFIED_TABLE_SCHEMAS}
    )
    if violation_counts := dict(violations_df.groupBy("rule_name").count().collect()):
        raise ConstraintError(f"Records break these rules: {violation_counts}")


def _write_masters(
    transaction: Transaction,
    feeds: Mapping[str, DataFrame],
    unify_customers: Unifier,
    unify_products: Unifier,
    clock: LoadClock,
) -> KnownKeys:
    customer_feed, product_feed = (
        conform_to_feed(feeds[feed.name], feed)
        for feed in (CUSTOMER_FEED, PRODUCT_FEED)
    )

    def overwrite_table(table: str, df: DataFrame) -> None:
        transaction.replace(
            table,
            build_table_records(
                table, stage_rows(table, df, "row_id"), ["row_id"], clock
            ),
        )

    run_concurrently(
        transaction.spark,
        lambda: overwrite_table("customers", unify_customers(customer_feed)),
        lambda: overwrite_table("products", unify_products(product_feed)),
        lambda: write_claims(transaction, product_feed, files=None),
    )
    return KnownKeys.of(
        *(
            transaction.read(table)
            for table in ("customers", "products", CROSSWALK_TABLE)
        )
    )
