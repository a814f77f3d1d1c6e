"""Load customer and product files. Reloading a file replaces its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedmend.jobs.common import (
    CLAIMS_TABLE,
    CROSSWALK_TABLE,
    LoadClock,
    conform_to_feed,
    replace_records,
    stage_rows,
)
from feedmend.operators.joins import distinct_non_null_keys
from feedmend.plans import customers, products
from feedmend.schemas import CUSTOMER_FEED, PRODUCT_FEED, SOURCE_FILE_COLUMN
from feedmend.session import run_concurrently
from feedmend.sources.warehouse import Transaction, Warehouse


def load_customers(
    warehouse: Warehouse, customer_feed: DataFrame, clock: LoadClock
) -> None:
    """Clean, deduplicate and load each file in the feed into the ``customers`` table."""
    with warehouse.transaction() as transaction:
        write_customers(
            transaction,
            customer_feed,
            distinct_non_null_keys(customer_feed, SOURCE_FILE_COLUMN),
            clock,
        )


def load_products(
    warehouse: Warehouse, product_feed: DataFrame, clock: LoadClock
) -> None:
    """Clean, deduplicate and load each file in the feed into the ``products`` table, and update the crosswalk."""
    with warehouse.transaction() as transaction:
        write_products(
            transaction,
            product_feed,
            distinct_non_null_keys(product_feed, SOURCE_FILE_COLUMN),
            clock,
        )


def write_customers(
    transaction: Transaction, feed: DataFrame, files: DataFrame, clock: LoadClock
) -> DataFrame:
    """Replace the customers loaded from ``files`` with those in ``feed``, and return the new rows."""
    customers_df = stage_rows(
        "customers",
        customers.build_customers(conform_to_feed(feed, CUSTOMER_FEED), clock.day),
    )
    replace_records(
        transaction,
        "customers",
        customers_df,
        files.select(SOURCE_FILE_COLUMN),
        [SOURCE_FILE_COLUMN, "customer_id"],
        clock,
    )
    return customers_df


def write_products(
    transaction: Transaction, feed: DataFrame, files: DataFrame, clock: LoadClock
) -> DataFrame:
    """Replace the products loaded from ``files`` with those in ``feed``, and return the new rows."""
    feed, files = conform_to_feed(feed, PRODUCT_FEED), files.select(SOURCE_FILE_COLUMN)

    def write_records() -> DataFrame:
        products_df = stage_rows("products", products.unify(feed))
        replace_records(
            transaction,
            "products",
            products_df,
            files,
            [SOURCE_FILE_COLUMN, "product_id"],
            clock,
        )
        return products_df

    return run_concurrently(
        transaction.spark, write_records, lambda: write_claims(transaction, feed, files)
    )[0]


def write_claims(
    transaction: Transaction,
    feed: DataFrame,
    files: DataFrame | None,
    extra_file_keys: Sequence[str] = (),
) -> None:
    """Replace the item number mappings (claims) of ``files``, or of all files if None, with those in ``feed``.

    Mappings are stored per file, so one overridden by a later load applies again once the overriding
    file drops its own mapping. ``extra_file_keys`` lists additional columns that identify a file.
    """
    mappings_df = products.get_key_mappings(
        feed, lit(transaction.version), [SOURCE_FILE_COLUMN, *extra_file_keys]
    )
    if files is None or CLAIMS_TABLE not in transaction:
        transaction.replace(CLAIMS_TABLE, mappings_df)
    else:
        transaction.upsert(CLAIMS_TABLE, mappings_df, files.columns, keys=files)
    write_crosswalk(transaction)


def write_crosswalk(transaction: Transaction) -> None:
    """Rebuild the crosswalk from the stored item number mappings."""
    transaction.replace(
        CROSSWALK_TABLE, products.resolve_crosswalk(transaction.read(CLAIMS_TABLE))
    )
