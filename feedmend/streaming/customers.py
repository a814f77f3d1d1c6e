"""Incrementally maintain the deduplicated customers table as files arrive across micro-batches.

A late record can supersede a stored one by id or by email, which can restore a third record that was
dropped as an email duplicate. To handle this, a candidates table keeps the top-ranked record per id, even
if it is an email duplicate. A batch rewrites only its own ids and their current or previous emails.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmend.operators.joins import distinct_non_null_keys, anti_join
from feedmend.plans import customers
from feedmend.schemas import CUSTOMERS_SCHEMA, SOURCE_FILE_COLUMN, get_business_columns
from feedmend.sources.scratch import checkpoint, scratch_table
from feedmend.sources.warehouse import Transaction
from feedmend.streaming.sink import WarehouseSink

CURRENT_CUSTOMERS_TABLE = "current_customers"
CANDIDATES_TABLE = "customer_candidates"

_CUSTOMER_KEY = [SOURCE_FILE_COLUMN, "customer_id"]
_EMAIL_DEDUP_KEY = [SOURCE_FILE_COLUMN, "email_rivalry"]


class MergeResult(NamedTuple):
    """Affected email keys (``contested``), all their candidates (``rivals``), and deduplicated rows (``current``)."""

    contested: DataFrame
    rivals: DataFrame
    current: DataFrame


def maintain_customers(
    customer_feed: DataFrame, sink: WarehouseSink, as_of: date
) -> StreamingQuery:
    """Keep ``current_customers`` equivalent to a batch load of all records received so far."""

    def upsert_batch(transaction: Transaction, batch: DataFrame) -> None:
        result = merge_candidates(transaction, CANDIDATES_TABLE, batch)
        transaction.create(CURRENT_CUSTOMERS_TABLE, batch.schema)
        transaction.upsert(
            CURRENT_CUSTOMERS_TABLE,
            result.current,
            _EMAIL_DEDUP_KEY,
            keys=result.contested,
        )

    return sink.start(build_candidates(customer_feed, as_of), upsert_batch)


def build_candidates(customer_feed: DataFrame, as_of: date) -> DataFrame:
    """Standardize customer records and add their deduplication keys."""
    cleaned = customers.standardize(customers.with_key_columns(customer_feed), as_of)
    return cleaned.select(
        "row_id",
        *get_business_columns(CUSTOMERS_SCHEMA),
        customers.email_rivalry().alias("email_rivalry")
    )


def merge_candidates(
    transaction: Transaction, table: str, batch: DataFrame
) -> MergeResult:
    """Merge a batch from ``build_candidates`` into ``table``, keeping the top-ranked record per id."""
    transaction.create(table, batch.schema)
    batch = checkpoint(batch)
    existing = scratch_table(
        transaction.read_matching(table, batch.select(*_CUSTOMER_KEY))
    )
    combined = existing.unionByName(batch)
    best_per_id = checkpoint(customers.deduplicate_by_id(combined))
    email_matches = anti_join(
        transaction.read_matching(table, combined.select(*_EMAIL_DEDUP_KEY)),
        existing,
        _CUSTOMER_KEY,
    )
    candidates = email_matches.unionByName(best_per_id)
    transaction.upsert(table, best_per_id, _CUSTOMER_KEY, keys=existing)
    return MergeResult(
        distinct_non_null_keys(combined, *_EMAIL_DEDUP_KEY),
        candidates,
        customers.deduplicate_by_email(candidates),
    )
