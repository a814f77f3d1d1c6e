"""Load order lines with support for late-arriving data, such as streamed lines or delayed customers.

An order cannot be recomputed from its items, which lack dates, statuses and notes. These loads therefore
also store the typed lines in ``order_lines`` and the full rejected rows in one quarantine table per feed.
Orders are aggregated per file. Each job runs in a single transaction and is safe to rerun.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, struct, when
from pyspark.sql.types import StructType

from feedmend.jobs.common import (
    Counts,
    LoadClock,
    conform_to_feed,
    build_table_records,
    replace_records,
    log_counts,
    stage_rows,
)
from feedmend.jobs.orders import (
    LINES_TABLE,
    QUARANTINE_TABLES,
    delete_rows_for_files,
    known_keys,
)
from feedmend.operators.conform import conform, union_all, union_labelled
from feedmend.operators.joins import distinct_non_null_keys
from feedmend.plans import lines, orders, references
from feedmend.plans.references import KnownKeys
from feedmend.schemas import (
    ORDER_FEED,
    ORDER_ITEMS_SCHEMA,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
    STRING,
    Feed,
)
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint
from feedmend.sources.warehouse import Transaction, Warehouse

RESOLVED = "resolved"

_RESOLVERS = {
    RECON_FEED: references.resolve_recon_lines,
    ORDER_FEED: references.resolve_shop_lines,
}
_PARSERS = {RECON_FEED: lines.parse_recon_lines, ORDER_FEED: lines.parse_shop_lines}
_SORT_COLUMNS = [SOURCE_FILE_COLUMN, "order_id"]


def load_with_quarantine(
    warehouse: Warehouse, order_feed: DataFrame, recon_feed: DataFrame, clock: LoadClock
) -> Counts:
    """Replace the orders and items of the feeds' files, and quarantine each rejected row with its reason."""
    feeds = {RECON_FEED: recon_feed, ORDER_FEED: order_feed}
    with warehouse.transaction() as transaction:
        files_df = union_all(
            distinct_non_null_keys(df, SOURCE_FILE_COLUMN) for df in feeds.values()
        )
        delete_rows_for_files(transaction, files_df, "orders", "order_items")
        counts = ingest_lines(transaction, feeds, clock)
    return log_counts("load_with_quarantine", counts)


def ingest_lines(
    transaction: Transaction,
    feeds: Mapping[Feed, DataFrame],
    clock: LoadClock,
    known: KnownKeys | None = None,
) -> Counts:
    """Route raw feed rows to the order tables or to quarantine, and return the counts per outcome.

    Rows are resolved against ``known``, which defaults to the current customer and product keys.
    """
    known = known or known_keys(transaction)
    tasks = (
        partial(_resolve_and_parse, feed, conform_to_feed(df, feed), known)
        for feed, df in feeds.items()
    )
    parsed_by_feed = dict(zip(feeds, run_concurrently(transaction.spark, *tasks)))

    def write_rejected() -> Counts:
        counts = {}
        for feed, df in parsed_by_feed.items():
            rejected_df = _get_rejected_rows(
                df.withColumn("first_reason", col("rejection"))
            )
            transaction.create(QUARANTINE_TABLES[feed], rejected_df.schema)
            transaction.append(QUARANTINE_TABLES[feed], rejected_df)
            outcome_counts = df.agg(*references.rejection_counts()).first().asDict()
            counts |= {
                f"{feed.name}_{outcome}": count
                for outcome, count in outcome_counts.items()
            }
        return counts

    return run_concurrently(
        transaction.spark,
        write_rejected,
        lambda: _append_lines(transaction, _get_accepted_lines(parsed_by_feed), clock),
    )[0]


def replay_rejected_lines(
    warehouse: Warehouse, clock: LoadClock, known: KnownKeys | None = None
) -> DataFrame:
    """Retry quarantined rows against ``known``, which defaults to the current customer and product keys.

    Resolved rows are added to their orders; the rest stay in quarantine. Returns one row per retried row, with
    its ``feed``, ``first_reason`` and new ``outcome``, plus its line columns if the outcome is ``resolved``.
    """
    with warehouse.transaction() as transaction:
        known, parsed_by_feed = known or known_keys(transaction), {}
        for feed, table in QUARANTINE_TABLES.items():
            transaction.create(
                table, feed.schema.add("first_reason", STRING).add("reason", STRING)
            )
            parsed_by_feed[feed] = _resolve_and_parse(
                feed, transaction.read(table), known, "first_reason"
            )
            transaction.replace(table, _get_rejected_rows(parsed_by_feed[feed]))
        recovered_df = _get_accepted_lines(parsed_by_feed)
        _append_lines(transaction, recovered_df, clock)
    feed_name = get(lit([feed.name for feed in _RESOLVERS]), "feed_no")
    rejected_by_feed = {
        feed.name: _get_rejected_rows(df).select(
            "row_id", SOURCE_FILE_COLUMN, "first_reason", col("reason").alias("outcome")
        )
        for feed, df in parsed_by_feed.items()
    }
    loaded_df = recovered_df.withColumns(
        {"feed": feed_name, "outcome": lit(RESOLVED)}
    ).drop("feed_no")
    return union_all([union_labelled(rejected_by_feed, "feed"), loaded_df])


def _resolve_and_parse(
    feed: Feed, rows: DataFrame, known: KnownKeys, *also: str
) -> DataFrame:
    """Resolve and parse rows into combined lines in one pass, keeping the ``raw`` row of any with a ``rejection``.

    Only the few columns that key resolution overwrites are duplicated through its joins.
    """
    raw_aliases = {
        name: f"_raw_{name}"
        for name in references.RESOLVED_COLUMNS
        if name in feed.schema.names
    }
    resolved_df = _RESOLVERS[feed](
        rows.select(
            "*", *(col(name).alias(alias) for name, alias in raw_aliases.items())
        ),
        known,
    )
    raw_struct = struct(
        *(col(raw_aliases.get(name, name)).alias(name) for name in feed.schema.names)
    )
    lineage_columns = {
        "raw": when(col("rejection").isNotNull(), raw_struct),
        "feed_no": lit(list(_RESOLVERS).index(feed)),
    }
    typed_df = _PARSERS[feed](resolved_df.withColumns(lineage_columns))
    rejection_fields = (typed_df.schema[name] for name in ("rejection", "raw", *also))
    return checkpoint(
        conform(typed_df, StructType([*lines.COMBINED_LINES_SCHEMA, *rejection_fields]))
    )


def _get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    reason = col("rejection")
    return parsed_df.filter(reason.isNotNull()).select(
        "raw.*", "first_reason", reason.alias("reason")
    )


def _get_accepted_lines(parsed_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    return union_all(
        df.filter(col("rejection").isNull()).drop("rejection", "raw")
        for df in parsed_by_feed.values()
    )


def _append_lines(
    transaction: Transaction, accepted_df: DataFrame, clock: LoadClock
) -> None:
    """Append combined lines to ``order_lines`` and ``order_items``, and recompute only the affected orders."""
    transaction.create(LINES_TABLE, lines.COMBINED_LINES_SCHEMA)
    transaction.create("order_items", ORDER_ITEMS_SCHEMA)
    existing_df = transaction.read_matching(
        LINES_TABLE, accepted_df.select(*_SORT_COLUMNS)
    )
    appended_df = transaction.append(LINES_TABLE, accepted_df)

    def write_headers() -> None:
        headers_df = stage_rows(
            "orders",
            orders.aggregate_orders(
                existing_df.unionByName(appended_df), [SOURCE_FILE_COLUMN]
            ),
        )
        replace_records(
            transaction,
            "orders",
            headers_df,
            headers_df.select(*_SORT_COLUMNS),
            _SORT_COLUMNS,
            clock,
        )

    def write_items() -> None:
        last_id = transaction.last_id("order_items")
        transaction.append(
            "order_items",
            build_table_records(
                "order_items",
                appended_df,
                [SOURCE_FILE_COLUMN, *lines.LINE_SORT_COLUMNS],
                clock,
                last_id,
            ),
        )

    run_concurrently(transaction.spark, write_headers, write_items)
