"""Load manual uploads with varying formats and headers in a single pass."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
    zeroifnull,
)

from feedmend.jobs.common import (
    REGISTRY_TABLE,
    Counts,
    LoadClock,
    replace_records,
    log_counts,
    stage_rows,
)
from feedmend.jobs.masters import write_claims
from feedmend.jobs.orders import LineIngestor, known_keys, write_orders_by_file
from feedmend.jobs.registry import write_outcomes
from feedmend.operators.conform import union_all
from feedmend.operators.joins import distinct_non_null_keys, lookup
from feedmend.plans import customers, products, registry, routing
from feedmend.plans.references import KnownKeys
from feedmend.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS_SCHEMA,
    ORDER_FEED,
    UPLOAD_PATH_COLUMN,
    PRODUCT_FEED,
    PRODUCTS_SCHEMA,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
)
from feedmend.session import run_concurrently
from feedmend.sources.scratch import checkpoint
from feedmend.sources.uploads import OK, read_blocks, read_paths
from feedmend.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "upload_results"

# Different paths can share a file name; each upload is still loaded separately.
_PER_UPLOAD = (SOURCE_FILE_COLUMN, "upload_id", UPLOAD_PATH_COLUMN)
# Number of records per file (a few seconds of work) that are cleaned without repartitioning.
_RECORDS_IN_PLACE = 20_000


def process_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    column_rules: DataFrame,
    clock: LoadClock,
    *,
    file_path: str | None = None,
    entity_type: str | None = None,
) -> Counts:
    """Load the latest upload for each path, or only for ``file_path``, and record the outcomes.

    ``entity_type`` overrides the type chosen by the uploader. A readable file with a route replaces the rows
    previously loaded from its path; an unreadable file leaves them unchanged. Lines resolve against the
    customers and products that existed before this load. Results are written to ``upload_results``, and to
    the file registry if it exists.
    """
    if file_path is not None:
        uploads = uploads.filter(col("file_path") == file_path)
    if entity_type:
        uploads = uploads.withColumn("entity_type", lit(entity_type))
    with warehouse.transaction() as transaction:
        loader = _UploadLoader(
            transaction, routing.get_latest_uploads(uploads), column_rules, clock
        )
        ingestor = LineIngestor(known_keys(transaction))
        loader.record(
            *run_concurrently(
                warehouse.spark,
                loader.customers,
                loader.products,
                partial(loader.lines, ingestor),
            )
        )
    return log_counts("process_uploads", ingestor.counts())


def load_registered_files(
    warehouse: Warehouse,
    column_rules: DataFrame,
    clock: LoadClock,
    file_ids: Collection[int] | None = None,
    *,
    entity_type: str | None = None,
    file_format: Column | str | None = None,
    fetch: Callable[[DataFrame], DataFrame] = read_paths,
) -> Counts:
    """Load the files in ``file_ids``, or all pending files, from their registered paths.

    ``entity_type`` overrides the registered type. ``file_format``, which may be an expression over the
    registry's columns, overrides the file extension. ``fetch`` returns the ``content`` of each ``file_path``.
    Customers and products are loaded first, and lines then resolve against the records in the updated tables.
    Unregistered IDs are logged and counted. Otherwise behaves like ``process_uploads``.
    """
    with warehouse.transaction() as transaction:
        files_df, unregistered_ids = transaction.read(REGISTRY_TABLE), []
        files_df = (
            registry.pending(files_df)
            if file_ids is None
            else registry.filter_by_ids(files_df, file_ids)
        )
        if file_ids and (
            unregistered_ids := sorted(
                set(file_ids)
                - {file_id for (file_id,) in files_df.select("file_id").collect()}
            )
        ):
            log.warning(
                "load_registered_files: no files are registered under the ids %s",
                unregistered_ids,
            )
        metadata_df = files_df.select(
            col("file_id").alias("upload_id"),
            "file_path",
            "file_name",
            (lit(entity_type) if entity_type else col("entity_type_guess")).alias(
                "entity_type"
            ),
            lit(file_format).cast("string").alias("file_format"),
        )
        uploads = lookup(
            metadata_df,
            fetch(distinct_non_null_keys(files_df, "file_path")),
            ["file_path"],
        )
        loader = _UploadLoader(transaction, uploads, column_rules, clock)
        master_dfs = run_concurrently(
            warehouse.spark, loader.customers, loader.products
        )
        ingestor = LineIngestor(
            KnownKeys.of(transaction.read("customers"), transaction.read("products"))
        )
        loader.record(*master_dfs, loader.lines(ingestor), ids_are_file_ids=True)
    return log_counts(
        "load_registered_files",
        {**ingestor.counts(), "unregistered_ids": len(unregistered_ids)},
    )


class _UploadLoader:
    """Loads uploads by entity. Each step replaces the existing rows for the upload paths and returns the new rows."""

    def __init__(
        self,
        transaction: Transaction,
        uploads: DataFrame,
        column_rules: DataFrame,
        clock: LoadClock,
    ):
        self._transaction = transaction
        self._clock = clock
        routed_df = routing.with_route(uploads).drop(
            "uploaded_at", "confirmed_mappings"
        )
        self._blocks = _stage_blocks(routed_df)
        loadable_df = self._blocks.filter(
            col("route").isNotNull() & (col("file_state") == OK)
        )
        self._paths = distinct_non_null_keys(loadable_df, "file_path").toDF(
            UPLOAD_PATH_COLUMN
        )
        self._feed = partial(routing.as_feed, self._blocks, column_rules)
        transaction.create("customers", CUSTOMERS_SCHEMA)
        transaction.create("products", PRODUCTS_SCHEMA)

    def customers(self) -> DataFrame:
        return self._replace(
            "customers",
            customers.build_customers(
                self._feed(CUSTOMER_FEED), self._clock.day, _PER_UPLOAD
            ),
        )

    def products(self) -> DataFrame:
        feed_df = self._feed(PRODUCT_FEED)
        write_claims(self._transaction, feed_df, self._paths, [UPLOAD_PATH_COLUMN])
        return self._replace("products", products.unify(feed_df, _PER_UPLOAD))

    def lines(self, ingestor: LineIngestor) -> DataFrame:
        lines_df = checkpoint(
            ingestor.both(
                self._feed(ORDER_FEED),
                self._feed(RECON_FEED),
                "upload_id",
                UPLOAD_PATH_COLUMN,
            )
        )
        write_orders_by_file(
            self._transaction, lines_df, self._paths, self._clock, _PER_UPLOAD
        )
        return lines_df

    def record(self, *loaded_dfs: DataFrame, ids_are_file_ids: bool = False) -> None:
        """Write each upload's outcome to the results table and to its registry row, matched by path or file ID."""
        transaction = self._transaction
        results_df = checkpoint(
            _build_load_results(self._blocks, *loaded_dfs).withColumn(
                "finished_at", self._clock.column()
            )
        )
        transaction.create(RESULTS_TABLE, results_df.schema)
        transaction.upsert(RESULTS_TABLE, results_df, ["file_path"])
        if REGISTRY_TABLE not in transaction:
            return
        if ids_are_file_ids:
            registered_df = results_df.withColumn("file_id", col("upload_id"))
        else:
            registered_df = results_df.join(
                transaction.read(REGISTRY_TABLE).select("file_path", "file_id"),
                "file_path",
            )
        outcome_columns = {
            "outcome_id": col("upload_id"),
            "succeeded": col("processing_status") == registry.PROCESSED,
            "message": col("error_message"),
        }
        write_outcomes(transaction, registered_df.withColumns(outcome_columns))

    def _replace(self, table: str, unified_df: DataFrame) -> DataFrame:
        staged_df = stage_rows(table, unified_df, *_PER_UPLOAD)
        business_key = staged_df.columns[0]
        replace_records(
            self._transaction,
            table,
            staged_df,
            self._paths,
            [*_PER_UPLOAD, business_key],
            self._clock,
        )
        return staged_df


def _stage_blocks(uploads: DataFrame) -> DataFrame:
    """Split uploads into blocks once. Repartition only the later blocks of large files, to clean them in parallel."""
    observation = Observation()
    is_overflow = col("first_row_no") >= _RECORDS_IN_PLACE
    blocks_df = checkpoint(
        read_blocks(uploads).observe(
            observation, count_if(is_overflow).alias("surplus")
        )
    )
    if not observation.get["surplus"]:
        return blocks_df
    overflow_df = checkpoint(
        blocks_df.filter(is_overflow).repartition("upload_id", "first_row_no")
    )
    return blocks_df.filter(~is_overflow).unionByName(overflow_df)


def _build_load_results(blocks_df: DataFrame, *loaded_dfs: DataFrame) -> DataFrame:
    counts_df = (
        union_all(loaded_dfs)
        .groupBy("upload_id")
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct("order_id").alias("orders_loaded"),
        )
    )
    files_df = blocks_df.filter(col("first_row_no") == 0).join(
        counts_df, "upload_id", "left"
    )
    return files_df.withColumn("succeeded", col("rows_loaded").isNotNull()).select(
        "file_path",
        "upload_id",
        "entity_type",
        "route",
        zeroifnull("rows_loaded").alias("rows_loaded"),
        zeroifnull("orders_loaded").alias("orders_loaded"),
        registry.outcome_status().alias("processing_status"),
        when(
            ~col("succeeded"),
            substring(_failure_reason(), 1, registry.MAX_MESSAGE_LENGTH),
        ).alias("error_message"),
    )


def _failure_reason() -> Column:
    state_message = concat(lit("The file is "), "file_state")
    return (
        when(~registry.has_entity_type(), "No entity type was chosen")
        .when(
            col("route").isNull(),
            concat(lit("No load takes the entity type "), "entity_type"),
        )
        .when(col("file_state") != OK, concat_ws(": ", state_message, "problem"))
        .when(col("row_count") == 0, "The file has no records")
        .otherwise("No record has the ids that its load needs")
    )
