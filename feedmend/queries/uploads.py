"""Queries that parse, validate, register and load uploaded files and infer their schemas and mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, when

from feedmend.jobs import registry as registry_jobs
from feedmend.jobs import uploads as upload_jobs
from feedmend.jobs.common import REGISTRY_TABLE
from feedmend.mapping import column_types, language_model, learned, name_similarity
from feedmend.operators.joins import semi_join
from feedmend.plans import registry, routing
from feedmend.queries.common import CLOCK
from feedmend.schemas import UNIFIED_TABLE_SCHEMAS
from feedmend.sources import uploads
from feedmend.sources.tables import TableFolder

REGISTRY_LISTING_COLUMNS = (
    "file_path",
    "file_id",
    "file_name",
    "upload_timestamp",
    "processing_status",
    "entity_type_guess",
    "file_size_bytes",
    "row_count",
    "col_count",
    "last_processed_timestamp",
    "last_profiled_timestamp",
    "error_message",
)


def _files(tables: TableFolder, *extra_columns: str) -> DataFrame:
    return routing.with_route(tables.read_for_parsing("uploads")).select(
        "upload_id", "file_name", "content", *extra_columns
    )


def _read_blocks_by_format(tables: TableFolder, file_format: str) -> DataFrame:
    return uploads.read_blocks(
        _files(tables).filter(
            uploads.infer_file_format(col("file_name")) == file_format
        )
    )


def read_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse readable CSV uploads into one row per cell, taking column names from each file's header."""
    cells_df = uploads.explode_header_cells(
        _read_blocks_by_format(TableFolder(spark, folder), "csv")
    )
    return cells_df.select("upload_id", "row_no", "column_no", "column_name", "cell")


def read_json_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse readable JSON and JSON Lines uploads into one row per value, with values as strings."""
    cells_df = uploads.explode_present_cells(
        _read_blocks_by_format(TableFolder(spark, folder), "json")
    )
    return cells_df.select("upload_id", "row_no", "column_name", "cell")


def profile_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's format, size, row count and column count, or the reason they are unavailable."""
    profiles_df = uploads.profile(_files(TableFolder(spark, folder)))
    return profiles_df.select(
        "upload_id",
        "file_format",
        "file_size_bytes",
        "file_state",
        "row_count",
        "col_count",
    )


def unreadable_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List unreadable uploads with the failure reason to report to the uploader."""
    return uploads.unreadable(
        uploads.profile(_files(TableFolder(spark, folder), "file_path"))
    )


def upload_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns of each upload that has records, with the number of populated cells per column."""
    return uploads.build_column_catalog(
        uploads.read_blocks(_files(TableFolder(spark, folder)))
    )


def infer_upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each uploaded column's type and report missing values, type mismatches and candidate keys."""
    return column_types.infer_column_types(
        uploads.read_blocks(_files(TableFolder(spark, folder)))
    )


def schema_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check each upload for missing required column groups and unexpected columns."""
    tables = TableFolder(spark, folder)
    return routing.preflight(
        uploads.profile(_files(tables, "entity_type")), tables.read("column_rules")
    )


def conform_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the records of each routed upload to its target feed's column names."""
    tables = TableFolder(spark, folder)
    blocks_df = uploads.read_blocks(_files(tables, "route").dropna(subset=["route"]))
    return routing.conform_cells(blocks_df, tables.read("column_rules"))


def process_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest upload for each path into a temporary warehouse and return the load results."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse("customers", "products")
    upload_jobs.process_uploads(
        warehouse,
        tables.read_for_parsing("uploads"),
        tables.read("column_rules"),
        CLOCK,
    )
    return warehouse.read(upload_jobs.RESULTS_TABLE).drop("entity_type", "finished_at")


def load_registered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Register the uploads, load pending files into copies of the stored tables and return each file's status.

    The latest upload is used for each path. Files ending in ``.txt`` are parsed as TSV.
    """
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse(REGISTRY_TABLE, *UNIFIED_TABLE_SCHEMAS)
    uploads_df = tables.read_for_parsing("uploads")
    registry_jobs.register_uploads(warehouse, uploads_df)

    def fetch_contents(paths_df: DataFrame) -> DataFrame:
        return semi_join(
            routing.get_latest_uploads(uploads_df), paths_df, ["file_path"]
        ).select("file_path", "content")

    format_override = when(lower("file_name").endswith(".txt"), "tsv")
    upload_jobs.load_registered_files(
        warehouse,
        tables.read("column_rules"),
        CLOCK,
        file_format=format_override,
        fetch=fetch_contents,
    )
    result_columns = ("route", "rows_loaded", "orders_loaded")
    results_df = warehouse.read(upload_jobs.RESULTS_TABLE).select(
        col("upload_id").alias("file_id"), *result_columns
    )
    files_df = warehouse.read(REGISTRY_TABLE).join(results_df, "file_id", "left")
    return files_df.select(
        "file_id",
        "file_path",
        "file_name",
        *result_columns,
        "processing_status",
        "error_message"
    )


def register_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all uploads, upsert them into a temporary copy of the file registry and return it."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse(REGISTRY_TABLE)
    registry_jobs.register_uploads(warehouse, tables.read_for_parsing("uploads"))
    return warehouse.read(REGISTRY_TABLE).select(*REGISTRY_LISTING_COLUMNS)


RECORD_LOAD_OUTCOMES_SQL = """
WITH attempts AS (
    SELECT *, CASE WHEN coalesce(entity_type, '') = '' THEN 'error_entity_unknown'
                   WHEN succeeded THEN 'processed' ELSE 'error_processing' END AS status
    FROM load_outcomes
), latest AS (
    SELECT file_id, status, message,
           max(finished_at) FILTER (status <> 'error_entity_unknown') OVER (PARTITION BY file_id) AS attempted_at
    FROM attempts QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY finished_at DESC, outcome_id DESC) = 1
)
SELECT file_id, file_path, coalesce(status, processing_status) AS processing_status,
       coalesce(attempted_at, last_processed_timestamp) AS last_processed_timestamp,
       CASE WHEN status IS NULL THEN error_message WHEN status <> 'processed' THEN message[1:1000] END AS error_message
FROM file_registry LEFT JOIN latest USING (file_id)
"""


def record_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all load outcomes into a temporary copy of the file registry and return each file's status."""
    tables = TableFolder(spark, folder)
    warehouse = tables.trial_warehouse(REGISTRY_TABLE)
    registry_jobs.record_load_outcomes(warehouse, tables.read("load_outcomes"))
    columns = (
        "file_id",
        "file_path",
        "processing_status",
        "last_processed_timestamp",
        "error_message",
    )
    return warehouse.read(REGISTRY_TABLE).select(*columns)


PENDING_FILES_SQL = """
SELECT file_id, row_number() OVER (ORDER BY upload_timestamp DESC NULLS LAST, file_id DESC) AS queue_position,
       file_name, file_path, upload_timestamp, processing_status, entity_type_guess, row_count, col_count
FROM file_registry
WHERE processing_status IN
    ('raw_uploaded', 'profiled', 'error_processing', 'error_entity_unknown', 'error_schema_mismatch')
"""


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """List registered files that are awaiting a load or have failed, with queue positions assigned newest first."""
    detail_columns = (
        "file_name",
        "file_path",
        "upload_timestamp",
        "processing_status",
        "entity_type_guess",
        "row_count",
        "col_count",
    )
    pending_df = registry.pending(
        TableFolder(spark, folder).read(REGISTRY_TABLE)
    ).select("file_id", *detail_columns)
    return registry.with_queue_position(pending_df).select(
        "file_id", "queue_position", *detail_columns
    )


def _get_routed_column_names(tables: TableFolder) -> DataFrame:
    return name_similarity.get_routed_column_names(
        uploads.profile(_files(tables, "route").dropna(subset=["route"]))
    )


def suggest_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a unified column for each column name in the routed uploads, based on edit distance."""
    tables = TableFolder(spark, folder)
    return name_similarity.suggest_mappings(
        _get_routed_column_names(tables), tables.read("column_rules")
    )


def suggest_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest column rules that let loads accept the misspelled column names found in uploads."""
    tables = TableFolder(spark, folder)
    return name_similarity.suggest_column_rules(
        _get_routed_column_names(tables), tables.read("column_rules")
    )


def language_model_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Map the columns of each distinct header to unified columns using the session's configured language model.

    If ``spark.feedmend.model.url`` is not set, no requests are made. The folder's recorded ``model_replies``
    are used when available, and the remaining columns fall back to name similarity.
    """
    tables = TableFolder(spark, folder)
    replies_df = tables.read("model_replies") if tables.has("model_replies") else None
    profiles_df = uploads.profile(_files(tables, "route"))
    rules_df = tables.read("column_rules")
    return language_model.infer_mappings_with_model(
        profiles_df,
        rules_df,
        **language_model.get_model_config(spark),
        recorded=replies_df
    )


def learn_column_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a unified column for each uploaded column, using confirmed mappings as training data."""
    return learned.learn_column_mappings(
        TableFolder(spark, folder).read_for_parsing("uploads")
    )


def learn_entity_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the feed for each readable upload, using uploader selections as training labels."""
    return learned.learn_entity_type(
        TableFolder(spark, folder).read_for_parsing("uploads")
    )
