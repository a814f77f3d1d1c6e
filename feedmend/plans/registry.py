"""The file registry: one row per known file path, tracking its processing status."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, substring, when

from feedmend.operators.joins import lookup
from feedmend.operators.numbering import number_rows
from feedmend.schemas import FILE_REGISTRY_SCHEMA
from feedmend.sources.scratch import checkpoint

UPLOADED = "raw_uploaded"
PROCESSED = "processed"
FAILED = "error_processing"
ENTITY_UNKNOWN = "error_entity_unknown"
PENDING_STATUSES = (
    UPLOADED,
    "profiled",
    FAILED,
    ENTITY_UNKNOWN,
    "error_schema_mismatch",
)
MAX_MESSAGE_LENGTH = 1000

# Columns retained from each path's latest upload. The first two are the sort key that determines the latest.
_LATEST_UPLOAD_COLUMNS = (
    "uploaded_at",
    "upload_id",
    "file_name",
    "entity_type",
    "file_size_bytes",
    "row_count",
    "col_count",
)


def pending(registry: DataFrame) -> DataFrame:
    """Return the files that are waiting to be loaded or have an error status."""
    return registry.filter(col("processing_status").isin(*PENDING_STATUSES))


def filter_by_ids(registry: DataFrame, file_ids: Collection[int]) -> DataFrame:
    """Return the files with the given ids, regardless of status."""
    return registry.filter(col("file_id").isin(list(file_ids)))


def with_queue_position(files: DataFrame) -> DataFrame:
    """Add ``queue_position``, ordered by upload timestamp descending with nulls last."""
    return number_rows(
        files, ["upload_timestamp", "file_id"], "queue_position", descending=True
    )


def arrivals(profiles: DataFrame) -> DataFrame:
    """Summarize profiled uploads per path: the ``latest`` upload, first upload id and last successful profile time."""
    upload_summaries = profiles.select(
        "file_path",
        struct(*_LATEST_UPLOAD_COLUMNS).alias("latest"),
        col("upload_id").alias("first_upload_id"),
        when(col("row_count").isNotNull(), col("uploaded_at")).alias("profiled_at"),
    )
    return merge_arrivals(upload_summaries)


def merge_arrivals(upload_summaries: DataFrame) -> DataFrame:
    """Merge upload summaries from ``arrivals`` by path. The result is independent of input order."""
    return upload_summaries.groupBy("file_path").agg(
        F.max("latest").alias("latest"),
        F.min("first_upload_id").alias("first_upload_id"),
        F.max("profiled_at").alias("profiled_at"),
    )


def build_registry_upserts(
    registry: DataFrame, upload_summaries: DataFrame, last_id: int
) -> DataFrame:
    """Build the registry rows to upsert for the paths in ``upload_summaries``.

    Existing paths keep their id and are reset to ``raw_uploaded``. New paths get sequential ids
    after ``last_id``, in order of first upload.
    """
    merged = checkpoint(upload_summaries.join(registry, "file_path", "left"))
    new_paths_first = ["file_id", "first_upload_id", "file_path"]
    numbered = number_rows(merged, new_paths_first, "next_id", after=last_id)
    updates = {
        "file_id": coalesce("file_id", "next_id"),
        **{
            name: col("latest")[name]
            for name in ("file_name", "file_size_bytes", "row_count", "col_count")
        },
        "upload_timestamp": col("latest.uploaded_at"),
        "entity_type_guess": coalesce("latest.entity_type", lit("unknown")),
        "processing_status": lit(UPLOADED),
        "last_profiled_timestamp": coalesce("profiled_at", "last_profiled_timestamp"),
        "error_message": lit(None).cast("string"),
    }
    return numbered.withColumns(updates).to(FILE_REGISTRY_SCHEMA)


def with_registered_entity(uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill a null ``entity_type`` with the entity type registered for the upload's path."""
    joined = lookup(
        uploads, registry.select("file_path", "entity_type_guess"), ["file_path"]
    )
    return joined.withColumn(
        "entity_type", coalesce("entity_type", "entity_type_guess")
    ).drop("entity_type_guess")


def has_entity_type() -> Column:
    """Check whether ``entity_type`` is set. No load is attempted without one."""
    return coalesce("entity_type", lit("")) != ""


def outcome_status() -> Column:
    """Derive a load attempt's processing status from ``entity_type`` and ``succeeded``."""
    return (
        when(~has_entity_type(), ENTITY_UNKNOWN)
        .when(col("succeeded"), PROCESSED)
        .otherwise(FAILED)
    )


def apply_load_outcomes(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return updated registry rows for the files in ``outcomes`` (``schemas.LOAD_OUTCOMES_SCHEMA``).

    The latest outcome sets the status and message; the latest outcome with an entity type sets the timestamp.
    """
    status = outcome_status()
    message = when(status != PROCESSED, substring("message", 1, MAX_MESSAGE_LENGTH))
    summaries = outcomes.groupBy("file_id").agg(
        F.max(
            struct(
                "finished_at",
                "outcome_id",
                status.alias("status"),
                message.alias("message"),
            )
        ).alias("latest"),
        F.max(when(has_entity_type(), col("finished_at"))).alias("attempted_at"),
    )
    updates = {
        "processing_status": col("latest.status"),
        "error_message": col("latest.message"),
        "last_processed_timestamp": coalesce(
            "attempted_at", "last_processed_timestamp"
        ),
    }
    return (
        registry.join(summaries, "file_id")
        .withColumns(updates)
        .to(FILE_REGISTRY_SCHEMA)
    )


def match_outcomes_by_name(
    files: DataFrame, results: DataFrame, finished_at: Column
) -> DataFrame:
    """Build a load outcome for each registered file whose ``file_name`` appears in ``results``.

    ``results`` has one row per file name, with ``entity_type``, ``succeeded`` and ``message``.
    """
    attempts = lookup(
        files.select("file_id", "file_name"), results, ["file_name"], "inner"
    )
    return attempts.withColumns(
        {"outcome_id": col("file_id"), "finished_at": finished_at}
    )
