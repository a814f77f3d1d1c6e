"""Maintain the ``file_registry`` table. All jobs are idempotent."""

from pyspark.sql import DataFrame

from feedmend.jobs.common import REGISTRY_TABLE
from feedmend.plans import registry
from feedmend.schemas import FILE_REGISTRY_SCHEMA
from feedmend.sources.uploads import profile
from feedmend.sources.warehouse import Transaction, Warehouse


def register_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> None:
    """Profile uploads and upsert them by path. Unreadable files are registered without counts."""
    with warehouse.transaction() as transaction:
        upsert_arrivals(transaction, profile_arrivals(uploads_df))


def record_load_outcomes(warehouse: Warehouse, outcomes_df: DataFrame) -> None:
    """Merge load outcomes into the registry. Outcomes for unregistered files are ignored."""
    with warehouse.transaction() as transaction:
        write_outcomes(transaction, outcomes_df)


def profile_arrivals(uploads_df: DataFrame) -> DataFrame:
    """Profile uploads and aggregate them by path."""
    return registry.arrivals(profile(uploads_df.drop("confirmed_mappings")))


def upsert_arrivals(transaction: Transaction, arrivals_df: DataFrame) -> None:
    """Upsert incoming files into the registry by path, creating the table if it does not exist."""
    transaction.create(REGISTRY_TABLE, FILE_REGISTRY_SCHEMA)
    upserts_df = registry.build_registry_upserts(
        transaction.read(REGISTRY_TABLE),
        arrivals_df,
        transaction.last_id(REGISTRY_TABLE),
    )
    transaction.upsert(REGISTRY_TABLE, upserts_df, ["file_path"])


def write_outcomes(transaction: Transaction, outcomes_df: DataFrame) -> None:
    """Update only the registry rows of files that have a load outcome."""
    updates_df = registry.apply_load_outcomes(
        transaction.read(REGISTRY_TABLE), outcomes_df
    )
    transaction.upsert(REGISTRY_TABLE, updates_df, ["file_path", "file_id"])
