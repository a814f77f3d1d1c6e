"""Shared helpers for load jobs: load timestamps, row count logging and writes to the unified tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import FractionalType, StructType

from feedmend.functions.dates import timestamp_ntz_literal
from feedmend.operators.conform import conform
from feedmend.operators.numbering import number_rows
from feedmend.schemas import (
    UPLOAD_PATH_COLUMN,
    POSITION_SCHEMA,
    WHOLE_NUMBER_COLUMNS,
    OUTPUT_TABLE_SCHEMAS,
    Feed,
    get_business_columns,
    get_record_id_column,
)
from feedmend.sources.scratch import checkpoint
from feedmend.sources.warehouse import Transaction

log = logging.getLogger(__name__)

REGISTRY_TABLE = "file_registry"
CROSSWALK_TABLE = "product_crosswalk"
CLAIMS_TABLE = "item_number_claims"

Counts = dict[str, int]


@dataclass(frozen=True)
class LoadClock:
    """The timestamp shared by all rows in a load. Ages are calculated as of its date."""

    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def day(self) -> date:
        return self.loaded_at.date()

    def column(self) -> Column:
        return timestamp_ntz_literal(self.loaded_at)


def log_counts(job_name: str, counts: Counts) -> Counts:
    """Log a job's counts and return them unchanged."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return counts


def conform_to_feed(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Conform raw records to the feed schema plus ``extra_cols``.

    Missing data columns become null; unknown columns are logged and dropped. Position columns are required
    because they determine record precedence. Fractional-typed columns are truncated toward zero where
    an integer is expected, whereas strings are rounded later: 2.7 becomes 2, but "2.7" becomes 3.
    """
    if missing_cols := [
        name for name in POSITION_SCHEMA.names if name not in df.columns
    ]:
        raise ValueError(
            f"{feed.name} lacks the position columns {missing_cols}; read_feed_files adds them"
        )
    schema = StructType([*feed.schema, *(df.schema[name] for name in extra_cols)])
    if unknown_cols := [
        name for name in df.columns if name.lower() not in schema.names
    ]:
        log.warning("%s: ignoring unknown columns %s", feed.name, unknown_cols)
    fractional_cols = (
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    )
    integer_casts = {
        name: col(name).try_cast("long")
        for name in fractional_cols
        if name.lower() in WHOLE_NUMBER_COLUMNS
    }
    return conform(df.withColumns(integer_casts) if integer_casts else df, schema)


def _select_table_columns(
    table: str, df: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        *dict.fromkeys(
            [*get_business_columns(OUTPUT_TABLE_SCHEMAS[table]), *extra_cols]
        )
    )


def stage_rows(table: str, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a unified table's business columns plus ``extra_cols`` from ``df`` and checkpoint the result."""
    return checkpoint(_select_table_columns(table, df, extra_cols))


def build_table_records(
    table: str,
    staged_df: DataFrame,
    order_by: Sequence[str],
    clock: LoadClock,
    after: int = 0,
) -> DataFrame:
    """Conform staged rows to a unified table, adding the load timestamp and ids from ``after + 1`` in ``order_by`` order."""
    upload_path_fields = (
        [staged_df.schema[UPLOAD_PATH_COLUMN]]
        if UPLOAD_PATH_COLUMN in staged_df.columns
        else []
    )
    selected_df = _select_table_columns(
        table, staged_df, [*order_by, *(field.name for field in upload_path_fields)]
    )
    numbered_df = number_rows(selected_df, order_by, get_record_id_column(table), after)
    return numbered_df.withColumn("loaded_at", clock.column()).to(
        StructType([*OUTPUT_TABLE_SCHEMAS[table], *upload_path_fields])
    )


def replace_records(
    transaction: Transaction,
    table: str,
    staged_df: DataFrame,
    keys_df: DataFrame,
    order_by: Sequence[str],
    clock: LoadClock,
) -> None:
    """Upsert ``staged_df`` into a unified table, replacing records that match ``keys_df`` (e.g. source file names).

    Matching records are deleted even if their key has no new rows. New ids continue from the maximum, in ``order_by`` order.
    """
    if table not in transaction:
        transaction.replace(
            table, build_table_records(table, staged_df, order_by, clock)
        )
    else:
        records_df = build_table_records(
            table, staged_df, order_by, clock, after=transaction.last_id(table)
        )
        transaction.upsert(table, records_df, keys_df.columns, keys_df)
