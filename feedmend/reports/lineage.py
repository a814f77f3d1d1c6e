"""Source file lineage reports for the unified tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, max_by

from feedmend.operators.conform import union_all, union_labelled
from feedmend.operators.joins import lookup
from feedmend.operators.ranking import top_n_per_group
from feedmend.operators.statistics import (
    cells,
    describe_categorical_columns,
    describe_numeric_columns,
    get_most_frequent_values,
    value_counts,
)
from feedmend.schemas import SOURCE_FILE_COLUMN

_ROW_COUNT_COLUMNS = {
    "customers": "customer_rows",
    "products": "product_rows",
    "orders": "order_rows",
    "order_items": "item_rows",
}


def get_last_loaded_file(df: DataFrame, record_id_column: str) -> str | None:
    """Return the source file of the latest record, or ``None`` if the table is empty."""
    return df.agg(max_by(SOURCE_FILE_COLUMN, record_id_column)).first()[0]


def rows_from_source(df: DataFrame, file_name: str | None) -> DataFrame:
    """Return the rows loaded from one source file. Predicate pushdown skips other files' row groups."""
    return df.filter(col(SOURCE_FILE_COLUMN) == file_name)


def preview_files(
    df: DataFrame, record_id_column: str, head: int = 50, tail: int = 5
) -> DataFrame:
    """Return each source file's first and last rows, labelled by ``side`` and ranked from that end in ``place``."""
    previews = {
        "head": top_n_per_group(
            df, [SOURCE_FILE_COLUMN], [asc(record_id_column)], head
        ),
        "tail": top_n_per_group(
            df, [SOURCE_FILE_COLUMN], [desc(record_id_column)], tail
        ),
    }
    return union_labelled(previews, "side")


def value_counts_by_file(
    df: DataFrame, columns: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the most frequent values of ``columns`` per source file, cast to strings. Null counts as a value."""
    values_df = cells(
        df,
        {name: col(name).cast("string") for name in columns},
        by=[SOURCE_FILE_COLUMN],
    )
    return get_most_frequent_values(value_counts(values_df), limit).select(
        SOURCE_FILE_COLUMN,
        "column_name",
        "place",
        col("value").alias("value_text"),
        col("frequency").alias("value_count"),
    )


def statistics_by_file(
    df: DataFrame, numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Compute summary statistics per source file. Statistics that do not apply to a column's type are null."""
    numeric_stats_df = describe_numeric_columns(
        value_counts(cells(df, numeric_columns, by=[SOURCE_FILE_COLUMN]))
    )
    text_stats_df = describe_categorical_columns(
        value_counts(cells(df, text_columns, by=[SOURCE_FILE_COLUMN]))
    )
    return union_all([numeric_stats_df, text_stats_df.drop("total_rows")])


def source_contributions(
    registry_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each registered file with its row count in each unified table, joined on file name."""
    table_counts_df = union_all(
        tables[table]
        .groupBy(col(SOURCE_FILE_COLUMN).alias("file_name"))
        .agg(count("*").alias(column))
        for table, column in _ROW_COUNT_COLUMNS.items()
    )
    counts_df = table_counts_df.groupBy("file_name").agg(
        *(F.sum(column).alias(column) for column in _ROW_COUNT_COLUMNS.values())
    )
    files_df = registry_df.select(
        "file_id", "file_name", "processing_status", "upload_timestamp"
    )
    return lookup(files_df, counts_df, ["file_name"]).fillna(
        0, list(_ROW_COUNT_COLUMNS.values())
    )
