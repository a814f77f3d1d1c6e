"""Exact table profiling. The number of scans is independent of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from feedmend.functions.numbers import parse_plain_number
from feedmend.operators.conform import union_all, union_labelled
from feedmend.operators.ranking import top_n
from feedmend.operators.statistics import (
    cells,
    column_names,
    describe_categorical_columns,
    describe_numeric_columns,
    get_most_frequent_values,
    value_counts,
)
from feedmend.schemas import POSITION_SCHEMA, SOURCE_FILE_COLUMN

Tables = Mapping[str, DataFrame]
ColumnsByTable = Mapping[str, Sequence[str]]


def get_data_columns(feed: DataFrame) -> list[str]:
    """Return the feed's source columns, excluding the record position metadata."""
    return [name for name in feed.columns if name not in POSITION_SCHEMA.names]


def _percent(numerator: Column, denominator: str) -> Column:
    return try_divide(100.0 * numerator, denominator)


def _count_feed_values(feeds: Tables, columns: ColumnsByTable) -> DataFrame:
    """Count values per feed before the union, so whole-stage codegen fuses each scan, unpivot and count."""
    return union_labelled(
        {
            name: value_counts(cells(feeds[name], cols))
            for name, cols in columns.items()
        },
        "feed",
    )


def _count_values_with_zero_fill(feeds: Tables, columns: ColumnsByTable) -> DataFrame:
    """Return value counts plus a zero-count row per column, so empty feeds are still profiled."""
    columns_df = union_labelled(
        {name: column_names(feeds[name], cols) for name, cols in columns.items()},
        "feed",
    )
    return union_all(
        [_count_feed_values(feeds, columns), columns_df.withColumn("frequency", lit(0))]
    )


def preview_feeds(feeds: Tables, limit: int = 5) -> DataFrame:
    """Return each feed's first and last raw records as JSON, with ``place`` as the rank from the head or tail."""

    def get_head_and_tail(feed: DataFrame) -> DataFrame:
        record_json = to_json(
            struct(*get_data_columns(feed)), {"ignoreNullFields": "false"}
        ).alias("record")
        previews = {
            "head": top_n(feed, [asc("row_id")], limit),
            "tail": top_n(feed, [desc("row_id")], limit),
        }
        return union_labelled(previews, "side").select(
            "side", "place", *POSITION_SCHEMA.names, record_json
        )

    return union_labelled(
        {name: get_head_and_tail(feed) for name, feed in feeds.items()}, "feed"
    )


def profile_feeds(feeds: Tables) -> DataFrame:
    """Compute the null count, distinct count and most frequent raw value of every data column."""
    columns = {name: get_data_columns(feed) for name, feed in feeds.items()}
    stats_df = describe_categorical_columns(
        _count_values_with_zero_fill(feeds, columns)
    )
    null_count = col("total_rows") - col("value_count")
    return stats_df.select(
        "feed",
        "column_name",
        "total_rows",
        null_count.alias("null_count"),
        _percent(null_count, "total_rows").alias("null_pct"),
        "distinct_count",
        "top_value",
        "top_count",
    )


def value_frequencies(
    feeds: Tables, columns: ColumnsByTable, limit: int = 10
) -> DataFrame:
    """Return the most frequent values and the cardinality of each given column. Null counts as a value."""
    counts_df = _count_feed_values(feeds, columns)
    # Referencing the frequency lets this branch reuse the ranking's shuffle, so the feeds are scanned only once.
    cardinality_df = counts_df.groupBy("feed", "column_name").agg(
        count_if(col("frequency") > 0).alias("cardinality")
    )
    return (
        get_most_frequent_values(counts_df, limit)
        .join(cardinality_df, ["feed", "column_name"])
        .withColumnsRenamed({"value": "raw_value", "frequency": "value_count"})
        .select(
            "feed", "column_name", "place", "raw_value", "value_count", "cardinality"
        )
    )


def numeric_summary(feeds: Tables, columns: ColumnsByTable) -> DataFrame:
    """Compute exact statistics over each given column's plain decimal strings, parsing each distinct value once."""
    numeric_df = _count_values_with_zero_fill(feeds, columns).withColumn(
        "value", parse_plain_number(col("value"))
    )
    return describe_numeric_columns(numeric_df)


def null_report(tables: Tables) -> DataFrame:
    """Return the columns that contain nulls, ranked within each table by descending null count."""

    def count_non_nulls(df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            count("*").alias("_rows"), *(count(name).alias(name) for name in df.columns)
        )
        return cells(counts_df, df.columns, by=["_rows"])

    counts_df = union_labelled(
        {name: count_non_nulls(df) for name, df in tables.items()}, "table_name"
    )
    null_counts_df = counts_df.withColumn(
        "null_count", col("_rows") - col("value")
    ).filter(col("null_count") > 0)
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("null_count"), "column_name"
    )
    return null_counts_df.select(
        "table_name",
        "column_name",
        "null_count",
        _percent(col("null_count"), "_rows").alias("null_pct"),
        row_number().over(rank_window).alias("place"),
    )


def duplicate_rows(feeds: Tables) -> DataFrame:
    """Count each file's duplicates of earlier records, both within the file and across the whole feed.

    Records are compared by SHA-256 hash, so a 32-byte digest is shuffled instead of each record's text.
    """

    def hash_records(feed: DataFrame) -> DataFrame:
        digest = unhex(sha2(to_json(array(*get_data_columns(feed))), 256))
        return feed.select(SOURCE_FILE_COLUMN, "row_id", digest.alias("digest"))

    hashed_df = union_labelled(
        {name: hash_records(feed) for name, feed in feeds.items()}, "feed"
    )
    file_keys = ["digest", "feed", "file"]
    feed_keys = ["digest", "feed"]
    first_occurrences_df = (
        hashed_df.withColumn("file", col(SOURCE_FILE_COLUMN))
        .groupingSets([file_keys, feed_keys], *file_keys)
        .agg(
            count("*").alias("copies"),
            min_by(SOURCE_FILE_COLUMN, "row_id").alias(SOURCE_FILE_COLUMN),
        )
    )
    is_file_level = col("file").isNotNull()
    total_rows = F.sum(when(is_file_level, col("copies")))
    return first_occurrences_df.groupBy("feed", SOURCE_FILE_COLUMN).agg(
        total_rows.alias("total_rows"),
        (total_rows - count_if(is_file_level)).alias("repeats_in_file"),
        (total_rows - count_if(~is_file_level)).alias("repeats_in_feed"),
    )
