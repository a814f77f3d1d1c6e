"""Approximate profiling for tables too large to profile exactly. Only sketches are shuffled, never raw values.

Each scan task produces one sketch per column, and a large table has too many tasks for a single reducer
to merge their output. Sketches are therefore merged in two stages: within buckets, then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedmend.operators.conform import union_all
from feedmend.operators.statistics import QUARTILES, cells, column_names

NUM_MERGE_BUCKETS = 1024
# These sizes keep the quartile rank error within about 0.04% and the distinct count error within about 2%.
QUANTILE_SKETCH_SIZE = 8000
CARDINALITY_LOG2_BUCKETS = 15
# A sketch tracking n items has a count error below 3 / n of the rows; this caps it at a tenth of ``min_share``.
TRACKED_ITEMS_MULTIPLIER = 30


def _group_by_merge_bucket(df: DataFrame, *group_keys: str) -> GroupedData:
    return df.groupBy(
        *group_keys, pmod(spark_partition_id(), lit(NUM_MERGE_BUCKETS)).alias("_lane")
    )


def _value_count() -> Column:
    return zeroifnull(F.sum("value_count")).alias("value_count")


def approx_numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, plus approximate quartiles that may vary between runs."""
    numeric_df = cells(df, {name: col(name).cast("double") for name in columns})
    partial_df = _group_by_merge_bucket(
        union_all([numeric_df, column_names(df, columns)]), "column_name"
    ).agg(
        count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quartiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), lit(list(QUARTILES.values()))
    )
    merged_df = partial_df.groupBy("column_name").agg(
        _value_count(),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        when(F.sum("value_count") > 0, quartiles).alias("quartiles"),
    )
    quartile_columns = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return merged_df.select(
        "column_name", "value_count", "min_value", *quartile_columns, "max_value"
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""

    def build_count_and_sketch(name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), CARDINALITY_LOG2_BUCKETS
        )
        return struct(count(name), sketch).alias(name)

    partial_df = cells(
        _group_by_merge_bucket(df).agg(*map(build_count_and_sketch, columns)), columns
    )
    sketches_df = partial_df.select("column_name", "value.*").toDF(
        "column_name", "value_count", "sketch"
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct")
    merged_df = (
        union_all([sketches_df, column_names(df, columns)])
        .groupBy("column_name")
        .agg(_value_count(), estimate)
    )
    return merged_df.withColumn(
        "approx_distinct", least("approx_distinct", "value_count")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return every value that makes up at least ``min_share`` of its column, with an estimated count.

    To avoid false negatives, values down to about 75% of ``min_share`` may also be returned.
    """
    threshold = 0.75 * min_share
    max_items_tracked = lit(math.ceil(TRACKED_ITEMS_MULTIPLIER / min_share))
    partial_df = _group_by_merge_bucket(cells(df, columns).dropna(), "column_name").agg(
        count("*").alias("value_count"),
        call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", max_items_tracked
    ).alias("sketch")
    merged_df = partial_df.groupBy("column_name").agg(_value_count(), merged_sketch)
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / threshold))
    )
    candidates_df = merged_df.select(
        "column_name", inline(top_k).alias("raw_value", "approx_count"), "value_count"
    )
    return candidates_df.filter(col("approx_count") >= threshold * col("value_count"))
