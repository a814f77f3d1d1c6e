"""Distributed row numbers and running totals for data too large for a single task.

A window over a whole table or a skewed group sorts it in a single task. These operators instead
range-partition the rows into similarly sized slices. Each slice is numbered independently and
offset by the total size of the preceding slices.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedmend.operators.ranking import Columns
from feedmend.sources.scratch import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33
# Key sampling interval and sampled keys per slice. Together they give a minimum slice of about 16,000 rows.
_SAMPLE_EVERY = 512
_SAMPLES_PER_SLICE = 32


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    id_col: str,
    after: int = 0,
    descending: bool = False,
) -> DataFrame:
    """Prepend ``id_col`` with consecutive row numbers starting at ``after + 1``. The ``order`` key must be unique.

    Two scans of the key columns sample the slice boundaries and count the rows per slice, so ``rows``
    should be cheap to read. The boundaries become literals in the plan, so retries cannot move a row to
    another slice and no intermediate result has to be materialized. Null compares lower than any value.
    """
    sort_key = struct(*order)
    bounds = _sample_slice_bounds(rows, sort_key)
    sliced = _with_slice_id(rows, sort_key, bounds)
    num_slices = len(bounds) + 1
    sizes = dict(sliced.groupBy("_slice").count().collect()) if bounds else {}
    slice_ids = sorted(range(num_slices), reverse=descending)
    start_ids = dict(
        zip(
            slice_ids,
            itertools.accumulate(
                (sizes.get(i, 0) for i in slice_ids), initial=after + 1
            ),
        )
    )
    ordered = sliced.repartitionById(num_slices, "_slice").sortWithinPartitions(
        *order, ascending=not descending
    )
    row_offset = monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    start_id = get(lit([start_ids[i] for i in range(num_slices)]), "_slice")
    return ordered.select((start_id + row_offset).alias(id_col), "*").drop("_slice")


def _sample_slice_bounds(rows: DataFrame, sort_key: Column) -> list[Column]:
    """Sample boundary keys for similarly sized slices, using at most one slice per shuffle partition."""
    limit = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_SLICE
    )
    keys = rows.select(sort_key.alias("key"))
    key_hash = xxhash64("key")
    sample = (
        keys.filter(key_hash % _SAMPLE_EVERY == 0)
        .orderBy(key_hash)
        .limit(limit)
        .agg(sort_array(collect_list("key")))
    )
    sampled_keys = sample.collect()[0][0]
    key_type = keys.schema["key"].dataType
    num_slices = max(1, len(sampled_keys) // _SAMPLES_PER_SLICE)
    return [
        _to_literal(sampled_keys[i * len(sampled_keys) // num_slices]).cast(key_type)
        for i in range(1, num_slices)
    ]


def _to_literal(value: object) -> Column:
    return struct(*map(_to_literal, value)) if isinstance(value, tuple) else lit(value)


def _with_slice_id(
    rows: DataFrame, sort_key: Column, bounds: list[Column]
) -> DataFrame:
    """Add ``_slice``, the number of bounds <= each row's key, using a binary search with one projection per step."""
    rows = rows.withColumn("_slice", lit(0))
    ordered = sort_array(array(*bounds))
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        mid = col("_slice") + step
        rows = rows.withColumn(
            "_slice",
            when(get(ordered, mid - 1) <= sort_key, mid).otherwise(col("_slice")),
        )
    return rows


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Columns,
    value_col: str,
    **totals: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` per group, and ``group_total``.

    Each expression in ``totals`` is also summed over the whole group. The ``group`` columns must not be null.
    """
    sliced = checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals = {"group_total": col(value_col), **totals}
    group_window = Window.partitionBy(*group)
    slice_totals = (
        sliced.groupBy(*group, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *group,
            "_slice",
            (
                F.sum("group_total").over(group_window.orderBy("_slice"))
                - col("group_total")
            ).alias("_before"),
            *(F.sum(name).over(group_window).alias(name) for name in totals),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(slice_totals, [*group, "_slice"])
        .withColumn(
            "running_total", col("_before") + F.sum(value_col).over(cumulative_window)
        )
        .drop("_slice", "_before")
    )


def get_max_id(rows: DataFrame, id_col: str) -> int:
    """Return the maximum of ``id_col``, or 0 if it has no values, as the offset for numbering new rows."""
    return rows.agg(F.max(id_col)).first()[0] or 0
