"""Exact summary statistics for many columns in a single scan.

All statistics build on ``value_counts``, which aggregates duplicates before the shuffle. No later step
collects all of a column's values in one task, as ``percentile`` and ``mode`` would.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedmend.operators.joins import lookup
from feedmend.operators.numbering import running_total
from feedmend.operators.ranking import top_n_per_group

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def cells(
    df: DataFrame, values: Mapping[str, Column] | Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` to long format, returning the ``by`` columns, ``column_name`` and ``value``.

    ``values`` lists column names or maps names to expressions. All must have the same type.
    """
    if isinstance(values, Mapping):
        df = df.select(*by, *(value.alias(name) for name, value in values.items()))
    return df.unpivot(list(by), list(values), "column_name", "value")


def column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name``, as a placeholder for when an empty table yields no cells."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )


def value_counts(cells_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``cells`` with their ``frequency``, including null values."""
    return cells_df.groupBy(*cells_df.columns).agg(count("*").alias("frequency"))


def with_share(
    counts: DataFrame, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each count's ``share`` of the total, overall or ``within`` its group."""
    if not within:
        return counts.withColumn(
            "share", col(count_col) / counts.agg(F.sum(count_col)).scalar()
        )
    totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
    return (
        lookup(counts, totals, within)
        .withColumn("share", col(count_col) / col("_total"))
        .drop("_total")
    )


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "frequency")]


def get_most_frequent_values(counts: DataFrame, limit: int) -> DataFrame:
    """Return each column's most frequent values, ranked in ``place``. Ties sort by ascending value, nulls last."""
    return top_n_per_group(
        counts,
        _get_group_columns(counts),
        [desc("frequency"), asc_nulls_last("value")],
        limit,
    )


def describe_categorical_columns(counts: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count, distinct count and mode from ``value_counts``."""
    is_not_null = col("value").isNotNull()
    frequency = when(is_not_null, col("frequency"))
    return counts.groupBy(*_get_group_columns(counts)).agg(
        F.sum("frequency").alias("total_rows"),
        F.sum(frequency.otherwise(0)).alias("value_count"),
        count("value").alias("distinct_count"),
        F.min(when(is_not_null, struct(-col("frequency"), "value")))["value"].alias(
            "top_value"
        ),
        F.max(frequency).alias("top_count"),
    )


def describe_numeric_columns(counts: DataFrame) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and interpolated quartiles.

    Takes the output of ``value_counts``. Nulls are ignored; an all-null column has a count of 0 and
    null for every other statistic.
    """
    group_cols = _get_group_columns(counts)
    value = col("value")
    frequency = col("frequency")
    # Many strings may parse to the same number or to null. Range partitioning cannot split equal values,
    # so aggregate them first.
    non_null_count = F.sum(when(value.isNotNull(), frequency).otherwise(0))
    merged_counts = counts.groupBy(*group_cols, "value").agg(
        non_null_count.alias("frequency")
    )
    cumulative_counts = running_total(
        merged_counts, group_cols, ["value"], "frequency", group_sum=value * frequency
    )
    sample_size = F.max("group_total")
    mean = try_divide("group_sum", "group_total")
    # Prevent floating-point error from giving a constant column a nonzero variance.
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(frequency * F.pow(value - mean, 2))
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        sample_size.alias("value_count"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean_value"),
        when(sample_size > 1, sqrt(sum_of_squares / (sample_size - 1))).alias(
            "std_dev"
        ),
        F.min(value).alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates the value at 0-based position ``probability * (n - 1)``."""
    position = (col("group_total") - 1) * probability
    lower, upper = (
        F.min(when(col("running_total") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
