"""Top-N selection, overall or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default), so each task shuffles
    at most ``limit`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def deduplicate_by_key(
    df: DataFrame, key_cols: Columns, order_by: Columns
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_n_per_group(df, key_cols, order_by, 1).drop("place")


def top_n(df: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with their 1-based rank prepended as ``place``.

    Only those rows are ranked in a single partition.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")
