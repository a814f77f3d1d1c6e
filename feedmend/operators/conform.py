"""Projections for conforming DataFrames to a common schema and adding parsed columns."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit
from pyspark.sql.types import StructType


def find_alias_index(
    columns: Sequence[str], accepted_names: Iterable[str]
) -> int | None:
    """Return the column index of the first accepted name present (case-insensitive), or None."""
    lower_cols = [name.lower() for name in columns]
    return next(
        (
            lower_cols.index(name.lower())
            for name in accepted_names
            if name.lower() in lower_cols
        ),
        None,
    )


def conform(
    df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project to exactly the columns and types of ``schema``.

    Each column is resolved by name, falling back to the first of its ``aliases`` that exists. Nulls
    are not coalesced across aliases. For duplicate column names, the first occurrence is used.
    Missing columns get their value from ``defaults``, or null.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_cols, projection = df.columns, []
    for field in schema:
        index = find_alias_index(
            source_cols, (field.name, *(aliases or {}).get(field.name, ()))
        )
        value = (
            lit((defaults or {}).get(field.name)) if index is None else col(f"_{index}")
        )
        projection.append(value.cast(field.dataType).alias(field.name))
    return df.toDF(*(f"_{index}" for index in range(len(source_cols)))).select(
        projection
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_large_expressions(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add many large expressions like ``withColumns``, cutting runtime by over 25% on large tables.

    Spark compiles a whole projection into one Java method, and the JVM does not JIT-compile methods
    larger than 8,000 bytes. Repeating an expression, as in ``least(x, x)``, triggers subexpression
    elimination: it is evaluated once in a separate method that is small enough to be JIT-compiled.
    """
    return df.withColumns({name: least(expr, expr) for name, expr in exprs.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column that holds each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
