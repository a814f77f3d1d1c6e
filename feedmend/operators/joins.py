"""Join large, possibly skewed DataFrames to lookup tables with one row per key.

No broadcast is forced. Spark broadcasts the lookup table if it is small enough; otherwise adaptive
query execution (AQE) splits skewed partitions. AQE can do that only when a shuffle feeds both sides
directly, which is not the case for a table just grouped by the join key. Null-safe equality (``<=>``)
makes Spark reshuffle that side, so the skew join optimization still applies.
"""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmend.operators.sizing import can_broadcast

# (input columns, function that applies the lookups, lookup tables)
LookupChain = tuple[
    Sequence[str], Callable[[DataFrame], DataFrame], Sequence[DataFrame]
]


def _splittable_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_joined_{key}" for key in on}
    condition = functools.reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup_df`` using a null-safe join. It must have at most one row per join key."""
    return _splittable_join(df, lookup_df, on, how)


def distinct_non_null_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct keys, excluding those with a null in any key column."""
    return df.select(*key_cols).dropna().distinct()


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key occurs at least once in ``other``. Null keys never match."""
    return _splittable_join(df, distinct_non_null_keys(other, *on), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that ``semi_join`` excludes: those with an unmatched or null join key."""
    return _splittable_join(df, distinct_non_null_keys(other, *on), on, "left_anti")


def chain_lookups(df: DataFrame, *chains: LookupChain) -> DataFrame:
    """Apply lookup chains to a wide DataFrame, shuffling it at most once per chain.

    Tables small enough to broadcast are joined directly. Otherwise each lookup would reshuffle
    the wide rows, so the chain runs on its distinct inputs and the result is joined back.
    """
    enriched = df
    for input_cols, apply_lookups, tables in chains:
        if df.isStreaming or all(can_broadcast(table) for table in tables):
            enriched = apply_lookups(enriched)
        else:
            enriched = lookup(
                enriched, apply_lookups(df.select(*input_cols).distinct()), input_cols
            )
    return enriched
