"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from feedmend.operators.joins import lookup
from feedmend.sources.scratch import scratch_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return scratch_table(rows)


def _stashed_column_name(position: int) -> str:
    return f"_aside_{position}"


def stash_columns(rows: DataFrame, **required: str) -> DataFrame:
    """Give all columns temporary names to avoid collisions, and copy the ``required`` ones, passed as alias=column."""
    column_names = [name.lower() for name in rows.columns]
    if missing := [
        column for column in required.values() if column.lower() not in column_names
    ]:
        raise ValueError(
            f"The columns {missing} are needed, but there are only {rows.columns}"
        )
    aliased_columns = (
        col(_stashed_column_name(column_names.index(column.lower()))).alias(name)
        for name, column in required.items()
    )
    return rows.toDF(*map(_stashed_column_name, range(len(column_names)))).select(
        "*", *aliased_columns
    )


def restore_columns(
    rows: DataFrame, original: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``stash_columns(original)``. Each of ``results`` replaces the column of the same name, or is appended."""
    columns = [
        results.get(name.lower(), col(_stashed_column_name(i))).alias(name)
        for i, name in enumerate(original.columns)
    ]
    existing_names = {name.lower() for name in original.columns}
    return rows.select(
        *columns,
        *(
            value.alias(name)
            for name, value in results.items()
            if name not in existing_names
        ),
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Drop most rows whose ``join_key`` has no match in ``keys``, without shuffling ``rows``. Matches are always kept.

    The Bloom filter uses one hash function and has a fixed size, so it is safe to broadcast. The false
    positive rate grows with the number of keys, so follow it with an exact join.
    """
    key_hash = xxhash64(join_key)
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(bit_mask).alias("_sieve_bits")
    )
    might_contain = (word_index == col("_sieve_word")) & (
        bit_mask.bitwiseAND(col("_sieve_bits")) != 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def sample_per_label(rows: DataFrame, value_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct values of ``value_column`` per ``label``, selected by hash.

    The sample does not depend on row order or partitioning. Distinct values are counted first, so only
    about twice the limit are shuffled per label, however skewed the labels or values are.
    """
    examples = rows.select("label", value_column, xxhash64(value_column).alias("_lot"))
    distinct_counts = materialize(
        examples.groupBy("label").agg(approx_count_distinct("_lot").alias("_size"))
    )
    estimated_rank = (col("_lot") / 2.0**64 + 0.5) * col("_size")
    candidates = (
        lookup(examples, distinct_counts, ["label"])
        .filter(estimated_rank <= 2 * limit + 20)
        .distinct()
    )
    ranked = candidates.withColumn(
        "_rank", row_number().over(Window.partitionBy("label").orderBy("_lot"))
    )
    return ranked.filter(col("_rank") <= limit).select("label", value_column)
