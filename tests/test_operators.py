"""Tests comparing the generic DataFrame operators with brute-force results."""

import itertools
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    md5,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from feedmend.operators.components import connected_components
from feedmend.operators.conform import conform, union_labelled
from feedmend.operators.joins import lookup, semi_join, anti_join
from feedmend.operators.numbering import number_rows, running_total
from feedmend.operators.similarity import LONG_TEXT_LENGTH, find_similar_text_pairs
from feedmend.operators.sizing import repartition_scan
from feedmend.operators.statistics import cells, describe_numeric_columns, value_counts
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.model.values import edit_distance


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_conform_uses_first_existing_alias_and_fills_missing_columns(spark):
    df = spark.createDataFrame(
        [(None, "later", "7", "8", "x")],
        "ZIP string, postcode string, n string, n string, z string",
    )
    schema = StructType.fromDDL("code string, n long, size string, note string")
    conformed_df = conform(
        df, schema, aliases={"code": ["zip", "postcode"]}, defaults={"size": "N/A"}
    )
    assert collect_rows(conformed_df) == [
        {"code": None, "n": 7, "size": "N/A", "note": None}
    ]


def test_union_labels_each_batch_and_aligns_columns(spark):
    union_df = union_labelled(
        {"one": table(spark, a=[1], b=[2]), "two": table(spark, b=[3])}, "batch"
    )
    assert collect_sorted_tuples(union_df) == [("one", 1, 2), ("two", None, 3)]


def test_semi_and_anti_joins_do_not_duplicate_rows_or_match_null_keys(spark):
    left_df = table(spark, key=["a", "b", None])
    right_df = table(spark, key=["a", "a", None])
    assert collect_sorted_tuples(semi_join(left_df, right_df, ["key"])) == [("a",)]
    assert collect_sorted_tuples(anti_join(left_df, right_df, ["key"])) == [
        (None,),
        ("b",),
    ]


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, like_a_cluster, settings
):
    size_thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "advisoryPartitionSizeInBytes": "1kb",
    }
    settings(
        {f"spark.sql.adaptive.{name}": value for name, value in size_thresholds.items()}
    )
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key.alias("key"), md5(col("id").cast("string"))
    )
    lookup_df = spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()
    joined_df = lookup(skewed_df, lookup_df, ["key"])
    assert {row["count"] for row in joined_df.collect()} == {2}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [0, 1, 5, 3000, 100_000])
def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster, size):
    keys = random.Random(size).sample(range(-(10**15), 10**15), size)
    df = table(spark, key=pa.array(keys, pa.int64())).repartition(5)
    numbered_df = number_rows(df, ["key"], "no", after=10**10, descending=True)
    assert collect_sorted_tuples(numbered_df) == list(
        enumerate(sorted(keys, reverse=True), start=10**10 + 1)
    )


def test_row_numbering_splits_skewed_or_null_leading_key_across_partitions(spark):
    leading_key = when(
        col("id") % 3 > 0, when(col("id") % 100 == 1, "é").otherwise("hot")
    )
    df = spark.range(120_000).select(
        leading_key.alias("name"), struct("id").alias("at")
    )
    numbered_df = number_rows(df, ["name", "at"], "no")
    actual = (
        numbered_df.select("no", "name", "at.id", spark_partition_id().alias("task"))
        .toArrow()
        .sort_by("no")
    )
    assert actual["no"].to_pylist() == list(range(1, 120_001))
    assert actual == actual.sort_by(
        [("name", "ascending"), ("id", "ascending")], null_placement="at_start"
    )
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 35_000


def test_running_totals_accumulate_across_partitions_of_skewed_group(
    spark, like_a_cluster
):
    groups = {"hot": range(1000), "small": range(3), "single": range(1)}
    pairs = [(group, key) for group, keys in groups.items() for key in keys]
    df = table(
        spark, group=[group for group, _ in pairs], key=[key for _, key in pairs]
    )
    totals_df = running_total(df.repartition(4), ["group"], ["key"], "key")
    expected = [
        (group, key, key * (key + 1) // 2, sum(groups[group])) for group, key in pairs
    ]
    assert collect_sorted_tuples(
        totals_df, "group", "key", "running_total", "group_total"
    ) == sorted(expected)


def test_quartiles_are_exact_across_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    values = [
        rng.choice([None, 1e9, 1e9 + rng.random(), 1e9 - rng.randrange(50)])
        for _ in range(2002)
    ]
    [summary] = collect_rows(
        describe_numeric_columns(value_counts(cells(table(spark, x=values), ["x"])))
    )
    non_null_values = [value for value in values if value is not None]
    quartiles = [summary[name] for name in ("q1", "median_value", "q3")]
    assert quartiles == pytest.approx(
        np.percentile(non_null_values, [25, 50, 75]), abs=1e-6
    )
    assert summary["std_dev"] == pytest.approx(statistics.stdev(non_null_values))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 1500)
    edges = list(zip(nodes[:400], nodes[1:400])) + [
        (nodes[400], leaf) for leaf in nodes[400:900]
    ]
    edges += [
        (rng.choice(nodes[900:]), rng.choice(nodes[900:])) for _ in range(250)
    ] * 2
    members = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        members.update(dict.fromkeys(members[a] | members[b], members[a] | members[b]))
    components_df = connected_components(
        table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    actual = {
        row[0]: frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert set(actual.values()) == {
        group for group in members.values() if len(group) > 1
    }
    assert all(label in group for label, group in actual.items())


@pytest.mark.parametrize("crowded_block_texts", [0, 150, 10**6])
def test_similar_text_pairs_are_exactly_those_within_edit_distance_two(
    spark, crowded_block_texts
):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "🙂"])
                + text[position + rng.randrange(2) :]
            )
        return text

    lengths = [
        0,
        1,
        2,
        3,
        5,
        8,
        13,
        *range(LONG_TEXT_LENGTH - 1, LONG_TEXT_LENGTH + 3),
        90,
    ]
    base_texts = ["".join(rng.choices("abé ", k=length)) for length in lengths]
    blocks = {
        name: [apply_random_edits(text) for text in base_texts * copies]
        for name, copies in (("full", 25), ("sparse", 3))
    }
    expected = [
        (block, left, right, distance)
        for block, texts in blocks.items()
        for left, right in itertools.combinations(sorted(set(texts)), 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    ]
    texts_df = union_labelled(
        {block: table(spark, text=texts) for block, texts in blocks.items()}, "block"
    )
    assert collect_sorted_tuples(
        find_similar_text_pairs(texts_df, crowded_block_texts)
    ) == sorted(expected)


def test_only_scans_with_few_row_groups_are_repartitioned(spark, tmp_path):
    df = spark.range(200_000).withColumn("noise", md5(col("id").cast("string")))
    for name, num_files in (
        ("one", 1),
        ("many", spark.sparkContext.defaultParallelism),
    ):
        df.repartition(num_files).write.parquet(str(tmp_path / name))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert repartition_scan(multi_file_df, "id") is multi_file_df
    assert (repartition_scan(single_file_df, "id") is single_file_df) == (
        spark.sparkContext.defaultParallelism == 1
    )


def test_long_texts_that_share_a_prefix_are_not_compared_pairwise(spark, monkeypatch):
    rng = random.Random(4)
    prefix = "the very long name of one and the same company "
    names = [
        prefix + "".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(300)
    ]
    levenshtein = F.levenshtein
    with monkeypatch.context() as patch:
        # Drop the Levenshtein threshold so that every candidate pair appears in the result.
        patch.setattr(F, "levenshtein", lambda left, right, _: levenshtein(left, right))
        candidate_pairs = collect_sorted_tuples(
            find_similar_text_pairs(
                table(spark, block=["z"] * 301, text=[*names, "x" + names[0]]), 50
            )
        )
    assert candidate_pairs == [("z", names[0], "x" + names[0], 1)]


def test_unparseable_values_are_aggregated_before_ranking(spark, monkeypatch):
    input_row_counts = []

    def spy_running_total(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return running_total(df, *args, **kwargs)

    monkeypatch.setattr(
        "feedmend.operators.statistics.running_total", spy_running_total
    )
    counts_df = table(
        spark,
        column_name=["a"] * 1002,
        value=[None] * 1000 + [1.0, 1.0],
        frequency=[1] * 1002,
    )
    assert collect_sorted_tuples(
        describe_numeric_columns(counts_df), "value_count", "median_value"
    ) == [(2, 1.0)]
    assert input_row_counts == [2]
