"""Tests for query plan properties that matter on a cluster but do not affect results on small datasets."""

import re

import pytest
from pyspark import TaskContext

from feedmend.operators.numbering import number_rows
from feedmend.queries import discover_queries
from tests.helpers import collect_sorted_tuples

QUERIES = discover_queries()


def get_physical_plan(spark, folder, query_name):
    return (
        QUERIES[query_name](spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name",
    [
        "union_feeds",
        "dedupe_customers",
        "product_revenue",
        "constraint_violations",
        "fuzzy_customer_matches",
        "source_file_statistics",
        "value_frequencies",
        "duplicate_rows",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_single_partition_or_python_udf(
    spark, like_a_cluster, awkward_folder, name
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|EvalPython",
        get_physical_plan(spark, awkward_folder, name),
    )


@pytest.mark.parametrize(
    "name", ["first_seen_customers", "product_crosswalk", "preview_source_files"]
)
def test_ranking_windows_apply_group_limit_before_shuffle(spark, awkward_folder, name):
    plan = get_physical_plan(spark, awkward_folder, name)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_shop_lines_are_shuffled_once_for_products_and_once_for_customers(
    spark, like_a_cluster, awkward_folder
):
    plan_above_first_scan = get_physical_plan(
        spark, awkward_folder, "resolve_order_references"
    ).partition("FileScan")[0]
    assert plan_above_first_scan.count("Exchange") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_folder, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(source_file_name," in get_physical_plan(
        spark, awkward_folder, "rows_from_source"
    )
    read_schema = re.search(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(spark, awkward_folder, "canonical_customer_ids"),
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "row_id",
        "row_no",
        "cust_id",
        "customer_id",
    ]


def test_row_numbers_stay_consecutive_after_task_retries(spark, like_a_cluster):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a failure made up for the test")

    flaky_df = spark.range(50_000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert collect_sorted_tuples(number_rows(flaky_df, ["id"], "no")) == [
        (i + 1, i) for i in range(50_000)
    ]
