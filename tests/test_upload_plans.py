"""Tests for shuffle, broadcast and partitioning behavior when loading uploads."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from feedmend.jobs import uploads
from feedmend.jobs.common import LoadClock
from feedmend.plans.routing import get_latest_uploads
from feedmend.schemas import UPLOADS_SCHEMA
from feedmend.sources.column_rules import default_column_rules
from feedmend.sources.scratch import scratch_table
from tests.helpers import frame, collect_sorted_tuples


def make_upload_row(upload_id, path, day=1, content="id\n1"):
    return {
        "upload_id": upload_id,
        "file_path": path,
        "file_name": "people.csv",
        "uploaded_at": day and datetime(2024, 1, day),
        "entity_type": "customer",
        "content": content,
    }


def count_shuffles_above_first_scan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FileScan")[0]
        .count("Exchange")
    )


def test_small_file_contents_and_blocks_are_not_shuffled(
    spark, warehouse, settings, monkeypatch
):
    def checkpoint_spy(df):
        if "records" in df.columns:
            shuffle_counts.append(count_shuffles_above_first_scan(df))
        return original_checkpoint(df)

    shuffle_counts = []
    original_checkpoint = uploads.checkpoint
    monkeypatch.setattr(uploads, "checkpoint", checkpoint_spy)
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    uploads_df = scratch_table(
        frame(
            spark,
            UPLOADS_SCHEMA,
            (make_upload_row(i, f"/{i % 9990}") for i in range(10_000)),
        ).coalesce(1)
    )
    uploads.process_uploads(
        warehouse, uploads_df, default_column_rules(spark), LoadClock()
    )
    loaded_counts = collect_sorted_tuples(
        warehouse.read("upload_results"), "upload_id", "rows_loaded"
    )
    assert loaded_counts == [(i, 1) for i in range(10, 10_000)]
    assert shuffle_counts == [0]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_get_latest_uploads_handles_null_and_duplicate_ids(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    expected = [
        (1, "/a", 2),
        (1, "/a", 2),
        (4, None, 1),
        (5, "/b", 1),
        (5, "/c", 1),
        (6, "/b", 2),
        (8, "/e", None),
    ]
    superseded = [
        (2, "/a", 1),
        (2, "/a", 1),
        (3, None, 1),
        (7, "/d", 1),
        (None, "/d", 2),
        (9, "/a", None),
    ]
    latest_df = get_latest_uploads(
        frame(
            spark,
            UPLOADS_SCHEMA,
            (make_upload_row(*fields) for fields in expected + superseded),
        )
    )
    assert collect_sorted_tuples(latest_df, "upload_id", "file_path") == [
        fields[:2] for fields in expected
    ]
    assert (
        "Broadcast" in latest_df._jdf.queryExecution().executedPlan().toString()
    ) == (threshold != "-1")


def test_large_file_is_distributed_across_partitions_without_losing_blocks(
    spark, like_a_cluster
):
    content = "id\n" + "".join(f"{i}\n" for i in range(60_000))
    blocks = uploads._stage_blocks(
        frame(spark, UPLOADS_SCHEMA, [make_upload_row(1, "/a", content=content)])
    )
    assert collect_sorted_tuples(blocks, "first_row_no") == [
        (i,) for i in range(0, 60_000, 500)
    ]
    partition_sizes = [
        count for _, count in blocks.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def test_empty_input_produces_no_upload_results(spark, warehouse):
    uploads.process_uploads(
        warehouse,
        frame(spark, UPLOADS_SCHEMA, []),
        default_column_rules(spark),
        LoadClock(),
    )
    assert warehouse.read("upload_results").isEmpty()
