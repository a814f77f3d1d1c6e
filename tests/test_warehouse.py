import random

import pytest
from pyspark.sql.functions import col, md5
from pyspark.sql.types import StructType

from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.sources.scratch import checkpoint, create_scratch_folder
from feedmend.sources.warehouse import (
    StreamMismatchError,
    Transaction,
    UnknownTableError,
    Warehouse,
)
from tests.helpers import frame, collect_sorted_tuples

SCHEMA = StructType().add("key", "string").add("value", "long")


def pairs(spark, **values):
    return frame(
        spark, SCHEMA, [{"key": key, "value": value} for key, value in values.items()]
    )


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("t", pairs(spark, a=1, b=2, c=3))
    return warehouse


def test_aborted_transaction_leaves_tables_unchanged(spark, stocked):
    with pytest.raises(KeyboardInterrupt), stocked.transaction() as transaction:
        transaction.replace("t", pairs(spark, z=9))
        transaction.replace("other", pairs(spark, z=9))
        assert collect_sorted_tuples(transaction.read("t")) == [("z", 9)]
        raise KeyboardInterrupt
    assert stocked.snapshot().table_names() == ["t"]
    assert collect_sorted_tuples(stocked.read("t")) == [("a", 1), ("b", 2), ("c", 3)]
    assert len(stocked.unused_folders()) == 2


def test_second_concurrent_commit_fails(spark, stocked):
    with pytest.raises(FileExistsError), stocked.transaction() as slow_transaction:
        slow_transaction.append("t", pairs(spark, slow=0))
        with stocked.transaction() as fast_transaction:
            fast_transaction.replace("t", pairs(spark, fast=0))
    assert collect_sorted_tuples(stocked.read("t")) == [("fast", 0)]


def test_snapshot_reads_latest_commit(warehouse):
    for batch_id in range(20):
        assert not warehouse.snapshot().has_batch("stream", "query", batch_id)
        with warehouse.transaction() as transaction:
            transaction.record_batch("stream", "query", batch_id)
        assert warehouse.snapshot().has_batch("stream", "query", batch_id)
    with pytest.raises(StreamMismatchError):
        warehouse.snapshot().has_batch("stream", "another query", 0)


def test_append_conforms_to_table_schema_and_keeps_existing_files(spark, stocked):
    old_files = set(stocked.read("t").inputFiles())
    with stocked.transaction() as transaction:
        transaction.append("t", pairs(spark, a=5).toDF("key", "unknown"))
        transaction.append("t", pairs(spark))
    assert collect_sorted_tuples(stocked.read("t")) == [
        ("a", None),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert old_files < set(stocked.read("t").inputFiles())


def test_append_requires_existing_table(spark, warehouse):
    with pytest.raises(UnknownTableError), warehouse.transaction() as transaction:
        transaction.append("t", pairs(spark, a=1))


def test_read_uses_single_scan_after_many_upserts_and_deletes(spark, stocked):
    rng, expected = random.Random(0), {"a": 1, "c": 3, "late": 7}
    with stocked.transaction() as transaction:
        assert transaction.delete("t", pairs(spark, b=0).select("key")) == 1
        transaction.upsert("t", pairs(spark, gone=0), ["key"])
        transaction.append("t", pairs(spark, late=7))
        transaction.upsert("t", pairs(spark), ["key"], keys=pairs(spark, gone=0))
        for i in range(10, 56):
            if i % 5:
                change = {f"new{rng.randrange(25)}": i}
                transaction.upsert("t", pairs(spark, **change), ["key"])
                expected |= change
            else:
                transaction.delete("t", pairs(spark, any=i - 2).select("value"))
                expected = {
                    key: value for key, value in expected.items() if value != i - 2
                }
    assert collect_sorted_tuples(stocked.read("t")) == sorted(expected.items())
    assert (
        len(
            stocked.read("t")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .splitlines()
        )
        == 1
    )


def test_upsert_and_key_lookup_skip_files_without_matching_key(spark, warehouse):
    def upsert_source_file(file_name, *ids):
        df = spark.createDataFrame(
            [(row_id, file_name) for row_id in ids],
            f"id long, {SOURCE_FILE_COLUMN} string",
        ).coalesce(1)
        with warehouse.transaction() as transaction:
            transaction.create("t", df.schema)
            transaction.upsert("t", df, [SOURCE_FILE_COLUMN])
        return set(warehouse.read("t").inputFiles())

    files_after_a = upsert_source_file("a", 1, 2)
    files_after_b = upsert_source_file("b", 3)
    files_after_reload = upsert_source_file("b", 4)
    assert (
        files_after_b & files_after_reload == files_after_a
        and len(files_after_reload) == 2
    )
    assert set(warehouse.snapshot().read_key("t", "a").inputFiles()) == files_after_a
    assert collect_sorted_tuples(warehouse.snapshot().read_key("t", "b")) == [(4, "b")]
    with warehouse.transaction() as transaction:
        transaction.compact("t")
        assert transaction.last_id("t") == 4
    assert (len(warehouse.read("t").inputFiles()), warehouse.read("t").count()) == (
        1,
        3,
    )


def test_delete_with_many_keys_and_few_matches_does_not_shuffle_remaining_rows(
    spark, warehouse, settings, monkeypatch
):
    def write_spy(transaction, table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(transaction, table, df)

    with warehouse.transaction() as transaction:
        transaction.replace(
            "t",
            pairs(spark, a=1, b=2, c=3).toDF(SOURCE_FILE_COLUMN, "value").coalesce(1),
        )
    plans, original_write = [], Transaction._write
    monkeypatch.setattr(Transaction, "_write", write_spy)
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    keys = spark.range(5000).select(md5(col("id").cast("string")).alias("key"))
    with warehouse.transaction() as transaction:
        transaction.delete(
            "t", keys.union(pairs(spark, b=0).select("key")).toDF(SOURCE_FILE_COLUMN)
        )
    assert collect_sorted_tuples(warehouse.read("t")) == [("a", 1), ("c", 3)]
    assert [plan.partition("FileScan")[0].count("Exchange") for plan in plans] == [0]


def test_read_matching_on_large_table_scans_only_matching_files(
    spark, stocked, like_a_cluster
):
    def make_df(*keys):
        return frame(
            spark, SCHEMA, [{"key": key, "value": 7} for key in keys]
        ).coalesce(1)

    with stocked.transaction() as transaction:
        transaction.append("t", make_df(None))
        transaction.append("t", make_df("d", "z"))
        target_file_df = transaction.append("t", make_df("m", "m", "n", "o", None))
        matched_df = transaction.read_matching(
            "t", make_df("e", "m", "o", "o", None).select("key")
        )
        assert collect_sorted_tuples(matched_df) == [("m", 7), ("m", 7), ("o", 7)]
        assert set(matched_df.inputFiles()) & set(
            transaction.read("t").inputFiles()
        ) == set(target_file_df.inputFiles())
        assert (
            collect_sorted_tuples(
                transaction.read_matching("t", make_df(None).select("key"))
            )
            == []
        )


def test_upsert_handles_special_characters_in_warehouse_path(spark, tmp_path):
    with Warehouse(spark, str(tmp_path / "a [1]+%20")).transaction() as transaction:
        transaction.replace("t", pairs(spark, a=1, b=2))
        transaction.upsert("t", pairs(spark, a=3), ["key"])
        assert collect_sorted_tuples(transaction.read("t")) == [("a", 3), ("b", 2)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir in create_scratch_folder(spark, "test")
