"""Streaming tests covering restarts between batches and crashes right after a commit. All records are synthetic."""

import itertools
import shutil
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from feedmend import schemas
from feedmend.jobs.common import LoadClock
from feedmend.queries import sales
from feedmend.sources.filesystem import Folder
from feedmend.sources.warehouse import Warehouse
from feedmend.streaming import customers, orders, registry, unified
from feedmend.streaming.files import read_file_stream, replay_table, replay_parquet
from feedmend.streaming.sink import WarehouseSink
from tests.helpers import make_feed_rows, frame, collect_sorted_tuples


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Write rows to a new input file and run a stream to completion, optionally simulating a post-commit crash first."""
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    original_publish = Folder.publish_text
    input_dir.mkdir()

    def publish_and_crash(*args):
        original_publish(*args)
        raise InterruptedError

    def write_and_run_stream(start_query, schema, rows, *, crash_first=False):
        def run_to_completion():
            start_query(
                read_file_stream(spark, str(input_dir), schema),
                WarehouseSink(warehouse, "test"),
            ).awaitTermination()

        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            input_dir / f"{next(file_counter)}.parquet",
        )
        if crash_first:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Folder, "publish_text", publish_and_crash)
                run_to_completion()
        run_to_completion()

    return write_and_run_stream


@pytest.fixture
def with_masters(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "customers",
            frame(
                spark,
                schemas.CUSTOMERS_SCHEMA,
                [{"customer_id": customer_id} for customer_id in "AB"],
            ),
        )
        transaction.replace(
            "products", frame(spark, schemas.PRODUCTS_SCHEMA, [{"product_id": "P"}])
        )
    return warehouse


def test_replay_emits_all_rows_across_multiple_batches(spark, warehouse, tmp_path):
    batch_sizes = []
    stream = replay_table(spark.range(100, numPartitions=1), str(tmp_path / "files"))
    WarehouseSink(warehouse, "test").start(
        stream, lambda _, batch: batch_sizes.append(batch.count())
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 100)


@pytest.mark.parametrize(("parts", "in_place"), [(4, True), (1, False)])
def test_replay_parquet_copies_table_only_if_it_has_too_few_part_files(
    spark, warehouse, tmp_path, parts, in_place
):
    batches, location = [], str(tmp_path / "table")
    spark.range(100, numPartitions=parts).write.parquet(location)
    stream = replay_parquet(spark, location, batches=2).select(
        "id", "_metadata.file_path"
    )
    WarehouseSink(warehouse, "test").start(
        stream, lambda _, batch: batches.append(batch.collect())
    ).awaitTermination()
    assert [len(batch) for batch in batches] == [50, 50]
    actual = sorted(
        (row_id, location in path) for batch in batches for row_id, path in batch
    )
    assert actual == [(row_id, in_place) for row_id in range(100)]


def test_shop_lines_are_appended_exactly_once(run, with_masters):
    line = {"order_id": "O", "cust_id": "A", "product_id": "P"}
    run(
        orders.append_shop_lines,
        schemas.ORDER_FEED.schema,
        make_feed_rows([line, {}, line]),
        crash_first=True,
    )
    run(
        orders.append_shop_lines,
        schemas.ORDER_FEED.schema,
        make_feed_rows([line], first_row_id=-1),
    )
    assert collect_sorted_tuples(with_masters.read("shop_lines"), "row_id") == [
        (-1,),
        (0,),
        (2,),
    ]


def test_late_arriving_first_line_updates_order_header(run, with_masters):
    line = {
        "transaction_ref": "T",
        "client_reference": "A",
        "item_reference": "P",
        "unit_cost": "0.1",
    }
    initial_rows = make_feed_rows(
        [line, line | {"transaction_ref": "U"}], first_row_id=5
    )
    late_rows = make_feed_rows([line | {"client_reference": "B"}, line])
    run(
        orders.maintain_recon_orders,
        schemas.RECON_FEED.schema,
        initial_rows,
        crash_first=True,
    )
    run(orders.maintain_recon_orders, schemas.RECON_FEED.schema, late_rows)
    totals = collect_sorted_tuples(
        with_masters.read("recon_orders"),
        "order_id",
        "customer_id",
        "line_count",
        "order_total_value_net",
    )
    assert totals == [("T", "B", 3, 0.3), ("U", "A", 1, 0.1)]


def test_customer_dropped_as_email_duplicate_is_restored_when_conflict_clears(
    run, warehouse
):
    def ingest_record(row_id, crash_first=False, **record):
        def start_query(stream, sink):
            return customers.maintain_customers(stream, sink, date(2025, 1, 1))

        run(
            start_query,
            schemas.CUSTOMER_FEED.schema,
            make_feed_rows([record], first_row_id=row_id),
            crash_first=crash_first,
        )
        return collect_sorted_tuples(
            warehouse.read("current_customers"), "customer_id", "email"
        )

    assert ingest_record(1, cust_id="B", email="x") == [("B", "x")]
    assert ingest_record(
        2, cust_id="A", email="x", customer_id="9", crash_first=True
    ) == [("A", "x")]
    assert ingest_record(3, cust_id="A", customer_id="1") == [("A", None), ("B", "x")]


def test_late_arriving_older_upload_does_not_overwrite_file_id_or_values(
    run, warehouse
):
    def make_upload_row(upload_id, path, day, content):
        return {
            "upload_id": upload_id,
            "file_path": path,
            "file_name": "f.csv",
            "uploaded_at": datetime(2024, 1, day),
            "content": content,
        }

    run(
        registry.maintain_registry,
        schemas.UPLOADS_SCHEMA,
        [make_upload_row(5, "/b", 9, None)],
        crash_first=True,
    )
    run(
        registry.maintain_registry,
        schemas.UPLOADS_SCHEMA,
        [make_upload_row(1, "/a", 1, "x\n1"), make_upload_row(2, "/b", 2, "x\n1\n2")],
    )
    registry_df = warehouse.read("file_registry")
    assert collect_sorted_tuples(
        registry_df, "file_id", "file_path", "row_count", "last_profiled_timestamp"
    ) == [
        (1, "/b", None, datetime(2024, 1, 2)),
        (2, "/a", 1, datetime(2024, 1, 1)),
    ]


def test_order_arriving_years_late_updates_monthly_revenue(run, warehouse):
    def make_order_row(year, net_total):
        return {
            "order_date": datetime(year, 1, 31, 23, 59),
            "order_total_value_net": net_total,
        }

    run(
        orders.maintain_monthly_revenue,
        schemas.ORDERS_SCHEMA,
        [make_order_row(2020, 1.0), make_order_row(2030, None)],
        crash_first=True,
    )
    run(
        orders.maintain_monthly_revenue,
        schemas.ORDERS_SCHEMA,
        [make_order_row(2020, 2.0)],
    )
    assert collect_sorted_tuples(warehouse.read("monthly_revenue")) == [
        ("2020-01", 2, 3.0),
        ("2030-01", 1, None),
    ]


def test_warehouse_copied_without_checkpoint_raises_stream_mismatch(
    spark, warehouse, tmp_path
):
    def append_batch(transaction, batch):
        transaction.create("t", batch.schema)
        transaction.append("t", batch)

    stream = replay_table(spark.range(9, numPartitions=1), str(tmp_path / "files"))
    WarehouseSink(warehouse, "test", compact_every=3).start(
        stream, append_batch
    ).awaitTermination()
    assert (warehouse.read("t").count(), len(warehouse.read("t").inputFiles())) == (
        9,
        1,
    )
    shutil.copytree(f"{warehouse.location}/commits", tmp_path / "copy/commits")
    with pytest.raises(StreamingQueryException, match="StreamMismatchError"):
        WarehouseSink(Warehouse(spark, str(tmp_path / "copy")), "test").start(
            stream, append_batch
        ).awaitTermination()


def test_order_lines_for_streamed_customer_appear_in_reports_across_restarts(
    spark, warehouse, tmp_path
):
    def ingest_records(row_id, **records_by_feed):
        streams = {}
        for feed, record in records_by_feed.items():
            df = spark.createDataFrame(
                pa.Table.from_pylist(make_feed_rows([record], feed, row_id))
            )
            df.write.parquet(str(tmp_path / feed), "append")
            streams[feed] = read_file_stream(spark, str(tmp_path / feed), df.schema)
        unified.stream_unified_load(warehouse, streams, LoadClock())
        return collect_sorted_tuples(sales.monthly_revenue(spark, warehouse.location))

    line = {
        "order_id": "O",
        "customer_id": 7.0,
        "item_id": 5,
        "order_date": "2024-02-01",
        "qty": 2.7,
        "price": 1.5,
    }
    master_records = {
        "customer_feed": {"cust_id": "7"},
        "product_feed": {"product_id": "P", "item_id": 5.9},
    }
    assert ingest_records(0, **master_records, order_feed=line) == [("2024-02", 3.0)]
    assert ingest_records(1, order_feed=line | {"order_date": "2024-01-31"}) == [
        ("2024-01", 6.0)
    ]
    assert collect_sorted_tuples(
        warehouse.read("order_items"), "order_item_record_id", "quantity"
    ) == [(1, 2), (2, 2)]


def test_batches_merge_with_earlier_batches_and_reuse_known_keys_without_broadcast_joins(
    spark, with_masters, tmp_path, settings, monkeypatch
):
    def make_feed_stream(feed, *batches):
        for batch_index, records in enumerate(batches):
            df = frame(
                spark, feed.schema, make_feed_rows(records, feed.name, 10 * batch_index)
            )
            df.coalesce(1).write.parquet(str(tmp_path / feed.name), "append")
        return {
            feed.name: read_file_stream(
                spark, str(tmp_path / feed.name), feed.schema, files_per_batch=1
            )
        }

    known_keys_calls = []
    original_known_keys = unified.known_keys
    monkeypatch.setattr(
        unified,
        "known_keys",
        lambda snapshot: known_keys_calls.append(snapshot)
        or original_known_keys(snapshot),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    email_duplicates = [
        {"cust_id": "C", "customer_id": "9", "email": "x"},
        {"cust_id": "D", "email": "x"},
    ]
    line = {"order_id": "O", "cust_id": "D", "product_id": "P", "price": "2"}
    streams = make_feed_stream(
        schemas.CUSTOMER_FEED, email_duplicates, [{"cust_id": "C", "customer_id": "1"}]
    )
    streams |= make_feed_stream(
        schemas.ORDER_FEED,
        [line, line | {"order_id": "N"}],
        [line, line | {"order_id": "Q"}],
    )
    unified.stream_unified_load(with_masters, streams, LoadClock())
    emails = collect_sorted_tuples(
        with_masters.read("customers"), "customer_id", "email"
    )
    assert emails == [("A", None), ("B", None), ("C", None), ("D", "x")]
    totals = collect_sorted_tuples(
        with_masters.read("orders"), "order_id", "line_count", "order_total_value_net"
    )
    assert totals == [("N", 1, 2.0), ("O", 2, 4.0), ("Q", 1, 2.0)]
    assert len(known_keys_calls) == 1
