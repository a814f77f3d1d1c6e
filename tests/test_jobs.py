"""Tests for batch job outputs, metrics, idempotency and failure recovery. All records are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedmend import schemas
from feedmend.jobs import (
    full_load,
    incremental,
    masters,
    orders,
    quarantine,
    registry,
    uploads,
)
from feedmend.jobs.common import LoadClock
from feedmend.reports import audits
from feedmend.schemas import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
    OUTPUT_TABLE_SCHEMAS,
)
from feedmend.sources.column_rules import default_column_rules
from feedmend.sources.tables import TableFolder
from feedmend.sources.warehouse import Transaction, UnknownTableError
from tests.helpers import (
    assert_same_rows,
    make_feed_df,
    make_feed_rows,
    frame,
    collect_rows,
    collect_sorted_tuples,
    write_tables,
)

CLOCK = LoadClock(datetime(2024, 3, 10, 2, 30))
CUSTOMERS = [
    {"cust_id": "1", "email": "one@example.com", "customer_name": "zoé orv"},
    {"cust_id": "2", "email": "one@example.com"},
    {"cust_id": "3", "phone": "555-0100", "zip_code": "12345.0"},
]
PRODUCTS = [
    {"product_id": "p", "item_id": "1", "item_name": "spare"},
    {"product_id": "P", "item_id": "2"},
]
SHOP_LINES = [
    {
        "order_id": "A",
        "cust_id": "1",
        "item_id": "2",
        "qty": "2",
        "price": "$10",
        "notes": "b",
    },
    {
        "order_id": "A",
        "cust_id": "1",
        "product_id": "p",
        "total_amount": "30",
        "discount": "2",
        "notes": "a",
    },
    {"order_id": "B", "cust_id": "2", "product_id": "p"},
    {"order_id": "C", "cust_id": "3", "product_id": "unknown"},
    {"cust_id": "3", "product_id": "p"},
]
RECON_LINE = {
    "client_reference": "CLI_0003",
    "item_reference": "ITM_001",
    "unit_cost": "5",
    "total_value": "6",
}
RECON_LINES = [{"transaction_ref": "T", "delivery_status": "cancelled", **RECON_LINE}]


@pytest.fixture
def feeds(spark):
    records = (CUSTOMERS, PRODUCTS, SHOP_LINES, RECON_LINES)
    return {
        feed.name: make_feed_df(spark, feed, rows, file=feed.name)
        for feed, rows in zip(FEEDS, records)
    }


@pytest.fixture
def stocked(spark, warehouse, tmp_path):
    """Return a prepopulated warehouse in which the file ``again`` is pending a reload."""
    statuses = {"again": "raw_uploaded", "useless": "profiled", "done": "processed"}
    tables = {
        "customers": [
            {
                "customer_record_id": i,
                "customer_id": f"CUST_000{i}",
                SOURCE_FILE_COLUMN: "done",
            }
            for i in (1, 3)
        ],
        "products": [
            {
                "product_record_id": 1,
                "product_id": "P",
                "source_item_id_int": 1,
                SOURCE_FILE_COLUMN: "done",
            }
        ],
        "orders": [
            {
                "order_record_id": 10 * i,
                "order_id": name,
                "customer_id": f"CUST_000{i}",
                SOURCE_FILE_COLUMN: name,
            }
            for i, name in enumerate(statuses, start=1)
        ],
        "order_items": [
            {
                "order_item_record_id": 10 * i,
                "order_id": name,
                "product_id": "P",
                SOURCE_FILE_COLUMN: name,
            }
            for i, name in enumerate(statuses, start=1)
        ],
        "file_registry": [
            {
                "file_id": i,
                "file_name": name,
                "file_path": f"/in/{name}",
                "processing_status": status,
            }
            for i, (name, status) in enumerate(statuses.items(), start=1)
        ],
    }
    return TableFolder(spark, write_tables(tmp_path, tables)).attach_to(
        warehouse, *tables
    )


def read_all_tables(warehouse):
    snapshot = warehouse.snapshot()
    return {
        table: collect_sorted_tuples(snapshot.read(table))
        for table in snapshot.table_names()
    }


def inject_write_failure(monkeypatch, table):
    original_write = Transaction._write

    def write_or_fail(transaction, name, df):
        if name == table:
            raise InterruptedError(name)
        return original_write(transaction, name, df)

    monkeypatch.setattr(Transaction, "_write", write_or_fail)


def test_full_load_replaces_output_tables_atomically_and_reports_dropped_rows(
    stocked, feeds, monkeypatch
):
    initial_state = read_all_tables(stocked)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "order_items")
        full_load.full_load(stocked, feeds, CLOCK)
    assert read_all_tables(stocked) == initial_state

    counts = full_load.full_load(stocked, feeds, CLOCK)
    assert {name: count for name, count in counts.items() if count} == {
        **{"recon_total_rows": 1, "recon_resolved": 1, "recon_totals_disagreeing": 1},
        **{"shop_total_rows": 5, "shop_resolved": 2},
        **{
            "shop_missing_order": 1,
            "shop_unknown_customer": 1,
            "shop_unknown_product": 1,
        },
    }
    for table, schema in OUTPUT_TABLE_SCHEMAS.items():
        assert stocked.read(table).schema.simpleString() == schema.simpleString()
        assert set(collect_sorted_tuples(stocked.read(table), "loaded_at")) == {
            (CLOCK.loaded_at,)
        }
    customers = collect_sorted_tuples(
        stocked.read("customers"), "customer_record_id", "customer_id"
    )
    assert customers == [(1, "CUST_0001"), (2, "CUST_0003")]
    order_headers = collect_sorted_tuples(
        stocked.read("orders"),
        "order_record_id",
        "order_id",
        "order_status",
        "order_total_value_net",
        "notes",
    )
    assert order_headers == [
        (1, "T", None, 5.0, None),
        (2, "A", "UNKNOWN", 48.0, "a; b"),
    ]
    order_items = collect_sorted_tuples(
        stocked.read("order_items"), "order_item_record_id", "original_line_identifier"
    )
    assert order_items == [
        (1, "T_RECON_ITM_001_0"),
        (2, "A_UNSTR_P_2_0"),
        (3, "A_UNSTR_P_NO_ITEM_ID_1"),
    ]
    assert read_all_tables(stocked)["file_registry"] == initial_state["file_registry"]


def test_loaded_orders_reconcile_with_items_and_keep_referential_integrity(
    spark, warehouse, awkward_folder
):
    full_load.full_load(warehouse, TableFolder(spark, awkward_folder).feeds(), CLOCK)
    tables = {table: warehouse.read(table) for table in OUTPUT_TABLE_SCHEMAS}
    gross_total = F.sum("line_item_total_value").alias("order_total_value_gross")
    item_totals_df = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), gross_total)
    )
    assert_same_rows(collect_rows(item_totals_df), collect_rows(tables["orders"]))
    violated_rules = {
        rule for rule, *_ in collect_sorted_tuples(audits.constraint_violations(tables))
    }
    assert violated_rules.isdisjoint({"order_id_repeated", *audits.REFERENCE_RULES})


def test_full_load_accepts_empty_feed(warehouse, feeds):
    counts = full_load.full_load(
        warehouse, feeds | {ORDER_FEED.name: feeds[ORDER_FEED.name].limit(0)}, CLOCK
    )
    assert (counts["shop_total_rows"], counts["recon_resolved"]) == (0, 1)
    assert collect_sorted_tuples(warehouse.read("orders"), "order_id") == [("T",)]


def test_keyed_load_salvages_values_and_deduplicates_ids_across_files(
    spark, warehouse, feeds
):
    later_file_df = frame(
        spark,
        CUSTOMER_FEED.schema,
        make_feed_rows(CUSTOMERS[1:], file="later", first_row_id=10),
    )
    full_load.keyed_full_load(
        warehouse,
        feeds | {CUSTOMER_FEED.name: feeds[CUSTOMER_FEED.name].union(later_file_df)},
        CLOCK,
    )
    assert collect_sorted_tuples(
        warehouse.read("customers"),
        "customer_id",
        "customer_name",
        "phone",
        "address_postal_code",
    ) == [
        ("CUST_0001", "Zoé Orv", None, None),
        ("CUST_0003", "UNKNOWN", "5550100", "12345"),
    ]
    assert collect_sorted_tuples(
        warehouse.read("products"), "product_id", "product_name"
    ) == [("P", "Spare")]
    assert collect_sorted_tuples(
        warehouse.read("orders"), "order_id", "order_status"
    ) == [("A", "UNKNOWN"), ("T", "CANCELLED")]


def test_constraint_violations_abort_commit(stocked):
    with pytest.raises(
        full_load.ConstraintError, match="'order_without_customer': 1"
    ), stocked.transaction() as transaction:
        full_load.enforce_constraints(transaction)


def test_customer_reload_replaces_only_rows_from_same_file(spark, warehouse, caplog):
    masters.load_customers(
        warehouse, make_feed_df(spark, CUSTOMER_FEED, CUSTOMERS, file="a"), CLOCK
    )
    masters.load_customers(
        warehouse, make_feed_df(spark, CUSTOMER_FEED, CUSTOMERS[:1], file="b"), CLOCK
    )
    sparse_df = spark.createDataFrame(
        [(1, "a", 0, "9", "x")],
        ["row_id", SOURCE_FILE_COLUMN, "row_no", "Cust_ID", "shoe_size"],
    )
    masters.load_customers(warehouse, sparse_df, CLOCK)
    assert collect_sorted_tuples(
        warehouse.read("customers"),
        "customer_record_id",
        SOURCE_FILE_COLUMN,
        "customer_id",
        "total_orders",
    ) == [
        (3, "b", "CUST_0001", 0),
        (4, "a", "CUST_0009", 0),
    ]
    assert "['shoe_size']" in caplog.text


def test_missing_columns_are_null_and_typed_numbers_are_truncated(
    spark, warehouse, feeds
):
    typed_df = (
        feeds[CUSTOMER_FEED.name]
        .drop("postal_code")
        .withColumns({"total_orders": lit(2.7), "age": lit("2.7")})
    )
    masters.load_customers(warehouse, typed_df, CLOCK)
    masters.load_products(
        warehouse, feeds[PRODUCT_FEED.name].drop("product_name"), CLOCK
    )
    assert set(
        collect_sorted_tuples(
            warehouse.read("customers"), "address_postal_code", "total_orders", "age"
        )
    ) == {(None, 2, 3)}
    assert collect_sorted_tuples(warehouse.read("products"), "product_name") == [
        (None,)
    ]


def test_product_reload_removes_stale_item_numbers_and_restores_overridden_ones(
    spark, warehouse
):
    def load_and_get_crosswalk(file_name, product_id, *item_numbers):
        records = [
            {"product_id": product_id, "item_id": number} for number in item_numbers
        ]
        masters.load_products(
            warehouse, make_feed_df(spark, PRODUCT_FEED, records, file_name), CLOCK
        )
        crosswalk_df = warehouse.read("product_crosswalk").filter(
            "key_kind = 'item_number'"
        )
        return collect_sorted_tuples(crosswalk_df, "source_key", "product_id")

    assert load_and_get_crosswalk("b", "B", "6") == [("6", "B")]
    assert load_and_get_crosswalk("a", "A", "6", "7") == [("6", "A"), ("7", "A")]
    assert load_and_get_crosswalk("a", "A", "8") == [("6", "B"), ("8", "A")]


def test_feed_without_row_id_is_rejected(warehouse, feeds):
    with pytest.raises(ValueError, match="row_id"):
        masters.load_customers(
            warehouse, feeds[CUSTOMER_FEED.name].drop("row_id"), CLOCK
        )


def test_item_numbers_of_duplicates_resolve_until_product_is_deleted(
    spark, warehouse, feeds
):
    masters.load_customers(warehouse, feeds[CUSTOMER_FEED.name], CLOCK)
    masters.load_products(warehouse, make_feed_df(spark, PRODUCT_FEED, PRODUCTS), CLOCK)
    assert collect_sorted_tuples(
        orders.known_keys(warehouse.snapshot()).item_numbers
    ) == [(1, "P"), (2, "P")]
    masters.load_products(
        warehouse,
        make_feed_df(spark, PRODUCT_FEED, [{"product_id": "Q", "item_id": "1"}]),
        CLOCK,
    )
    assert collect_sorted_tuples(
        orders.known_keys(warehouse.snapshot()).item_numbers
    ) == [(1, "Q")]


def test_pending_order_files_load_exactly_once_after_failure(
    spark, stocked, monkeypatch
):
    rows = [
        *make_feed_rows(SHOP_LINES, "again"),
        *make_feed_rows(SHOP_LINES[2:], "useless", first_row_id=10),
        *make_feed_rows(SHOP_LINES, "done", first_row_id=20),
        *make_feed_rows(SHOP_LINES, "unregistered", first_row_id=30),
    ]
    load_args = (
        stocked,
        frame(spark, ORDER_FEED.schema, rows),
        make_feed_df(spark, RECON_FEED, []),
        CLOCK,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "order_items")
        incremental.load_pending_orders(*load_args)
    incremental.load_pending_orders(*load_args)
    for table in ("orders", "order_items"):
        records = collect_sorted_tuples(
            stocked.read(table),
            schemas.get_record_id_column(table),
            SOURCE_FILE_COLUMN,
            "order_id",
        )
        assert records == [(30, "done", "done"), (31, "again", "A")]
    registry_df = stocked.read("file_registry").selectExpr(
        "*", "error_message IS NOT NULL AS has_reason"
    )
    assert collect_sorted_tuples(
        registry_df,
        "file_name",
        "processing_status",
        "last_processed_timestamp",
        "has_reason",
    ) == [
        ("again", "processed", CLOCK.loaded_at, False),
        ("done", "processed", None, False),
        ("useless", "error_processing", CLOCK.loaded_at, True),
    ]
    loaded_state = read_all_tables(stocked)
    incremental.load_pending_orders(*load_args)
    assert read_all_tables(stocked) == loaded_state


def test_pending_master_file_status_depends_on_whether_any_row_loaded(spark, stocked):
    blank_ids_df = make_feed_df(
        spark, PRODUCT_FEED, [{"product_id": " "}], file="useless"
    )
    incremental.load_pending_masters(
        stocked,
        make_feed_df(spark, CUSTOMER_FEED, CUSTOMERS, file="again"),
        blank_ids_df,
        CLOCK,
    )
    assert collect_sorted_tuples(
        stocked.read("file_registry"), "file_name", "processing_status"
    ) == [
        ("again", "processed"),
        ("done", "processed"),
        ("useless", "error_processing"),
    ]
    assert stocked.read("customers").count() == 4


def test_append_order_items_requires_existing_table(warehouse, feeds):
    with pytest.raises(UnknownTableError, match="order_items"):
        orders.append_order_items(
            warehouse, feeds[ORDER_FEED.name], feeds[RECON_FEED.name], CLOCK
        )


def test_drop_orphans_reports_counts_and_keeps_orders_with_null_customer(
    spark, stocked
):
    assert orders.drop_orphans(stocked) == {"orders_dropped": 1, "items_dropped": 1}
    with stocked.transaction() as transaction:
        transaction.replace(
            "orders",
            frame(
                spark,
                schemas.ORDERS_SCHEMA,
                [{"order_record_id": 1, "order_id": "done"}],
            ),
        )
    assert orders.drop_orphans(stocked) == {"orders_dropped": 0, "items_dropped": 1}


def make_uploads_df(spark, *files):
    rows = [
        {
            "upload_id": i,
            "file_path": f"/in/{name}",
            "entity_type": entity,
            "content": content,
        }
        | {"file_name": name.rpartition("/")[2]}
        for i, (name, entity, content) in enumerate(files)
    ]
    return frame(
        spark,
        schemas.UPLOADS_SCHEMA,
        [row | {"uploaded_at": CLOCK.loaded_at} for row in rows],
    )


def test_registering_uploads_and_recording_outcomes_is_idempotent(spark, stocked):
    uploads_df = make_uploads_df(
        spark, ("again", "product", None), ("new.csv", None, "a\n1")
    )
    outcome = {
        "outcome_id": 1,
        "file_id": 2,
        "finished_at": CLOCK.loaded_at,
        "entity_type": "x",
        "succeeded": True,
    }
    states = []
    for _ in range(2):
        registry.register_uploads(stocked, uploads_df)
        registry.record_load_outcomes(
            stocked, frame(spark, schemas.LOAD_OUTCOMES_SCHEMA, [outcome])
        )
        states.append(collect_sorted_tuples(stocked.read("file_registry")))
    assert states[0] == states[1]
    assert [(row[0], row[4]) for row in states[0]] == [
        (1, "raw_uploaded"),
        (2, "processed"),
        (3, "processed"),
        (4, "raw_uploaded"),
    ]


def test_unreadable_upload_does_not_replace_existing_rows(spark, warehouse):
    for content in ("id\n1", 'id\n"cut off'):
        uploads_df = make_uploads_df(spark, ("people.csv", "customer", content))
        uploads.process_uploads(
            warehouse, uploads_df, default_column_rules(spark), CLOCK
        )
        assert collect_sorted_tuples(warehouse.read("customers"), "customer_id") == [
            ("CUST_0001",)
        ]


def test_upload_can_be_reprocessed_as_another_entity_type(spark, stocked):
    order_csv = "order_id,cust_id,product_id,price\nN,1,P,2\nN,1,P,3\n"
    uploads_df = make_uploads_df(
        spark, ("lines.csv", "customer", order_csv), ("cut.json", "product", "[{")
    )
    registry.register_uploads(stocked, uploads_df)
    uploads.process_uploads(stocked, uploads_df, default_column_rules(spark), CLOCK)
    assert ("lines.csv",) in collect_sorted_tuples(
        stocked.read("customers"), SOURCE_FILE_COLUMN
    )

    uploads.process_uploads(
        stocked,
        uploads_df,
        default_column_rules(spark),
        CLOCK,
        file_path="/in/lines.csv",
        entity_type="order",
    )
    assert ("lines.csv",) not in collect_sorted_tuples(
        stocked.read("customers"), SOURCE_FILE_COLUMN
    )
    assert ("lines.csv", "N", 5.0) in collect_sorted_tuples(
        stocked.read("orders"),
        SOURCE_FILE_COLUMN,
        "order_id",
        "order_total_value_gross",
    )
    assert stocked.read("order_items").count() == 5
    expected_statuses = [
        ("/in/cut.json", "error_processing"),
        ("/in/lines.csv", "processed"),
    ]
    assert (
        collect_sorted_tuples(
            stocked.read("upload_results"), "file_path", "processing_status"
        )
        == expected_statuses
    )
    assert set(expected_statuses) < set(
        collect_sorted_tuples(
            stocked.read("file_registry"), "file_path", "processing_status"
        )
    )


def test_uploads_with_same_file_name_replace_only_their_own_rows(spark, warehouse):
    customer_files = ("a/export.csv", "customer", "id\n1"), (
        "b/export.csv",
        "customer",
        "id\n2",
    )
    uploads_df = make_uploads_df(
        spark, *customer_files, ("c/export.csv", "product", "item_code\nP")
    )
    for path in (None, "/in/a/export.csv"):
        uploads.process_uploads(
            warehouse, uploads_df, default_column_rules(spark), CLOCK, file_path=path
        )
    customers = collect_sorted_tuples(
        warehouse.read("customers"), "customer_record_id", "customer_id"
    )
    assert customers == [(2, "CUST_0002"), (3, "CUST_0001")]
    assert collect_sorted_tuples(
        warehouse.read("products"), SOURCE_FILE_COLUMN, "product_id"
    ) == [("export.csv", "P")]
    assert warehouse.read("customers").columns == schemas.CUSTOMERS_SCHEMA.names


def test_registered_files_load_from_their_paths_with_masters_first(
    spark, warehouse, tmp_path
):
    files = {
        "lines.txt": ("order", "order_id\tcust_id\tproduct_id\nN\t1\tP\n"),
        "people [1].txt": ("customer", "id\n1\n"),
        "goods.txt": ("product", "item_code\nP\n"),
        "lost.txt": ("product", None),
        "unasked.txt": ("customer", "id\n2\n"),
    }
    registry_rows = [
        {
            "file_id": i,
            "file_name": name,
            "file_path": str(tmp_path / name),
            "entity_type_guess": entity,
        }
        for i, (name, (entity, _)) in enumerate(files.items())
    ]
    for name, (_, content) in files.items():
        if content:
            (tmp_path / name).write_text(content)
    with warehouse.transaction() as transaction:
        transaction.replace(
            "file_registry", frame(spark, schemas.FILE_REGISTRY_SCHEMA, registry_rows)
        )
    rules_df = default_column_rules(spark)
    counts = uploads.load_registered_files(
        warehouse, rules_df, CLOCK, [0, 1, 2, 3, 9], file_format="tsv"
    )
    assert counts["unregistered_ids"] == 1
    assert collect_sorted_tuples(
        warehouse.read("orders"), SOURCE_FILE_COLUMN, "order_id", "customer_id"
    ) == [("lines.txt", "N", "CUST_0001")]
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            warehouse.read("file_registry"), "file_id", "processing_status"
        )
    ]
    assert statuses == ["processed", "processed", "processed", "error_processing", None]


def test_replay_merges_quarantined_lines_into_orders_for_late_arriving_customer(
    spark, warehouse, feeds, monkeypatch
):
    masters.load_customers(warehouse, feeds[CUSTOMER_FEED.name], CLOCK)
    masters.load_products(warehouse, feeds[PRODUCT_FEED.name], CLOCK)
    late_customer_line = {
        "order_id": "A",
        "cust_id": "2",
        "product_id": "p",
        "price": "100",
    }
    order_feed_df = make_feed_df(spark, ORDER_FEED, [*SHOP_LINES, late_customer_line])
    quarantine.load_with_quarantine(
        warehouse, order_feed_df, feeds[RECON_FEED.name], CLOCK
    )
    assert (5, "2", "p", "unknown_customer") in collect_sorted_tuples(
        warehouse.read("rejected_order_feed"),
        "row_id",
        "cust_id",
        "product_id",
        "reason",
    )
    masters.load_customers(
        warehouse, make_feed_df(spark, CUSTOMER_FEED, CUSTOMERS[1:2], "late"), CLOCK
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "orders")
        quarantine.replay_rejected_lines(warehouse, CLOCK)
    for expected_replay_count in (4, 2):
        assert (
            quarantine.replay_rejected_lines(warehouse, CLOCK).count()
            == expected_replay_count
        )
        totals = collect_sorted_tuples(
            warehouse.read("orders"), "order_id", "line_count", "order_total_value_net"
        )
        assert totals == [("A", 3, 148.0), ("B", 1, 0.0), ("T", 1, 5.0)]
        assert collect_sorted_tuples(
            warehouse.read("order_items"), "order_item_record_id"
        ) == [(i,) for i in range(1, 6)]
    assert collect_sorted_tuples(warehouse.read("rejected_order_feed"), "reason") == [
        ("missing_order",),
        ("unknown_product",),
    ]


def test_rejected_rows_keep_raw_columns_without_duplicating_them_in_joins(
    spark, stocked, monkeypatch
):
    def spy_resolver(df, known_keys):
        input_schemas.append(df.schema.simpleString())
        return original_resolver(df, known_keys)

    input_schemas = []
    original_resolver = quarantine._RESOLVERS[ORDER_FEED]
    monkeypatch.setitem(quarantine._RESOLVERS, ORDER_FEED, spy_resolver)
    raw_dfs = {
        feed: make_feed_df(
            spark, feed, [{name: f" raw  {name}" for name in feed.columns}, {}]
        )
        for feed in (ORDER_FEED, RECON_FEED)
    }
    quarantine.load_with_quarantine(stocked, *raw_dfs.values(), CLOCK)
    for feed, df in raw_dfs.items():
        assert collect_sorted_tuples(
            stocked.read(f"rejected_{feed.name}"), *df.columns
        ) == collect_sorted_tuples(df)
    assert [schema.count("shipping_address") for schema in input_schemas] == [1]
