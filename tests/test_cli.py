"""End-to-end CLI tests, from input files to printed output. All test data is synthetic."""

import json

import pytest

from feedmend.cli import main
from tests.helpers import read_table, collect_sorted_tuples
from tests.model.expected import Expected

EXPORTS = {
    "customer_feed/crm.json": '[{"ID": 1, "Name": "tavo.fex"}]',
    "product_feed/catalog.csv": "item_code,id,title\np1,7,desk lamp\n",
    "order_feed/shop.csv": "order_id,cust_id,item_id,order_date,total_amount\no1,1,7,03/04/2023,$12.50\n",
}


def write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def test_loads_and_queries_exports(spark, warehouse, tmp_path, capsys):
    main(["full-load", write(tmp_path / "in", EXPORTS), warehouse.location])
    main(
        [
            "query",
            "monthly_revenue",
            warehouse.location,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("2023-03", 12.5)
    ]

    query = "SELECT count(*) AS n FROM orders JOIN customers USING (customer_id) WHERE customer_name = :name"
    for name, expected_count in (("Tavo Fex", 1), ("x' OR '1' = '1", 0)):
        main(
            [
                "sql",
                warehouse.location,
                query,
                "--parameters",
                json.dumps({"name": name}),
            ]
        )
        assert f"|{expected_count}  |" in capsys.readouterr().out
    for file_name, should_match in (("catalog.csv", True), ("unknown.csv", False)):
        main(["rows", warehouse.location, "products", file_name])
        assert ("Desk Lamp" in capsys.readouterr().out) == should_match


def test_adopted_tables_support_orphan_removal_and_streaming(
    warehouse, awkward_folder, tmp_path
):
    main(
        [
            "adopt",
            awkward_folder,
            warehouse.location,
            "customers",
            "products",
            "orders",
            "order_items",
        ]
    )
    main(["drop-orphans", warehouse.location])
    assert ("NOBODY",) not in collect_sorted_tuples(
        warehouse.read("orders"), "customer_id"
    )
    assert "NOBODY" in {
        order["customer_id"] for order in read_table(awkward_folder, "orders")
    }

    main(["land", awkward_folder, str(tmp_path / "in")])
    for _ in range(2):
        main(
            [
                "stream",
                "shop-lines",
                str(tmp_path / "in/order_feed"),
                warehouse.location,
                "--format",
                "csv",
            ]
        )
    assert warehouse.read("shop_lines").count() == len(
        Expected(awkward_folder).load_order_lines()
    )


def test_full_load_rejects_missing_input_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["full-load", str(tmp_path / "typo"), warehouse.location])


def test_validates_registers_and_processes_uploads(warehouse, tmp_path, capsys):
    input_dir = write(
        tmp_path / "in",
        {"good.csv": "item_code,title,mood\np1,lamp,ok\n", "bad.csv": 'a\n"open'},
    )
    main(["preflight", input_dir, "--entity-type", "product"])
    assert "[mood]" in capsys.readouterr().out
    main(["register", input_dir, warehouse.location, "--entity-type", "product"])
    assert "bad.csv" in capsys.readouterr().out
    main(["process-uploads", f"{input_dir}/good.csv", warehouse.location])
    main(["compact", warehouse.location, "products"])
    assert collect_sorted_tuples(
        warehouse.read("products"), "product_record_id", "product_id"
    ) == [(1, "P1")]
    capsys.readouterr()
    main(["files", warehouse.location, "--pending"])
    pending_output = capsys.readouterr().out
    assert "bad.csv" in pending_output and "good.csv" not in pending_output


def test_load_pending_skips_processed_files(warehouse, tmp_path):
    input_dir = write(tmp_path / "in", {"customer_feed/crm.json": '[{"id": 1}]'})
    main(["register", input_dir, warehouse.location, "--entity-type", "customer"])
    main(["load-files", warehouse.location, "--file-id", "1"])
    write(
        tmp_path / "in",
        {"customer_feed/crm.json": "[{ cut off", "customer_feed/new.csv": "id\n2\n"},
    )
    main(["register", f"{input_dir}/customer_feed/new.csv", warehouse.location])
    main(["load-pending", input_dir, warehouse.location])
    assert collect_sorted_tuples(warehouse.read("customers"), "customer_id") == [
        ("CUST_0001",),
        ("CUST_0002",),
    ]


def test_suggests_column_mappings_from_default_or_custom_schema(
    spark, tmp_path, capsys
):
    base_args = [
        "suggest",
        write(tmp_path, {"a.csv": "post_code,shoe size\n1,2\n"}),
        "--entity-type",
        "customer",
    ]
    for extra_args, target in (
        ([], "customers.address_postal_code"),
        (["--target", "feet.shoe_size"], "feet.shoe_size"),
    ):
        main(base_args + extra_args)
        assert target in capsys.readouterr().out
