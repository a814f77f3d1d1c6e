"""Tests for report parameters that the predefined queries do not vary. All records are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import ParseException

from feedmend import schemas
from feedmend.plans import identity
from feedmend.reports import catalog, questions, sales
from feedmend.sources.tables import TableFolder
from tests.helpers import assert_same_rows, frame, collect_rows, collect_sorted_tuples
from tests.model.expected import Expected


@pytest.fixture
def tables(spark, awkward_folder):
    return TableFolder(spark, awkward_folder)


def test_empty_search_or_filter_returns_all_rows(tables):
    products = tables.read("products")
    customers = tables.read("customers")
    assert catalog.search_products(products, "").count() == products.count()
    assert catalog.filter_customers(customers).count() == customers.count()
    assert set(
        collect_sorted_tuples(
            catalog.search_products(products, "^FOLDING"), "product_name"
        )
    ) == {("folding cup",)}


def test_recent_order_items_limit_applies_after_join_fan_out(spark):
    keys = {
        "order_id": "O",
        "source_file_name": "f",
        "product_id": "P",
        "customer_id": "C",
    }
    items = frame(
        spark,
        schemas.ORDER_ITEMS_SCHEMA,
        [keys | {"order_item_record_id": i} for i in (1, 2)],
    )
    headers = [
        keys | {"order_record_id": i, "order_date": datetime(2024, 1, i)}
        for i in (1, 2)
    ]
    products = [
        keys | {"product_record_id": i, "product_name": f"p{i}"} for i in range(9)
    ]
    customers = [
        keys | {"customer_record_id": i, "customer_name": f"c{i}"} for i in range(2)
    ]
    lookup_dfs = map(
        frame,
        [spark] * 3,
        (schemas.ORDERS_SCHEMA, schemas.PRODUCTS_SCHEMA, schemas.CUSTOMERS_SCHEMA),
        (headers, products, customers),
    )
    recent_items = sales.recent_order_items(items, *lookup_dfs, limit=3)
    assert collect_sorted_tuples(
        recent_items,
        "order_item_record_id",
        "order_date",
        "product_name",
        "customer_name",
    ) == [
        (2, datetime(2024, 1, 2), "p0", "c0"),
        (2, datetime(2024, 1, 2), "p0", "c1"),
        (2, datetime(2024, 1, 2), "p1", "c0"),
    ]


def test_ad_hoc_query_supports_joins_and_braces_but_is_read_only(spark, tables):
    query = """
        WITH sold AS (SELECT product_id FROM order_items JOIN Orders USING (order_id))
        SELECT DISTINCT product_id FROM sold WHERE product_id RLIKE '^[0-9]{1,2}$' OR product_id = :also
        ORDER BY product_id DESC -- a comment
    """
    result_df = questions.ask(spark, tables.read, query, {"also": "mixed"})
    assert [row.product_id for row in result_df.collect()] == ["mixed", "77", "7"]
    assert not spark.catalog.tableExists("orders")
    with pytest.raises(ParseException):
        questions.ask(spark, tables.read, "DROP TABLE orders")


def test_identity_clusters_match_expected_without_broadcast_joins(
    tables, awkward_folder, like_a_cluster
):
    clusters = identity.build_identity_clusters(tables.read("customers"))
    assert_same_rows(
        collect_rows(clusters), Expected(awkward_folder).customer_identity_clusters()
    )


def test_fuzzy_matches_are_unchanged_when_all_postal_code_blocks_are_treated_as_oversized(
    tables,
):
    customers = tables.read("customers")
    oversized_block_matches = identity.find_fuzzy_matches(
        customers, crowded_block_texts=0
    )
    assert collect_sorted_tuples(oversized_block_matches) == collect_sorted_tuples(
        identity.find_fuzzy_matches(customers)
    )
