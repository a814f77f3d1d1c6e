"""Tests comparing each built-in query with its reference SQL or the brute-force reference model on full datasets."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from feedmend.queries import discover_queries, get_query_sql
from feedmend.queries.profiles import ITEM_AMOUNT_COLUMNS, ORDER_LINE_KEYS
from feedmend.schemas import FEEDS
from feedmend.sources.tables import TABLE_SCHEMAS, get_table_file_name
from tests.helpers import assert_same_rows, read_table, collect_rows
from tests.model.expected import Expected

QUERIES = discover_queries()
WITH_SQL = [name for name in QUERIES if get_query_sql(QUERIES[name])]
MODELLED_QUERY_NAMES = [name for name in QUERIES if hasattr(Expected, name)]
# Columns whose exact value is unspecified. The reference model only reports whether they are non-null.
FREE_TEXT_COLUMNS = {
    "process_uploads": "error_message",
    "load_registered_files": "error_message",
    "unreadable_uploads": "problem",
    "stream_upload_registry": "file_id",
}
EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
)


@pytest.fixture(scope="session")
def database(folder):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / get_table_file_name(table)
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


@pytest.fixture(scope="session")
def results(request, spark, folder):
    """Return a future for each selected query. Queries run concurrently because planning dominates their runtime."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(params["name"] for params in test_params)
        }


@pytest.fixture(scope="session")
def expected(folder):
    return Expected(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_schema(results, name):
    schema = from_arrow_schema(results[name].result().schema, prefer_timestamp_ntz=True)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_SCHEMAS[name]
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, database, name):
    result = results[name].result()
    cursor = database.execute(get_query_sql(QUERIES[name]))
    columns = [column[0] for column in cursor.description]
    assert result.column_names == columns
    assert_same_rows(
        result.to_pylist(), [dict(zip(columns, row)) for row in cursor.fetchall()]
    )


@pytest.mark.parametrize("name", MODELLED_QUERY_NAMES)
def test_query_matches_reference_model(results, expected, name):
    actual = results[name].result().to_pylist()
    if column := FREE_TEXT_COLUMNS.get(name):
        actual = [row | {column: row[column] is not None} for row in actual]
    assert_same_rows(actual, getattr(expected, name)())


@pytest.mark.parametrize(
    "name", ["full_load", "incremental_order_load", "customer_identity_clusters"]
)
def test_large_table_query_plans_return_same_rows(
    spark, like_a_cluster, awkward_folder, name
):
    assert_same_rows(
        collect_rows(QUERIES[name](spark, awkward_folder)),
        getattr(Expected(awkward_folder), name)(),
    )


def test_every_query_has_test_coverage():
    property_tested_names = {
        name
        for name in QUERIES
        if name.startswith(("approx_", "learn_", "language_model_"))
    }
    assert {*WITH_SQL, *MODELLED_QUERY_NAMES, *property_tested_names} == set(QUERIES)


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark, folder):
    items = read_table(folder, "order_items")
    summaries = collect_rows(QUERIES["approx_numeric_summary"](spark, folder))
    assert sorted(summary["column_name"] for summary in summaries) == sorted(
        ITEM_AMOUNT_COLUMNS
    )
    for summary in summaries:
        values = [
            item[summary["column_name"]]
            for item in items
            if item[summary["column_name"]] is not None
        ]
        value_count = len(values)
        rank_tolerance = 0.001 * len(values) + 1
        assert summary["value_count"] == value_count
        assert (summary["min_value"], summary["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        for name, quantile in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            assert summary[name] in (values or [None])
            assert (
                sum(value < summary[name] for value in values)
                <= quantile * value_count + rank_tolerance
            )
            assert (
                sum(value <= summary[name] for value in values)
                >= quantile * value_count - rank_tolerance
            )


def test_approximate_cardinalities_are_within_five_percent(spark, folder):
    estimates = {
        (row["feed"], row["column_name"]): row
        for row in collect_rows(QUERIES["approx_cardinality"](spark, folder))
    }
    for feed in FEEDS:
        records = read_table(folder, feed.name)
        for column in feed.columns:
            values = [
                record[column] for record in records if record[column] is not None
            ]
            estimate = estimates.pop((feed.name, column))
            distinct_count = len(set(values))
            assert estimate["value_count"] == len(values)
            assert (
                abs(estimate["approx_distinct"] - distinct_count)
                <= 0.05 * distinct_count
            )
            assert estimate["approx_distinct"] <= len(values)
    assert not estimates


def test_frequent_values_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    records = read_table(folder, "order_feed")
    estimates = collect_rows(QUERIES["approx_frequent_values"](spark, folder))
    for column in ORDER_LINE_KEYS:
        counts = Counter(
            record[column] for record in records if record[column] is not None
        )
        estimates_by_value = {
            row["raw_value"]: row for row in estimates if row["column_name"] == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(estimates_by_value)
        for value, row in estimates_by_value.items():
            assert (
                counts[value]
                >= 0.005 * counts.total()
                >= abs(row["approx_count"] - counts[value])
            )
            assert row["value_count"] == counts.total()
