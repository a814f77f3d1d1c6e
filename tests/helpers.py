"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmend.schemas import Feed
from feedmend.sources.tables import TABLE_SCHEMAS, get_table_file_name


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / get_table_file_name(name),
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / get_table_file_name(name)).to_pylist()


def frame(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_feed_rows(
    records: Iterable[dict], file: str = "a", first_row_id: int = 0
) -> list[dict]:
    return [
        {
            "row_id": first_row_id + row_no,
            "row_no": row_no,
            "source_file_name": file,
            **record,
        }
        for row_no, record in enumerate(records)
    ]


def make_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[dict], file: str = "a"
) -> DataFrame:
    return frame(spark, feed.schema, make_feed_rows(records, file))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so that rounding errors do not determine row order."""
    return [
        (type(value).__name__, value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.1e-6)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring row order."""
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    actual_sorted, expected_sorted = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"
