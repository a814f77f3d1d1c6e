"""Tests for reading feeds and uploads from files on disk. All test data is synthetic."""

import gzip
import json

import pytest
from pyspark.sql.functions import col

from feedmend.schemas import CUSTOMER_FEED, FEEDS, ORDER_FEED
from feedmend.sources import uploads
from feedmend.sources.column_rules import default_column_rules
from feedmend.sources.exports import read_feed_files
from feedmend.sources.file_text import split_json
from feedmend.sources.landing import write_landing_feeds, read_landed_feed
from feedmend.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    read_table,
    collect_rows,
    collect_sorted_tuples,
)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_landed_feeds_round_trip(spark, awkward_folder, tmp_path):
    write_landing_feeds(
        spark, TableFolder(spark, awkward_folder).feeds(), str(tmp_path)
    )
    for feed in FEEDS:
        landed_df = read_landed_feed(spark, str(tmp_path / feed.name), feed)
        assert_same_rows(collect_rows(landed_df), read_table(awkward_folder, feed.name))


def test_rejects_landed_file_with_swapped_columns(spark, tmp_path):
    columns = ORDER_FEED.schema.names
    swapped_csv = f"{','.join([*columns[:-2], columns[-1], columns[-2]])}\n{','.join('1' * len(columns))}\n"
    with pytest.raises(Exception, match="header does not conform"):
        read_landed_feed(
            spark, write_files(tmp_path, {"swapped.csv": swapped_csv}), ORDER_FEED
        ).collect()


def test_maps_export_columns_per_file(spark, tmp_path, caplog):
    files = {
        "a [1]+ü.csv": '\ufeffcust_id,ZIP,city,mood\r\n1,02134,"two\nlines, ""quoted""",good\r\n2,NA\r\n',
        "b.CSV": "Town,postcode,zip,id\nLA,ignored,,3\n",
        "c.json": json.dumps(
            [
                {"ID": 4, "zip": 7, "town": "ignored"},
                {"user_id": "ignored", "city": "NYC"},
            ],
            indent=2,
        ),
        "d.jsonl": '{"id": 5}\n\n{"id": "6", "city": null}\n',
        "e.json": '{"id": 7}\n{"id": 8}\n',
        "empty.csv": "",
        "_SUCCESS": "",
    }
    feed_df = read_feed_files(
        spark, write_files(tmp_path, files), CUSTOMER_FEED, null_texts=["NA"]
    )
    assert feed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CUSTOMER_FEED.schema
    ]
    assert collect_sorted_tuples(
        feed_df,
        "row_id",
        "source_file_name",
        "row_no",
        "cust_id",
        "postal_code",
        "city",
    ) == [
        (0, "a [1]+ü.csv", 0, "1", "02134", 'two\nlines, "quoted"'),
        (1, "a [1]+ü.csv", 1, "2", None, None),
        (2, "b.CSV", 0, "3", None, "LA"),
        (3, "c.json", 0, "4", "7", None),
        (4, "c.json", 1, None, None, "NYC"),
        (5, "d.jsonl", 0, "5", None, None),
        (6, "d.jsonl", 1, "6", None, None),
        (7, "e.json", 0, "7", None, None),
        (8, "e.json", 1, "8", None, None),
    ]
    assert "['mood']" in caplog.text


def test_preserves_record_order_across_file_splits(
    spark, like_a_cluster, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2kb",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a.csv": "qty\n" + "".join(f"{number}\n" for number in range(3000)),
        "b.jsonl": "".join(f'{{"qty": {number}}}\n' for number in range(1000)),
    }
    feed_df = read_feed_files(
        spark, write_files(tmp_path, files), ORDER_FEED, multi_line=False
    )
    row_numbers = [*range(3000), *range(1000)]
    assert collect_sorted_tuples(feed_df, "row_id", "row_no", "qty") == [
        (row_id, row_no, str(row_no)) for row_id, row_no in enumerate(row_numbers)
    ]


def test_missing_feed_folder_returns_empty_feed(spark, tmp_path):
    for reader in (read_feed_files, read_landed_feed):
        assert reader(spark, str(tmp_path / "nothing"), ORDER_FEED).count() == 0


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"cut.json": '[{"id": 1}, {"id"'}, "MALFORMED_RECORD"),
        ({"open.json": '[{"id": 1}'}, "not closed"),
        ({"cut.jsonl": '{"id": 1}\n{"id": 2'}, "MALFORMED_RECORD"),
        ({"quote.csv": 'id,name\n1,"Ann\n2,Bo\n'}, "MALFORMED_RECORD"),
        ({"long.csv": "id,name,email\n1,Doe, Ann,a@x\n"}, "more fields"),
        ({"a.csv": "id\n1", "notes.txt": "not a feed"}, "notes.txt"),
        ({"old/_export.csv": "id\n1"}, "_export.csv"),
        ({"a/same.csv": "id\n1", "b/same.csv": "id\n2"}, "same.csv"),
    ],
)
def test_invalid_or_skipped_export_fails_job(spark, tmp_path, files, complaint):
    with pytest.raises(Exception, match=complaint):
        read_feed_files(spark, write_files(tmp_path, files), CUSTOMER_FEED)


def test_detects_extra_fields_in_later_file_split(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1kb"})
    folder = write_files(tmp_path, {"a.csv": "qty\n" + "1\n" * 1000 + "2,3\n"})
    with pytest.raises(Exception, match="more fields"):
        read_feed_files(spark, folder, ORDER_FEED, multi_line=False)


def test_preserves_raw_values_in_compressed_and_nested_exports(spark, tmp_path):
    files = {
        "2024/a.csv.gz": gzip.compress(b'id,"two\nlines",phone\n1,x,007\n'),
        "b.json": '\ufeff[{"id": 0, "id": 2, "phone": 2125550100.0}, {"id": 1.50, "phone": {"a:": [true]}}]',
        "c.tsv": "id\tphone\r3\t1,2\r",
    }
    feed_df = read_feed_files(spark, write_files(tmp_path, files), CUSTOMER_FEED)
    assert collect_sorted_tuples(
        feed_df, "source_file_name", "row_no", "cust_id", "phone"
    ) == [
        ("a.csv.gz", 0, "1", "007"),
        ("b.json", 0, "2", "2125550100.0"),
        ("b.json", 1, "1.50", '{"a:":[true]}'),
        ("c.tsv", 0, "3", "1,2"),
    ]


def test_reads_non_splittable_files_in_small_batches(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4kb",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    notes = [f"é: {{{number}}}\n\n," for number in range(400)]
    files = {
        "a.csv": "notes\n" + "".join(f'"{note}"\n' for note in notes),
        "b.json": json.dumps([{"notes": note} for note in notes]),
    }
    feed_df = read_feed_files(spark, write_files(tmp_path, files), ORDER_FEED)
    assert collect_sorted_tuples(feed_df, "row_id", "notes") == list(
        enumerate(notes * 2)
    )


def test_explicit_format_overrides_extension_and_excluded_files_are_skipped(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"a b.txt": "id\n1\n", "broken.gz": "not compressed at all"}
    )
    feed_df = read_feed_files(
        spark, folder, CUSTOMER_FEED, file_format="csv", only=["a b.txt"]
    )
    assert collect_sorted_tuples(feed_df, "cust_id") == [("1",)]


def test_reads_upload_folder_and_reports_unreadable_files(spark, tmp_path):
    files = {
        "a b.csv": "a,b\n1,2\n",
        "b.csv": "b,a\n3,4\n",
        "c.json": '{"a": 1.50}',
        "cut.json": "[{",
        "latin.csv": b"a\n\xe9",
    }
    uploads_df = uploads.read_upload_folder(
        spark, write_files(tmp_path, {**files, "zero.csv": "", "_export.csv": "a\n1"})
    )
    cells_df = uploads.explode_present_cells(uploads.read_blocks(uploads_df)).filter(
        col("column_name") == "a"
    )
    assert collect_sorted_tuples(cells_df, "file_name", "cell") == [
        ("a b.csv", "1"),
        ("b.csv", "4"),
        ("c.json", "1.50"),
    ]
    unreadable_files = collect_rows(uploads.unreadable(uploads.profile(uploads_df)))
    states = {
        file["file_path"].rpartition("/")[2]: (
            file["file_state"],
            bool(file["problem"]),
        )
        for file in unreadable_files
    }
    assert states.pop("_export.csv") == ("missing", False)
    assert states == {
        "cut.json": ("unreadable", True),
        "latin.csv": ("unreadable", True),
        "zero.csv": ("empty", False),
    }


def test_replaces_unpaired_surrogates_in_json():
    parsed = split_json(r'[{"a\ud800": "x\udc00", "b": "🙂"}]')
    assert (parsed.header, list(parsed.records)) == (
        ["a?", "b"],
        [[(0, "x?"), (1, "🙂")]],
    )


def test_preserves_deeply_nested_json_as_text():
    nested_json = '{"k":[' * 900 + "1.50,{},[]" + "]}" * 900
    assert list(split_json(f'{{"a": {nested_json}}}').records) == [[(0, nested_json)]]


def test_default_column_rules_match_configured_rules(spark, test_data):
    def normalize_rules(rules):
        sorted_rules = sorted(
            rules,
            key=lambda rule: (
                rule["kind"],
                rule["entity"],
                rule["field"],
                rule["rule_id"],
            ),
        )
        return [
            (
                rule["kind"],
                rule["entity"],
                rule["field"],
                rule["variant"],
                rule["target"],
            )
            for rule in sorted_rules
        ]

    assert normalize_rules(
        collect_rows(default_column_rules(spark))
    ) == normalize_rules(read_table(test_data / "sf0.001", "column_rules"))
