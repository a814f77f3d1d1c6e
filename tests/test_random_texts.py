"""Fuzz tests comparing the text parsers with the reference model on random strings built from edge-case tokens."""

import csv
import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from feedmend.functions import contacts, dates, names, numbers, text
from feedmend.schemas import CUSTOMER_FEED, ORDER_FEED
from feedmend.sources.file_text import parse_csv
from feedmend.sources.landing import write_landing_feeds, read_landed_feed
from tests.helpers import assert_same_rows, make_feed_rows, frame, collect_rows
from tests.model import files, values

SPACES = [" ", " ", "\t", "\n", "\r", "\xa0", "\u2028", "\x85"]
WORDS = [*SPACES, *"aBé霧'-_3\x07\x7f\v", "Elm", "ST"]
NUMBER_PARTS = [*SPACES[:6], *"0159..-+eE$,%dx", "25", "000", "99999999", "NaN"]
NAME_PARTS = [
    *SPACES,
    *"@._-'xI2éØ",
    "mc",
    "Mac",
    "o'",
    "jr",
    "SR",
    "iv",
    "phd",
    "Tavo",
    "Fex",
    " Orv",
]
DIGIT_GROUPS = [*"1 -(.x\n", "55", "100", "0100", "12345"]
DATE_TEMPLATES = [
    "Y-N-N",
    "N/N/Y",
    "N.N.Y N:N",
    "Y-N-N N:N:N",
    "Y-N-NTN:N",
    "Y-N-NTN:N:N.N+N:N",
    "YNN",
    "YNNNNN",
]
DATE_PARTS = {
    "Y": ["2023", "2024", "1900", "0000", "0012", "23", "12345"],
    "N": [
        "0",
        "2",
        "00",
        "02",
        "04",
        "09",
        "12",
        "12",
        "13",
        "24",
        "29",
        "31",
        "60",
        "123",
    ],
    "M": ["Feb", "february", "MAY", "Sept", "dec"],
}

CASES = {
    "clean": (text.clean_text, values.cleaned, WORDS),
    "clean title": (
        partial(text.clean_text, case="title"),
        partial(values.cleaned, fold=str.title),
        WORDS,
    ),
    "trim title": (
        partial(text.trim_text, case="title"),
        partial(values.trimmed, fold=str.title),
        WORDS,
    ),
    "number": (numbers.parse_number, values.number, NUMBER_PARTS),
    "whole number": (numbers.parse_whole_number, values.whole, NUMBER_PARTS),
    "salvaged number": (numbers.salvage_number, values.salvaged, NUMBER_PARTS),
    "salvaged whole number": (
        numbers.salvage_whole_number,
        values.salvaged_whole,
        NUMBER_PARTS,
    ),
    "boolean": (numbers.parse_boolean, values.boolean, NUMBER_PARTS),
    "name": (names.standardize_name, values.display_name, NAME_PARTS),
    "phone": (contacts.standardize_phone, values.phone, DIGIT_GROUPS),
    "postal code": (contacts.standardize_postal_code, values.postal_code, DIGIT_GROUPS),
    "salvaged postal code": (
        contacts.salvage_postal_code,
        values.salvaged_postal_code,
        DIGIT_GROUPS,
    ),
}


def find_mismatches(spark, spark_fn, model, texts):
    df = spark.createDataFrame(pa.table({"raw": sorted(set(texts))}))
    results = collect_rows(df.select("raw", spark_fn(col("raw")).alias("read")))
    assert any(row["read"] is not None for row in results)
    return [
        (row["raw"], row["read"], model(row["raw"]))
        for row in results
        if row["read"] != model(row["raw"])
    ]


@pytest.mark.parametrize("case", CASES)
def test_random_texts(spark, case):
    spark_fn, model, tokens = CASES[case]
    rng = random.Random(case)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(20_000)]
    assert not find_mismatches(spark, spark_fn, model, texts)


def test_random_csv_files():
    rng, non_empty_count = random.Random(0), 0
    for _ in range(20_000):
        content = "".join(
            rng.choices([*',,\n\n\r""a ', "\r\n", '"x,y"'], k=rng.randrange(1, 12))
        )
        expected = files.read({"file_name": "random.csv", "content": content})
        if expected.state == "unreadable":
            with pytest.raises((csv.Error, ValueError)):
                parse_csv(content)
        else:
            parsed = parse_csv(content)
            assert (parsed.header, list(map(dict, parsed.records))) == (
                expected.header,
                expected.records,
            ), repr(content)
            non_empty_count += bool(parsed.row_count)
    assert non_empty_count > 1000


@pytest.mark.parametrize(
    "feed", [ORDER_FEED, CUSTOMER_FEED], ids=lambda feed: feed.file_format
)
def test_random_texts_round_trip_through_landing_files(spark, tmp_path, feed):
    rng = random.Random(0)
    tokens = [*SPACES, *'"",\\\'#a\x00\x1a\ufeff', "\r\n", "null"]

    def make_random_value():
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(5)))])

    records = make_feed_rows(
        {name: make_random_value() for name in feed.columns} for _ in range(3000)
    )
    write_landing_feeds(
        spark, {feed.name: frame(spark, feed.schema, records)}, str(tmp_path)
    )
    assert_same_rows(
        collect_rows(read_landed_feed(spark, str(tmp_path / feed.name), feed)), records
    )


def test_random_dates(spark):
    rng = random.Random(0)
    templates = rng.choices([*DATE_TEMPLATES, "M N, Y", "N M Y", " N-N-Y\n"], k=20_000)
    texts = [
        "".join(rng.choice(DATE_PARTS.get(symbol, symbol)) for symbol in template)
        for template in templates
    ]
    assert not find_mismatches(spark, dates.parse_timestamp, values.timestamp, texts)
