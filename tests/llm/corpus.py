"""Helpers for building small test corpora. All text is synthetic, including anything resembling personal data."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "1234 ... !",
    "Tab\tVT\x0bFF\x0cCR\r\nNUL\x00 end  ",
    "﻿ÉCOLE İß no break   wide\u0085 \n next",
    "日本語のテキスト 🙂🙂 𝒳 é it's   we'll\n\n\n x",
)
# Names of the operators' intermediate columns, used to test for collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "keys",
    "words",
    "lines",
    "digest",
    "text_hash",
    "host",
    "label",
    "count",
    "value",
    "start",
    "end",
    "length",
    "group",
    "bucket",
    "dropped",
    "quartiles",
    "patterns",
    "shard",
    "row",
    "_aside_0",
    "_joined_doc_id",
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu va we",
    line: int = 12,
) -> str:
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    words = [
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line]) for start in range(0, num_words, line)
    )


def make_document_rows(
    texts: Iterable[str | None], first_id: int = 0, **columns: str | None
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def read_test_table(data_dir, table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_dir / scale / f"{table}.parquet").to_pylist()
