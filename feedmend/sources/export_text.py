"""Python-side streaming parser that converts the text of export files into records.

Spark's built-in readers cannot distinguish an unclosed quote from a long field, and they reformat JSON
numbers. Spark therefore only reads and decompresses the text, and the standard library parses it
strictly. A task holds one chunk and one record at a time, regardless of file size.
"""

import csv
import io
import itertools
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc

from feedmend.session import register_module_by_value
from feedmend.sources.file_text import DELIMITERS, to_cell_text, build_json_decoder

register_module_by_value(__name__)

# Cap the record length so an unclosed quote cannot pull the rest of a file into memory.
MAX_RECORD_CHARS = 64 << 20
_RECORDS_PER_BATCH = 2000
_SPLIT_KEY_COLUMNS = ("file", "split", "file_format")
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")

CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "file_format": pa.string(),
        "place": pa.int64(),
        "text": pa.binary(),
    }
)
# Data rows have ``cells``. Each split ends with a trailer row where ``cells`` is null, ``place`` is the record
# count, ``header`` holds the column names seen in the split, and ``width`` is its maximum field count.
RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "place": pa.int64(),
        "cells": pa.list_(pa.string()),
        "header": pa.map_(pa.string(), pa.int32()),
        "width": pa.int32(),
    }
)


def glue_pieces(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Concatenate text scan fragments into one chunk per split and batch, appending ``separator`` to each fragment."""
    for batch_index, batch in enumerate(batches):
        run_ends = sorted(
            {
                end
                for name in _SPLIT_KEY_COLUMNS
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
        )
        fragments = pa.ListArray.from_arrays(
            [0, *run_ends], batch["text"].cast(pa.binary())
        )
        chunks = [
            text + separator
            for text in pc.binary_join(fragments, separator).to_pylist()
        ]
        split_keys = (
            batch[name].take([end - 1 for end in run_ends])
            for name in _SPLIT_KEY_COLUMNS
        )
        yield pa.record_batch(
            [*split_keys, [batch_index] * len(run_ends), chunks],
            schema=CHUNK_ARROW_SCHEMA,
        )


def parse_chunks(
    batches: Iterator[pa.RecordBatch], json_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse each split's chunks into ``RECORD_ARROW_SCHEMA`` batches. Chunks must arrive in order."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for (file, split, file_format), split_chunks in itertools.groupby(
        chunks, itemgetter(*_SPLIT_KEY_COLUMNS)
    ):
        parser = _SplitParser(chunk["text"].decode() for chunk in split_chunks)
        if file_format in DELIMITERS:
            records = parser.csv_records(DELIMITERS[file_format], has_header=split == 0)
        else:
            records = parser.json_records(
                json_keys, ending=":" if file_format == "json" else ""
            )
        record_count = 0
        try:
            while rows := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                row_indices, nulls = range(record_count, record_count + len(rows)), [
                    None
                ] * len(rows)
                columns = [
                    [file] * len(rows),
                    [split] * len(rows),
                    row_indices,
                    rows,
                    nulls,
                    nulls,
                ]
                yield pa.record_batch(columns, schema=RECORD_ARROW_SCHEMA)
                record_count += len(rows)
        except (ValueError, csv.Error, RecursionError) as error:
            raise ValueError(f"MALFORMED_RECORD in {file}: {error}") from error
        yield pa.record_batch(
            [[file], [split], [record_count], [None], [parser.header], [parser.width]],
            schema=RECORD_ARROW_SCHEMA,
        )


class _SplitParser:
    """Parse a split into lists of field values, mapping lowercase column names to field indices in ``header``."""

    def __init__(self, chunks: Iterable[str]):
        self.header: dict[str, int] = {}
        self.width = 0
        self._chunks = iter(chunks)
        self._text, self._at = "", 0

    def csv_records(self, delimiter: str, has_header: bool) -> Iterator[list]:
        csv.field_size_limit(MAX_RECORD_CHARS)
        lines = (
            line for chunk in self._chunks for line in io.StringIO(chunk, newline="")
        )
        rows = filter(None, csv.reader(lines, delimiter=delimiter, strict=True))
        if has_header:
            names = next(rows, [])
            self.header, self.width = {
                name.lower(): index for index, name in reversed(list(enumerate(names)))
            }, len(names)
        for row in rows:
            if has_header and len(row) > self.width:
                raise ValueError("a record has more fields than the header")
            self.width = max(self.width, len(row))
            yield [cell or None for cell in row]

    def json_records(self, keys: Sequence[str], ending: str) -> Iterator[list]:
        """Yield the values of ``keys`` from each JSON object. For duplicate keys, the last value is kept."""
        index_by_key = {key: index for index, key in enumerate(keys)}
        for record in self._json_members(ending):
            if not isinstance(record, dict):
                raise ValueError("a record is not an object")
            cells = [None] * len(keys)
            for key, value in record.items():
                if (field_index := index_by_key.get(key.lower())) is not None:
                    cells[field_index], self.header[key.lower()] = (
                        to_cell_text(value),
                        field_index,
                    )
            yield cells

    def _json_members(self, ending: str) -> Iterator[object]:
        """Yield top-level values, flattening arrays one level, up to the ``ending`` appended by ``glue_pieces``."""
        decode = build_json_decoder().raw_decode
        while self._peek() != ending:
            if not self._skip("["):
                yield self._value(decode)
            elif not self._skip("]"):
                yield self._value(decode)
                while self._skip(","):
                    yield self._value(decode)
                if not self._skip("]"):
                    raise ValueError("an array is not closed")
        if self._skip(ending) and self._peek():
            raise ValueError("text follows the last record")

    def _value(self, decode) -> object:
        """Decode the next JSON value, retrying with more input on failure in case it spans a chunk boundary."""
        self._peek()
        while True:
            try:
                value, self._at = decode(self._text, self._at)
                return value
            except json.JSONDecodeError:
                if len(self._text) - self._at > MAX_RECORD_CHARS or not self._read_on():
                    raise

    def _skip(self, token: str) -> bool:
        matched = self._peek() == token
        self._at += matched * len(token)
        return matched

    def _peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at end of input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def _read_on(self) -> bool:
        chunk = next(self._chunks, "")
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
