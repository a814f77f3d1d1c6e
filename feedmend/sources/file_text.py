"""Python-side upload parsing: split the text of a single file into records.

Spark's built-in CSV and JSON readers apply one schema to every file in a scan and cannot reject an
entire file. Each upload has its own header and must be rejected as a whole, so the standard library is used.
"""

import csv
import io
import itertools
import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from feedmend.session import register_module_by_value

register_module_by_value(__name__)

# A record is a list of (column index, cell value) pairs. Missing columns are omitted.
Record = list[tuple[int, str | None]]

DELIMITERS = {"csv": ",", "tsv": "\t"}
RECORDS_PER_BLOCK = 500
BLOCKS_PER_BATCH = 100
BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "row_count": pa.int64(),
        "header": pa.list_(pa.string()),
        "first_row_no": pa.int64(),
        "records": pa.list_(pa.map_(pa.int32(), pa.string())),
    }
)

# Decoded UTF-8 never contains surrogates, so one is a safe placeholder for a CR that is not followed by LF.
_LONE_RETURN = re.compile(r"\r(?!\n)")
_STAND_IN = "\ud800"


class ParsedFile(NamedTuple):
    """A successfully parsed file. Its records are built lazily."""

    header: list[str]
    row_count: int
    records: Iterator[Record]


def _iter_csv_rows(text: str, delimiter: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    masked_text, bare_cr_count = _LONE_RETURN.subn(_STAND_IN, text)
    for row in filter(
        None,
        csv.reader(
            io.StringIO(masked_text, newline="\n"), delimiter=delimiter, strict=True
        ),
    ):
        yield [cell.replace(_STAND_IN, "\r") for cell in row] if bare_cr_count else row


def parse_csv(text: str, delimiter: str = ",") -> ParsedFile:
    """Parse CSV text with a header row. Empty lines are skipped and empty cells become null.

    One pass validates the text and a second yields the records, so they are never all in memory.
    """
    rows = _iter_csv_rows(text, delimiter)
    header = next(rows, [])
    width_counts = Counter(map(len, rows))
    if max(width_counts, default=0) > len(header):
        raise ValueError("a record has more fields than the header")
    data_rows = itertools.islice(_iter_csv_rows(text, delimiter), 1, None)
    records = (
        [(index, cell or None) for index, cell in enumerate(row)] for row in data_rows
    )
    return ParsedFile(header if width_counts else [], width_counts.total(), records)


class _RawJson(str):
    """JSON text that is serialized verbatim, such as a number in its original notation."""


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def build_json_decoder() -> json.JSONDecoder:
    """Build a strict JSON decoder that preserves the original text of numbers."""
    return json.JSONDecoder(
        parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_json_constant
    )


def _serialize_json(value: object) -> str:
    """Serialize a value to JSON, using an explicit stack so deep nesting cannot hit the recursion limit."""
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list | dict):
            stack += reversed(_container_members(value))
        else:
            tokens.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(tokens)


def _container_members(container: list | dict) -> list:
    """Return the members of an array or object, interleaved with JSON punctuation tokens."""
    if isinstance(container, list):
        brackets, members = "[]", [[member] for member in container]
    else:
        brackets, members = "{}", [
            [key, _RawJson(":"), member] for key, member in container.items()
        ]
    tokens = [token for member in members for token in (_RawJson(","), *member)][1:]
    return [_RawJson(brackets[0]), *tokens, _RawJson(brackets[1])]


def to_cell_text(value: object) -> str | None:
    """Convert a JSON value to UTF-8-encodable text, replacing any unpaired surrogates left by escapes."""
    if value is None:
        return None
    text = value if isinstance(value, str) else _serialize_json(value)
    return text if text.isascii() else text.encode(errors="replace").decode()


def split_json(text: str) -> ParsedFile:
    """Parse a JSON array of objects, or JSON Lines. The header lists the keys in order of first appearance."""
    decode = build_json_decoder().decode
    is_array = text.lstrip().startswith("[")
    objects = (
        decode(text)
        if is_array
        else [decode(line) for line in text.split("\n") if line.strip()]
    )
    if not all(isinstance(obj, dict) for obj in objects):
        raise ValueError("a record is not an object")
    index_by_key = {
        key: index
        for index, key in enumerate(
            dict.fromkeys(itertools.chain.from_iterable(objects))
        )
    }
    records = (
        [(index_by_key[key], to_cell_text(value)) for key, value in obj.items()]
        for obj in objects
    )
    return ParsedFile(
        [to_cell_text(key) for key in index_by_key], len(objects), records
    )


def _blocks(
    content: bytes | None, file_format: str | None, with_records: bool
) -> Iterator[tuple]:
    """Yield at least one block for a file, each a tuple matching ``BLOCK_ARROW_SCHEMA``."""
    if not content or file_format is None:
        yield None, None, [], 0, []
        return
    try:
        text = content.decode("utf-8-sig")
        parsed = (
            split_json(text)
            if file_format == "json"
            else parse_csv(text, DELIMITERS[file_format])
        )
    except (ValueError, csv.Error, RecursionError) as error:
        yield str(error), None, [], 0, []
        return
    if not (parsed.row_count and with_records):
        yield None, parsed.row_count, parsed.header, 0, []
        return
    for start in range(0, parsed.row_count, RECORDS_PER_BLOCK):
        yield None, parsed.row_count, parsed.header, start, list(
            itertools.islice(parsed.records, RECORDS_PER_BLOCK)
        )


def split_files(
    batches: Iterator[pa.RecordBatch], with_records: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each file according to its ``file_format``, replacing its binary ``content`` with record blocks."""
    for batch in batches:
        files = zip(batch["content"].to_pylist(), batch["file_format"].to_pylist())
        blocks = (
            (row_index, *block)
            for row_index, file in enumerate(files)
            for block in _blocks(*file, with_records)
        )
        while block_batch := list(itertools.islice(blocks, BLOCKS_PER_BATCH)):
            row_indexes, *block_columns = zip(*block_batch)
            result = batch.drop_columns("content").take(pa.array(row_indexes))
            for field, values in zip(BLOCK_ARROW_SCHEMA, block_columns):
                result = result.append_column(field, pa.array(values, field.type))
            yield result
