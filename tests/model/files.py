"""Reference model for parsing uploaded files into records."""

import json
from dataclasses import dataclass, field

import regex

from tests.model.loads import sort_by, group_by

ROUTES = (
    "customer",
    "product",
    "order_items_reconciliation",
    "order_items_unstructured",
)
CSV_FIELD = regex.compile(
    r'(?:"(?<quoted>(?:[^"]|"")*+)"|(?!")(?<bare>(?:(?!\r\n)[^,\n])*))(?<end>,|\r?\n|\Z)'
)
JSON_TOKEN = regex.compile(
    r'"(?:[^"\\]|\\.)*+"|(?<numeral>-?[0-9][0-9.eE+-]*)|(?<invalid>NaN|Infinity)'
)
NUMBER_SENTINEL = "\ue000"


@dataclass
class ParsedFile:
    state: str
    header: list[str] = field(default_factory=list)
    records: list[dict[int, str | None]] = field(default_factory=list)


def _parse_tsv(text):
    """Parse TSV as CSV by swapping tabs and commas, then restoring them in the parsed values."""
    delimiter_swap = str.maketrans(",\t", "\t,")
    parsed = _parse_csv(text.translate(delimiter_swap))
    records = [
        {i: cell and cell.translate(delimiter_swap) for i, cell in record.items()}
        for record in parsed.records
    ]
    return ParsedFile(
        parsed.state,
        [name.translate(delimiter_swap) for name in parsed.header],
        records,
    )


def _parse_csv(text):
    rows, row, offset = [], [], 0
    while offset < len(text) or row:
        match = CSV_FIELD.match(text, offset)
        if not match:
            return ParsedFile("unreadable")
        is_empty_line = not row and match["bare"] == "" and match["end"] != ","
        row.append(
            match["bare"]
            if match["quoted"] is None
            else match["quoted"].replace('""', '"')
        )
        offset = match.end()
        if match["end"] != ",":
            rows, row = rows if is_empty_line else [*rows, row], []
    if any(len(row) > len(rows[0]) for row in rows):
        return ParsedFile("unreadable")
    records = [{i: cell or None for i, cell in enumerate(row)} for row in rows[1:]]
    return ParsedFile("ok", rows[0] if records else [], records)


def _parse_json_value(text):
    """Parse strict JSON, returning numbers as strings prefixed with ``NUMBER_SENTINEL``."""
    json.loads(
        JSON_TOKEN.sub(lambda token: "?" if token["invalid"] else token[0], text)
    )
    return json.loads(
        JSON_TOKEN.sub(
            lambda token: (
                f'"{NUMBER_SENTINEL}{token[0]}"' if token["numeral"] else token[0]
            ),
            text,
        )
    )


def _to_cell_text(value):
    if value is None or isinstance(value, str):
        return value and value.removeprefix(NUMBER_SENTINEL)
    return regex.sub(
        f'"{NUMBER_SENTINEL}(.*?)"',
        r"\1",
        json.dumps(value, ensure_ascii=False, separators=(",", ":")),
    )


def _parse_json(text):
    try:
        is_array = text.strip()[:1] == "["
        objects = (
            _parse_json_value(text)
            if is_array
            else [_parse_json_value(line) for line in text.split("\n") if line.strip()]
        )
    except ValueError:
        return ParsedFile("unreadable")
    if any(type(obj) is not dict for obj in objects):
        return ParsedFile("unreadable")
    header = list({key: None for obj in objects for key in obj})
    return ParsedFile(
        "ok",
        header,
        [
            {header.index(key): _to_cell_text(value) for key, value in obj.items()}
            for obj in objects
        ],
    )


def file_format(upload):
    return next(
        (
            ext
            for ext in ("csv", "json")
            if upload["file_name"].lower().endswith("." + ext)
        ),
        None,
    )


def read(upload, format_override=None):
    if not upload["content"]:
        return ParsedFile("missing" if upload["content"] is None else "empty")
    if not (fmt := format_override or file_format(upload)):
        return ParsedFile("unsupported")
    return {"csv": _parse_csv, "tsv": _parse_tsv, "json": _parse_json}[fmt](
        upload["content"].removeprefix("\ufeff")
    )


def route(upload):
    entity = (upload["entity_type"] or "").lower()
    if entity == "order":
        return ROUTES[2] if "recon" in upload["file_name"].lower() else ROUTES[3]
    return entity if entity in ROUTES else None


def filter_rules(rules, kind, entity):
    return sort_by(
        [rule for rule in rules if (rule["kind"], rule["entity"]) == (kind, entity)],
        "rule_id",
    )


def sources(upload, header, rules):
    """Map each field of the upload's route to its source column index, or None if no column matches."""
    rules_by_field = group_by(filter_rules(rules, "load", route(upload)), "field")
    return {
        field_name: next(
            (
                i
                for rule in field_rules
                for i, column in enumerate(header)
                if column.lower() == rule["variant"]
            ),
            None,
        )
        for field_name, field_rules in rules_by_field.items()
    }
