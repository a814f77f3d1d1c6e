"""A small data set of edge cases: skewed keys, nulls, ties, special characters and malformed files.

All names, addresses, emails and phone numbers are synthetic, and the text values are intentionally corrupted.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from feedmend.schemas import FEEDS
from feedmend.sources.column_rules import REQUIRED_COLUMN_GROUPS, get_accepted_names

BLANKS = [None, "", " ", "\t\n", "\xa0", "\u3000 "]
TEXTS = [
    *BLANKS,
    "plain",
    "Two  Words",
    " o'velm 3RD st. ",
    "a\tb\r\nc",
    "ends in newline\n",
    "Zoé Ørn",
    "霧町",
    "霧 町",
    "a\xa0b",
    "bell\x07",
    "a \x07 b",
    "zero\u200bwidth",
    "\u200b",
    'say "hi", twice',
    "back\\slash",
    "new_york-city",
    "🙂 ok",
    "a\vb",
    "\x85a\u2028",
    "lone\rreturn",
    "#hash",
    '"',
    "word " * 3000,
]
NUMBERS = [
    *BLANKS,
    "1",
    "2",
    "007",
    "2.5",
    "3.5",
    "-2.5",
    "19.99",
    "0",
    "0.00",
    "-0",
    ".5",
    "5.",
    "+4",
    "1e3",
    "1E-2",
    "$1,234.50",
    "15 %",
    "12.5%",
    "$ 7",
    "\xa08\u3000",
    "9\n",
    "1 2",
    "12 USD",
    "€3.7",
    "NaN",
    "inf",
    "Infinity",
    "1d",
    "0x1F",
    "1e999",
    "1.2.3",
    "-",
    ".",
    "e",
    "1e",
    "%",
    "#N/A",
    "１２",
    "1_000",
]
HUGE_NUMBERS = [
    "9223372036854775807",
    "-9223372036854775808",
    "9007199254740993",
    "1e19",
    "-1e19",
    "9" * 400,
]
DATES = [
    *BLANKS,
    "2023-03-04",
    "2023-3-4",
    "2023/03/04 7:5",
    "03/04/2023",
    "13.04.2023 23:59:59",
    "12-13-2023",
    "13/13/2023",
    "2023-03-04T10:00",
    "2023-03-04T10:00:59.999Z",
    "2023-03-04T23:30:00-08:00",
    "2023-03-04T10:00Z",
    "2023-03-04T10",
    "20230105",
    "20230105123456",
    "202301051234",
    "March 4, 2023",
    "mar 14, 2023",
    "4 MAY 2023",
    "31 June 2023",
    "4 Sept 2023",
    "2023-02-29",
    "2000-02-29",
    "2024-03-10 02:30:00",
    "2023-01-01 24:00",
    "2023-01-01 10:00:60",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "3/4/23",
    "2023",
    "today",
    " 2023-03-04\xa0",
    "2023-03-04\n",
    "2023-03-04  10:00",
    "2023-03-04 10:00:00.5",
    "00/05/2023",
    "2023.03-04",
    "2030-01-01",
]
NAMES = [
    *BLANKS,
    "Tavo Fex",
    "tavo.fex42@example.com",
    "tfex42",
    "mary-jo o'velm",
    "RON MCKAY iii",
    "bob orsk-jr",
    "bob.SR",
    "macy",
    "Mac Mc O'",
    "mcmac donald",
    "x",
    "é",
    "@",
    "a @b c",
    "@only",
    "Hal iv2",
    "Hal IV 2",
    "Hal Q. Orv",
    "j.r_r.-tol.",
    "ÉLO d'ør",
    "ana\xa0mcørn phd",
    "Mdina Ivers",
    "Jr Md",
    "ミカ ゾン",
    "вел ма",
    "a1b22",
    "__",
    "Tavo Fex\n",
    "42",
]
PHONES = [
    *BLANKS,
    "100.555.0100",
    "1-100-555-0100",
    "+1 (100) 555-0101",
    "2100555010 0",
    "555-0100",
    "none",
    "1005550102 x",
]
POSTAL_CODES = [
    *BLANKS,
    "02134",
    "123456789",
    "12345-6789",
    "12345.0",
    " 12345.\nx",
    "1234",
    "K1A 0B1",
    "1-2-3-4-5",
]
EMAILS = [
    *BLANKS,
    "霧",
    " A@Example.com",
    *(f"user{index}@example.com" for index in range(25)),
]
BOOLEANS = [
    *BLANKS,
    "Y",
    " active ",
    "OFF",
    "True",
    "1.00",
    "0.0",
    "-0",
    "$1",
    "2",
    "maybe",
    "delivered",
]
DIMENSIONS = [
    *BLANKS,
    "10x5x2",
    "10 X 5x2cm",
    "10x5",
    "1x2x3x",
    "xx",
    "$1x2%x3e1",
    "1×2×3",
]
STATUSES = [
    *BLANKS,
    "None",
    "shipped",
    " Cancelled\t",
    "RETURNED",
    "in transit",
    "in_transit",
    "delivered",
    "pending",
]
PAYMENT_STATUSES = [*BLANKS, " paid ", "UNPAID", "failed", "refunded"]
CUSTOMER_IDS = [f"CUST_{index:04d}" for index in range(1, 40)]
PRODUCT_IDS = [
    *(f"PROD_{index:03d}" for index in range(1, 12)),
    "7",
    "0031",
    "77",
    "mixed",
]
ORDER_IDS = [f"ORD_{index:03d}" for index in range(1, 60)]
CUSTOMER_TEXT_IDS = [
    *BLANKS,
    *CUSTOMER_IDS,
    "cust_0003",
    "CUST_82",
    "4",
    "0000005",
    "0",
    "12345",
    "1" * 25,
    "霧",
]
PRODUCT_TEXT_IDS = [*BLANKS, *PRODUCT_IDS, " prod_002", "PROD_999", "霧"]
ITEM_IDS = [
    *BLANKS,
    *map(str, range(1, 12)),
    "3.0",
    "007",
    "0031",
    "77",
    "-1",
    "PROD_004",
    "mixed",
    "junk",
]
ORDER_TEXT_IDS = [*BLANKS, *ORDER_IDS, " ord_002", "霧", "X" + "9" * 25]

# Candidate values for each feed column; unlisted columns default to NUMBERS.
FEED_VALUES = {
    "cust_id": CUSTOMER_TEXT_IDS,
    "customer_id": [*BLANKS, "1", "2", "2.5", "9", "-5", "junk", *HUGE_NUMBERS],
    "product_id": PRODUCT_TEXT_IDS,
    "item_id": ITEM_IDS,
    "ord_id": [*BLANKS, "5", "6.0", "n7", *HUGE_NUMBERS],
    "client_reference": [
        *BLANKS,
        *(customer_id.replace("CUST", "cli") for customer_id in CUSTOMER_IDS),
        "CLI_2",
        "CLI_X",
        "CLI_CLI_1",
    ],
    "item_reference": [
        *BLANKS,
        *PRODUCT_IDS,
        "ITM_007",
        "itm_3",
        "ITM_77",
        "4",
        "ITM_",
        "ITM_ITM_3",
        "ITM_" + "9" * 25,
    ],
    "city": [*TEXTS, "la", " NYC ", "new_york", "Phila", "chgo", "san  jose"],
    "state": [*TEXTS, "texas", "New  York", "ohio", "ca"],
    "gender": [*BLANKS, "m", " Female", "o", "x", "Fé"],
    "customer_status": [*BLANKS, "None", "active", "Suspended ", "gone"],
    "status": [*STATUSES, "inactive"],
    "is_active": BOOLEANS,
    "dimensions": DIMENSIONS,
    "payment_status": PAYMENT_STATUSES,
    **dict.fromkeys(["order_id", "transaction_ref"], ORDER_TEXT_IDS),
    **dict.fromkeys(["total_orders", "age", "stock_quantity"], NUMBERS + HUGE_NUMBERS),
    **dict.fromkeys(["customer_name", "full_name"], NAMES),
    **dict.fromkeys(["email", "email_address"], EMAILS),
    **dict.fromkeys(["phone", "phone_number"], PHONES),
    **dict.fromkeys(["postal_code", "zip_code"], POSTAL_CODES),
    **dict.fromkeys(["order_status", "delivery_status"], STATUSES),
    **dict.fromkeys(
        "registration_date reg_date birth_date created_date last_updated".split(), DATES
    ),
    **dict.fromkeys("order_datetime order_date transaction_date".split(), DATES),
    **dict.fromkeys(
        "address segment preferred_payment product_name item_name description category".split(),
        TEXTS,
    ),
    **dict.fromkeys(
        "product_category brand manufacturer color size supplier_id payment_method".split(),
        TEXTS,
    ),
    **dict.fromkeys(
        "shipping_address notes tracking_number notes_comments".split(), TEXTS
    ),
}
# Simulate data skew: about a third of the rows share a single value in each of these columns.
HOT_KEYS = {
    "cust_id": "CUST_0001",
    "client_reference": "CLI_0001",
    "product_id": "PROD_001",
    "order_id": "ORD_001",
    "transaction_ref": "ORD_001",
    "email": "none@example.com",
}

CSV_EDGE_CASES = [
    None,
    "",
    "\ufeff",
    "\n\n",
    "a,b",
    "a,b\n",
    "\ufeffa,b\r\n1,2\r\n\r\n3\r\n",
    '\na,a,A\n"",NA, 007 \n',
    'a\n""\n \n',
    'a,b\n"x\r\ny","q""q"',
    'a,b\n"open,1\n',
    'a,b\n"x"y,1',
    "a,b\n1,2,3",
    "a,b\n1,2,",
    'a,b\n5" disk, "x"',
    ",\n1,2",
    "a,b\nlone\rreturn,2\r",
    'a\n"x"\ry',
    "id,NAME,e-mail\n7,nul\x00led,x\u2028y",
]
JSON_EDGE_CASES = [
    None,
    "",
    " \n",
    "[]",
    "[{}]",
    '\ufeff[{"a": 1.50, "b": true}, {"c": null, "a": -1E+3, "a": ""}]',
    "[1, 2]",
    '{"a": 1}\r\n\r\n{"A": "\\u00e9"}\n',
    '{"a": 1}\nnope',
    '[{"a": 1}',
    '{\n"a": 1\n}',
    '[{"a": NaN}]',
    "[{'a': 1}]",
    '[{"a": 1},]',
    '[{"a": 01}]',
    '[{"a": 1}] x',
    '{"a": 1} {"a": 2}',
    '[{"a": "tab\there"}]',
    '"text"',
    "null",
    '{"id": 12345678901234567890123, "name": "a\u2028b"}',
    '[{"id": 3, "a": {"b": [1.0, "x", null, false]}}]',
]
ENTITY_TYPES = [
    None,
    "",
    "unknown",
    "order",
    "Order",
    "back_order",
    " customer",
    "CUSTOMER",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feeds = {feed.name: _feed(rng, feed) for feed in FEEDS}
    return {
        **feeds,
        **_generate_unified_tables(rng),
        **_generate_upload_metadata(rng),
        "uploads": _uploads(rng),
        "column_rules": _rules(),
    }


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate unique, non-contiguous IDs in random order, including negative values and values beyond 32 bits."""
    return [
        base_id * (1 if base_id % 3 else 10**10)
        for base_id in rng.sample(range(-20, 3 * count), count)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 12, 31, 23, 30) + timedelta(
        days=rng.randrange(8) * 30, minutes=30 * rng.randrange(2)
    )


def _value(rng: random.Random, column: str) -> str | None:
    use_hot_key = column in HOT_KEYS and rng.random() < 1 / 3
    return (
        HOT_KEYS[column]
        if use_hot_key
        else rng.choice(FEED_VALUES.get(column, NUMBERS))
    )


def _feed(rng: random.Random, feed) -> list[dict]:
    rows = []
    for row_no, row_id in enumerate(_ids(rng, 500)):
        is_duplicate = rows and rng.random() < 0.1
        record = (
            rng.choice(rows)
            if is_duplicate
            else {column: _value(rng, column) for column in feed.columns}
        )
        file_name = rng.choice(
            [
                f"{feed.name}_1",
                f"{feed.name}_1",
                f"{feed.name}_2",
                "shared ü",
                "unregistered",
            ]
        )
        rows.append(
            {
                **record,
                "row_id": row_id,
                "source_file_name": file_name,
                "row_no": row_no % 50,
            }
        )
    return [*rows, {"row_id": -999, "source_file_name": "hopeless", "row_no": 0}]


def _table(
    rng: random.Random, id_column: str, num_rows: int, **column_choices: list
) -> list[dict]:
    return [
        {
            id_column: record_id,
            **{
                column: rng.choice(choices)
                for column, choices in column_choices.items()
            },
        }
        for record_id in _ids(rng, num_rows)
    ]


def _generate_unified_tables(rng: random.Random) -> dict[str, list[dict]]:
    file_names = ["old", "old", "older", "shared ü", "hopeless"]
    amounts = [None, 0.0, 0.1, 0.2, 0.3, 19.99, -5.0, 1234567.891]
    labels = [
        None,
        "",
        "UNKNOWN",
        "VIP",
        "PREMIUM",
        "vip",
        "Kitchen",
        "é",
        "🙂",
        "\uffee",
    ]
    dates = [None, date(2020, 2, 29), date(1999, 1, 1), date(2021, 5, 5)]
    order_ids = ORDER_IDS + ["ORD_001"] * 30
    similar_names = [
        "Tavo Fex",
        "tavo fex",
        "Tavo Fexx",
        "Tavo Féx",
        "Avo Fe",
        "Tavo  Fix",
        "Otav Fex",
        "A",
        "Bc",
        "🙂🙂d",
    ]
    customers = _table(
        rng,
        "customer_record_id",
        90,
        customer_id=[
            *CUSTOMER_IDS,
            *["CUST_0001"] * 5,
            "CLI_X",
            "CUST_CUST_1",
            "CUST_-005",
            "cust_0003",
            "",
        ],
        source_file_name=file_names,
        customer_name=[None, "", "UNKNOWN", *similar_names],
        email=[
            *[None] * 30,
            "",
            " ",
            " User1@example.com ",
            "CUST_0002",
            "1005550100",
            *EMAILS[-25:],
        ],
        phone=[*[None] * 60, *PHONES],
        address_postal_code=[None, "12345", "12345-6789", "12345", "02134", "1234x"],
        status=[None, "", "ACTIVE", "PENDING", "SUSPENDED", "UNKNOWN"],
        segment=labels,
        total_spent=amounts,
        birth_date=dates,
        registration_date=dates,
    )
    products = _table(
        rng,
        "product_record_id",
        60,
        product_id=[*PRODUCT_IDS, "PROD_001", ""],
        source_file_name=file_names,
        product_name=[
            *labels,
            "Desk LAMP",
            "folding cup",
            "a folding cup",
            "Steel\npan 2",
            "steel\rpan 2",
            "x\nFolding",
        ],
        category=labels,
        brand=labels,
        price=amounts,
        stock_quantity=[None, 0, 5, 5, 900],
        is_active=[None, True, False],
        source_item_id_int=[None, -1, *range(1, 7), 8, 9],
    )
    orders = _table(
        rng,
        "order_record_id",
        150,
        order_id=order_ids,
        customer_id=[None, "NOBODY", *CUSTOMER_IDS[:5]],
        source_file_name=file_names,
        order_date=[
            None,
            datetime(2023, 7, 1),
            *(_random_timestamp(rng) for _ in range(9)),
        ],
        order_status=[None, "CANCELLED", "RETURNED", "cancelled", "SHIPPED", "UNKNOWN"],
        payment_method=[*labels, "cash", "card", "check"],
        shipping_cost_total=[0.1],
        discount_total=amounts,
        order_total_value_gross=amounts,
        order_total_value_net=amounts,
    )
    order_items = _table(
        rng,
        "order_item_record_id",
        300,
        order_id=order_ids,
        product_id=[*PRODUCT_IDS, "NOTHING"],
        customer_id=[None, "NOBODY", *CUSTOMER_IDS[:25]],
        source_file_name=file_names,
        quantity=[None, -1, 1, 2, 10],
        unit_price=amounts,
        line_item_total_value=amounts,
        line_item_discount=amounts,
    )
    order_without_items = {
        "order_record_id": -999,
        "order_id": "ALONE",
        "source_file_name": "single",
        "tax_total": 1.5,
    }
    return {
        "customers": customers,
        "products": products,
        "orders": [*orders, order_without_items],
        "order_items": order_items,
    }


def _generate_upload_metadata(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [_random_timestamp(rng) for _ in range(4)]
    registry = _table(
        rng,
        "file_id",
        40,
        file_name=[
            "old",
            "other",
            "shared ü",
            "hopeless",
            *(f"{feed.name}_1" for feed in FEEDS),
        ],
        upload_timestamp=[None, *timestamps],
        processing_status=[
            None,
            "raw_uploaded",
            "PROFILED",
            "profiled",
            "processed",
            "error_schema_mismatch",
        ],
        row_count=[None, 3],
        last_processed_timestamp=[None, datetime(2030, 1, 1)],
        last_profiled_timestamp=[None, datetime(2030, 1, 1)],
        error_message=[None, "earlier trouble"],
    )
    outcomes = _table(
        rng,
        "outcome_id",
        70,
        file_id=[-12345, *(entry["file_id"] for entry in registry[:25])],
        finished_at=timestamps,
        entity_type=[None, "", "customer", "product"],
        succeeded=[True, False],
        message=[None, "short", "🙂" * 1200],
    )
    registry = [
        {**entry, "file_path": f"/in/{index}"} for index, entry in enumerate(registry)
    ]
    return {"file_registry": registry, "load_outcomes": outcomes + outcomes[:10]}


def _generate_feed_file(rng: random.Random, feed, extension: str) -> str:
    fields = rng.sample(feed.columns, len(feed.columns) - 2)
    header = [
        rng.choice([str.lower, str.upper])(rng.choice(get_accepted_names(feed)[field]))
        for field in fields
    ]
    records = [
        [_value(rng, field) for field in fields] for _ in range(rng.choice([1, 6, 12]))
    ]
    if extension == "json":
        return json.dumps(
            [
                {key: value for key, value in zip(header, record) if value}
                for record in records
            ]
        )
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue()


def _uploads(rng: random.Random) -> list[dict]:
    files = [
        (f"broken{index}.CSV", "customer", content)
        for index, content in enumerate(CSV_EDGE_CASES)
    ]
    files += [
        (f"broken{index}.json", "Customer", content)
        for index, content in enumerate(JSON_EDGE_CASES)
    ]
    files += [
        ("sheet.xlsx", "product", "x"),
        ("csv", "product", "a\n1"),
        ("none.txt", "product", None),
    ]
    files += [
        (
            "long.csv",
            "product",
            "item_code,id\n"
            + "".join(f"P{index % 700},{index}\n" for index in range(1201)),
        )
    ]
    for index in range(48):
        feed = FEEDS[index % 4]
        extension = rng.choice(["csv", "json"])
        entity_type = feed.entity if index < 32 else ENTITY_TYPES[index // 2 % 8]
        files.append(
            (
                f"{feed.name.upper()}{index % 3}.{extension}",
                entity_type,
                _generate_feed_file(rng, feed, extension),
            )
        )
    uploads = [
        {
            "file_path": f"/in/{index + 30}",
            "file_name": name,
            "entity_type": entity_type,
            "content": content,
        }
        for index, (name, entity_type, content) in enumerate(files)
    ]
    uploads += [
        {**rng.choice(uploads), "file_path": f"/in/{rng.choice([1, 2, 3, 901, 902])}"}
        for _ in range(20)
    ]
    return [
        {**upload, "upload_id": upload_id, "uploaded_at": _random_timestamp(rng)}
        for upload_id, upload in zip(_ids(rng, len(uploads)), uploads)
    ]


def _rules() -> list[dict]:
    """Return the built-in column rules with descending rule IDs, omitting the product checks."""
    rule_sets = [
        ("check", entity, REQUIRED_COLUMN_GROUPS[entity])
        for entity in ("customer", "order")
    ]
    rule_sets += [("load", feed.entity, get_accepted_names(feed)) for feed in FEEDS]
    rules = [
        {
            "kind": kind,
            "entity": entity,
            "field": field,
            "variant": variant,
            "target": None if "z" in field else f"t.{field}",
        }
        for kind, entity, fields in rule_sets
        for field, variants in fields.items()
        for variant in variants
    ]
    return [{**rule, "rule_id": -index} for index, rule in enumerate(rules)]
