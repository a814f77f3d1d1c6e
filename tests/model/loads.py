"""Reference model for transforming feeds into unified rows. Tables are lists of dicts."""

import math
from collections import Counter, defaultdict
from operator import itemgetter

from tests.model import values as v
from tests.model.values import default_if_none

SOURCE_FILE_COLUMN = "source_file_name"
CITY_ALIASES = {
    "LA": "Los Angeles",
    "LOSANGELES": "Los Angeles",
    "PHILA": "Philadelphia",
    "CHGO": "Chicago",
}
CITY_ALIASES |= dict.fromkeys(["NYC", "NEW YORK CITY", "NEW_YORK"], "New York")
STATE_NAMES = (
    "CALIFORNIA,NEW YORK,ILLINOIS,TEXAS,PENNSYLVANIA,ARIZONA,FLORIDA,GEORGIA".split(",")
)
STATE_CODES = dict(zip(STATE_NAMES, "CA NY IL TX PA AZ FL GA".split()))
GENDERS = {
    alias: gender
    for gender in ("MALE", "FEMALE", "OTHER")
    for alias in (gender, gender[0])
}
PAYMENT_STATUSES = {"PAID": "COMPLETED", "UNPAID": "PENDING"} | {
    status: status for status in ("COMPLETED", "PENDING", "FAILED")
}


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def sort_by(rows, *columns):
    return sorted(rows, key=itemgetter(*columns))


def add_row_numbers(rows, column, offset=0):
    return [
        {**row, column: row_number}
        for row_number, row in enumerate(rows, start=offset + 1)
    ]


def max_value(rows, column):
    return max((row[column] for row in rows), default=0)


def _min_row_by(rows, column):
    return min(
        rows, key=lambda row: (default_if_none(row[column], math.inf), row["row_id"])
    )


def customer_id(raw):
    text_id = v.upper(raw["cust_id"])
    if text_id and not text_id.isdigit():
        return text_id
    numeric_id = int(text_id) if text_id else v.whole(raw["customer_id"])
    return None if numeric_id is None else f"CUST_{numeric_id:04d}"


def customer(raw):
    birth_date = v.day(raw["birth_date"])
    status = (
        raw["status"]
        if raw["customer_status"] in (None, "", " ", "None")
        else raw["customer_status"]
    )
    return {
        "row_id": raw["row_id"],
        SOURCE_FILE_COLUMN: raw[SOURCE_FILE_COLUMN],
        "customer_id": customer_id(raw) or f"CUST_UNKNOWN_{raw['row_no']}",
        "source_customer_id_int": v.whole(raw["customer_id"]),
        "customer_name": v.display_name(
            default_if_none(raw["customer_name"], raw["full_name"])
        ),
        "email": default_if_none(
            v.cleaned(raw["email"], str.lower),
            v.cleaned(raw["email_address"], str.lower),
        )
        or None,
        "phone": v.phone(raw["phone_number"] or raw["phone"]),
        "address_street": v.cleaned(raw["address"], str.title),
        "address_city": CITY_ALIASES.get(v.upper(raw["city"]))
        or v.cleaned(raw["city"], str.title)
        or "UNKNOWN",
        "address_state": STATE_CODES.get(v.upper(raw["state"]))
        or v.upper(raw["state"])
        or "UNKNOWN",
        "address_postal_code": v.postal_code(raw["postal_code"]),
        "registration_date": v.day(raw["registration_date"] or raw["reg_date"]),
        "status": v.allowed_or_unknown(
            v.upper(status), ("ACTIVE", "INACTIVE", "PENDING", "SUSPENDED")
        ),
        "total_orders": v.whole(raw["total_orders"]) or 0,
        "total_spent": v.number(raw["total_spent"]) or 0.0,
        "loyalty_points": v.whole(raw["loyalty_points"]) or 0,
        "preferred_payment_method": default_if_none(
            v.cleaned(raw["preferred_payment"], str.lower), "UNKNOWN"
        ),
        "birth_date": birth_date,
        "age": (
            2025 - birth_date.year - (f"{birth_date:%m%d}" > "0228")
            if birth_date
            else v.whole(raw["age"])
        ),
        "gender": GENDERS.get(v.upper(raw["gender"]), "UNKNOWN"),
        "segment": default_if_none(v.upper(raw["segment"]), "UNKNOWN"),
    }


def classify_customer_records(feed):
    records = [{**customer(raw), "outcome": "kept", "beaten_by": None} for raw in feed]

    def mark_duplicates(group, retained_record, outcome):
        for record in group:
            if record is not retained_record:
                record.update(outcome=outcome, beaten_by=retained_record["row_id"])

    for group in group_by(records, SOURCE_FILE_COLUMN, "customer_id").values():
        mark_duplicates(
            group, _min_row_by(group, "source_customer_id_int"), "duplicate_id"
        )
    records_with_email = [
        record for record in records if record["outcome"] == "kept" and record["email"]
    ]
    for group in group_by(records_with_email, SOURCE_FILE_COLUMN, "email").values():
        mark_duplicates(group, sort_by(group, "customer_id")[0], "duplicate_email")
    return records


def customers(feed):
    return [
        record
        for record in classify_customer_records(feed)
        if record["outcome"] == "kept"
    ]


def deduplicate_keep_first(records, key_column):
    groups = group_by(sort_by(records, "row_id"), key_column)
    return groups.pop(None, []) + [group[0] for group in groups.values()]


def product(raw):
    dimension_parts = (raw["dimensions"] or "").replace("X", "x").split("x")
    dimensions = map(
        v.number, dimension_parts if len(dimension_parts) == 3 else [None] * 3
    )
    return {
        "row_id": raw["row_id"],
        SOURCE_FILE_COLUMN: raw[SOURCE_FILE_COLUMN],
        "product_id": v.upper(raw["product_id"]),
        "source_item_id_int": v.whole(raw["item_id"]),
        "product_name": v.cleaned(raw["product_name"], str.title),
        "description": (
            "No description available"
            if raw["description"] is None
            else v.cleaned(raw["description"])
        ),
        **{
            name: default_if_none(v.cleaned(raw[name], str.title), "UNKNOWN")
            for name in ("category", "color")
        },
        "brand": default_if_none(
            v.upper(raw["brand"] or raw["manufacturer"]), "UNKNOWN"
        ),
        "manufacturer": default_if_none(
            v.upper(raw["manufacturer"] or raw["brand"]), "UNKNOWN"
        ),
        "supplier_id": default_if_none(v.upper(raw["supplier_id"]), "UNKNOWN"),
        "size": default_if_none(v.upper(raw["size"]), "N/A"),
        **{name: v.number(raw[name]) or 0.0 for name in ("price", "cost")},
        **{
            name: v.whole(raw[name]) or 0
            for name in ("stock_quantity", "reorder_level")
        },
        "weight_kg": v.number(raw["weight"]),
        "rating": v.number(raw["rating"]),
        **dict(zip(("dim_length_cm", "dim_width_cm", "dim_height_cm"), dimensions)),
        "is_active": v.boolean(raw["is_active"]),
        "product_created_date": v.day(raw["created_date"]),
        "product_last_updated_source": v.timestamp(raw["last_updated"]),
    }


def clean_products_with_ids(feed):
    return [record for record in map(product, feed) if record["product_id"] is not None]


def products(feed):
    groups = group_by(clean_products_with_ids(feed), SOURCE_FILE_COLUMN, "product_id")
    return [_min_row_by(group, "source_item_id_int") for group in groups.values()]


def item_numbers(records, sort_column):
    ids_by_number = {
        record["source_item_id_int"]: record["product_id"]
        for record in sort_by(records, sort_column)
    }
    return {
        str(number): product_id
        for number, product_id in ids_by_number.items()
        if number is not None
    }


class KnownKeys:
    """Valid customer and product IDs for order lines, plus a lookup from item number (as a string) to product ID."""

    def __init__(self, customer_rows, product_rows, product_ids_by_item_number):
        self.customers = {row["customer_id"] for row in customer_rows} - {""}
        self.products = {row["product_id"] for row in product_rows} - {""}
        self.numbers = product_ids_by_item_number


def first_non_null(*candidates):
    return next((candidate for candidate in candidates if candidate is not None), None)


def recon_references(raw, keys):
    client_ref = v.upper(raw["client_reference"]) or ""
    item_ref = v.upper(raw["item_reference"]) or ""
    candidate_customer_ids = [
        client_ref.replace("CLI_", "CUST_")
    ] * client_ref.startswith("CLI_") + [client_ref]
    item_number = item_ref.removeprefix("ITM_")
    item_number_match = (
        keys.numbers.get(str(int(item_number))) if item_number.isdigit() else None
    )
    ids = {
        "order_id": v.upper(raw["transaction_ref"]),
        "customer_id": next(
            filter(keys.customers.__contains__, candidate_customer_ids), None
        ),
        "product_id": item_ref if item_ref in keys.products else item_number_match,
    }
    return _build_line_outcome(raw, ids, customer_known=ids["customer_id"] is not None)


def shop_references(raw, keys):
    id_match, raw_item_match = (
        key if key in keys.products else None
        for key in (v.upper(raw["product_id"]), raw["item_id"])
    )
    order_digits = v.extract_digits(raw["order_id"])
    ids = {
        "order_id": v.upper(raw["order_id"] or raw["ord_id"]),
        "source_order_id_int": default_if_none(
            v.whole(raw["ord_id"]),
            v.bigint_or_none(int(order_digits)) if order_digits else None,
        ),
        "customer_id": customer_id(raw),
        "product_id": first_non_null(
            id_match, keys.numbers.get(str(v.whole(raw["item_id"]))), raw_item_match
        ),
    }
    return _build_line_outcome(
        raw, ids, customer_known=ids["customer_id"] in keys.customers
    )


def _build_line_outcome(raw, ids, customer_known):
    checks = {
        "missing_order": ids["order_id"] is None,
        "unknown_customer": not customer_known,
        "unknown_product": ids["product_id"] is None,
        "resolved": True,
    }
    outcome = next(name for name, applies in checks.items() if applies)
    outcome_fields = {
        "customer_known": customer_known,
        "fate": outcome,
        "accepted": outcome == "resolved",
    }
    return {
        "row_id": raw["row_id"],
        SOURCE_FILE_COLUMN: raw[SOURCE_FILE_COLUMN],
        **ids,
        **outcome_fields,
    }


def recon_lines(feed, keys, number=v.number, whole=v.whole, text=v.cleaned):
    lines = []
    for raw in sort_by(feed, "row_id"):
        quantity = default_if_none(whole(raw["quantity_ordered"]), 1)
        price = number(raw["unit_cost"]) or 0.0
        line = recon_references(raw, keys) | {
            "order_date": v.timestamp(raw["transaction_date"]),
            "quantity": quantity,
            "unit_price": price,
            "line_item_total_value": quantity * price,
            "line_item_discount": number(raw["discount_applied"]) or 0.0,
            "line_item_tax": number(raw["tax_amount"]) or 0.0,
            "line_item_shipping_fee": number(raw["shipping_fee"]) or 0.0,
            "amount_paid": number(raw["amount_paid"]) or 0.0,
            "payment_status": PAYMENT_STATUSES.get(
                v.trimmed(raw["payment_status"], str.upper), "UNKNOWN"
            ),
            "delivery_status": v.order_status(raw["delivery_status"]),
            "notes": text(raw["notes_comments"]),
            "original_line_identifier": "{transaction_ref}_RECON_{item_reference}_{row_no}".format(
                **raw
            ),
        }
        lines.append(line)
    return [line for line in lines if line["accepted"]]


def amount_due(line):
    return (
        line["line_item_total_value"]
        - line["line_item_discount"]
        + line["line_item_tax"]
        + line["line_item_shipping_fee"]
    )


def shop_lines(feed, keys, number=v.number, whole=v.whole, text=v.cleaned):
    lines = []
    for raw in sort_by(feed, "row_id"):
        line = shop_references(raw, keys)
        quantity = default_if_none(whole(raw["quantity"] or raw["qty"]), 1)
        price = number(raw["unit_price"] or raw["price"]) or 0.0
        identifier_parts = (
            line["order_id"],
            "UNSTR",
            line["product_id"],
            raw["item_id"] or "NO_ITEM_ID",
            raw["row_no"],
        )
        line |= {
            "order_date": v.timestamp(raw["order_datetime"] or raw["order_date"]),
            "quantity": quantity,
            "unit_price": price,
            "line_item_total_value": default_if_none(
                number(raw["total_amount"]), quantity * price
            ),
            "line_item_discount": number(raw["discount"]) or 0.0,
            "line_item_tax": number(raw["tax"]) or 0.0,
            "line_item_shipping_fee": number(raw["shipping_cost"]) or 0.0,
            "line_status": v.order_status(raw["order_status"] or raw["status"]),
            "payment_method": default_if_none(
                text(raw["payment_method"], str.lower), "UNKNOWN"
            ),
            "shipping_address_full": text(raw["shipping_address"]),
            "tracking_number": text(raw["tracking_number"]),
            "notes": text(raw["notes"]),
            "original_line_identifier": "_".join(map(str, identifier_parts)),
        }
        lines.append(line | {"amount_paid": round(amount_due(line), 6)})
    return [line for line in lines if line["accepted"]]


def total(rows, column):
    return round(math.fsum(row[column] for row in rows), 6)


def most_common_vote(values):
    """Return the most frequent value and its count, breaking ties in ascending order with nulls last."""
    return min(
        Counter(values).items(), key=lambda item: (-item[1], item[0] is None, item[0])
    )


def order(lines):
    def get_first_value(column):
        return first_non_null(*(line.get(column) for line in lines))

    gross = total(lines, "line_item_total_value")
    discount = total(lines, "line_item_discount")
    first_value_columns = (
        "order_id",
        "customer_id",
        SOURCE_FILE_COLUMN,
        "shipping_address_full",
        "tracking_number",
        "source_order_id_int",
    )
    return {
        **{name: get_first_value(name) for name in first_value_columns},
        **{
            name: default_if_none(get_first_value(name), "UNKNOWN")
            for name in ("payment_method", "payment_status", "delivery_status")
        },
        "order_date": min(
            (line["order_date"] for line in lines if line["order_date"]), default=None
        ),
        "order_status": most_common_vote(line.get("line_status") for line in lines)[0],
        "shipping_cost_total": total(lines, "line_item_shipping_fee"),
        "tax_total": total(lines, "line_item_tax"),
        "discount_total": discount,
        "order_total_value_gross": gross,
        "order_total_value_net": gross - discount,
        "amount_paid_total": total(lines, "amount_paid"),
        "notes": "; ".join(sorted({line["notes"] for line in lines} - {None})) or None,
        "line_count": len(lines),
    }


def orders(lines, *group_columns):
    return [
        order(group) for group in group_by(lines, *group_columns, "order_id").values()
    ]


def derive_order_status(lines):
    return most_common_vote(
        line.get("delivery_status") or line["line_status"] for line in lines
    )
