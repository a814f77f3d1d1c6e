"""Expected results for built-in queries with no reference SQL. Each public method is named after its query."""

import json
from collections import Counter
from datetime import time
from functools import cache, cached_property
from operator import itemgetter

import regex

from feedmend.schemas import FEEDS
from tests.helpers import read_table
from tests.model import files, loads
from tests.model import values as v
from tests.model.loads import (
    SOURCE_FILE_COLUMN,
    sort_by,
    group_by,
    max_value,
    add_row_numbers,
    total,
)
from tests.model.values import default_if_none

PENDING = (
    "raw_uploaded",
    "profiled",
    "error_processing",
    "error_entity_unknown",
    "error_schema_mismatch",
)


class ModelTables:
    def __init__(self, data_dir):
        self._table = cache(lambda name: read_table(data_dir, name))

    def _each(self, feed, **extractors):
        return [
            {
                "row_id": raw["row_id"],
                **{name: extract(raw) for name, extract in extractors.items()},
            }
            for raw in self._table(feed)
        ]

    @cached_property
    def _keys(self):
        products = self._table("products")
        return loads.KnownKeys(
            self._table("customers"),
            products,
            loads.item_numbers(products, "product_record_id"),
        )

    @cached_property
    def _recon_lines(self):
        return loads.recon_lines(self._table("recon_feed"), self._keys)

    @cached_property
    def _shop_lines(self):
        return loads.shop_lines(self._table("order_feed"), self._keys)

    @cached_property
    def _customer_outcomes(self):
        return loads.classify_customer_records(self._table("customer_feed"))


class CleaningExpectations(ModelTables):
    def clean_text(self):
        case_converters = {
            "cleaned": str,
            "lower_text": str.lower,
            "upper_text": str.upper,
            "title_text": str.title,
        }
        extractors = {
            name: lambda raw, convert=convert: v.cleaned(
                raw["shipping_address"], convert
            )
            for name, convert in case_converters.items()
        }
        return self._each(
            "order_feed",
            **extractors,
            trimmed=lambda raw: v.trimmed(raw["shipping_address"]),
        )

    def parse_numbers(self):
        parsers = dict.fromkeys(["quantity", "qty"], v.whole) | dict.fromkeys(
            ["unit_price", "total_amount", "discount"], v.number
        )
        return [
            raw | {name: parse(raw[name]) for name, parse in parsers.items()}
            for raw in self._table("order_feed")
        ]

    def parse_dates(self):
        return self._each(
            "order_feed",
            parsed_datetime=lambda raw: v.timestamp(raw["order_datetime"]),
            parsed_date=lambda raw: v.day(raw["order_date"]),
        )

    def dedupe_customers(self):
        return self._customer_outcomes

    standardize_names = standardize_categories = standardize_addresses = (
        dedupe_customers
    )
    standardize_contacts = derive_age = canonical_customer_ids = dedupe_customers

    def choose_best_name(self):
        def choose_source_column(raw):
            non_null_columns = [
                column
                for column in ("customer_name", "full_name")
                if raw[column] is not None
            ]
            return min(
                non_null_columns,
                key=lambda column: bool(regex.fullmatch(r"(?a)[\w.@-]+", raw[column])),
                default=None,
            )

        def get_best_name(raw):
            return (
                v.trimmed(raw[choose_source_column(raw)], str.title)
                if choose_source_column(raw)
                else "UNKNOWN"
            )

        return self._each(
            "customer_feed", chosen_from=choose_source_column, best_name=get_best_name
        )

    def parse_product_attributes(self):
        return [loads.product(raw) for raw in self._table("product_feed")]

    def lenient_customer_fields(self):
        def parse_phone(raw):
            text = raw["phone_number"] or raw["phone"]
            return v.phone(text) or v.extract_digits(text) or None

        return self._each(
            "customer_feed",
            phone=parse_phone,
            postal_code=lambda raw: v.salvaged_postal_code(
                raw["postal_code"] or raw["zip_code"]
            ),
            total_spent=lambda raw: v.salvaged(raw["total_spent"]) or 0.0,
            total_orders=lambda raw: v.salvaged_whole(raw["total_orders"]) or 0,
        )


class LoadExpectations(ModelTables):
    def load_customers(self):
        return [
            record for record in self._customer_outcomes if record["outcome"] == "kept"
        ]

    stream_customer_load = load_customers

    def first_seen_customers(self):
        return loads.deduplicate_keep_first(
            loads.deduplicate_keep_first(self._customer_outcomes, "customer_id"),
            "email",
        )

    def load_products(self):
        return loads.products(self._table("product_feed"))

    def product_crosswalk(self):
        records = loads.clean_products_with_ids(self._table("product_feed"))
        entries = {
            record["product_id"]: (record["product_id"], "product_id")
            for record in records
        }
        entries |= {
            key: (product_id, "item_number")
            for key, product_id in loads.item_numbers(records, "row_id").items()
        }
        return [
            {"source_key": key, "product_id": product_id, "key_kind": kind}
            for key, (product_id, kind) in entries.items()
        ]

    def resolve_recon_references(self):
        return [
            loads.recon_references(raw, self._keys) for raw in self._table("recon_feed")
        ]

    def resolve_order_references(self):
        return [
            loads.shop_references(raw, self._keys) for raw in self._table("order_feed")
        ]

    def load_recon_lines(self):
        return self._recon_lines

    def load_order_lines(self):
        return self._shop_lines

    stream_order_lines = load_order_lines

    def union_feeds(self):
        shop_only_columns = "source_order_id_int line_status payment_method shipping_address_full tracking_number".split()
        null_defaults = dict.fromkeys(
            [*shop_only_columns, "payment_status", "delivery_status"]
        )
        feeds = enumerate([self._recon_lines, self._shop_lines])
        return [
            null_defaults | line | {"feed_no": feed_no}
            for feed_no, lines in feeds
            for line in lines
        ]

    def build_orders(self):
        return loads.orders(self._recon_lines + self._shop_lines)

    def stream_recon_orders(self):
        return loads.orders(self._recon_lines)

    def _fresh_lines(self, customers, **parsers):
        crosswalk = {
            entry["source_key"]: entry["product_id"]
            for entry in self.product_crosswalk()
        }
        keys = loads.KnownKeys(customers, self.load_products(), crosswalk)
        recon_lines = loads.recon_lines(self._table("recon_feed"), keys, **parsers)
        return recon_lines + loads.shop_lines(
            self._table("order_feed"), keys, **parsers
        )

    def full_load(self):
        return add_row_numbers(
            loads.orders(self._fresh_lines(self.load_customers())), "order_record_id"
        )

    def keyed_full_load(self):
        records = [
            loads.customer(raw)
            | {
                "email": v.trimmed(raw["email"], str.lower)
                or v.trimmed(raw["email_address"], str.lower)
            }
            for raw in self._table("customer_feed")
        ]
        customers = loads.deduplicate_keep_first(
            loads.deduplicate_keep_first(records, "customer_id"), "email"
        )
        lines = self._fresh_lines(
            customers, number=v.salvaged, whole=v.salvaged_whole, text=v.trimmed
        )
        groups = group_by(lines, "order_id").values()
        orders = [
            loads.order(group) | {"order_status": loads.derive_order_status(group)[0]}
            for group in groups
        ]
        return add_row_numbers(orders, "order_record_id")

    def append_order_items(self):
        existing_rows = self._table("order_items")
        record_id_column = "order_item_record_id"
        return existing_rows + add_row_numbers(
            self._recon_lines + self._shop_lines,
            record_id_column,
            max_value(existing_rows, record_id_column),
        )

    def _after_pending(
        self, table, feeds, loaded_rows, record_id_column, business_id_column
    ):
        pending_files = {
            file["file_name"]
            for file in self._table("file_registry")
            if file["processing_status"] in PENDING
        }
        files_to_load = pending_files & {
            raw[SOURCE_FILE_COLUMN] for feed in feeds for raw in self._table(feed)
        }
        retained_rows = [
            row | {"is_new": False}
            for row in self._table(table)
            if row[SOURCE_FILE_COLUMN] not in files_to_load
        ]
        new_rows = sort_by(
            [
                row | {"is_new": True}
                for row in loaded_rows
                if row[SOURCE_FILE_COLUMN] in files_to_load
            ],
            SOURCE_FILE_COLUMN,
            business_id_column,
        )
        return retained_rows + add_row_numbers(
            new_rows, record_id_column, max_value(self._table(table), record_id_column)
        )

    def incremental_order_load(self):
        orders = loads.orders(self._recon_lines + self._shop_lines, SOURCE_FILE_COLUMN)
        return self._after_pending(
            "orders",
            ["order_feed", "recon_feed"],
            orders,
            "order_record_id",
            "order_id",
        )

    def incremental_master_load(self):
        entities = (
            ("customer", self.load_customers(), "source_customer_id_int"),
            ("product", self.load_products(), "source_item_id_int"),
        )
        return [
            row
            | {
                "table_name": f"{entity}s",
                "record_id": row[f"{entity}_record_id"],
                "business_id": row[f"{entity}_id"],
            }
            | {
                "display_name": row[f"{entity}_name"],
                "source_number": row[source_id_column],
            }
            for entity, loaded_rows, source_id_column in entities
            for row in self._after_pending(
                f"{entity}s",
                [f"{entity}_feed"],
                loaded_rows,
                f"{entity}_record_id",
                f"{entity}_id",
            )
        ]

    def replay_rejected_lines(self):
        customers, products = (
            self._after_pending(
                f"{entity}s",
                [f"{entity}_feed"],
                loaded_rows,
                f"{entity}_record_id",
                f"{entity}_id",
            )
            for entity, loaded_rows in (
                ("customer", self.load_customers()),
                ("product", self.load_products()),
            )
        )
        keys = loads.KnownKeys(
            customers, products, loads.item_numbers(products, "product_record_id")
        )
        rows = []
        null_line = dict.fromkeys(
            "order_id customer_id product_id order_date quantity unit_price line_item_total_value".split()
        ) | {"original_line_identifier": None}
        for feed, resolve, load in (
            ("recon_feed", loads.recon_references, loads.recon_lines),
            ("order_feed", loads.shop_references, loads.shop_lines),
        ):
            for raw in self._table(feed):
                if (reason := resolve(raw, self._keys)["fate"]) != "resolved":
                    replay_result = {
                        "feed": feed,
                        "first_reason": reason,
                        "outcome": resolve(raw, keys)["fate"],
                    }
                    rows.append(
                        raw | next(iter(load([raw], keys)), null_line) | replay_result
                    )
        return rows

    def stream_unified_load(self):
        def get_retained_rows(table, *feeds):
            streamed_files = {
                raw[SOURCE_FILE_COLUMN] for feed in feeds for raw in self._table(feed)
            }
            return [
                row
                for row in self._table(table)
                if row[SOURCE_FILE_COLUMN] not in streamed_files
            ]

        products = get_retained_rows("products", "product_feed")
        crosswalk = loads.item_numbers(products, "product_record_id")
        crosswalk |= {
            entry["source_key"]: entry["product_id"]
            for entry in self.product_crosswalk()
        }
        customers = (
            get_retained_rows("customers", "customer_feed") + self.load_customers()
        )
        keys = loads.KnownKeys(customers, products + self.load_products(), crosswalk)
        lines = loads.recon_lines(self._table("recon_feed"), keys) + loads.shop_lines(
            self._table("order_feed"), keys
        )
        retained_orders = get_retained_rows("orders", "order_feed", "recon_feed")
        line_counts = Counter(
            map(
                itemgetter("order_id", SOURCE_FILE_COLUMN),
                get_retained_rows("order_items", "order_feed", "recon_feed") + lines,
            )
        )
        return [
            order
            | {
                "is_new": is_new,
                "line_count": line_counts[order["order_id"], order[SOURCE_FILE_COLUMN]],
            }
            for is_new, orders in (
                (False, retained_orders),
                (True, loads.orders(lines, SOURCE_FILE_COLUMN)),
            )
            for order in orders
        ]

    def order_status_cascade(self):
        rows = []
        for order_id, lines in group_by(
            self._recon_lines + self._shop_lines, "order_id"
        ).items():
            status, votes = loads.derive_order_status(lines)
            metrics = {
                "votes": votes,
                "line_count": len(lines),
                "counts_as_revenue": status not in ("CANCELLED", "RETURNED"),
            }
            rows.append({"order_id": order_id, "order_status": status, **metrics})
        return rows


class AuditExpectations(LoadExpectations):
    def resolution_funnel(self):
        zero_counts = dict.fromkeys(
            ["missing_order", "unknown_customer", "unknown_product", "resolved"], 0
        )
        return [
            {
                "feed": feed,
                SOURCE_FILE_COLUMN: file,
                "total_rows": len(lines),
                **zero_counts,
                **Counter(line["fate"] for line in lines),
            }
            for feed, resolved in (
                ("order_feed", self.resolve_order_references()),
                ("recon_feed", self.resolve_recon_references()),
            )
            for file, lines in group_by(resolved, SOURCE_FILE_COLUMN).items()
        ]

    def unmatched_references(self):
        rows = []
        lines = list(zip(self._table("recon_feed"), self.resolve_recon_references()))
        for kind, id_column in (("client", "customer_id"), ("item", "product_id")):
            counts = Counter(
                filter(
                    None,
                    (
                        raw[f"{kind}_reference"]
                        for raw, ids in lines
                        if ids[id_column] is None
                    ),
                )
            )
            top_references = sorted(
                counts, key=lambda reference: (-counts[reference], reference)
            )[:5]
            rows += add_row_numbers(
                [
                    {
                        "kind": kind,
                        "raw_reference": reference,
                        "line_count": counts[reference],
                    }
                    for reference in top_references
                ],
                "place",
            )
        return rows

    def line_total_audit(self):
        rows = []
        for raw in self._table("recon_feed"):
            quantity = default_if_none(v.whole(raw["quantity_ordered"]), 1)
            price = v.number(raw["unit_cost"]) or 0.0
            reported_total = v.number(raw["total_value"])
            if reported_total is not None and abs(
                quantity * price - reported_total
            ) > 1e-8 + 1e-5 * abs(reported_total):
                rows.append(
                    raw
                    | {
                        "quantity": quantity,
                        "unit_price": price,
                        "computed_total": quantity * price,
                        "given_total": reported_total,
                    }
                )
        return rows

    def line_total_audit_by_file(self):
        return [
            {SOURCE_FILE_COLUMN: file, "flagged_lines": len(rows)}
            for file, rows in group_by(
                self.line_total_audit(), SOURCE_FILE_COLUMN
            ).items()
        ]

    def raw_line_total_audit(self):
        rows = []
        for raw in self._table("recon_feed"):
            texts = (
                raw[name] or ""
                for name in ("quantity_ordered", "unit_cost", "total_value")
            )
            quantity, price, reported_total = (
                v.parse_decimal(text.strip()) or 0.0 for text in texts
            )
            if abs(quantity * price - reported_total) > 1e-8 + 1e-5 * abs(
                quantity * price
            ):
                totals = {
                    "computed_total": quantity * price,
                    "given_total": reported_total,
                }
                rows.append(raw | {"quantity": quantity, "unit_price": price, **totals})
        return rows

    def preview_rows(self):
        def to_json(feed, raw):
            text = json.dumps(
                {name: raw[name] for name in feed.columns},
                ensure_ascii=False,
                separators=(",", ":"),
            )
            return text.replace("\\u000b", "\\u000B")

        return [
            raw | {"feed": feed.name, "side": side, "record": to_json(feed, raw)}
            for feed in FEEDS
            for side, step in (("head", 1), ("tail", -1))
            for raw in add_row_numbers(
                sort_by(self._table(feed.name), "row_id")[::step][:5], "place"
            )
        ]

    def repeated_charge_audit(self):
        charges = [
            {
                "order_id": v.upper(raw["order_id"] or raw["ord_id"]),
                "charge": charge,
                "amount": round(v.number(raw[charge]), 6),
            }
            for raw in self._table("order_feed")
            for charge in ("shipping_cost", "tax", "discount")
            if v.number(raw[charge])
        ]
        return [
            first
            | {
                "line_count": 1 + len(others),
                "overstated_by": first["amount"] * len(others),
            }
            for first, *others in group_by(charges, "order_id", "charge").values()
            if first["order_id"] is not None
            and others
            and all(other == first for other in others)
        ]

    def payment_reconciliation(self):
        rows = []
        for lines in group_by(self._recon_lines, "order_id").values():
            due = round(sum(map(loads.amount_due, lines)), 6)
            paid = total(lines, "amount_paid")
            finding = (
                "settled"
                if round(abs(due - paid), 6) <= 0.005
                else "underpaid" if paid < due else "overpaid"
            )
            rows.append(
                lines[0] | {"amount_due": due, "amount_paid": paid, "finding": finding}
            )
        return rows

    def cross_feed_reconciliation(self):
        groups_by_feed = {
            "order": group_by(self._shop_lines, "order_id", "product_id"),
            "recon": group_by(self._recon_lines, "order_id", "product_id"),
        }
        shared_order_ids = {order_id for order_id, _ in groups_by_feed["order"]} & {
            order_id for order_id, _ in groups_by_feed["recon"]
        }
        rows = []
        for key in {
            key
            for groups in groups_by_feed.values()
            for key in groups
            if key[0] in shared_order_ids
        }:
            row = dict(zip(("order_id", "product_id"), key))
            for name, groups in groups_by_feed.items():
                row[f"{name}_quantity"] = (
                    sum(line["quantity"] for line in groups[key])
                    if key in groups
                    else None
                )
                row[f"{name}_value"] = (
                    total(groups[key], "line_item_total_value")
                    if key in groups
                    else None
                )
            if row["recon_value"] is None or row["order_value"] is None:
                finding = "order_only" if row["recon_value"] is None else "recon_only"
            elif row["order_quantity"] != row["recon_quantity"]:
                finding = "quantity_differs"
            else:
                value_diff = round(abs(row["order_value"] - row["recon_value"]), 6)
                finding = "value_differs" if value_diff > 0.005 else "matched"
            rows.append(row | {"finding": finding})
        return rows

    def redundant_field_conflicts(self):
        def normalize_text(text):
            return v.upper(text) or None

        column_pairs = [
            ("order_feed", "quantity", "qty", v.number),
            ("order_feed", "unit_price", "price", v.number),
            ("product_feed", "stock_quantity", "stock_level", v.number),
            ("order_feed", "order_datetime", "order_date", v.day),
            ("customer_feed", "registration_date", "reg_date", v.day),
            ("order_feed", "order_status", "status", normalize_text),
            ("customer_feed", "email", "email_address", normalize_text),
            ("customer_feed", "customer_status", "status", normalize_text),
            ("product_feed", "category", "product_category", normalize_text),
        ]
        outcomes = (
            "both_missing",
            "first_only",
            "second_only",
            "conflicting",
            "agreeing",
        )
        rows = []
        for feed, first_column, second_column, parse in column_pairs:
            counts = dict.fromkeys(outcomes, 0)
            for raw in self._table(feed):
                left = parse(raw[first_column])
                right = parse(raw[second_column])
                counts[
                    outcomes[
                        (left is not None)
                        + 2 * (right is not None)
                        + (left is not None and left == right)
                    ]
                ] += 1
            rows.append(
                {
                    "feed": feed,
                    "first_column": first_column,
                    "second_column": second_column,
                    **counts,
                }
            )
        return rows

    def email_dedupe_losses(self):
        records_by_row_id = {
            record["row_id"]: record for record in self._customer_outcomes
        }
        line_counts = Counter(map(loads.customer_id, self._table("order_feed")))
        rows = []
        for customer_id, records in group_by(
            sort_by(self._customer_outcomes, "row_id"), "customer_id"
        ).items():
            outcomes = group_by(records, "outcome")
            if "duplicate_email" in outcomes and "kept" not in outcomes:
                dropped_record = outcomes["duplicate_email"][0]
                rows.append(
                    dropped_record
                    | {
                        "surviving_customer_id": records_by_row_id[
                            dropped_record["beaten_by"]
                        ]["customer_id"],
                        "lost_lines": line_counts[customer_id],
                    }
                )
        return rows


class IdentityExpectations(ModelTables):
    @cached_property
    def _persons(self):
        def get_match_keys(record):
            email = (record["email"] or "").strip(" ").lower()
            phone = v.extract_digits(record["phone"])[-10:]
            key_validity = {
                ("id", record["customer_id"]): True,
                ("email", email): email,
                ("phone", phone): len(phone) == 10,
            }
            return list(filter(key_validity.get, key_validity))

        entries_by_key = group_by(
            [
                {"key": key, "record": record}
                for record in self._table("customers")
                for key in get_match_keys(record)
            ],
            "key",
        )
        clusters = []
        while entries_by_key:
            cluster = {}
            frontier = entries_by_key.popitem()[1]
            while frontier:
                record = frontier.pop()["record"]
                cluster[record["customer_record_id"]] = record
                frontier += [
                    entry
                    for key in get_match_keys(record)
                    for entry in entries_by_key.pop(key, [])
                ]
            clusters.append(sort_by(cluster.values(), "customer_record_id"))
        return clusters

    def customer_identity_clusters(self):
        return [
            record
            | {
                "cluster_id": cluster[0]["customer_record_id"],
                "cluster_size": len(cluster),
            }
            for cluster in self._persons
            for record in cluster
        ]

    def golden_customers(self):
        def get_known_values(cluster, column):
            return [
                record[column]
                for record in cluster
                if record[column] not in (None, "", "UNKNOWN")
            ]

        latest_value_columns = (
            "customer_name",
            "email",
            "phone",
            "status",
            "segment",
            "birth_date",
        )
        return [
            {
                "cluster_id": cluster[0]["customer_record_id"],
                "record_count": len(cluster),
                "customer_ids": sorted(group_by(cluster, "customer_id")),
                **{
                    column: [None, *get_known_values(cluster, column)][-1]
                    for column in latest_value_columns
                },
                "registration_date": min(
                    get_known_values(cluster, "registration_date"), default=None
                ),
            }
            for cluster in self._persons
        ]


class UploadExpectations(ModelTables):
    @cached_property
    def _files(self):
        return [
            (upload, files.read(upload))
            for upload in sort_by(self._table("uploads"), "uploaded_at", "upload_id")
        ]

    def _cells(self, file_format, get_column_indices):
        return [
            {
                "upload_id": upload["upload_id"],
                "row_no": row_no,
                "column_no": column_no,
                "column_name": file.header[column_no],
                "cell": record.get(column_no),
            }
            for upload, file in self._files
            if files.file_format(upload) == file_format
            for row_no, record in enumerate(file.records)
            for column_no in get_column_indices(file, record)
        ]

    def read_csv_uploads(self):
        return self._cells("csv", lambda file, record: range(len(file.header)))

    def read_json_uploads(self):
        return self._cells("json", lambda file, record: record)

    def profile_uploads(self):
        return [
            upload
            | {
                "file_format": files.file_format(upload),
                "file_size_bytes": (
                    None
                    if upload["content"] is None
                    else len(upload["content"].encode())
                ),
                "file_state": file.state,
                "row_count": len(file.records) if file.state == "ok" else None,
                "col_count": len(file.header) if file.state == "ok" else None,
            }
            for upload, file in self._files
        ]

    def unreadable_uploads(self):
        return [
            file | {"problem": file["file_state"] == "unreadable"}
            for file in self.profile_uploads()
            if file["file_state"] != "ok"
        ]

    def upload_column_catalog(self):
        return [
            upload
            | {
                "column_no": column_no,
                "column_name": name,
                "filled_cells": sum(
                    record.get(column_no) is not None for record in file.records
                ),
            }
            for upload, file in self._files
            for column_no, name in enumerate(file.header)
        ]

    def schema_preflight(self):
        rows = []
        for upload, file in self._files:
            declared_entity = (upload["entity_type"] or "").lower()
            entity = "order" if "order" in declared_entity else declared_entity
            if file.header and entity in ("customer", "product", "order"):
                rules = files.filter_rules(self._table("column_rules"), "check", entity)
                matched_fields = {
                    rule["field"]
                    for rule in rules
                    if rule["variant"] in map(str.lower, file.header)
                }
                missing_fields = sorted(
                    {rule["field"] for rule in rules} - matched_fields
                )
                extra_columns = sorted(
                    {
                        name
                        for name in file.header
                        if name.lower() not in {rule["variant"] for rule in rules}
                    }
                )
                rows.append(
                    upload
                    | {
                        "entity": entity,
                        "missing_groups": missing_fields,
                        "extra_columns": extra_columns,
                        "passed": not missing_fields,
                    }
                )
        return rows

    def conform_uploads(self):
        return [
            {
                "upload_id": upload["upload_id"],
                "row_no": row_no,
                "field": name,
                "route": files.route(upload),
            }
            | {
                "source_column": None if column_no is None else file.header[column_no],
                "cell": record.get(column_no),
            }
            for upload, file in self._files
            for name, column_no in files.sources(
                upload, file.header, self._table("column_rules")
            ).items()
            for row_no, record in enumerate(file.records)
        ]

    def _loaded(self, upload, file, keys):
        """Return the rows loaded from an upload and a summary of its route, counts and processing status."""
        loaders = {
            "customer": loads.customers,
            "product": loads.products,
            "order_items_reconciliation": lambda feed: loads.recon_lines(feed, keys),
            "order_items_unstructured": lambda feed: loads.shop_lines(feed, keys),
            None: lambda feed: [],
        }
        column_mapping = files.sources(upload, file.header, self._table("column_rules"))
        feed = [
            {
                "row_id": row_no,
                "row_no": row_no,
                SOURCE_FILE_COLUMN: "",
                **{
                    name: record.get(column_no)
                    for name, column_no in column_mapping.items()
                },
            }
            for row_no, record in enumerate(file.records)
        ]
        rows = loaders[files.route(upload)](feed)
        status = "processed" if rows else "error_processing"
        return rows, {
            "route": files.route(upload),
            "rows_loaded": len(rows),
            "orders_loaded": len(
                {row["order_id"] for row in rows if "order_id" in row}
            ),
            "processing_status": (
                status if upload["entity_type"] else "error_entity_unknown"
            ),
            "error_message": not rows,
        }

    def process_uploads(self):
        latest_by_path = {
            upload["file_path"]: (upload, file) for upload, file in self._files
        }
        return [
            upload | self._loaded(upload, file, self._keys)[1]
            for upload, file in latest_by_path.values()
        ]

    def load_registered_files(self):
        contents = {upload["file_path"]: upload["content"] for upload, _ in self._files}
        registry = sort_by(self.register_uploads(), "file_name", "file_id")

        def load_file(file, keys):
            if file["processing_status"] not in PENDING:
                empty_summary = dict.fromkeys(["route", "rows_loaded", "orders_loaded"])
                return [], empty_summary | {
                    "error_message": file["error_message"] is not None
                }
            upload = file | {
                "entity_type": file["entity_type_guess"],
                "content": contents.get(file["file_path"]),
            }
            return self._loaded(
                upload,
                files.read(
                    upload, file["file_name"].lower().endswith(".txt") and "tsv"
                ),
                keys,
            )

        tables = {
            entity: sort_by(self._table(f"{entity}s"), f"{entity}_record_id")
            for entity in ("customer", "product")
        }
        for rows, summary in (load_file(file, self._keys) for file in registry):
            if summary["route"] in tables:
                tables[summary["route"]] += sort_by(rows, f"{summary['route']}_id")
        keys = loads.KnownKeys(
            *tables.values(),
            loads.item_numbers(add_row_numbers(tables["product"], "place"), "place"),
        )
        return [file | load_file(file, keys)[1] for file in registry]

    def infer_upload_schemas(self):
        type_checks = {
            "integer": lambda value: v.number(value) is not None
            and v.number(value).is_integer(),
            "number": lambda value: v.number(value) is not None,
            "date": lambda value: v.timestamp(value) is not None
            and v.timestamp(value).time() == time.min,
            "timestamp": lambda value: v.timestamp(value) is not None,
            "boolean": lambda value: v.boolean(value) is not None,
        }
        rows = []
        for upload, file in self._files:
            for column_no, name in enumerate(file.header):
                values = list(
                    filter(
                        None,
                        (v.trimmed(record.get(column_no)) for record in file.records),
                    )
                )
                best_type, match_count = max(
                    (
                        (type_name, sum(map(check, values)))
                        for type_name, check in type_checks.items()
                    ),
                    key=itemgetter(1),
                )
                has_majority = 2 * match_count > len(values)
                rows.append(
                    {
                        "upload_id": upload["upload_id"],
                        "column_no": column_no,
                        "column_name": name,
                    }
                    | {
                        "inferred_type": (
                            best_type if has_majority else "text" if values else "empty"
                        )
                    }
                    | {
                        "missing_cells": len(file.records) - len(values),
                        "misfit_cells": has_majority * (len(values) - match_count),
                    }
                    | {
                        "distinct_values": len(set(values)),
                        "is_unique": len(set(values)) == len(file.records),
                    }
                )
        return rows

    def register_uploads(self):
        registry = {
            file["file_path"]: dict(file) for file in self._table("file_registry")
        }
        new_paths = [
            path
            for path in group_by(
                sort_by(self._table("uploads"), "upload_id"), "file_path"
            )
            if path not in registry
        ]
        for file_id, path in enumerate(
            new_paths, start=max_value(registry.values(), "file_id") + 1
        ):
            registry[path] = {
                "file_id": file_id,
                "last_processed_timestamp": None,
                "last_profiled_timestamp": None,
            }
        for upload in self.profile_uploads():
            file = registry[upload["file_path"]]
            file |= upload | {
                "processing_status": "raw_uploaded",
                "error_message": None,
            }
            file |= {
                "upload_timestamp": upload["uploaded_at"],
                "entity_type_guess": default_if_none(upload["entity_type"], "unknown"),
            }
            if upload["row_count"] is not None:
                file["last_profiled_timestamp"] = upload["uploaded_at"]
        return list(registry.values())

    def stream_upload_registry(self):
        return [file | {"file_id": True} for file in self.register_uploads()]

    @cached_property
    def _nearest_rules(self):
        def normalize_name(name):
            return regex.sub("[^A-Za-z0-9]", "", name).lower()

        route_columns = {
            (files.route(upload), name)
            for upload, file in self._files
            for name in file.header
        }
        rows = []
        for route, name in filter(itemgetter(0), route_columns):
            rules = files.filter_rules(self._table("column_rules"), "load", route)
            distances = [
                v.edit_distance(normalize_name(name), normalize_name(rule["variant"]))
                for rule in rules
            ]
            distance = min(distances)
            best_rule = rules[distances.index(min(distances))]
            is_close_match = 3 * distance <= max(
                len(normalize_name(name)), len(normalize_name(best_rule["variant"]))
            )
            is_new_variant = name.lower() not in group_by(rules, "variant")
            rows.append(
                best_rule
                | {
                    "route": route,
                    "column_name": name,
                    "distance": distance,
                    "near": is_close_match,
                    "new": is_new_variant,
                }
            )
        return rows

    def suggest_mappings(self):
        return [
            row
            | {
                "best_variant": row["variant"],
                "target": row["near"] and row["target"] or "NO_CLEAR_TARGET",
            }
            for row in self._nearest_rules
        ]

    def suggest_column_rules(self):
        rules = [
            row | {"variant": row["column_name"].lower()} for row in self._nearest_rules
        ]
        distinct_rules = {
            (rule["entity"], rule["variant"]): rule
            for rule in rules
            if rule["near"] and rule["new"]
        }
        last_id = max_value(self._table("column_rules"), "rule_id")
        return add_row_numbers(
            sort_by(distinct_rules.values(), "entity", "variant"), "rule_id", last_id
        )


class Expected(
    CleaningExpectations, AuditExpectations, IdentityExpectations, UploadExpectations
):
    """All expected query results for the tables in one data directory."""
