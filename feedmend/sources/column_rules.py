"""Default column mapping rules for loads. Pass a custom rules table to accept other column names."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.schemas import (
    COLUMN_RULES_SCHEMA,
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    RECON_FEED,
    Feed,
)

CHECK, LOAD = "check", "load"
GENERIC_ORDER_ENTITY = "order"

# Fallback aliases, in priority order, used when a file lacks a feed column's canonical name.
COLUMN_ALIASES = {
    CUSTOMER_FEED.entity: {
        "cust_id": ("customerid", "client_id", "id", "user_id"),
        "customer_id": ("customerid_numeric",),
        "full_name": ("name",),
        "email": ("e-mail",),
        "email_address": ("user_email",),
        "phone": ("contact_number",),
        "phone_number": ("mobile",),
        "address": ("street_address", "address1"),
        "city": ("town",),
        "state": ("province",),
        "postal_code": ("zip_code", "zip", "postcode"),
        "reg_date": ("created_at",),
        "birth_date": ("dob",),
        "customer_status": ("account_status",),
        "total_spent": ("total_expenditure",),
        "total_orders": ("order_count",),
        "loyalty_points": ("points",),
        "gender": ("sex",),
        "segment": ("customer_segment", "tier"),
        "preferred_payment": ("payment_method",),
    },
    PRODUCT_FEED.entity: {
        "product_id": ("productid", "item_code", "product_code"),
        "item_id": ("id",),
        "product_name": ("item_name", "name", "title", "prd_name"),
        "description": ("desc", "details", "product_description"),
        "category": ("product_category", "type", "genre", "producttype"),
        "price": ("unit_price", "sale_price", "list_price", "prd_price"),
        "cost": ("unit_cost", "purchase_price"),
        "rating": ("customer_rating",),
        "stock_quantity": ("stock_level", "qty_on_hand"),
        "is_active": ("active",),
        "created_date": ("date_added",),
        "last_updated": ("modified_date",),
    },
}

# A file should contain at least one column from each group.
REQUIRED_COLUMN_GROUPS = {
    CUSTOMER_FEED.entity: {
        "ids": (
            "cust_id",
            "customer_id",
            "customerid",
            "client_id",
            "id",
            "user_id",
            "user id",
            "identifier",
        ),
        "names": (
            "customer_name",
            "full_name",
            "name",
            "fullname",
            "user_name",
            "username",
            "clientname",
        ),
        "emails": (
            "email",
            "email_address",
            "e-mail",
            "emailaddress",
            "user_email",
            "contact_email",
        ),
        "phones": (
            "phone",
            "phone_number",
            "contact_number",
            "phonenumber",
            "mobile",
            "tel",
        ),
        "addresses": ("address", "street_address", "address1"),
        "cities": ("city", "town"),
        "states": ("state", "province", "region"),
        "postalcodes": ("postal_code", "zip_code", "zip", "postcode"),
    },
    PRODUCT_FEED.entity: {
        "ids": (
            "product_id",
            "productid",
            "item_id",
            "itemid",
            "sku",
            "product_code",
            "item_code",
            "id",
        ),
        "names": (
            "product_name",
            "item_name",
            "name",
            "title",
            "productname",
            "prd_name",
        ),
        "categories": ("category", "product_category", "type", "producttype", "genre"),
        "prices": ("price", "unit_price", "sale_price", "list_price", "prd_price"),
        "costs": ("cost", "unit_cost", "purchase_price"),
        "descriptions": ("description", "desc", "product_description", "details"),
    },
    GENERIC_ORDER_ENTITY: {
        "order_ids": (
            "order_id",
            "orderid",
            "ord_id",
            "transaction_ref",
            "transaction_id",
            "invoice_id",
            "ref_num",
        ),
        "item_ids": (
            "product_id",
            "item_id",
            "item_reference",
            "sku",
            "productid",
            "itemid",
            "prd_id",
        ),
        "customer_ids": (
            "customer_id",
            "cust_id",
            "client_id",
            "client_reference",
            "customerid",
            "user_id",
        ),
        "quantities": ("quantity", "qty", "quantity_ordered", "num_items", "units"),
        "dates": (
            "order_date",
            "transaction_date",
            "date",
            "created_at",
            "order_datetime",
            "purchase_date",
        ),
        "line_totals": (
            "total_amount",
            "line_total",
            "line_item_total_value",
            "subtotal",
            "amount",
        ),
    },
}

# Maps each unified column to its source columns in the master data feeds, where the names differ.
_MASTER_TARGETS = {
    "customer_id": ("cust_id",),
    "customer_name": ("full_name",),
    "email": ("email_address",),
    "phone": ("phone_number",),
    "address_street": ("address",),
    "address_city": ("city",),
    "address_state": ("state",),
    "address_postal_code": ("postal_code", "zip_code"),
    "registration_date": ("reg_date",),
    "status": ("customer_status",),
    "preferred_payment_method": ("preferred_payment",),
    "source_item_id_int": ("item_id",),
    "product_name": ("item_name",),
    "category": ("product_category",),
    "price": ("list_price",),
    "weight_kg": ("weight",),
    "dim_length_cm": ("dimensions",),
    "stock_quantity": ("stock_level",),
    "product_created_date": ("created_date",),
    "product_last_updated_source": ("last_updated",),
}
# Maps each unified column to its source columns in the two line item feeds.
_LINE_TARGETS = {
    "orders.order_id": ("order_id", "ord_id", "transaction_ref"),
    "orders.customer_id": ("cust_id", "customer_id", "client_reference"),
    "orders.order_date": ("order_datetime", "order_date", "transaction_date"),
    "orders.order_status": ("status", "order_status"),
    "orders.payment_method": ("payment_method",),
    "orders.payment_status": ("payment_status",),
    "orders.delivery_status": ("delivery_status",),
    "orders.shipping_address_full": ("shipping_address",),
    "orders.order_total_value_gross": ("order_total",),
    "orders.amount_paid_total": ("amount_paid",),
    "orders.tracking_number": ("tracking_number",),
    "orders.notes": ("notes", "notes_comments"),
    "order_items.product_id": ("product_id", "item_id", "item_reference"),
    "order_items.quantity": ("quantity", "qty", "quantity_ordered"),
    "order_items.unit_price": ("unit_price", "price", "unit_cost"),
    "order_items.line_item_total_value": ("total_amount", "total_value"),
    "order_items.line_item_discount": ("discount", "discount_applied"),
    "order_items.line_item_tax": ("tax", "tax_amount"),
    "order_items.line_item_shipping_fee": ("shipping_cost", "shipping_fee"),
    "customers.customer_name": ("full_customer_name",),
    "customers.email": ("contact_email",),
    "customers.segment": ("customer_segment",),
    "products.category": ("product_line",),
}


def _get_target_column(entity: str, field: str) -> str | None:
    if entity in (ORDER_FEED.entity, RECON_FEED.entity):
        return next(
            (target for target, fields in _LINE_TARGETS.items() if field in fields),
            None,
        )
    return f"{entity}s." + next(
        (column for column, fields in _MASTER_TARGETS.items() if field in fields), field
    )


def get_accepted_names(feed: Feed) -> dict[str, tuple[str, ...]]:
    """Return the accepted lowercase names for each data column of a feed, canonical name first."""
    aliases = COLUMN_ALIASES.get(feed.entity, {})
    return {column: (column, *aliases.get(column, ())) for column in feed.columns}


def default_column_rules(spark: SparkSession) -> DataFrame:
    """Build the default rules table, including the unified target column for each load rule."""
    rule_sets = [
        (CHECK, entity, groups) for entity, groups in REQUIRED_COLUMN_GROUPS.items()
    ]
    rule_sets += [(LOAD, feed.entity, get_accepted_names(feed)) for feed in FEEDS]
    rules = [
        (
            kind,
            entity,
            field,
            name,
            _get_target_column(entity, field) if kind == LOAD else None,
        )
        for kind, entity, fields in rule_sets
        for field, names in fields.items()
        for name in names
    ]
    return spark.createDataFrame(
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)],
        COLUMN_RULES_SCHEMA,
    )
