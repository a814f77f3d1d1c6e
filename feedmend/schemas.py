"""Schemas for the raw feeds, unified tables and upload metadata tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

SOURCE_FILE_COLUMN = "source_file_name"
# Upload file names are not unique, so the warehouse also stores each row's upload path.
UPLOAD_PATH_COLUMN = "upload_path"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Lineage of a raw record: ingestion order across all files, source file, and zero-based row number in that file.
POSITION_SCHEMA = _build_schema(row_id=LONG, source_file_name=STRING, row_no=LONG)


@dataclass(frozen=True)
class Feed:
    """Definition of a raw export type. Its data columns hold the source values as unmodified strings."""

    name: str
    entity: str
    file_format: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            POSITION_SCHEMA.fields
            + [StructField(name, STRING) for name in self.columns]
        )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


CUSTOMER_FEED = Feed(
    name="customer_feed",
    entity="customer",
    file_format="json",
    columns=_split_names(
        """cust_id customer_id customer_name full_name email email_address phone phone_number address city state
        postal_code zip_code registration_date reg_date birth_date status customer_status total_spent total_orders
        loyalty_points age gender segment preferred_payment"""
    ),
)
PRODUCT_FEED = Feed(
    name="product_feed",
    entity="product",
    file_format="json",
    columns=_split_names(
        """product_id item_id product_name item_name description category product_category brand manufacturer price
        list_price cost weight rating dimensions color size supplier_id stock_quantity stock_level reorder_level
        is_active created_date last_updated"""
    ),
)
ORDER_FEED = Feed(
    name="order_feed",
    entity="order_items_unstructured",
    file_format="csv",
    columns=_split_names(
        """order_id ord_id cust_id customer_id product_id item_id order_datetime order_date quantity qty unit_price
        price total_amount order_total shipping_cost tax discount status order_status payment_method
        shipping_address notes tracking_number"""
    ),
)
RECON_FEED = Feed(
    name="recon_feed",
    entity="order_items_reconciliation",
    file_format="csv",
    columns=_split_names(
        """transaction_ref client_reference item_reference transaction_date quantity_ordered unit_cost total_value
        amount_paid discount_applied shipping_fee tax_amount payment_status delivery_status notes_comments
        full_customer_name contact_email customer_segment region product_line last_modified_timestamp"""
    ),
)
FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED, RECON_FEED)
# Feed columns that hold counts or identifiers, whose numeric values are integers.
WHOLE_NUMBER_COLUMNS = _split_names(
    """cust_id customer_id phone phone_number postal_code zip_code total_orders loyalty_points age product_id item_id
    stock_quantity stock_level reorder_level order_id ord_id quantity qty quantity_ordered item_reference"""
)

# Unified table schemas. The first column of each is its record ID, a surrogate key assigned in load order.
CUSTOMERS_SCHEMA = _build_schema(
    customer_record_id=LONG,
    customer_id=STRING,
    source_file_name=STRING,
    customer_name=STRING,
    email=STRING,
    phone=STRING,
    address_street=STRING,
    address_city=STRING,
    address_state=STRING,
    address_postal_code=STRING,
    registration_date=DATE,
    status=STRING,
    total_orders=LONG,
    total_spent=DOUBLE,
    loyalty_points=LONG,
    preferred_payment_method=STRING,
    birth_date=DATE,
    age=LONG,
    gender=STRING,
    segment=STRING,
    source_customer_id_int=LONG,
    loaded_at=TIMESTAMP_NTZ,
)
PRODUCTS_SCHEMA = _build_schema(
    product_record_id=LONG,
    product_id=STRING,
    source_file_name=STRING,
    product_name=STRING,
    description=STRING,
    category=STRING,
    brand=STRING,
    manufacturer=STRING,
    price=DOUBLE,
    cost=DOUBLE,
    weight_kg=DOUBLE,
    dim_length_cm=DOUBLE,
    dim_width_cm=DOUBLE,
    dim_height_cm=DOUBLE,
    color=STRING,
    size=STRING,
    stock_quantity=LONG,
    reorder_level=LONG,
    supplier_id=STRING,
    is_active=BOOLEAN,
    rating=DOUBLE,
    product_created_date=DATE,
    product_last_updated_source=TIMESTAMP_NTZ,
    source_item_id_int=LONG,
    loaded_at=TIMESTAMP_NTZ,
)
ORDERS_SCHEMA = _build_schema(
    order_record_id=LONG,
    order_id=STRING,
    customer_id=STRING,
    source_file_name=STRING,
    order_date=TIMESTAMP_NTZ,
    order_status=STRING,
    payment_method=STRING,
    payment_status=STRING,
    delivery_status=STRING,
    shipping_address_full=STRING,
    shipping_cost_total=DOUBLE,
    tax_total=DOUBLE,
    discount_total=DOUBLE,
    order_total_value_gross=DOUBLE,
    order_total_value_net=DOUBLE,
    amount_paid_total=DOUBLE,
    tracking_number=STRING,
    notes=STRING,
    source_order_id_int=LONG,
    loaded_at=TIMESTAMP_NTZ,
)
ORDER_ITEMS_SCHEMA = _build_schema(
    order_item_record_id=LONG,
    order_id=STRING,
    product_id=STRING,
    customer_id=STRING,
    source_file_name=STRING,
    quantity=LONG,
    unit_price=DOUBLE,
    line_item_total_value=DOUBLE,
    line_item_discount=DOUBLE,
    line_item_tax=DOUBLE,
    line_item_shipping_fee=DOUBLE,
    original_line_identifier=STRING,
    loaded_at=TIMESTAMP_NTZ,
)
UNIFIED_TABLE_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}
# Schemas written by the loads. Their orders also include an item count, which imported tables may lack.
OUTPUT_TABLE_SCHEMAS = {
    **UNIFIED_TABLE_SCHEMAS,
    "orders": StructType(
        [
            *ORDERS_SCHEMA.fields[:-1],
            StructField("line_count", LONG),
            ORDERS_SCHEMA["loaded_at"],
        ]
    ),
}

FILE_REGISTRY_SCHEMA = _build_schema(
    file_id=LONG,
    file_name=STRING,
    file_path=STRING,
    upload_timestamp=TIMESTAMP_NTZ,
    processing_status=STRING,
    entity_type_guess=STRING,
    file_size_bytes=LONG,
    row_count=LONG,
    col_count=LONG,
    delimiter_guess=STRING,
    encoding_guess=STRING,
    etl_batch_id=STRING,
    last_processed_timestamp=TIMESTAMP_NTZ,
    last_profiled_timestamp=TIMESTAMP_NTZ,
    error_message=STRING,
)
UPLOADS_SCHEMA = _build_schema(
    upload_id=LONG,
    file_path=STRING,
    file_name=STRING,
    uploaded_at=TIMESTAMP_NTZ,
    entity_type=STRING,
    content=STRING,
    confirmed_mappings=ArrayType(_build_schema(column_name=STRING, target=STRING)),
)
LOAD_OUTCOMES_SCHEMA = _build_schema(
    outcome_id=LONG,
    file_id=LONG,
    finished_at=TIMESTAMP_NTZ,
    entity_type=STRING,
    succeeded=BOOLEAN,
    message=STRING,
)
MODEL_REPLIES_SCHEMA = _build_schema(
    reply_id=LONG, header=ArrayType(STRING), reply=STRING, error_message=STRING
)
COLUMN_RULES_SCHEMA = _build_schema(
    rule_id=LONG,
    kind=STRING,
    entity=STRING,
    field=STRING,
    variant=STRING,
    target=STRING,
)


def get_record_id_column(table_name: str) -> str:
    """Return the name of a unified table's record ID column."""
    return UNIFIED_TABLE_SCHEMAS[table_name].names[0]


def get_business_columns(schema: StructType) -> list[str]:
    """Return a unified table's columns, excluding the record ID and load timestamp."""
    return schema.names[1:-1]
