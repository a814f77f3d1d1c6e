"""Queries that run each cleaning step in isolation over a whole feed, to inspect its effect on the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedmend.functions import dates, names, numbers, text
from feedmend.operators.conform import with_large_expressions
from feedmend.plans import customers, products
from feedmend.plans.cleaning_rules import TOLERANT_RULES
from feedmend.queries.common import CLOCK
from feedmend.sources.tables import TableFolder


def _feed(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    return TableFolder(spark, folder).read_for_parsing(feed_name)


def _select_parsed_fields(feed: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return with_large_expressions(feed, fields).select("row_id", *fields)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean shipping addresses to printable ASCII, with lower, upper and title case variants and a trim-only copy."""
    address = col("shipping_address")
    feed = _feed(spark, folder, "order_feed").withColumn(
        "cleaned", text.clean_text(address)
    )
    case_variants = (
        text.fold_case(col("cleaned"), case).alias(f"{case}_text")
        for case in ("lower", "upper", "title")
    )
    return feed.select(
        "row_id", "cleaned", *case_variants, text.trim_text(address).alias("trimmed")
    )


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the quantities and amounts of each shop line. Unparseable values become null."""
    quantities = {
        name: numbers.parse_whole_number(col(name)) for name in ("quantity", "qty")
    }
    amounts = {
        name: numbers.parse_number(col(name))
        for name in ("unit_price", "total_amount", "discount")
    }
    return _select_parsed_fields(
        _feed(spark, folder, "order_feed"), quantities | amounts
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamp and date of each shop line. Unparseable values become null."""
    fields = {
        "parsed_datetime": dates.parse_timestamp(col("order_datetime")),
        "parsed_date": dates.parse_date(col("order_date")),
    }
    return _select_parsed_fields(_feed(spark, folder, "order_feed"), fields)


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a standardized display name for each customer record."""
    return _select_parsed_fields(
        _feed(spark, folder, "customer_feed"), customers.name_fields()
    )


def choose_best_name(spark: SparkSession, folder: str) -> DataFrame:
    """Select the name that looks least like a username for each customer record, along with its source column."""
    name_columns = col("customer_name"), col("full_name")
    is_first_preferred = names.is_first_field_preferred(*name_columns)
    chosen_from = when(is_first_preferred, "customer_name").when(
        ~is_first_preferred, "full_name"
    )
    feed = _feed(spark, folder, "customer_feed")
    return _select_parsed_fields(
        feed, {"best_name": names.best_name(*name_columns), "chosen_from": chosen_from}
    )


def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the status, gender, segment and payment method of each customer record."""
    return _select_parsed_fields(
        _feed(spark, folder, "customer_feed"), customers.category_fields()
    )


def standardize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the street, city, state and postal code of each customer record."""
    return _select_parsed_fields(
        _feed(spark, folder, "customer_feed"), customers.address_fields()
    )


def standardize_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one standardized email and phone number for each customer record."""
    records = customers.with_key_columns(_feed(spark, folder, "customer_feed"))
    return _select_parsed_fields(
        records, {"email": col("email"), **customers.phone_fields()}
    )


def derive_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record's birth date and age as of the ``CLOCK`` date."""
    return customers.with_age(_feed(spark, folder, "customer_feed"), CLOCK.day).select(
        "row_id", "birth_date", "age"
    )


def parse_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dimensions, active flag, brand and manufacturer of each product record."""
    records = products.with_attributes(_feed(spark, folder, "product_feed"))
    return records.select(
        "row_id", *products.DIMENSION_COLUMNS, "is_active", "brand", "manufacturer"
    )


def lenient_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the phone, postal code and totals of each customer record using the tolerant rules."""
    account_fields = customers.account_fields(TOLERANT_RULES)
    fields = {
        **customers.phone_fields(TOLERANT_RULES),
        "postal_code": customers.address_fields(TOLERANT_RULES)["address_postal_code"],
        "total_spent": account_fields["total_spent"],
        "total_orders": account_fields["total_orders"],
    }
    return _select_parsed_fields(_feed(spark, folder, "customer_feed"), fields)


def canonical_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical id and numeric source id of each customer record."""
    records = customers.with_key_columns(_feed(spark, folder, "customer_feed"))
    return records.select("row_id", "customer_id", "source_customer_id_int")
