"""Normalization of identifiers whose format varies across feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)

from feedmend.functions.numbers import parse_whole_number
from feedmend.functions.text import clean_text, extract_digits, first_filled

CUSTOMER_PREFIX = "CUST_"
CLIENT_PREFIX = "CLI_"
ITEM_PREFIX = "ITM_"
CUSTOMER_DIGITS = 4


def clean_id(text: Column) -> Column:
    """Clean and uppercase an identifier for comparison."""
    return clean_text(text, "upper")


def canonical_customer_id(text_id: Column, numeric_id: Column) -> Column:
    """Build the customer id from ``text_id`` (output of ``clean_id``), falling back to ``numeric_id``, then null.

    Text ids are returned unchanged unless they are all digits. All-digit and numeric ids are formatted
    like ``CUST_0082``: zero-padded to four digits and never truncated.
    """
    padded = concat(lit("0" * CUSTOMER_DIGITS), text_id)
    return (
        when(text_id.rlike("[^0-9]"), text_id)
        .when(
            text_id != "",
            regexp_replace(padded, rf"^0*(?=\d{{{CUSTOMER_DIGITS}}})", CUSTOMER_PREFIX),
        )
        .when(
            numeric_id.isNotNull(),
            format_string(f"{CUSTOMER_PREFIX}%0{CUSTOMER_DIGITS}d", numeric_id),
        )
    )


def placeholder_customer_id(row_no: Column) -> Column:
    """Build a placeholder for a missing customer id from the record's row number in its source file."""
    return concat(lit(f"{CUSTOMER_PREFIX}UNKNOWN_"), row_no)


def client_ref_to_customer_id(reference: Column) -> Column:
    """Convert a cleaned ``CLI_`` reference to a customer id. Return null for other references."""
    return when(
        reference.startswith(CLIENT_PREFIX),
        replace(reference, lit(CLIENT_PREFIX), lit(CUSTOMER_PREFIX)),
    )


def extract_item_number(reference: Column) -> Column:
    """Extract the number from a cleaned reference such as ``ITM_007`` or ``7``. Return null for other formats."""
    digits = replace(reference, lit(ITEM_PREFIX))
    return when(
        reference.rlike(rf"^(?:{ITEM_PREFIX})?[0-9]++\z"), digits.try_cast("long")
    )


def canonical_order_id(text_id: Column, numeric_id: Column) -> Column:
    """Build the order id from the raw text id, falling back to the raw numeric id."""
    return clean_id(first_filled(text_id, numeric_id))


def extract_order_number(text_id: Column, numeric_id: Column) -> Column:
    """Parse the order number from the raw numeric id, falling back to the digits in the raw text id."""
    return coalesce(
        parse_whole_number(numeric_id),
        when(text_id.rlike("[0-9]"), extract_digits(text_id).try_cast("long")),
    )
