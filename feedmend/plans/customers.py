"""Transform raw customer records into unified customers: derive keys, deduplicate and standardize."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from feedmend.functions.categories import standardize_category
from feedmend.functions.contacts import (
    standardize_city,
    standardize_email,
    standardize_state,
)
from feedmend.functions.dates import calculate_age, parse_date
from feedmend.functions.identifiers import (
    canonical_customer_id,
    clean_id,
    placeholder_customer_id,
)
from feedmend.functions.numbers import parse_whole_number
from feedmend.functions.text import first_filled
from feedmend.operators.conform import with_large_expressions
from feedmend.operators.joins import lookup
from feedmend.operators.ranking import deduplicate_by_key
from feedmend.plans.cleaning_rules import STRICT_RULES, CleaningRules
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.vocabularies import (
    MISSING_STATUS_VALUES,
    CUSTOMER_STATUSES,
    GENDERS,
    UNKNOWN,
)

KEPT = "kept"
DUPLICATE_ID = "duplicate_id"
DUPLICATE_EMAIL = "duplicate_email"


def with_customer_id(records: DataFrame) -> DataFrame:
    """Derive the canonical ``customer_id`` from the raw ``cust_id`` and ``customer_id``; null if neither is valid.

    The raw numeric id is preserved as ``source_customer_id_int``.
    """
    source_ids = {
        "cust_id": clean_id(col("cust_id")),
        "source_customer_id_int": parse_whole_number(col("customer_id")),
    }
    return with_large_expressions(records, source_ids).withColumn(
        "customer_id", canonical_customer_id(*map(col, source_ids))
    )


def with_key_columns(feed: DataFrame, rules: CleaningRules = STRICT_RULES) -> DataFrame:
    """Derive the two deduplication keys: ``customer_id`` (never null) and ``email``."""
    keys = {
        "customer_id": coalesce("customer_id", placeholder_customer_id(col("row_no"))),
        "email": standardize_email(col("email"), col("email_address"), rules.text),
    }
    return with_customer_id(feed).withColumns(keys)


def name_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Return the display name expression, built from ``customer_name`` or ``full_name``."""
    return {"customer_name": rules.person_name(col("customer_name"), col("full_name"))}


def phone_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Return the phone expression, which falls back to ``phone`` if ``phone_number`` is null or empty."""
    return {"phone": rules.phone(first_filled(col("phone_number"), col("phone")))}


def address_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Return street, city, state and postal code expressions. Only the tolerant rules fall back to ``zip_code``."""
    return {
        "address_street": rules.text(col("address"), "title"),
        "address_city": standardize_city(col("city"), rules.text),
        "address_state": standardize_state(col("state"), rules.text),
        "address_postal_code": rules.postal_code(
            rules.with_spare(col("postal_code"), col("zip_code"))
        ),
    }


def category_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Return non-null expressions for status and gender (fixed vocabularies), and segment and payment method (free text)."""
    status = first_filled(
        col("customer_status"), col("status"), absent=MISSING_STATUS_VALUES
    )
    return {
        "status": standardize_category(rules.text(status), CUSTOMER_STATUSES),
        "gender": standardize_category(rules.text(col("gender")), GENDERS),
        "segment": rules.text(col("segment"), "upper", UNKNOWN),
        "preferred_payment_method": rules.text(
            col("preferred_payment"), "lower", UNKNOWN
        ),
    }


def account_fields(rules: CleaningRules = STRICT_RULES) -> dict[str, Column]:
    """Return expressions for the registration date and source-reported totals. Unparseable totals default to 0."""
    return {
        "registration_date": parse_date(
            first_filled(col("registration_date"), col("reg_date"))
        ),
        "total_spent": rules.number(col("total_spent"), 0.0),
        "total_orders": rules.whole_number(col("total_orders"), 0),
        "loyalty_points": rules.whole_number(col("loyalty_points"), 0),
    }


def with_age(
    records: DataFrame, as_of: date, rules: CleaningRules = STRICT_RULES
) -> DataFrame:
    """Parse ``birth_date`` and compute ``age`` on the ``as_of`` date, falling back to the source age without a birth date."""
    parsed = {
        "birth_date": parse_date(col("birth_date")),
        "age": rules.whole_number(col("age")),
    }
    return with_large_expressions(records, parsed).withColumn(
        "age", coalesce(calculate_age(col("birth_date"), as_of), "age")
    )


def standardize(
    records: DataFrame, as_of: date, rules: CleaningRules = STRICT_RULES
) -> DataFrame:
    """Add the customers table columns not derived by ``with_key_columns``."""
    field_builders = (
        name_fields,
        phone_fields,
        address_fields,
        category_fields,
        account_fields,
    )
    fields = {
        name: expr
        for builder in field_builders
        for name, expr in builder(rules).items()
    }
    return with_age(with_large_expressions(records, fields), as_of, rules)


def _dedupe_sort_order() -> list[Column]:
    """Return the deduplication order: lowest numeric source id (nulls last), then earliest record."""
    source_id = col("source_customer_id_int")
    return [source_id.isNull(), source_id, col("row_id")]


def email_rivalry() -> Column:
    """Return the email deduplication key. Records without an email use their id, so they are not treated as duplicates."""
    return coalesce(concat(lit("email "), "email"), concat(lit("id "), "customer_id"))


def deduplicate_by_id(
    records: DataFrame, per: Sequence[str] = (SOURCE_FILE_COLUMN,)
) -> DataFrame:
    """Keep one record per file and customer id. Fields are never merged across duplicates."""
    return deduplicate_by_key(records, [*per, "customer_id"], _dedupe_sort_order())


def deduplicate_by_email(
    records: DataFrame, per: Sequence[str] = (SOURCE_FILE_COLUMN,)
) -> DataFrame:
    """Deduplicate by email within each file, keeping the record with the smallest customer id."""
    return deduplicate_by_key(records, [*per, email_rivalry()], ["customer_id"])


def deduplicate_across_files(records: DataFrame) -> DataFrame:
    """Deduplicate by id and then by email across all files, keeping the earliest record."""
    return deduplicate_by_key(
        deduplicate_by_key(records, ["customer_id"], ["row_id"]),
        [email_rivalry()],
        ["row_id"],
    )


def build_customers(
    feed: DataFrame, as_of: date, per: Sequence[str] = (SOURCE_FILE_COLUMN,)
) -> DataFrame:
    """Deduplicate customers within each file and add the customers table columns.

    ``per`` lists the columns that identify a file.
    """
    return standardize(
        deduplicate_by_email(deduplicate_by_id(with_key_columns(feed), per), per), as_of
    )


def get_id_dedupe_survivors(records: DataFrame) -> DataFrame:
    """Return the keys of the records kept by ``deduplicate_by_id``, with an ``email_holder`` struct.

    The struct holds the ``customer_id`` and ``row_id`` of the record kept for that email in the same
    file, which may be the record itself. It is null for records without an email.
    """
    survivors = deduplicate_by_id(records).select(
        SOURCE_FILE_COLUMN, "customer_id", "row_id", "email"
    )
    candidate = when(col("email").isNotNull(), struct("customer_id", "row_id"))
    email_survivors = survivors.groupBy(SOURCE_FILE_COLUMN, "email").agg(
        F.min(candidate).alias("email_holder")
    )
    return lookup(survivors, email_survivors, [SOURCE_FILE_COLUMN, "email"])


def get_dedupe_outcomes(feed: DataFrame) -> DataFrame:
    """Return each record's deduplication ``outcome`` and, in ``beaten_by``, the ``row_id`` that superseded it."""
    records = with_key_columns(feed)
    survivors = get_id_dedupe_survivors(records).select(
        SOURCE_FILE_COLUMN,
        "customer_id",
        col("row_id").alias("id_winner"),
        col("email_holder.row_id").alias("email_winner"),
    )
    is_duplicate_id = col("row_id") != col("id_winner")
    is_duplicate_email = col("row_id") != col("email_winner")
    return lookup(records, survivors, [SOURCE_FILE_COLUMN, "customer_id"]).select(
        "row_id",
        SOURCE_FILE_COLUMN,
        "customer_id",
        "email",
        when(is_duplicate_id, DUPLICATE_ID)
        .when(is_duplicate_email, DUPLICATE_EMAIL)
        .otherwise(KEPT)
        .alias("outcome"),
        when(is_duplicate_id, col("id_winner"))
        .when(is_duplicate_email, col("email_winner"))
        .alias("beaten_by"),
    )
