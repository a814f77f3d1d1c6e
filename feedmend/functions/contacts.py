"""Standardization of emails, phone numbers and postal address fields."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    upper,
    when,
)

from feedmend.functions.categories import lookup_category
from feedmend.functions.text import clean_text, extract_digits, fill_null, trim_text
from feedmend.vocabularies import CITY_ALIASES, STATE_CODES, UNKNOWN

TextCleaner = Callable[..., Column]


def standardize_email(
    email: Column, fallback: Column, cleaner: TextCleaner = clean_text
) -> Column:
    """Return the first non-blank of the two fields, lowercased. Email syntax is not validated."""
    return nullif(lower(coalesce(cleaner(email), cleaner(fallback))), lit(""))


def standardize_phone(text: Column, default: str | None = None) -> Column:
    """Format 10-digit numbers as ``(AAA) BBB-CCCC``; 11-digit numbers starting with 1 get a ``+1`` prefix."""
    formatted = regexp_replace(
        extract_digits(text), r"^1?(\d{3})(\d{3})(\d{4})\z", "($1) $2-$3"
    )
    ten_digit_pattern = r"(?:\D*+\d){10}\D*+\z"
    country_code = when(text.rlike("^" + ten_digit_pattern), "").when(
        text.rlike(r"^\D*+1" + ten_digit_pattern), "+1 "
    )
    return fill_null(concat(country_code, formatted), default)


def salvage_phone(text: Column) -> Column:
    """Like ``standardize_phone``, but fall back to the unformatted digits if neither format matches."""
    return coalesce(
        standardize_phone(text), when(text.rlike("[0-9]"), extract_digits(text))
    )


def standardize_postal_code(
    text: Column, default: str | None = None, country: Column | None = None
) -> Column:
    """Format text containing five or nine digits as a US ZIP or ZIP+4 code, ignoring other characters.

    Return ``default`` for invalid codes and, if ``country`` is given, for rows where it is not ``US``.
    """
    is_valid = text.rlike(r"^(?:\D*+\d){5}(?:(?:\D*+\d){4})?\D*+\z")
    if country is not None:
        is_valid &= upper(country) == "US"
    return fill_null(
        when(is_valid, regexp_replace(extract_digits(text), r"^\d{5}(?=\d)", "$0-")),
        default,
    )


def salvage_postal_code(text: Column) -> Column:
    """Truncate codes like ``12345-6789`` and ``12345.0`` to five digits. Other values are only trimmed."""
    return regexp_replace(trim_text(text), r"(?s)^(\d{5})(?:-\d{4}|\..*)\z", "$1")


def standardize_city(text: Column, cleaner: TextCleaner = clean_text) -> Column:
    """Resolve a known city alias, otherwise title-case the name. Return ``UNKNOWN`` if missing."""
    canonical_name = lookup_category(
        cleaner(text, "upper"), {"": UNKNOWN, **CITY_ALIASES}
    )
    return coalesce(canonical_name, cleaner(text, "title", UNKNOWN))


def standardize_state(text: Column, cleaner: TextCleaner = clean_text) -> Column:
    """Abbreviate a known state, otherwise uppercase the name. Return ``UNKNOWN`` if missing."""
    state = cleaner(text, "upper", UNKNOWN)
    return coalesce(lookup_category(state, {"": UNKNOWN, **STATE_CODES}), state)
