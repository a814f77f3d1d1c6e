"""Display names derived from names, usernames and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, trim, when

from feedmend.functions.text import (
    NON_SPACE,
    SPACE,
    capitalize_words,
    fill_null,
    strip,
    trim_text,
)
from feedmend.vocabularies import NAME_SUFFIXES, SURNAME_PREFIXES, UNKNOWN

_TRAILING_JR_OR_SR = r"(?i:[js]r)\z"
# Capture a final token such as "IV2" to preserve it; other trailing digits after a letter are removed.
_TRAILING_DIGITS = rf"({SPACE}[IVXivx0-9]++\z)|(?<=[A-Za-z])[0-9]++\z"
_DASHES = rf"_|-(?!{_TRAILING_JR_OR_SR})"
_WORD_SEPARATORS = rf"(?:{SPACE}|\.(?!{_TRAILING_JR_OR_SR}|{SPACE}|\z))++"
_SUFFIX = rf"(?i)(?:^| )(?:{'|'.join(NAME_SUFFIXES)})(?![^ ])"
_PREFIX = rf"(?i)(?:^| )(?:{'|'.join(SURNAME_PREFIXES)})(?=[^ ])"
_ORDINARY_WORD = rf"(?!(?i:{'|'.join(SURNAME_PREFIXES + NAME_SUFFIXES)}))[A-Z][a-z]++"
_STANDARD_NAME = rf"^{_ORDINARY_WORD} {_ORDINARY_WORD}\z"
_USERNAME = r"^[A-Za-z0-9._@-]++\z"


def standardize_name(name: Column) -> Column:
    """Turn ``john.mckay42@example.com`` into ``John McKay``. Under two characters gives ``UNKNOWN``."""
    local_part = strip(regexp_replace(name, f"@{NON_SPACE}+", ""))
    without_dashes = regexp_replace(
        regexp_replace(local_part, _TRAILING_DIGITS, "$1"), _DASHES, " "
    )
    words = trim(regexp_replace(without_dashes, _WORD_SEPARATORS, " "))
    display_name = capitalize_words(
        regexp_replace(words, _SUFFIX, "$0."), also_after=_PREFIX
    )
    name_or_unknown = regexp_replace(display_name, r"^.?\z", UNKNOWN)
    return when(name.rlike(_STANDARD_NAME), name).otherwise(
        fill_null(name_or_unknown, UNKNOWN)
    )


def is_first_field_preferred(first: Column, second: Column) -> Column:
    """Return whether ``first`` takes precedence over ``second``: real names rank highest, then usernames, then null.

    Return null if both fields are null.
    """
    return (
        when(~first.rlike(_USERNAME), True)
        .when(~second.rlike(_USERNAME), False)
        .when(first.isNotNull(), True)
        .when(second.isNotNull(), False)
    )


def best_name(first: Column, second: Column) -> Column:
    """Return the preferred name field, trimmed and title-cased, or ``UNKNOWN`` if both are null."""
    preferred_name = when(is_first_field_preferred(first, second), first).otherwise(
        second
    )
    return when(coalesce(first, second).isNull(), UNKNOWN).otherwise(
        trim_text(preferred_name, "title")
    )
