"""Strict and tolerant cleaning rule sets for loads."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from feedmend.functions import contacts, names, numbers, text
from feedmend.vocabularies import LENIENT_FALSE_WORDS, LENIENT_TRUE_WORDS

Cleaner = Callable[..., Column]


@dataclass(frozen=True)
class CleaningRules:
    """The cleaning function for each value type. Identifiers and dates are parsed the same way in all rule sets."""

    text: Cleaner
    number: Cleaner
    whole_number: Cleaner
    boolean: Cleaner
    phone: Cleaner
    postal_code: Cleaner
    # Takes the name and full name columns.
    person_name: Cleaner
    # Takes a primary column and a fallback column that some exports add, such as postal_code and zip_code.
    with_spare: Cleaner


# Discards values that do not match the expected format.
STRICT_RULES = CleaningRules(
    text=text.clean_text,
    number=numbers.parse_number,
    whole_number=numbers.parse_whole_number,
    boolean=numbers.parse_boolean,
    phone=contacts.standardize_phone,
    postal_code=contacts.standardize_postal_code,
    person_name=lambda name, full_name: names.standardize_name(
        coalesce(name, full_name)
    ),
    with_spare=lambda primary, fallback: primary,
)

# Preserves non-ASCII text and parses malformed values on a best-effort basis.
TOLERANT_RULES = CleaningRules(
    text=text.trim_text,
    number=numbers.salvage_number,
    whole_number=numbers.salvage_whole_number,
    boolean=partial(
        numbers.parse_boolean,
        true_words=LENIENT_TRUE_WORDS,
        false_words=LENIENT_FALSE_WORDS,
    ),
    phone=contacts.salvage_phone,
    postal_code=contacts.salvage_postal_code,
    person_name=names.best_name,
    with_spare=text.first_filled,
)
