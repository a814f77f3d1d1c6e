"""Vocabulary lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, upper

from feedmend.functions.text import fill_null, strip
from feedmend.vocabularies import UNKNOWN


def lookup_category(key: Column, vocabulary: Mapping[str, str]) -> Column:
    """Look up ``key`` in the vocabulary, returning null if there is no exact match."""
    entries = [lit(text) for entry in vocabulary.items() for text in entry]
    return (
        try_element_at(create_map(*entries), key)
        if entries
        else lit(None).cast("string")
    )


def standardize_category(
    text: Column, vocabulary: Mapping[str, str], default: str | None = UNKNOWN
) -> Column:
    """Map text to a controlled vocabulary, ignoring case and surrounding whitespace. Return ``default`` if unmatched."""
    uppercase_vocabulary = {alias.upper(): value for alias, value in vocabulary.items()}
    return fill_null(lookup_category(upper(strip(text)), uppercase_vocabulary), default)
