"""Free-text cleaning and the choice between redundant fields."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

Case = Literal["lower", "upper", "title"] | None

# Patterns for a character with, and without, the Unicode White_Space property.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def fill_null(value: Column, default: object) -> Column:
    """Replace null by ``default``, unless that is ``None`` too."""
    return value if default is None else coalesce(value, lit(default))


def first_filled(*fields: Column, absent: Sequence[str] = ("",)) -> Column:
    """Take the first field that is neither null nor one of the ``absent`` texts, else the last field."""
    *preferred, chosen = fields
    for field in reversed(preferred):
        chosen = when(~field.isin(*absent), field).otherwise(chosen)
    return chosen


def is_blank(text: Column) -> Column:
    """Whether text is null, empty or only white space: the cases that clean to null."""
    return text.isNull() | ~text.rlike(NON_SPACE)


def strip(text: Column) -> Column:
    """Remove outer Unicode white space; ``trim`` alone removes only U+0020."""
    return regexp_extract(text, f"(?s)^{SPACE}*+((?:.*{NON_SPACE})?)", 1)


def extract_digits(text: Column) -> Column:
    """Keep only the ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def capitalize_words(text: Column, also_after: str) -> Column:
    """Capitalise each word of single-spaced text, and what follows each match of ``also_after``.

    ``initcap`` starts a word only after a space, so a double space marks the other word starts
    while it runs.
    """
    marked = regexp_replace(text, also_after, "$0  ")
    return replace(initcap(marked), lit("  "))


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters, in any script, leaving the spacing as it is."""
    return regexp_replace(
        initcap(regexp_replace(text, r"\p{LC}+", " $0")), r" (?=\p{LC})", ""
    )


def fold_case(cleaned: Column, case: Case) -> Column:
    """Fold the case of text that is clean already. In title case, any non-letter starts a word."""
    if case == "title":
        return capitalize_words(cleaned, also_after="[^A-Za-z ](?=[A-Za-z])")
    return {"lower": lower, "upper": upper}[case](cleaned) if case else cleaned


def clean_text(text: Column, case: Case = None, default: str | None = None) -> Column:
    """Reduce text to printable ASCII with single inner spaces, then fold its case.

    Null or blank text gives ``default``. Text that is wholly non-ASCII gives ``''``, which tells
    an unreadable value from a missing one. ``trim_text`` is the lossless alternative.
    """
    already_clean = text.rlike(r"^[!-~](?>[ -~]*)(?<! )\z") & ~text.contains("  ")
    printable = regexp_replace(text, r"[^ -~\t\r\n]+", "")
    repaired = trim(regexp_replace(printable, r"\s+", " "))
    if case == "title":
        # initcap is by far the slowest step, so text that is right already skips it.
        already_titled = already_clean & ~text.rlike("[A-Za-z][A-Z]|(?<![A-Za-z])[a-z]")
        cleaned = when(already_titled, text).when(
            text.rlike(NON_SPACE), fold_case(repaired, case)
        )
    else:
        cleaned = fold_case(
            when(already_clean, text).when(text.rlike(NON_SPACE), repaired), case
        )
    return fill_null(cleaned, default)


def trim_text(text: Column, case: Case = None, default: str | None = None) -> Column:
    """Trim text and fold its case, keeping every inner character. Null or blank gives ``default``."""
    trimmed = when(text.rlike(NON_SPACE), strip(text))
    if case:
        trimmed = {"lower": lower, "upper": upper, "title": title_case}[case](trimmed)
    return fill_null(trimmed, default)
