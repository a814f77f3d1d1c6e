"""Number and boolean parsing for dirty strings, and deterministic money arithmetic.

Every string cast is guarded by a regex. This rejects values Spark would accept (``1d``, ``0x1p3``, ``NaN``)
and avoids the exception that ``try_cast`` throws and catches internally for each unparseable value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nanvl,
    octet_length,
    raise_error,
    regexp_replace,
    rint,
    size,
    split,
    translate,
    when,
)

from feedmend.functions.text import fill_null, strip
from feedmend.vocabularies import FALSE_WORDS, TRUE_WORDS

MONEY_DECIMALS = 6
HALF_CENT = 0.005

# Lowercase missing-value markers, which do not raise even in strict mode.
MISSING_NUMBER_TEXTS = ("", "na", "none", "null", "unknown", "#n/a", "nan")

_NOT_A_DECIMAL = (
    r"(?s)^(?![+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z).*"
)
# Fast path: most values match one of these patterns, and short matches need no cleaning or range check.
_INTEGER = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+\.?[0-9]*\z"
_MAX_EXACT_DIGITS = 15
_BIGINT_UPPER_BOUND = 2.0**63
_BILLION = 1e9


def _cast_or_nan(text: Column) -> Column:
    """Cast a decimal string to double. Other strings become NaN, which Spark orders above every number."""
    return regexp_replace(text, _NOT_A_DECIMAL, "NaN").cast("double")


def _parse_formatted_number(text: Column) -> Column:
    return _cast_or_nan(strip(translate(text, "$,%", ""))) / when(
        text.contains("%"), 100.0
    ).otherwise(1.0)


def _parse_lenient_number(text: Column) -> Column:
    return _cast_or_nan(regexp_replace(text, "[^0-9.eE-]+", ""))


def _is_short_match(text: Column, pattern: str) -> Column:
    return (octet_length(text) <= _MAX_EXACT_DIGITS) & text.rlike(pattern)


def _parse_double(text: Column, fallback: Column) -> Column:
    """Cast a short, plain decimal string directly to double; otherwise use ``fallback`` if it is finite."""
    return when(_is_short_match(text, _DECIMAL), text.cast("double")).when(
        F.abs(fallback) < math.inf, fallback
    )


def _parse_bigint(text: Column, fallback: Column) -> Column:
    """Cast a short, plain integer string directly to long; otherwise truncate ``fallback`` if it is in range."""
    return when(_is_short_match(text, _INTEGER), text.cast("long")).when(
        fallback < _BIGINT_UPPER_BOUND, fallback.try_cast("long")
    )


def _raise_if_unparseable(value: Column, text: Column) -> Column:
    is_present = ~lower(strip(text)).isin(*MISSING_NUMBER_TEXTS)
    return coalesce(
        value, when(is_present, raise_error(concat(lit("Not a number: "), text)))
    )


def parse_number(
    text: Column, default: float | None = None, *, strict: bool = False
) -> Column:
    """Parse a finite double, ignoring ``$`` and commas. Values containing ``%`` are divided by 100.

    Return ``default`` for missing or unparseable values. With ``strict``, unparseable values fail the job.
    """
    value = _parse_double(text, _parse_formatted_number(text))
    return fill_null(_raise_if_unparseable(value, text) if strict else value, default)


def parse_whole_number(
    text: Column, default: int | None = None, *, strict: bool = False
) -> Column:
    """Parse like ``parse_number`` and round half to even. Values that overflow a long count as unparseable."""
    value = _parse_bigint(text, rint(_parse_formatted_number(text)))
    return fill_null(_raise_if_unparseable(value, text) if strict else value, default)


def parse_plain_number(text: Column) -> Column:
    """Parse a plain, finite decimal string. Return null if it contains symbols or separators."""
    return _parse_double(text, _cast_or_nan(strip(text)))


def salvage_number(text: Column, default: float | None = None) -> Column:
    """Parse a number leniently by removing non-numeric characters first: ``12 USD`` becomes 12."""
    return fill_null(_parse_double(text, _parse_lenient_number(text)), default)


def salvage_whole_number(text: Column, default: int | None = None) -> Column:
    """Parse like ``salvage_number`` and truncate toward zero."""
    return fill_null(_parse_bigint(text, _parse_lenient_number(text)), default)


def parse_boolean(
    text: Column,
    true_words: Sequence[str] = TRUE_WORDS,
    false_words: Sequence[str] = FALSE_WORDS,
    default: bool | None = None,
) -> Column:
    """Parse a boolean from the lowercase word lists (ignoring input case) or a plain decimal equal to 1 or 0."""
    normalized = lower(strip(text))
    number = parse_plain_number(text)
    value = (
        when(normalized.isin(*true_words), True)
        .when(normalized.isin(*false_words), False)
        .when(number.isin(0.0, 1.0), number.cast("boolean"))
    )
    return fill_null(value, default)


def split_dimensions(text: Column) -> Column:
    """Split a value like ``10x5x2`` into a string array. Return null unless there are exactly three parts."""
    parts = split(text, "[xX]")
    return when(size(parts) == 3, parts)


def round_money(amount: Column) -> Column:
    """Round an amount to the precision at which money is stored."""
    return F.round(amount, MONEY_DECIMALS)


def sum_money(amount: Column) -> Column:
    """Sum amounts deterministically, regardless of row order. Return null if all amounts are null.

    Whole units and billionths are summed separately. Both are integers, which doubles add
    exactly, so this is as reproducible as a decimal sum but as fast as a double sum.
    """
    units = rint(amount)
    billionths = nanvl(rint((amount - units) * _BILLION), lit(0.0))
    return F.sum(units) + F.sum(billionths) / _BILLION


def amounts_differ(left: Column, right: Column) -> Column:
    """Return whether two amounts differ by more than half a cent."""
    return F.abs(round_money(left - right)) > HALF_CENT
