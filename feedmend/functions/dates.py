"""Multi-format date parsing, independent of the session time zone and the current time.

Strings are normalized to ``year-month-day hour:minute:second`` and cast once. This is far cheaper than
trying each datetime format in turn, where every failed attempt throws an exception.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    day,
    find_in_set,
    lit,
    lower,
    month,
    regexp_extract,
    regexp_replace,
    when,
    year,
)

from feedmend.functions.text import SPACE

MONTH_NAMES = "january february march april may june july august september october november december".split()

# Numeric date formats in priority order. Groups are named Y, m, d, H, M and S, as in strftime.
_TIME = r"(?: (?<H>\d\d?):(?<M>\d\d?)(?::(?<S>\d\d?))?)?"
_NUMERIC_DATE_PATTERNS = (
    r"(?<Y>\d{4})-(?<m>\d\d)-(?<d>\d\d)T(?<H>\d\d):(?<M>\d\d)(?::(?<S>\d\d)(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?",
    r"(?<Y>\d{4})[-/.](?<m>\d\d?)[-/.](?<d>\d\d?)" + _TIME,
    r"(?<m>0?[1-9]|1[0-2])[-/.](?<d>\d\d?)[-/.](?<Y>\d{4})" + _TIME,
    r"(?<d>\d\d?)[-/.](?<m>\d\d?)[-/.](?<Y>\d{4})" + _TIME,
    r"(?<Y>\d{4})(?<m>\d\d)(?<d>\d\d)(?:(?<H>\d\d)(?<M>\d\d)(?<S>\d\d))?",
)


def _build_full_match_pattern(*patterns: str) -> str:
    """Build a regex that fully matches any of ``patterns``, allowing surrounding whitespace and rejecting year 0."""
    alternatives = "|".join(patterns).replace(r"\d{4}", r"(?!0000)\d{4}")
    return rf"^{SPACE}*+(?:{alternatives}){SPACE}*+\z"


def _build_rewrite_rule(patterns: tuple[str, ...]) -> tuple[str, str]:
    """Combine ``patterns`` into one regex and replacement. Groups in unmatched alternatives expand to empty strings."""
    combined_pattern = _build_full_match_pattern(*patterns)
    backreferences = dict.fromkeys("YmdHMS", "")
    for group_index, field in enumerate(
        re.findall(r"\?<(\w)>", combined_pattern), start=1
    ):
        backreferences[field] += f"${group_index}"
    return re.sub(r"\?<\w>", "", combined_pattern), "{Y}-{m}-{d} {H}:{M}:{S}".format(
        **backreferences
    )


_CASTABLE_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_NUMERIC, _REORDERED = _build_rewrite_rule(_NUMERIC_DATE_PATTERNS)
_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
_MONTH_PATTERN = f"(?i:{'|'.join(MONTH_NAMES + _MONTH_ABBREVIATIONS)})"
_TEXTUAL_DATE_PATTERN = _build_full_match_pattern(
    _MONTH_PATTERN + r" \d\d?, \d{4}", r"\d\d? " + _MONTH_PATTERN + r" \d{4}"
)


def _textual_date_to_numeric(text: Column) -> Column:
    month_abbr = lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    return concat_ws(
        "-",
        regexp_extract(text, r"\d{4}", 0),
        find_in_set(month_abbr, lit(",".join(_MONTH_ABBREVIATIONS))),
        regexp_extract(text, r"\d+", 0),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz`` with second precision, returning null for invalid dates.

    ISO 8601 offsets are ignored, keeping the local time. Dates like ``03/04/2023`` are parsed month first,
    or day first if the first field is not a valid month. Digits without separators, ``March 4, 2023`` and
    ``4 Mar 2023`` are supported; two-digit years are not.
    """
    normalized = btrim(regexp_replace(text, _NUMERIC, _REORDERED), lit(" :"))
    return (
        when(text.rlike(_CASTABLE_DATE_PATTERN), text)
        .when(text.rlike(_NUMERIC), normalized)
        .when(text.rlike(_TEXTUAL_DATE_PATTERN), _textual_date_to_numeric(text))
        .try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a string with ``parse_timestamp`` and return the date part."""
    return parse_timestamp(text).cast("date")


def calculate_age(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``. A 29 February birthday is not yet reached on 28 February."""
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("long")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a second-precision ``timestamp_ntz`` literal, avoiding the time zone conversion ``lit`` would apply."""
    return lit(timestamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
