"""Reference model for parsing and normalizing scalar values."""

import math
import string
from datetime import datetime

import regex

PRINTABLE = set(string.printable) - set("\v\f")
DECIMAL_PATTERN = regex.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ORDER_STATUSES = (
    "DELIVERED PENDING IN_TRANSIT PROCESSING SHIPPED CANCELLED RETURNED".split()
)
MONTHS = [datetime(2000, month, 1).strftime("%B").lower() for month in range(1, 13)]


def default_if_none(value, fallback):
    return fallback if value is None else value


def only(text, allowed):
    return "".join(char for char in text or "" if char in allowed)


def extract_digits(text):
    return only(text, string.digits)


def trimmed(text, fold=str):
    return fold(text.strip()) if text and not text.isspace() else None


def cleaned(text, fold=str):
    return trimmed(text) and fold(" ".join(only(text, PRINTABLE).split()))


def upper(text):
    return cleaned(text, str.upper)


def parse_decimal(text):
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def number(text):
    value = parse_decimal(regex.sub("[$,%]", "", text or "").strip())
    return value / 100 if value is not None and "%" in text else value


def bigint_or_none(value):
    return value if -(2**63) <= value < 2**63 else None


def whole(text):
    return None if number(text) is None else bigint_or_none(round(number(text)))


def salvaged(text):
    return parse_decimal(only(text, string.digits + ".-eE"))


def salvaged_whole(text):
    return (
        None if salvaged(text) is None else bigint_or_none(math.trunc(salvaged(text)))
    )


def boolean(text):
    normalized = (text or "").strip().lower()
    boolean_lookup = dict.fromkeys(
        "true yes t y on active".split(), True
    ) | dict.fromkeys("false no f n off inactive".split(), False)
    return boolean_lookup.get(
        normalized, {1: True, 0: False}.get(parse_decimal(normalized))
    )


def _datetime_candidates(text):
    """Yield a (year, month, day, *time) tuple for each matching date format, in priority order."""
    if iso_match := regex.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?",
        text,
    ):
        yield iso_match.groups(0)
    if delimited_match := regex.fullmatch(
        r"(\d+)[-/.](\d\d?)[-/.](\d+)(?: (\d\d?):(\d\d?)(?::(\d\d?))?)?", text
    ):
        first, second, third, *time = delimited_match.groups(0)
        for year, month, day in (
            (first, second, third),
            (third, first, second),
            (third, second, first),
        ):
            if len(year) == 4 and len(month) <= 2 and len(day) <= 2:
                yield year, month, day, *time
    if compact_match := regex.fullmatch(
        r"(\d{4})(\d\d)(\d\d)(?:(\d\d)(\d\d)(\d\d))?", text
    ):
        yield compact_match.groups(0)
    for month, name in enumerate(MONTHS, start=1):
        month_regex = f"(?:{name}|{name[:3]})"
        if name_match := regex.fullmatch(
            rf"(?|{month_regex} (\d\d?),|(\d\d?) {month_regex}) (\d{{4}})", text.lower()
        ):
            yield name_match[2], month, name_match[1]


def timestamp(text):
    for candidate in _datetime_candidates((text or "").strip()):
        try:
            return datetime(*map(int, candidate))
        except ValueError:
            continue
    return None


def day(text):
    parsed = timestamp(text)
    return parsed and parsed.date()


def _replace_separator(text, separator, also_stays=lambda suffix: False):
    def should_keep_separator(suffix):
        return suffix.lower() in ("jr", "sr") or also_stays(suffix)

    return "".join(
        " " if char == separator and not should_keep_separator(text[i + 1 :]) else char
        for i, char in enumerate(text)
    )


def _capitalize_name_word(word):
    prefix, rest = regex.fullmatch(r"(?i)(mc|mac|o'|)(.*)", word).groups()
    period = "." * (word.lower() in "jr sr ii iii iv md phd dds".split())
    return prefix.capitalize() + rest.capitalize() + period


def display_name(text):
    words = [
        word if "@" not in word[:-1] else word.partition("@")[0]
        for word in (text or "").split()
    ]
    *leading, last = [word for word in words if word] or [""]
    stem = last.rstrip(string.digits)
    if only(stem[-1:], string.ascii_letters) and not (
        leading and set(last.upper()) <= set("IVX" + string.digits)
    ):
        last = stem
    text = _replace_separator(" ".join([*leading, last]).replace("_", " "), "-")
    text = _replace_separator(
        text, ".", also_stays=lambda suffix: suffix[:1] in ("", " ")
    )
    name = " ".join(map(_capitalize_name_word, text.split()))
    return name if len(name) >= 2 else "UNKNOWN"


def phone(text):
    digits = extract_digits(text)
    country_prefix = (
        {"": "", "1": "+1 "}.get(digits[:-10]) if len(digits) >= 10 else None
    )
    return (
        None
        if country_prefix is None
        else f"{country_prefix}({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"
    )


def postal_code(text):
    digits = extract_digits(text)
    return {5: digits, 9: f"{digits[:5]}-{digits[5:]}"}.get(len(digits))


def salvaged_postal_code(text):
    code = trimmed(text)
    return (
        code[:5]
        if code and regex.fullmatch(r"(?s)[0-9]{5}(-[0-9]{4}|\..*)", code)
        else code
    )


def allowed_or_unknown(word, allowed):
    return word if word in allowed else "UNKNOWN"


def order_status(text):
    return allowed_or_unknown(trimmed(text, str.upper), ORDER_STATUSES)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
