"""Detect and mask PII by bootstrapped contextual extraction, using only built-in Spark functions.

Emails, IP addresses, card numbers and phone numbers are detected by regex rules and serve as seeds.
Their surrounding words become context patterns, and ``feedmend.llm.bootstrapping`` selects the patterns
that reliably detect identifiers no rule covers, such as handles and account numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    get,
    inline,
    isnotnull,
    last,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from feedmend.llm.bootstrapping import (
    Bootstrapping,
    discover_mentions,
    extract_context_patterns,
)
from feedmend.llm.frames import materialize, restore_columns, stash_columns
from feedmend.operators.joins import lookup

DISCOVERED_KIND = "identifier"
# Number of characters on each side of a mention to search for context words.
CONTEXT_CHARACTERS = 80

_DOCUMENT_KEY = ("doc_id", "text_hash")
# Every rule below requires one of these characters, so texts without them can be skipped.
_PREFILTER_PATTERN = "[0-9_@]"


class PiiRule(NamedTuple):
    """A regular expression and a validator for its matches."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear in time
# and avoid stack overflows on very long runs of letters or digits.
_MAILBOX = "[A-Za-z0-9._%+-]"
_TOKEN = r"[\p{L}0-9_@./+-]"
PII_RULES = {
    "email": PiiRule(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": PiiRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
        ),
    ),
    "card": PiiRule(r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": PiiRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    DISCOVERED_KIND: PiiRule(
        rf"(?<!{_TOKEN})(?={_TOKEN}*{_PREFILTER_PATTERN}){_TOKEN}*[\p{{L}}0-9](?:\x20[0-9]++(?![\p{{L}}_@]|[./+-]\w))*+",
        lambda value: length(value) >= 5,
    ),
}
SEED_KINDS = tuple(kind for kind in PII_RULES if kind != DISCOVERED_KIND)


def find_personal_data(
    documents: DataFrame, bootstrapping: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Add ``spans`` to rows with ``doc_id`` and ``text``: the ``kind``, ``start`` and ``end`` of each PII match.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by kind, in
    ``PII_RULES`` order, and then by start. Matches of each kind are leftmost and non-overlapping, and
    those that fail validation are dropped. Seeds of different kinds may overlap, but a discovered
    identifier never overlaps another span.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows get identical
    spans, and ``doc_id`` may be null. Other columns are preserved, except that an existing ``spans``
    column is overwritten. Empty input produces empty output.
    """
    return restore_columns(
        _with_spans(documents, bootstrapping), documents, spans=col("spans")
    )


def mask_personal_data(
    documents: DataFrame, bootstrapping: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Replace each span ``find_personal_data`` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, preferring the longest on ties.
    Null text stays null, and all other columns are unchanged.
    """
    spans = col("ordered")
    utf32_text = col("wide")

    def slice_text(start: Column, end: Column) -> Column:
        # UTF-32 can be sliced without scanning from the start. Prepend a BOM so one in the text is not stripped.
        chunk = substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return decode(concat(unhex(lit("0000FEFF")), chunk), "UTF-32")

    def mask_with_trailing_text(span: Column, index: Column) -> Column:
        gap_end = coalesce(get(spans, index + 1)["start"], "length")
        return concat(
            lit("["), upper(span["kind"]), lit("]"), slice_text(span["end"], gap_end)
        )

    df = _with_spans(documents, bootstrapping, _merge_overlapping_spans)
    has_spans = size("spans") > 0
    staged = df.withColumns(
        {
            "ordered": array_sort(
                "spans", lambda left, right: left["start"] - right["start"]
            ),
            "wide": when(has_spans, encode(make_valid_utf8("text"), "UTF-32")),
            "length": length("text"),
        }
    )
    prefix = slice_text(lit(0), least(get(spans, 0)["start"], "length"))
    masked = concat_ws("", prefix, transform(spans, mask_with_trailing_text))
    return restore_columns(
        staged, documents, text=when(has_spans, masked).otherwise(col("text"))
    )


def _with_spans(
    documents: DataFrame,
    bootstrapping: Bootstrapping,
    postprocess: Callable[[DataFrame], DataFrame] = lambda spans: spans,
) -> DataFrame:
    """Add the ``spans`` column. Texts that do not match the prefilter bypass the join."""
    df = stash_columns(documents, doc_id="doc_id", text="text").withColumn(
        "text_hash", xxhash64("text")
    )
    is_candidate = coalesce(col("text").rlike(_PREFILTER_PATTERN), lit(False))
    mentions = materialize(_extract_mentions(df.filter(is_candidate)))
    discovered = discover_mentions(
        mentions,
        df.select(_extract_plain_words(col("text")).alias("words")),
        bootstrapping,
    )
    detected = (
        mentions.filter("is_seed")
        .unionByName(discovered)
        .select(*_DOCUMENT_KEY, "kind", "start", "end")
    )

    kind_rank = array_position(lit(list(PII_RULES)), col("kind"))
    ranked_span = struct(kind_rank, struct("kind", "start", "end").alias("span"))
    spans = (
        postprocess(detected)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(ranked_span))["span"].alias("spans"))
    )
    joined = lookup(df.filter(is_candidate), spans, _DOCUMENT_KEY).unionByName(
        df.filter(~is_candidate), True
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _extract_plain_words(text: Column) -> Column:
    """Extract lowercased alphabetic words, excluding those inside identifier-like tokens."""
    plain_text = when(
        text.rlike(_PREFILTER_PATTERN),
        regexp_replace(text, PII_RULES[DISCOVERED_KIND].pattern, " "),
    ).otherwise(text)
    return regexp_extract_all(lower(plain_text), lit(r"\p{L}+"), 0)


def _find_matches(texts: DataFrame) -> DataFrame:
    """Find all matches of every rule, computing offsets from a running sum of match and gap lengths."""
    rule_results = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(rule.pattern), 0).alias("values"),
            split("text", rule.pattern).alias("gaps"),
        )
        for kind, rule in PII_RULES.items()
    )

    def build_match_struct(value: Column, index: Column) -> Column:
        return struct(
            index.alias("match_no"),
            value.alias("value"),
            (length(get("gaps", index)) + length(value)).alias("advance"),
            F.right(get("gaps", index), lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(get("gaps", index + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    matches_by_kind = texts.select(*_DOCUMENT_KEY, inline(array(*rule_results)))
    matches = matches_by_kind.select(
        *_DOCUMENT_KEY, "kind", inline(transform("values", build_match_struct))
    ).distinct()
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*_DOCUMENT_KEY, "kind").orderBy("match_no"))
        .cast("int")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return valid seeds and the candidate identifiers that overlap no seed, with their context ``patterns``."""
    checks = (
        when(col("kind") == kind, rule.is_valid(col("value")))
        for kind, rule in PII_RULES.items()
    )
    valid_matches = _find_matches(texts).filter(coalesce(*checks))
    mentions = valid_matches.select(
        *_DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        (col("kind") != DISCOVERED_KIND).alias("is_seed"),
        xxhash64(lower("value")).alias("instance"),
        extract_context_patterns(
            _extract_plain_words(col("before")), _extract_plain_words(col("after"))
        ).alias("patterns"),
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY)
    is_seed = col("is_seed")
    overlaps_prev_seed = F.max(when(is_seed, col("end"))).over(
        doc_window.orderBy("start")
    ) > col("start")
    overlaps_next_seed = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    ) < col("end")
    overlaps_seed = coalesce(
        ~is_seed & (overlaps_prev_seed | overlaps_next_seed), lit(False)
    )
    return (
        mentions.withColumn("covered", overlaps_seed)
        .filter(~col("covered"))
        .drop("covered")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        "start", desc("end"), "kind"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") >= prev_max_end, lit(True))
    )
    first_span = last(
        when(col("opens"), struct("kind", "start")), ignorenulls=True
    ).over(doc_window)
    merged = (
        flagged.withColumn("opener", first_span)
        .groupBy(*_DOCUMENT_KEY, "opener")
        .agg(F.max("end").alias("end"))
    )
    return merged.select(*_DOCUMENT_KEY, "opener.*", "end")
