"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Each signal is summarised per language and source in a DDSketch (Masson, Rim and Lee, VLDB 2019): a
histogram over logarithmic buckets whose quantiles have bounded relative error. Sketches merge by
summing counts, so skewed sources are pre-aggregated before the shuffle, the result is independent of
row order, and finer sketches can be rolled up by language or across crawls.

A document is rejected if a signal lies far outside the quartiles of its peer group. A fixed percentile
cutoff would instead reject the same fraction of every source, even a clean one.
"""

import functools
import math
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    map_from_entries,
    md5,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from feedmend.llm.frames import materialize, restore_columns, stash_columns
from feedmend.operators.joins import lookup

PEER_GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The base rules apply to every language and source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Ratio between adjacent sketch buckets. Values below SMALLEST_VALUE share one bucket.
BUCKET_RATIO = 1.02
SMALLEST_VALUE = 1e-4

# In Java regex, this matches anything except a space and the characters from tab to carriage return.
_WORD_CHARACTER = r"\S"
_OTHER_WHITESPACE = "\t\n\x0b\x0c\r"


class Signal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a floor on the interquartile range for low-variance peer groups."""

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "symbol_share": Signal("n_symbols", "word_chars", 0.01),
    "capital_share": Signal("n_capitals", "word_chars", 0.04),
    "non_letter_share": Signal("n_non_letters", "word_chars", 0.04),
    "duplicate_line_share": Signal("dup_line_chars", "line_chars", 0.05),
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
}


def evaluate_quality(
    documents: DataFrame, tolerance: float = 4.0, min_peers: int = 30
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept`` to each document.

    The input must have ``text``, ``lang`` and ``source`` columns.

    A signal fails if it lies more than ``tolerance`` interquartile ranges outside the quartiles of the
    document's peers. Ratios are noisier for short texts, so the tolerance widens below the median length.
    Peers are documents with the same language and source that pass the base rules. Groups with fewer
    than ``min_peers`` fall back to the language, and then to the whole corpus.

    Null or empty text has no words and fails the base rules. Long text is never truncated. A null
    language or source forms its own group. A value exactly on a threshold passes. Duplicate rows are
    counted separately and get identical results. Other columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    output_columns = (*COUNT_COLUMNS, "base_failed", "kept", "failed_rules")
    evaluated = _apply_quality_rules(
        stash_columns(documents, text="text", lang="lang", source="source"),
        tolerance,
        min_peers,
    )
    return restore_columns(
        evaluated, documents, **{name: col(name) for name in output_columns}
    )


def filter_quality(
    documents: DataFrame, tolerance: float = 4.0, min_peers: int = 30
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with only their original columns."""
    evaluated = _apply_quality_rules(
        stash_columns(documents, text="text", lang="lang", source="source"),
        tolerance,
        min_peers,
    )
    return restore_columns(evaluated.filter("kept"), documents)


def _apply_quality_rules(df: DataFrame, tolerance: float, min_peers: int) -> DataFrame:
    """Compute metrics once, evaluate the rules, and join the results back on text digest and peer group."""
    keyed = df.withColumn("digest", unhex(md5(coalesce("text", lit("")))))
    metrics = materialize(
        compute_text_metrics(keyed.select("digest", "text", *PEER_GROUP_COLUMNS))
    )
    quartiles = materialize(
        compute_peer_quartiles(materialize(sketch(metrics)), min_peers)
    )
    failed_rules = array_compact(
        array(*(when(_is_outlier(name, tolerance), name) for name in SIGNALS))
    )
    results = (
        lookup(metrics.distinct(), quartiles, PEER_GROUP_COLUMNS)
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
    return lookup(keyed, results, ["digest", *PEER_GROUP_COLUMNS], "inner")


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the counts used by the quality rules and a ``base_failed`` flag."""
    text = coalesce("text", lit(""))
    tokenized = df.withColumns(
        {
            "words": _words(text),
            "unusual": regexp_replace(text, r"[\p{Ll} ]+", ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ),
        }
    ).withColumn("distinct_lines", array_distinct("lines"))
    counts = {
        "n_words": size("words"),
        "word_chars": _count_characters("words"),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"[^\p{L}\s\p{M}]")),
        "n_dup_lines": size("lines") - size("distinct_lines"),
        "line_chars": _count_characters("lines"),
        "dup_line_chars": _count_characters("lines")
        - _count_characters("distinct_lines"),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
    }
    other_columns = df.drop("text").columns
    metrics = _with_repeat_starts(tokenized).select(
        *other_columns,
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return metrics.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def _words(text: Column) -> Column:
    """Split text into words. Whitespace is first replaced with spaces, as a single-character split avoids a regex."""
    for whitespace in _OTHER_WHITESPACE:
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _count_characters(array_column: str) -> Column:
    return length(concat_ws("", array_column))


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start indices of repeated n-grams in ``words``, or null if there are none.

    Each step gets its own column because an expression inside a lambda is re-evaluated per element.
    """
    ngrams = col("windows")
    sorted_ngrams = col("ordered")

    def hash_elements(values: Column) -> Column:
        return transform(values, lambda value: xxhash64(value))

    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            get(sorted_ngrams, index - 1)["window"],
            get(sorted_ngrams, index + 1)["window"],
        )

    ngram_count = greatest(size("word_hashes") - REPEAT_WINDOW + 1, lit(0))
    shifted = (
        F.slice("word_hashes", 1 + offset, ngram_count)
        for offset in range(REPEAT_WINDOW)
    )
    entries = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    return (
        df.withColumn("word_hashes", hash_elements(col("words")))
        .withColumn("windows", hash_elements(arrays_zip(*shifted)))
        .withColumn(
            "ordered",
            when(size(array_distinct(ngrams)) < size(ngrams), sort_array(entries)),
        )
        .withColumn(
            "repeat_starts", sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        )
    )


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return coalesce(
        aggregate(covered_counts, lit(0), lambda acc, count: acc + count), lit(0)
    )


def _value(signal_name: str) -> Column:
    return try_divide(SIGNALS[signal_name].part, SIGNALS[signal_name].whole)


def sketch(metrics: DataFrame) -> DataFrame:
    """Count the ``documents`` that pass the base rules by peer group, ``signal`` and ``bucket``."""
    values = {
        "n_words": col("n_words").cast("double"),
        **{name: _value(name) for name in SIGNALS},
    }
    wide = metrics.filter(~col("base_failed")).select(
        *PEER_GROUP_COLUMNS, *(value.alias(name) for name, value in values.items())
    )
    bucket = ceil(ln(greatest("value", lit(SMALLEST_VALUE))) / math.log(BUCKET_RATIO))
    buckets = wide.unpivot(list(PEER_GROUP_COLUMNS), None, "signal", "value").groupBy(
        *PEER_GROUP_COLUMNS, "signal", bucket.alias("bucket")
    )
    return buckets.agg(F.count("*").alias("documents"))


def merge_sketches(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Merge finer-grained or per-batch sketches into one sketch per group and signal."""
    return sketches.groupBy(*group_columns, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def compute_peer_quartiles(sketches: DataFrame, min_peers: int) -> DataFrame:
    """Compute each signal's ``quartiles`` per language and source, using the most specific group with enough peers."""
    by_source, by_language, overall = (
        _compute_quartiles(sketches, *PEER_GROUP_COLUMNS[:depth]) for depth in (2, 1, 0)
    )
    by_language = by_language.filter(col("peers") >= min_peers).select(
        "lang", "signal", col("found").alias("language")
    )
    overall = overall.select("signal", col("found").alias("corpus"))
    quartiles = coalesce(
        when(col("peers") >= min_peers, col("found")), "language", "corpus"
    )
    joined = lookup(
        lookup(by_source, by_language, ["lang", "signal"]), overall, ["signal"]
    )
    return joined.groupBy(*PEER_GROUP_COLUMNS).agg(
        map_from_entries(collect_list(struct("signal", quartiles))).alias("quartiles")
    )


def _compute_quartiles(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Estimate quartiles per group and signal. Each window partition holds one sketch, under 2,000 buckets."""
    sketch_window = Window.partitionBy(*group_columns, "signal")
    cumulative_share = F.sum("documents").over(sketch_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(sketch_window)
    midpoint = F.pow(lit(BUCKET_RATIO), col("bucket") - 0.5)
    quantiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    estimates = (
        F.min(when(col("reached") >= quantile, midpoint)).alias(name)
        for name, quantile in quantiles.items()
    )
    cdf = merge_sketches(sketches, *group_columns).withColumn(
        "reached", cumulative_share
    )
    return cdf.groupBy(*group_columns, "signal").agg(
        F.sum("documents").alias("peers"), struct(*estimates).alias("found")
    )


def _is_outlier(signal_name: str, tolerance: float) -> Column:
    signal = SIGNALS[signal_name]
    quartiles = col("quartiles")[signal_name]
    value = _value(signal_name)
    length_factor = greatest(
        try_divide(col("quartiles")["n_words"]["median"], "n_words"), lit(1.0)
    )
    margin = (
        tolerance
        * greatest(quartiles["upper"] - quartiles["lower"], lit(signal.least_spread))
        * sqrt(length_factor)
    )
    conditions = [value > quartiles["upper"] + margin] + [
        value < quartiles["lower"] - margin
    ] * signal.two_sided
    return functools.reduce(operator.or_, conditions)
