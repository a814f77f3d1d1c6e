"""Bootstrapped scoring of a bipartite graph of context patterns and instances, using only built-in Spark functions.

A pattern is the unigram or bigram before a mention, or the bigram after it. Patterns and instances are
scored alternately, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence comes from the
instances it matches, and an instance's confidence comes from its patterns. Every occurrence of a pattern
next to ordinary text counts as negative evidence, which filters out generic patterns like "the _".

Every step is an aggregation or a lookup join, so very frequent patterns and instances are safe.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    inline,
    inline_outer,
    lit,
    product,
    size,
    struct,
    when,
    xxhash64,
)

from feedmend.llm.frames import materialize, apply_bloom_filter
from feedmend.operators.joins import lookup, semi_join

# Phrases that typically precede a personal identifier or credential. They are trusted from the first iteration.
CUES = (
    "password",
    "passwd",
    "token",
    "secret",
    "api key",
    "username",
    "passport",
    "ssn",
    "iban",
)
CUE_CONFIDENCE = 0.9
# Weight of an unknown instance as negative evidence for a pattern; ordinary text has weight 1.
UNKNOWN_WEIGHT = 0.25

_PATTERN_KEY = ("precedes", "phrase")


@dataclass(frozen=True)
class Bootstrapping:
    """Settings that control how far bootstrapping expands from the seeds.

    A pattern is trusted once it matches ``min_instances`` distinct known instances and reaches
    ``min_confidence``. An instance becomes known if at least ``min_trusted_share`` of its pattern
    occurrences are trusted, so a common number that follows "password" once is not flagged everywhere.
    ``cues`` are phrases of one or two lowercase words.
    """

    iterations: int = 3
    min_confidence: float = 0.5
    min_instances: int = 3
    min_trusted_share: float = 0.05
    cues: tuple[str, ...] = CUES

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("Bootstrapping needs at least one iteration")


def extract_context_patterns(words_before: Column, words_after: Column) -> Column:
    """Return a mention's context patterns as an array of structs with a ``precedes`` flag and a ``phrase`` hash."""

    def build_pattern(words: Column, *positions: int) -> Column:
        phrase_hash = xxhash64(*(element_at(words, position) for position in positions))
        pattern = struct(
            lit(positions[0] < 0).alias("precedes"), phrase_hash.alias("phrase")
        )
        return when(size(words) >= len(positions), pattern)

    patterns = (
        build_pattern(words_before, -1),
        build_pattern(words_before, -2, -1),
        build_pattern(words_after, 1, 2),
    )
    return array_compact(array(*patterns))


def discover_mentions(
    mentions: DataFrame, corpus: DataFrame, settings: Bootstrapping
) -> DataFrame:
    """Return the non-seed mentions that match a trusted pattern or a known instance.

    ``mentions`` must have ``instance``, ``is_seed`` and ``patterns``; ``corpus`` holds the ``words`` of every text.
    """
    mention_patterns = mentions.select("*", inline("patterns"))
    edges = materialize(
        mention_patterns.groupBy(*_PATTERN_KEY, "instance", "is_seed").agg(
            count("*").alias("mentions")
        )
    )
    pattern_stats = materialize(_compute_pattern_statistics(edges, corpus, settings))
    known = (
        edges.filter("is_seed").select("instance", lit(1.0).alias("belief")).distinct()
    )
    for _ in range(settings.iterations):
        trusted_patterns = materialize(
            _select_trusted_patterns(edges, pattern_stats, known, settings)
        )
        known = _select_known_instances(edges, trusted_patterns, settings)
    pattern_matches = semi_join(
        mention_patterns, trusted_patterns, _PATTERN_KEY
    ).select(mentions.columns)
    return (
        pattern_matches.unionByName(semi_join(mentions, known, ["instance"]))
        .filter(~col("is_seed"))
        .distinct()
    )


def _compute_pattern_statistics(
    edges: DataFrame, corpus: DataFrame, settings: Bootstrapping
) -> DataFrame:
    """Count each candidate pattern's distinct ``instances`` and its occurrences without a mention (``plain_uses``)."""
    cue_hashes = [xxhash64(*map(lit, cue.split())) for cue in settings.cues]
    pattern_counts = edges.groupBy(*_PATTERN_KEY).agg(
        count("*").alias("instances"), F.sum("mentions").alias("mentions")
    )
    flagged_patterns = pattern_counts.withColumn(
        "is_cue", col("precedes") & col("phrase").isin(cue_hashes)
    )
    candidates = flagged_patterns.filter(
        col("is_cue") | (col("instances") >= settings.min_instances)
    )

    bigrams = arrays_zip("words", F.slice("words", 2, array_size("words")))
    word_pairs = corpus.select(inline_outer(bigrams).alias("word", "next_word"))
    next_word = coalesce("next_word", lit(""))
    phrases = word_pairs.select(
        explode(array(xxhash64("word"), xxhash64("word", next_word))).alias("phrase")
    )
    phrase_counts = (
        apply_bloom_filter(phrases, candidates, "phrase")
        .groupBy("phrase")
        .agg(count("*").alias("uses"))
    )
    plain_uses = greatest(col("uses") - col("mentions"), lit(0))
    return lookup(candidates, phrase_counts, ["phrase"]).select(
        *_PATTERN_KEY, "is_cue", "instances", plain_uses.alias("plain_uses")
    )


def _select_trusted_patterns(
    edges: DataFrame,
    pattern_stats: DataFrame,
    known: DataFrame,
    settings: Bootstrapping,
) -> DataFrame:
    known_by_pattern = lookup(edges, known, ["instance"], "inner").groupBy(
        *_PATTERN_KEY
    )
    evidence = lookup(
        pattern_stats,
        known_by_pattern.agg(
            count("*").alias("known"), F.sum("belief").alias("support")
        ),
        _PATTERN_KEY,
    )
    negative_evidence = col("plain_uses") + UNKNOWN_WEIGHT * (
        col("instances") - col("known")
    )
    learned_confidence = when(
        col("known") >= settings.min_instances,
        col("support") / (col("known") + negative_evidence + 1),
    )
    # Round so that floating-point summation order cannot change the outcome at the threshold.
    confidence = F.round(
        greatest(learned_confidence, when(col("is_cue"), CUE_CONFIDENCE)), 9
    )
    return evidence.select(*_PATTERN_KEY, confidence.alias("confidence")).filter(
        confidence >= settings.min_confidence
    )


def _select_known_instances(
    edges: DataFrame, trusted_patterns: DataFrame, settings: Bootstrapping
) -> DataFrame:
    """Return the known instances, scored by a noisy-OR of their trusted patterns' confidences. Seeds score 1."""
    edges_by_instance = lookup(edges, trusted_patterns, _PATTERN_KEY).groupBy(
        "instance"
    )
    instance_stats = edges_by_instance.agg(
        bool_or("is_seed").alias("is_seed"),
        product(1 - col("confidence")).alias("doubt"),
        (
            F.sum(when(col("confidence").isNotNull(), col("mentions")))
            / F.sum("mentions")
        ).alias("trusted_share"),
    )
    known = instance_stats.filter(
        col("is_seed") | (col("trusted_share") >= settings.min_trusted_share)
    )
    return known.select(
        "instance",
        when(col("is_seed"), 1.0).otherwise(1 - col("doubt")).alias("belief"),
    )
