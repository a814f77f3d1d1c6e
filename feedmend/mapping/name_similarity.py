"""Suggest target columns for uploaded columns using name similarity alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from feedmend.operators.joins import anti_join
from feedmend.operators.numbering import get_max_id, number_rows
from feedmend.schemas import COLUMN_RULES_SCHEMA, FEEDS
from feedmend.sources.column_rules import LOAD
from feedmend.sources.scratch import checkpoint

NO_CLEAR_TARGET = "NO_CLEAR_TARGET"

# Match threshold: allow at most one edit per this many characters.
CHARACTERS_PER_EDIT = 3


def normalize_column_name(name: Column) -> Column:
    """Strip everything except ASCII letters and digits, then lowercase the result."""
    return lower(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def get_routed_column_names(profiles: DataFrame) -> DataFrame:
    """Return the distinct ``route`` and ``column_name`` pairs in routed, profiled uploads."""
    return (
        profiles.select("route", explode("header").alias("column_name"))
        .dropna()
        .distinct()
    )


def build_rules_for_targets(spark: SparkSession, targets: Sequence[str]) -> DataFrame:
    """Build rules that match custom ``table.column`` targets by column name on every route."""
    rules = [
        (LOAD, feed.entity, *[target.rpartition(".")[2]] * 2, target)
        for feed in FEEDS
        for target in targets
    ]
    return spark.createDataFrame(
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)],
        COLUMN_RULES_SCHEMA,
    )


def _nearest_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each name to its route's closest load rule, adding the edit ``distance`` and a ``near`` flag.

    Each distinct name is compared only with the few dozen names configured for its route.
    """
    candidates = rules.filter(col("kind") == LOAD).withColumn(
        "known", normalize_column_name(col("variant"))
    )
    normalized = names.withColumn("seen", normalize_column_name(col("column_name")))
    pairs = normalized.join(
        candidates.withColumnRenamed("entity", "route"), "route", "left"
    )
    max_len = greatest(length("seen"), length("known")).alias("longer")
    match = struct(
        levenshtein("seen", "known").alias("distance"),
        "rule_id",
        "field",
        "variant",
        "target",
        max_len,
    )
    best_matches = pairs.groupBy("route", "column_name").agg(F.min(match).alias("best"))
    within_threshold = col("best.distance") * CHARACTERS_PER_EDIT <= col("best.longer")
    return best_matches.select(
        "route", "column_name", "best.*", within_threshold.alias("near")
    )


def suggest_mappings(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the closest accepted name on the same route for each row of ``get_routed_column_names``.

    The target is suggested only if the match is within the edit distance threshold.
    """
    target = coalesce(when(col("near"), col("target")), lit(NO_CLEAR_TARGET)).alias(
        "target"
    )
    best_variant = col("variant").alias("best_variant")
    return _nearest_rules(names, rules).select(
        "route", "column_name", best_variant, "distance", target
    )


def suggest_column_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest load rules for unrecognized names from ``get_routed_column_names`` that fuzzy-match an accepted name.

    Once reviewed and added to the rules table, these rules make loads rename those columns instead of
    dropping them. Their IDs rank them after all existing rules.
    """
    accepted = (
        rules.filter(col("kind") == LOAD)
        .select("entity", "variant")
        .toDF("route", "column_name")
    )
    lowercase_names = names.withColumn("column_name", lower("column_name"))
    matches = _nearest_rules(
        anti_join(lowercase_names, accepted, accepted.columns), rules
    ).filter("near")
    rule_cols = {
        "kind": lit(LOAD),
        "entity": col("route"),
        "variant": col("column_name"),
    }
    suggested = checkpoint(
        matches.withColumns(rule_cols).to(COLUMN_RULES_SCHEMA).drop("rule_id")
    )
    return number_rows(
        suggested, ["entity", "variant"], "rule_id", after=get_max_id(rules, "rule_id")
    )
