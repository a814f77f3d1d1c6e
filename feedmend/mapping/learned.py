"""Predict entity types and column mappings from previously confirmed user choices.

Both tasks use a naive Bayes classifier whose model is a table of counts, so it scales to any number of
labels and tokens. All sums are exact, so predictions are deterministic. One in five uploads is held out
of training to measure accuracy; all uploads get a prediction.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    inline,
    lit,
    ln,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from feedmend.mapping.name_similarity import NO_CLEAR_TARGET, normalize_column_name
from feedmend.operators.joins import lookup, semi_join
from feedmend.operators.ranking import deduplicate_by_key
from feedmend.plans.routing import parse_declared_entity
from feedmend.schemas import CUSTOMER_FEED
from feedmend.sources.scratch import checkpoint, scratch_table
from feedmend.sources.uploads import (
    infer_file_format,
    explode_header_cells,
    profile,
    read_blocks,
)

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5
# Assumed vocabulary size for additive smoothing, which prevents zero probabilities for unseen tokens.
SMOOTHED_TOKENS = 1 << 13
SMOOTHING = 0.01
# A name yields about ten trigrams, so the other features are repeated to balance their weight.
FEATURE_WEIGHT = 3


def learn_column_mappings(uploads: DataFrame) -> DataFrame:
    """Predict the target column for every uploaded column, training on ``confirmed_mappings``.

    The features are the column name, its most frequent value shape, and the file's name and entity type.
    """
    key_cols = ["upload_id", "column_name"]
    cells = explode_header_cells(
        read_blocks(uploads.select("upload_id", "file_name", "entity_type", "content"))
    )
    shapes = cells.groupBy(
        *key_cols, "file_name", "entity_type", _value_shape(col("cell")).alias("shape")
    ).count()
    columns = deduplicate_by_key(
        shapes, key_cols, [col("shape") == "", desc("count"), "shape"]
    )
    confirmed = uploads.select("upload_id", inline("confirmed_mappings")).dropna()
    labels = confirmed.groupBy(*key_cols).agg(F.min("target").alias("label"))
    context_features = {
        "shape": col("shape"),
        "entity": lower("entity_type"),
        "file_stem": regexp_replace(lower("file_name"), r"\.[a-z]+\z|[^a-z]", ""),
    }
    features = {"name": normalize_column_name(col("column_name")), **context_features}
    tokens = concat(
        _trigrams(col("name")), *map(_weighted_feature_tokens, context_features)
    )
    examples = (
        columns.join(labels, key_cols, "left")
        .withColumns(features)
        .select(*key_cols, "label", *features)
    )
    predictions = _train_and_predict(
        "column mappings", examples, list(features), tokens, fallback=NO_CLEAR_TARGET
    )
    return predictions.select(
        *key_cols, "held_out", col("predicted").alias("predicted_target"), "confidence"
    )


def learn_entity_type(uploads: DataFrame) -> DataFrame:
    """Predict the entity type of every readable upload from its header, training on user-declared types."""
    files = _detect_headers_by_content(
        uploads.select("upload_id", "file_name", "entity_type", "content")
    )
    names = array_join(
        transform("header", lambda name: normalize_column_name(name)), "$^"
    ).alias("names")
    examples = files.select(
        "upload_id", parse_declared_entity(col("entity_type")).alias("label"), names
    )
    tokens = array_distinct(_trigrams(col("names")))
    predictions = _train_and_predict(
        "entity types", examples, ["names"], tokens, fallback=CUSTOMER_FEED.entity
    )
    return predictions.select(
        "upload_id",
        "label",
        "held_out",
        col("predicted").alias("predicted_type"),
        "confidence",
    )


def _detect_headers_by_content(uploads: DataFrame) -> DataFrame:
    """Return uploads that have columns, detecting each header from the content regardless of file extension."""
    looks_like_json = col("content").cast("string").rlike(r"^\ufeff?\s*[\[{]")
    detected_format = when(looks_like_json, "json").otherwise("csv")
    has_columns = size("header") > 0
    extension_matches = detected_format == infer_file_format(col("file_name"))
    matched = uploads.filter(extension_matches)
    mismatched = uploads.filter(~extension_matches)
    reprofiled = profile(mismatched.withColumn("file_format", detected_format))
    readable = semi_join(
        reprofiled, profile(mismatched).filter(has_columns), ["upload_id"]
    )
    return profile(matched).filter(has_columns).unionByName(readable)


def _trigrams(text: Column) -> Column:
    return regexp_extract_all(concat(lit("^"), text, lit("$")), lit("(?=(...))"), 1)


def _value_shape(cell: Column) -> Column:
    """Return a cell's character pattern, e.g. ``a_9999`` for ``ORD_0042``, or ``''`` if it is null or blank."""
    letters_masked = regexp_replace(
        trim(coalesce(cell, lit(""))), r"\p{L}[\p{L} ]*", "a"
    )
    return regexp_replace(letters_masked, "[0-8]", "9")


def _weighted_feature_tokens(clue: str) -> Column:
    return array_repeat(concat_ws(":", lit(clue), clue), FEATURE_WEIGHT)


def _train_and_predict(
    task: str, examples: DataFrame, features: list[str], tokens: Column, fallback: str
) -> DataFrame:
    """Train the classifier and add ``held_out``, ``predicted`` and ``confidence`` to each example.

    ``examples`` must contain ``upload_id``, the ``features`` columns and a nullable ``label``.
    Examples with identical features are grouped into one weighted case, which is tokenized and scored once.
    Rows with no tokens seen in training get ``fallback`` with a confidence of 0.
    """
    examples = checkpoint(
        examples.withColumn("held_out", col("upload_id") % HOLD_OUT_EVERY == 0)
    )
    case_cols = [*features, "label", "held_out"]
    case_counts = examples.groupBy(*case_cols).count()
    cases = scratch_table(
        case_counts.withColumns(
            {"tokens": tokens, "case_id": monotonically_increasing_id()}
        )
    )
    scored = lookup(cases, _predict_labels(cases), ["case_id"]).fillna(
        {"predicted": fallback, "confidence": 0.0}
    )
    predictions = scratch_table(
        scored.select(*case_cols, "count", "predicted", "confidence")
    )
    _log_accuracy(task, predictions)
    return lookup(examples, predictions, case_cols)


def _predict_labels(cases: DataFrame) -> DataFrame:
    """Return the most likely label for each case, among labels whose training data shares a token with it."""

    def fixed_point_sum(values: Column) -> Column:
        return F.sum((values * 1e9).cast("long")) / 1e9

    training = cases.filter(~col("held_out") & col("label").isNotNull())
    by_label_token = training.select(
        "label", "count", explode("tokens").alias("token")
    ).groupBy("label", "token")
    token_weights = by_label_token.agg(
        log1p(F.sum("count") / SMOOTHING).alias("evidence")
    )
    smoothed_total = F.sum(col("count") * size("tokens")) + SMOOTHING * SMOOTHED_TOKENS
    log_prior = ln(F.sum("count")).alias("prior")
    unseen_log_prob = ln(SMOOTHING / smoothed_total).alias("unseen")
    labels = training.groupBy("label").agg(log_prior, unseen_log_prob)

    tokens = cases.select(
        "case_id", size("tokens").alias("size"), explode("tokens").alias("token")
    )
    by_case_label = lookup(tokens, token_weights, ["token"], "inner").groupBy(
        "case_id", "size", "label"
    )
    scored = lookup(
        by_case_label.agg(fixed_point_sum(col("evidence")).alias("evidence")),
        labels,
        ["label"],
        "inner",
    )
    score = col("prior") + col("size") * col("unseen") + col("evidence")
    score_gaps = scored.withColumn(
        "behind", F.max(score).over(Window.partitionBy("case_id")) - score
    )
    return score_gaps.groupBy("case_id").agg(
        F.min(struct("behind", "label"))["label"].alias("predicted"),
        (1 / fixed_point_sum(exp(-col("behind")))).alias("confidence"),
    )


def _log_accuracy(task: str, cases: DataFrame) -> None:
    correct_count = when(col("predicted") == col("label"), col("count")).otherwise(0)
    correct, total = (
        cases.filter("held_out AND label IS NOT NULL")
        .agg(F.sum(correct_count), F.sum("count"))
        .first()
    )
    if total:
        log.info(
            "%s: accuracy %.1f%% on %d held-out labels",
            task,
            100 * correct / total,
            total,
        )
    else:
        log.info("%s: no held-out labels to measure the accuracy on", task)
