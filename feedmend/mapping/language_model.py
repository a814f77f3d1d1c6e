"""Map upload headers to the unified schema with a hosted language model.

The model receives column names, never cell values. Headers are deduplicated across files before being sent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    map_keys,
    max_by,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from feedmend.mapping.model_client import (
    ChatCompletionsModel,
    Model,
    RetryPolicy,
    answer_prompts,
)
from feedmend.mapping.name_similarity import (
    NO_CLEAR_TARGET,
    get_routed_column_names,
    suggest_mappings,
)
from feedmend.operators.joins import lookup
from feedmend.schemas import (
    SOURCE_FILE_COLUMN,
    UNIFIED_TABLE_SCHEMAS,
    get_business_columns,
)
from feedmend.sources.scratch import checkpoint

TARGETS = tuple(
    f"{table}.{column}"
    for table, schema in UNIFIED_TABLE_SCHEMAS.items()
    for column in get_business_columns(schema)
    if column != SOURCE_FILE_COLUMN
)

_PROMPT_TEMPLATE = f"""\
A retailer loads files into tables with these columns: %s.
Say which of them each column of the file below feeds, or {NO_CLEAR_TARGET} if none does.
Answer with one JSON object that has the file's column names as its keys.
The file: """
_SETTING_TEMPLATE = "spark.feedmend.model.{}"
_PARALLEL_REQUESTS = 4

_JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
# Matches a JSON object with at least one key and at most one level of nested objects.
_JSON_OBJECT = (
    rf'\{{\s*+(?=")(?:{_JSON_STRING}|[^"{{}}]|\{{(?:{_JSON_STRING}|[^"{{}}])*+\}})*+\}}'
)


def get_model_config(spark: SparkSession) -> dict:
    """Build the arguments for ``infer_mappings_with_model`` from the ``spark.feedmend.model.*`` settings.

    Reads ``url``, ``name`` and ``parallelRequests``. The model is ``None`` if no URL is set.
    """
    url, parallel_requests = (
        spark.conf.get(_SETTING_TEMPLATE.format(name), None)
        for name in ("url", "parallelRequests")
    )
    model = (
        ChatCompletionsModel(url, spark.conf.get(_SETTING_TEMPLATE.format("name")))
        if url
        else None
    )
    return {
        "model": model,
        "parallel_requests": int(parallel_requests or _PARALLEL_REQUESTS),
    }


def infer_mappings_with_model(
    profiles: DataFrame,
    rules: DataFrame,
    model: Model | None,
    parallel_requests: int = _PARALLEL_REQUESTS,
    patience: RetryPolicy = RetryPolicy(),
    targets: Sequence[str] = TARGETS,
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Map each column of each distinct header in the routed upload profiles to one of ``targets``.

    If ``model`` is ``None``, uses the latest usable ``recorded`` response for each header. Falls back to name
    similarity when the response is missing or has no valid target. ``decided_by`` records the method used,
    and ``problem`` gives the reason for a fallback.
    """
    headers = (
        profiles.filter(size("header") > 0)
        .groupBy("route", "header")
        .agg(count("*").alias("upload_count"))
    )
    responses = (
        _query_model(headers, model, targets, parallel_requests, patience)
        if model
        else _lookup_recorded_answers(headers, recorded)
    )
    # Checkpoint so that downstream stages and their retries do not call the model again.
    responses = checkpoint(
        responses.withColumn("header_id", sha2(to_json(struct("route", "header")), 256))
    )
    columns = responses.select(
        "*", posexplode("header").alias("column_no", "column_name")
    )
    suggestions = suggest_mappings(get_routed_column_names(responses), rules).select(
        "route", "column_name", "target"
    )
    predicted_target = col("answers")[col("column_name")]
    response_source = "language_model" if model else "recorded_reply"
    is_valid = predicted_target.isin(*targets, NO_CLEAR_TARGET).eqNullSafe(True)
    return lookup(columns, suggestions, ["route", "column_name"]).select(
        "header_id",
        "route",
        "upload_count",
        "column_no",
        "column_name",
        when(is_valid, predicted_target)
        .otherwise(coalesce("target", lit(NO_CLEAR_TARGET)))
        .alias("target"),
        when(is_valid, response_source)
        .otherwise("name_similarity")
        .alias("decided_by"),
        when(
            ~is_valid, coalesce("problem", lit("The reply names no known target"))
        ).alias("problem"),
    )


def _parse_answers() -> Column:
    """Extract the first JSON object in ``reply`` that has a ``header`` column as a key, ignoring surrounding text."""
    matches = regexp_extract_all("reply", lit(_JSON_OBJECT), 0)
    objects = transform(matches, lambda text: from_json(text, "map<string,string>"))
    return get(
        F.filter(objects, lambda mapping: arrays_overlap(map_keys(mapping), "header")),
        0,
    )


def _query_model(
    headers: DataFrame,
    model: Model,
    targets: Sequence[str],
    num_partitions: int,
    patience: RetryPolicy,
) -> DataFrame:
    header_json = to_json(
        struct(col("route").alias("kind"), col("header").alias("columns"))
    )
    prompts = headers.withColumn(
        "prompt", concat(lit(_PROMPT_TEMPLATE % ", ".join(targets)), header_json)
    )
    schema = (
        StructType(list(headers.schema)).add("reply", "string").add("problem", "string")
    )
    send_prompts = partial(answer_prompts, model=model, patience=patience)
    responses = prompts.repartition(num_partitions, "header").mapInArrow(
        send_prompts, schema
    )
    return responses.withColumn("answers", _parse_answers()).drop("reply")


def _lookup_recorded_answers(
    headers: DataFrame, recorded: DataFrame | None
) -> DataFrame:
    if recorded is None:
        headers = headers.withColumn("answers", lit(None).cast("map<string,string>"))
    else:
        valid_responses = recorded.select(
            "reply_id", "header", _parse_answers().alias("answers")
        ).filter(col("answers").isNotNull())
        latest_responses = valid_responses.groupBy("header").agg(
            max_by("answers", "reply_id").alias("answers")
        )
        headers = lookup(headers, latest_responses, ["header"])
    return headers.withColumn(
        "problem", when(col("answers").isNull(), "No model is configured")
    )
