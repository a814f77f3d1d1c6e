"""Route uploads to feeds, validate their headers, and map their columns to the feed schema.

Accepted column names come from a table of column rules (``schemas.COLUMN_RULES_SCHEMA``). ``check`` rules
define required column groups: a file should contain at least one name from each. ``load`` rules list the
aliases of each feed column, with the lowest ``rule_id`` taking priority. The rules are small configuration
data, so each entity's rules fit in one row and files are matched against them without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lower,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from feedmend.operators.conform import with_large_expressions
from feedmend.operators.joins import lookup, semi_join, anti_join
from feedmend.operators.sizing import can_broadcast
from feedmend.schemas import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    UPLOAD_PATH_COLUMN,
    PRODUCT_FEED,
    RECON_FEED,
    SOURCE_FILE_COLUMN,
    Feed,
)
from feedmend.sources.column_rules import GENERIC_ORDER_ENTITY, CHECK, LOAD
from feedmend.sources.scratch import scratch_table
from feedmend.sources.uploads import records


def parse_declared_entity(entity_type: Column) -> Column:
    """Return the feed entity that equals ``entity_type``, ignoring case, or null if there is none."""
    entity = lower(entity_type)
    return when(entity.isin(*(feed.entity for feed in FEEDS)), entity)


def with_route(uploads: DataFrame) -> DataFrame:
    """Add ``route``, the entity of the target feed. Generic ``order`` uploads are routed by file name."""
    route_by_file_name = when(
        lower("file_name").contains("recon"), RECON_FEED.entity
    ).otherwise(ORDER_FEED.entity)
    route = when(
        lower("entity_type") == GENERIC_ORDER_ENTITY, route_by_file_name
    ).otherwise(parse_declared_entity(col("entity_type")))
    return uploads.withColumn("route", route)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per path, comparing only ids and timestamps to avoid sorting file contents.

    Most paths are uploaded once. The superseded ids are materialized so that Spark has an accurate size estimate
    and can use a broadcast anti join. File contents are shuffled only if there are too many ids to broadcast.
    """
    latest_id = max_by("upload_id", struct("uploaded_at", "upload_id")).alias(
        "upload_id"
    )
    join_keys = ["upload_id"]
    latest_ids = uploads.groupBy("file_path").agg(latest_id)
    superseded_ids = scratch_table(
        anti_join(uploads.select(*join_keys), latest_ids, join_keys)
    )
    if can_broadcast(superseded_ids):
        return anti_join(uploads.dropna(subset=join_keys), superseded_ids, join_keys)
    return semi_join(uploads, latest_ids, join_keys)


def _get_accepted_names(rules: DataFrame, kind: str, key_column: str) -> DataFrame:
    """Return one row per entity (in ``key_column``), where ``accepted`` maps fields to aliases in priority order."""
    aliases = sort_array(collect_list(struct("rule_id", "variant")))["variant"]
    field_aliases = (
        rules.filter(col("kind") == kind)
        .coalesce(1)
        .groupBy("entity", "field")
        .agg(aliases.alias("names"))
    )
    alias_map = map_from_entries(collect_list(struct("field", "names")))
    return field_aliases.groupBy(col("entity").alias(key_column)).agg(
        alias_map.alias("accepted")
    )


def _lowercase_header(header_column: str) -> Column:
    return transform(header_column, lambda name: lower(name))


def preflight(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Report the missing required column groups and unexpected columns of each profiled upload.

    The check is advisory: a file that fails can still be loaded, and extra columns never cause a failure.
    """
    declared_entity = lower("entity_type")
    is_master = declared_entity.isin(CUSTOMER_FEED.entity, PRODUCT_FEED.entity)
    entity = when(is_master, declared_entity).when(
        declared_entity.contains(GENERIC_ORDER_ENTITY), GENERIC_ORDER_ENTITY
    )
    files = profiles.filter(size("header") > 0).withColumns(
        {"entity": entity, "lowered": _lowercase_header("header")}
    )
    required_groups = _get_accepted_names(rules, CHECK, "entity").withColumn(
        "expected", flatten(map_values("accepted"))
    )
    missing_groups = map_keys(
        map_filter("accepted", lambda _, aliases: ~arrays_overlap(aliases, "lowered"))
    )
    extra_columns = F.filter(
        "header", lambda name: ~array_contains("expected", lower(name)).eqNullSafe(True)
    )
    results = lookup(
        files.dropna(subset=["entity"]), required_groups, ["entity"]
    ).select(
        "upload_id",
        "entity",
        sort_array(coalesce(missing_groups, array())).alias("missing_groups"),
        sort_array(array_distinct(extra_columns)).alias("extra_columns"),
    )
    return results.withColumn("passed", size("missing_groups") == 0)


def _with_source_indexes(blocks: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``sources`` to routed blocks, mapping each target field to its source column index, or null if absent."""

    def find_column_index(_: Column, aliases: Column) -> Column:
        preferred_alias = get(array_intersect(aliases, "lowered"), 0)
        return (array_position("lowered", preferred_alias) - 1).cast("int")

    blocks_with_aliases = lookup(
        blocks.withColumn("lowered", _lowercase_header("header")),
        _get_accepted_names(rules, LOAD, "route"),
        ["route"],
    )
    return blocks_with_aliases.withColumn(
        "sources", transform_values("accepted", find_column_index)
    ).drop("accepted", "lowered")


def conform_cells(blocks: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode routed blocks into one row per record and target field, with its ``source_column`` and ``cell``.

    The source column is chosen per file, so a null cell never falls back to another accepted column.
    """
    record_fields = records(_with_source_indexes(blocks, rules)).select(
        "*", explode("sources").alias("field", "column_no")
    )
    return record_fields.select(
        "upload_id",
        "row_no",
        "field",
        "route",
        get("header", "column_no").alias("source_column"),
        col("record")[col("column_no")].alias("cell"),
    )


def as_feed(blocks: DataFrame, rules: DataFrame, feed: Feed) -> DataFrame:
    """Return the records routed to ``feed``, mapped to its schema. ``row_id`` restarts for each ``upload_id``."""
    feed_blocks = _with_source_indexes(
        blocks.filter(col("route") == feed.entity), rules
    )
    indexed_blocks = feed_blocks.withColumns(
        {name: col("sources")[name] for name in feed.columns}
    )
    feed_records = with_large_expressions(
        records(indexed_blocks),
        {name: col("record")[col(name)] for name in feed.columns},
    )
    lineage_columns = (
        col("row_no").alias("row_id"),
        col("file_name").alias(SOURCE_FILE_COLUMN),
        "row_no",
    )
    return feed_records.select(
        "upload_id",
        col("file_path").alias(UPLOAD_PATH_COLUMN),
        *lineage_columns,
        *feed.columns
    )
