"""Transform raw catalog records into unified products, and build the crosswalk from item numbers to product ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    when,
)

from feedmend.functions.dates import parse_date, parse_timestamp
from feedmend.functions.identifiers import clean_id
from feedmend.functions.numbers import parse_whole_number, split_dimensions
from feedmend.functions.text import first_filled, is_blank
from feedmend.operators.conform import with_large_expressions
from feedmend.operators.ranking import deduplicate_by_key
from feedmend.plans.cleaning_rules import STRICT_RULES, CleaningRules
from feedmend.schemas import SOURCE_FILE_COLUMN
from feedmend.vocabularies import DEFAULT_DESCRIPTION, DEFAULT_SIZE, UNKNOWN

DIMENSION_COLUMNS = ("dim_length_cm", "dim_width_cm", "dim_height_cm")


def identify(feed: DataFrame) -> DataFrame:
    """Derive ``product_id`` and ``source_item_id_int``. Records without a product id are dropped, not given a placeholder."""
    ids = {
        "product_id": clean_id(col("product_id")),
        "source_item_id_int": parse_whole_number(col("item_id")),
    }
    return feed.filter(~is_blank(col("product_id"))).withColumns(ids)


def with_attributes(
    records: DataFrame, rules: CleaningRules = STRICT_RULES
) -> DataFrame:
    """Split the dimensions, parse ``is_active``, and use brand and manufacturer as fallbacks for each other."""
    brand = col("brand")
    manufacturer = col("manufacturer")
    fields = {
        **{
            name: rules.number(col("dimensions")[index])
            for index, name in enumerate(DIMENSION_COLUMNS)
        },
        "is_active": rules.boolean(col("is_active")),
        "brand": rules.text(first_filled(brand, manufacturer), "upper", UNKNOWN),
        "manufacturer": rules.text(first_filled(manufacturer, brand), "upper", UNKNOWN),
    }
    return with_large_expressions(
        records.withColumn("dimensions", split_dimensions(col("dimensions"))), fields
    )


def standardize(records: DataFrame, rules: CleaningRules = STRICT_RULES) -> DataFrame:
    """Add the products table columns not derived by ``identify``."""
    fields = {
        "product_name": rules.text(
            rules.with_spare(col("product_name"), col("item_name")), "title"
        ),
        "description": rules.text(coalesce("description", lit(DEFAULT_DESCRIPTION))),
        "category": rules.text(
            rules.with_spare(col("category"), col("product_category")), "title", UNKNOWN
        ),
        "price": rules.number(col("price"), 0.0),
        "cost": rules.number(col("cost"), 0.0),
        "weight_kg": rules.number(col("weight")),
        "rating": rules.number(col("rating")),
        "color": rules.text(col("color"), "title", UNKNOWN),
        "size": rules.text(col("size"), "upper", DEFAULT_SIZE),
        "stock_quantity": rules.whole_number(
            rules.with_spare(col("stock_quantity"), col("stock_level")), 0
        ),
        "reorder_level": rules.whole_number(col("reorder_level"), 0),
        "supplier_id": rules.text(col("supplier_id"), "upper", UNKNOWN),
        "product_created_date": parse_date(col("created_date")),
        "product_last_updated_source": parse_timestamp(col("last_updated")),
    }
    return with_large_expressions(with_attributes(records, rules), fields)


def deduplicate_by_id(
    records: DataFrame, per: Sequence[str] = (SOURCE_FILE_COLUMN,)
) -> DataFrame:
    """Keep one record per file and product id, preferring the lowest item number (nulls last), then the earliest record."""
    return deduplicate_by_key(
        records, [*per, "product_id"], [asc_nulls_last("source_item_id_int"), "row_id"]
    )


def unify(feed: DataFrame, per: Sequence[str] = (SOURCE_FILE_COLUMN,)) -> DataFrame:
    """Deduplicate products within each file and add the products table columns.

    ``per`` lists the columns that identify a file.
    """
    return standardize(deduplicate_by_id(identify(feed), per))


def first_seen(records: DataFrame) -> DataFrame:
    """Deduplicate by product id across all files, keeping the earliest record."""
    return deduplicate_by_key(records, ["product_id"], ["row_id"])


def build_crosswalk(feed: DataFrame) -> DataFrame:
    """Build the mapping from ``source_key`` to ``product_id``.

    An item number maps to the product in the latest record that contains it. A product id maps to
    itself unless it collides with an item number. Records are not deduplicated first, so that the
    item numbers of duplicates still resolve.
    """
    return resolve_crosswalk(_get_candidate_mappings(feed, lit(0), ()))


def get_key_mappings(
    feed: DataFrame, load_no: Column, per: Sequence[str] = (SOURCE_FILE_COLUMN,)
) -> DataFrame:
    """Return one mapping per file and ``source_key``. A higher ``load_no`` takes precedence over a later record."""
    return deduplicate_key_mappings(
        _get_candidate_mappings(feed, load_no, per), [*per, "source_key"]
    )


def deduplicate_key_mappings(
    mappings: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep one mapping per key, preferring item numbers over product ids, then the latest record."""
    return deduplicate_by_key(
        mappings,
        key_columns,
        ["precedence", *map(desc, ("load_no", "upload_id", "row_id"))],
    )


def resolve_crosswalk(mappings: DataFrame) -> DataFrame:
    """Resolve the candidate mappings from all files into a single crosswalk."""
    key_kind = (
        when(col("precedence") == 0, "item_number")
        .otherwise("product_id")
        .alias("key_kind")
    )
    return deduplicate_key_mappings(mappings, ["source_key"]).select(
        "source_key", "product_id", key_kind
    )


def _get_candidate_mappings(
    feed: DataFrame, load_no: Column, per: Sequence[str]
) -> DataFrame:
    """Return all candidate mappings. ``upload_id`` is needed for ordering because ``row_id`` restarts in each upload."""
    upload_id = col("upload_id") if "upload_id" in feed.columns else lit(0)
    sort_columns = (
        load_no.cast("long").alias("load_no"),
        upload_id.cast("long").alias("upload_id"),
        "row_id",
    )
    keys = posexplode(array(col("source_item_id_int").cast("string"), "product_id"))
    mappings = identify(feed).select(
        *per, *sort_columns, "product_id", keys.alias("precedence", "source_key")
    )
    return mappings.dropna(subset=["source_key"]).select(
        "source_key", *mappings.drop("source_key").columns
    )
