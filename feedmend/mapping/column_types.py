"""Infer the data type of each upload column before it is mapped to a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    lit,
    nullif,
    rint,
    when,
)

from feedmend.functions.dates import parse_timestamp
from feedmend.functions.numbers import parse_boolean, parse_number
from feedmend.functions.text import strip
from feedmend.sources.uploads import explode_header_cells


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the type that matches the most values in each upload column, using the same parsers as the loads.

    The type is ``text`` if none matches more than half the values, and ``empty`` if all cells are missing or
    blank. Also counts missing cells, type mismatches and distinct values, and flags candidate key columns.
    Values are deduplicated first, so each is parsed once per column.
    """
    column_key = ("upload_id", "column_no", "column_name")
    value = col("value")
    cell_count = col("count")
    value_counts = (
        explode_header_cells(blocks)
        .groupBy(*column_key, nullif(strip(col("cell")), lit("")).alias("value"))
        .count()
    )
    parsed_columns = {
        "number": parse_number(value),
        "moment": parse_timestamp(value),
        "flag": parse_boolean(value),
    }
    number = col("number")
    timestamp = col("moment")
    # Narrower types are listed first so that they take precedence in a tie.
    type_checks = {
        "integer": number == rint(number),
        "number": number.isNotNull(),
        "date": timestamp == timestamp.cast("date").cast("timestamp_ntz"),
        "timestamp": timestamp.isNotNull(),
        "boolean": col("flag").isNotNull(),
    }
    column_stats = (
        value_counts.withColumns(parsed_columns)
        .groupBy(*column_key)
        .agg(
            array(
                *(
                    F.sum(when(check, cell_count).otherwise(0))
                    for check in type_checks.values()
                )
            ).alias("fitting"),
            F.sum(when(value.isNull(), cell_count).otherwise(0)).alias("missing_cells"),
            F.sum(when(value.isNotNull(), cell_count).otherwise(0)).alias("filled"),
            count(value).alias("distinct_values"),
        )
    )
    non_null_count = col("filled")
    max_matches = array_max("fitting")
    best_type = element_at(
        lit(list(type_checks)), array_position("fitting", max_matches).cast("int")
    )
    return column_stats.select(
        *column_key,
        when(non_null_count == 0, "empty")
        .when(2 * max_matches > non_null_count, best_type)
        .otherwise("text")
        .alias("inferred_type"),
        "missing_cells",
        when(2 * max_matches > non_null_count, non_null_count - max_matches)
        .otherwise(0)
        .alias("misfit_cells"),
        "distinct_values",
        (col("distinct_values") == non_null_count + col("missing_cells")).alias(
            "is_unique"
        ),
    )
