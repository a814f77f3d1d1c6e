"""Read CSV and JSON exports of any size from other systems into a feed DataFrame.

Each file is parsed using its own header or keys, which may be any of the feed's accepted column
names in any order and case. Files are ordered by path. Unlike an upload, an export that is unreadable
or that Spark would skip fails the job, so that a load never mistakes it for an empty file.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    map_keys,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedmend.operators.conform import create_empty_df, union_all
from feedmend.operators.joins import lookup
from feedmend.operators.numbering import running_total
from feedmend.schemas import POSITION_SCHEMA, SOURCE_FILE_COLUMN, Feed
from feedmend.sources.column_rules import get_accepted_names
from feedmend.sources.export_text import (
    CHUNK_ARROW_SCHEMA,
    RECORD_ARROW_SCHEMA,
    glue_pieces,
    parse_chunks,
)
from feedmend.sources.filesystem import Folder, list_input_files, uri_to_path
from feedmend.sources.scratch import scratch_table

log = logging.getLogger(__name__)

EXPORT_FORMATS = ("csv", "tsv", "json", "jsonl")
# File extensions that Spark decompresses automatically on read.
_COMPRESSION_EXTENSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
_MAX_NAMES_PER_MESSAGE = 50


class ExportError(ValueError):
    """Raised when a feed's folder contains a file that cannot be loaded as is."""


def read_feed_files(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    *,
    multi_line: bool = True,
    null_texts: Sequence[str] = (),
    file_format: str | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Recursively read a folder into the feed's schema, optionally filtered to the file names in ``only``.

    The format is ``file_format`` if given. Otherwise it is inferred from the file extension, which must
    be one of ``EXPORT_FORMATS``, optionally followed by a compression extension. ``json`` is an array of
    objects or concatenated objects. Rows are overwritten by file name, so file names must be unique.

    All values are kept as raw strings. Values in ``null_texts`` and fields missing from short records
    become null. ``jsonl`` files are split across tasks, as are delimited files when ``multi_line`` is
    false, which requires that no field contains a line break. Any other file is streamed by a single task.
    """
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, feed.schema)
    hidden_paths = [
        path
        for path in Folder(spark, folder).hidden_data()
        if only is None or path.rpartition("/")[2] in only
    ]
    if hidden_paths:
        raise ExportError(
            f"Spark passes over names that start with _ or a dot: {hidden_paths[:_MAX_NAMES_PER_MESSAGE]}"
        )

    def is_selected(name: Column) -> Column:
        return lit(True) if only is None else name.isin(list(only))

    def scan_text(separator: str) -> DataFrame:
        return spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)

    def read_chunks(fmt: str) -> DataFrame:
        # Split JSON on colons: a document may be a single line, but every record contains a colon.
        separator = ":" if fmt == "json" else "\n"
        name = _extract_file_name(uri_to_path(col("_metadata.file_path")))
        text_df = scan_text(separator).where(
            is_selected(name) & (_infer_file_format(name, file_format) == fmt)
        )
        return _build_ordered_chunks(
            text_df, fmt, separator, fmt == "jsonl" or fmt != "json" and not multi_line
        )

    file_names_df = (
        list_input_files(scan_text("\n"))
        .select(_extract_file_name(col("path")).alias("name"))
        .where(is_selected(col("name")))
    )
    if not (formats := _validate_and_get_formats(file_names_df, file_format)):
        return create_empty_df(spark, feed.schema)
    known_columns = sorted(set().union(*get_accepted_names(feed).values()))
    parse = partial(parse_chunks, json_keys=known_columns)
    record_schema = from_arrow_schema(RECORD_ARROW_SCHEMA)
    parsed_df = scratch_table(
        union_all(read_chunks(fmt).mapInArrow(parse, record_schema) for fmt in formats)
    )

    summaries_df = parsed_df.where(col("width").isNotNull())
    _warn_of_unknown_columns(
        summaries_df, feed, [*known_columns, *POSITION_SCHEMA.names]
    )
    joined_df = lookup(
        parsed_df.where(col("width").isNull()),
        _build_split_layouts(summaries_df, feed),
        ["file", "split"],
    )
    row_id = col("place") + col("split_start")
    value_columns = (get("cells", col(column)).alias(column) for column in feed.columns)
    records_df = joined_df.select(
        row_id.alias("row_id"),
        SOURCE_FILE_COLUMN,
        (row_id - col("file_start")).alias("row_no"),
        *value_columns,
    )
    return (
        records_df.replace(list(null_texts), None, list(feed.columns))
        if null_texts
        else records_df
    )


def _extract_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def _infer_file_format(name: Column, format_override: str | None) -> Column:
    extension_pattern = rf"\.((?i:{'|'.join(EXPORT_FORMATS)}))(?:\.(?:{'|'.join(_COMPRESSION_EXTENSIONS)}))?\z"
    return lower(
        regexp_extract(
            lit(f".{format_override}") if format_override else name,
            extension_pattern,
            1,
        )
    )


def _validate_and_get_formats(
    file_names_df: DataFrame, format_override: str | None
) -> list[str]:
    """Return the distinct file formats, validating that every file has a supported format and a unique name."""
    names_by_format = (
        file_names_df.groupBy("name")
        .count()
        .groupBy(_infer_file_format(col("name"), format_override).alias("file_format"))
    )
    format_rows = names_by_format.agg(
        F.min("name"), F.min(when(col("count") > 1, col("name")))
    ).collect()
    for file_format, example_name, duplicate_name in format_rows:
        if not file_format:
            raise ExportError(
                f"{example_name} is none of {EXPORT_FORMATS}: move it away, or state the format"
            )
        if duplicate_name:
            raise ExportError(
                f"Several files are called {duplicate_name}, so each would replace the other's rows"
            )
    return sorted(row.file_format for row in format_rows)


def _build_ordered_chunks(
    text_df: DataFrame, file_format: str, separator: str, splittable: bool
) -> DataFrame:
    """Return each split's text chunks in order. A non-splittable file is reassembled into a single split."""
    fragments_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        lit(file_format).alias("file_format"),
        col("value").cast("binary").alias("text"),
    )
    chunks_df = fragments_df.mapInArrow(
        partial(glue_pieces, separator=separator.encode()),
        from_arrow_schema(CHUNK_ARROW_SCHEMA),
    )
    if splittable:
        return chunks_df
    return (
        chunks_df.repartition("file")
        .sortWithinPartitions("file", "split", "place")
        .withColumn("split", lit(0))
    )


def _warn_of_unknown_columns(
    summaries_df: DataFrame, feed: Feed, known: list[str]
) -> None:
    unknown_df = summaries_df.select(explode(map_keys("header")).alias("name")).where(
        ~col("name").isin(known)
    )
    if unknown_columns := [
        name
        for (name,) in unknown_df.distinct()
        .orderBy("name")
        .take(_MAX_NAMES_PER_MESSAGE)
    ]:
        log.warning("%s: ignoring unknown columns %s", feed.name, unknown_columns)


def _build_split_layouts(summaries_df: DataFrame, feed: Feed) -> DataFrame:
    """For each split, compute its row offset, its file's row offset, and the cell index of each feed column."""
    file_window = Window.partitionBy("file")
    header_width = F.max(when(col("split") == 0, col("width"))).over(file_window)
    error_message = concat(
        lit("MALFORMED_RECORD in "),
        "file",
        lit(": a record has more fields than the header"),
    )
    split_offset = col("running_total") - col("place")
    cell_indexes = (
        coalesce(
            *(F.min(col("header")[name]).over(file_window) for name in accepted_names)
        ).alias(column)
        for column, accepted_names in get_accepted_names(feed).items()
    )
    layouts_df = running_total(summaries_df, [], ["file", "split"], "place").select(
        "file",
        "split",
        _extract_file_name(uri_to_path(col("file"))).alias(SOURCE_FILE_COLUMN),
        when(col("width") > header_width, raise_error(error_message))
        .otherwise(split_offset)
        .alias("split_start"),
        F.min(split_offset).over(file_window).alias("file_start"),
        *cell_indexes,
    )
    return scratch_table(layouts_df)
