"""Read any number of uploaded files without a shuffle, using each file's own format and header."""

import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_substr,
    size,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedmend.operators.conform import create_empty_df, union_all
from feedmend.sources.file_text import BLOCK_ARROW_SCHEMA, split_files
from feedmend.sources.filesystem import Folder, list_input_files, literal_path

FILE_FORMATS = ("csv", "json")
PATHS_PER_SCAN = 50_000
MISSING = "missing"
EMPTY = "empty"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"
OK = "ok"


def infer_file_format(file_name: Column) -> Column:
    """Infer ``csv`` or ``json`` from the file extension, ignoring case. Return null for other extensions."""
    return regexp_substr(
        lower(file_name), lit(rf"(?<=\.)(?:{'|'.join(FILE_FORMATS)})\z")
    )


def _parse_uploads(uploads_df: DataFrame, with_records: bool) -> DataFrame:
    content = col("content").cast("binary")
    format_override = (
        col("file_format") if "file_format" in uploads_df.columns else lit(None)
    )
    files_df = uploads_df.withColumns(
        {
            "content": content,
            "file_format": coalesce(
                format_override, infer_file_format(col("file_name"))
            ),
            "file_size_bytes": length(content).cast("long"),
        }
    )
    schema = StructType(
        files_df.drop("content").schema.fields
        + from_arrow_schema(BLOCK_ARROW_SCHEMA).fields
    )
    file_state = (
        when(col("file_size_bytes").isNull(), MISSING)
        .when(col("file_size_bytes") == 0, EMPTY)
        .when(col("file_format").isNull(), UNSUPPORTED)
        .when(col("problem").isNotNull(), UNREADABLE)
        .otherwise(OK)
    )
    return files_df.mapInArrow(
        partial(split_files, with_records=with_records), schema
    ).withColumn("file_state", file_state)


def read_blocks(uploads_df: DataFrame) -> DataFrame:
    """Parse each upload, replacing its ``content`` with one or more blocks of records.

    Each block has the file's ``file_format``, ``file_size_bytes``, ``file_state``, ``row_count`` and
    ``header``, plus a slice of ``records`` starting at ``first_row_no``. A record maps column indexes to
    string values. An unreadable file does not fail the job: it yields one block with no records and the
    error in ``problem``. An explicit ``file_format`` (``csv``, ``tsv`` or ``json``) overrides the file
    extension. All other columns are serialized through Python, so select only those that are needed.
    """
    return _parse_uploads(uploads_df, with_records=True)


def profile(uploads_df: DataFrame) -> DataFrame:
    """Return one row per upload with the metadata from ``read_blocks`` plus ``col_count``, but no records."""
    files_df = _parse_uploads(uploads_df, with_records=False).drop(
        "first_row_no", "records"
    )
    return files_df.withColumn(
        "col_count", when(col("file_state") == OK, size("header").cast("long"))
    )


def unreadable(profiles_df: DataFrame) -> DataFrame:
    """Return the profiled uploads that cannot be read, with the parse error if there is one."""
    return profiles_df.where(col("file_state") != OK).select(
        "upload_id", "file_path", "file_state", "problem"
    )


def records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``record``, with its ``row_no`` within the file."""
    exploded_df = blocks_df.select("*", posexplode("records").alias("row_no", "record"))
    return exploded_df.withColumn("row_no", col("first_row_no") + col("row_no")).drop(
        "records", "first_row_no"
    )


def explode_header_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one ``cell`` per record and header column, null where the record lacks that column."""
    cells_df = records(blocks_df).select(
        "*", posexplode("header").alias("column_no", "column_name")
    )
    return cells_df.withColumn("cell", col("record")[col("column_no")]).drop(
        "record", "header"
    )


def explode_present_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one ``cell`` for each column present in each record."""
    cells_df = records(blocks_df).select(
        "*", explode("record").alias("column_no", "cell")
    )
    return cells_df.withColumn("column_name", get("header", "column_no")).drop(
        "record", "header"
    )


def build_column_catalog(blocks_df: DataFrame) -> DataFrame:
    """List the columns of every upload that has records, with their non-null counts in ``filled_cells``."""
    cells_by_column = explode_header_cells(blocks_df).groupBy(
        "upload_id", "column_no", "column_name"
    )
    return cells_by_column.agg(count("cell").alias("filled_cells"))


def read_upload_folder(
    spark: SparkSession, folder: str, entity_type: str | None = None
) -> DataFrame:
    """Recursively read a folder's files as uploads, using the modification time as ``uploaded_at``.

    ``upload_id`` is a hash of the path, so it is stable across reads. The scan skips zero-byte files,
    so they are added from its file listing with a null timestamp. Spark cannot open files whose names
    start with ``_`` or a dot, so these are added with null content and reported as missing.
    """
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    empty_files_df = (
        list_input_files(scan_df)
        .join(scan_df, "path", "left_anti")
        .withColumn("content", lit(b""))
    )
    hidden_paths = lit(Folder(spark, folder).hidden_data()).cast("array<string>")
    hidden_files_df = spark.range(1).select(explode(hidden_paths).alias("path"))
    return union_all([scan_df, empty_files_df, hidden_files_df]).select(
        xxhash64("path").alias("upload_id"),
        col("path").alias("file_path"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        lit(entity_type).cast("string").alias("entity_type"),
        "content",
    )


def read_paths(files: DataFrame) -> DataFrame:
    """Read the ``content`` of each existing file in ``file_path``, without opening other files or listing folders.

    A scan needs its paths on the driver, so they are collected one partition at a time.
    """
    spark = files.sparkSession
    requested_files = (
        (path, Folder(spark, path))
        for (path,) in files.select("file_path").toLocalIterator()
    )
    existing_paths = (
        (path, file.location) for path, file in requested_files if file.is_file()
    )

    def iter_scans() -> Iterator[DataFrame]:
        yield create_empty_df(
            spark, StructType().add("file_path", "string").add("content", "binary")
        )
        while path_batch := list(itertools.islice(existing_paths, PATHS_PER_SCAN)):
            scan_df = spark.read.format("binaryFile").load(
                sorted({literal_path(location) for _, location in path_batch})
            )
            path_lookup_df = broadcast(
                spark.createDataFrame(path_batch, "file_path string, path string")
            )
            yield scan_df.join(path_lookup_df, "path").select("file_path", "content")

    return union_all(iter_scans())
