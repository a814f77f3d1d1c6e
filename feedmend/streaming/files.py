"""File stream sources: read files as they arrive in a folder, or replay a table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmend.operators.sizing import has_enough_parallelism, estimate_num_partitions
from feedmend.sources.filesystem import Folder
from feedmend.sources.landing import read_options
from feedmend.sources.scratch import create_scratch_folder


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that arrive in a folder, using an explicit schema.

    Supports Parquet, as well as ``csv`` and ``json`` with the landing folder's read options.
    """
    reader = spark.readStream.options(**read_options(file_format))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format, schema)


def replay_table(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Backfill by writing ``df`` to a new folder, without a shuffle, and streaming it in about ``batches`` batches."""
    spark = df.sparkSession
    rows_per_file = math.ceil(df.count() / (batches * estimate_num_partitions(df)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return read_file_stream(
        spark,
        folder,
        df.schema,
        math.ceil(Folder(spark, folder).count("part-*") / batches),
    )


def replay_parquet(spark: SparkSession, location: str, batches: int = 3) -> DataFrame:
    """Backfill from a Parquet table, streaming in place unless it has too few files or partitions for ``batches``."""
    df = spark.read.parquet(location)
    num_files = len(df.inputFiles())
    if num_files >= max(batches, 2) and has_enough_parallelism(df, batches):
        return read_file_stream(
            spark, location, df.schema, math.ceil(num_files / batches)
        )
    return replay_table(df, create_scratch_folder(spark, "arrivals"), batches)
