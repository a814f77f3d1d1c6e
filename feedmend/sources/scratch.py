"""Materialize intermediate results so that they survive executor loss.

Results are stored in the shared folder set by ``spark.checkpoint.dir``. The setting is optional
only in local mode.
"""

import functools
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedmend.sources.filesystem import Folder

_SETUP_LOCK = threading.Lock()


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return Spark's checkpoint folder, setting it first if it is unset or outside the configured folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            Folder(spark, configured_dir).location
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_local_temp_folder(spark))
        return sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, f"file:{tempfile.gettempdir()}").make_temporary_child(
        "feedmend"
    )


@functools.cache
def _get_scratch_root(spark: SparkSession, checkpoint_folder: str) -> str:
    return Folder(spark, checkpoint_folder).make_temporary_child("scratch")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a shared scratch folder that is deleted when the application exits."""
    return f"{_get_scratch_root(spark, _ensure_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by multiple consumers, preserving partitioning and ordering."""
    _ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, so later joins are planned from the actual size.

    A checkpoint inherits its plan's size estimate. In a loop, that estimate compounds with every join
    and makes Spark shuffle a large table to join it with a small aggregate of itself.
    """
    location = create_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
