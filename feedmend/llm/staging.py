"""Run a corpus pipeline in checkpointed stages, so an interrupted run resumes after the last completed one.

A pass over a large corpus takes hours and may span application restarts. Each stage therefore commits
its output to a warehouse table named after the stage, which can also be inspected afterwards.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmend.llm.frames import freeing_shuffles
from feedmend.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUT_TABLE = "input_files"


class InputChangedError(RuntimeError):
    """Raised when the stages stored in a warehouse were computed from different input files."""


def run_stages(
    warehouse: Warehouse,
    source_df: DataFrame,
    stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]],
) -> DataFrame:
    """Apply the named stages in order to a file scan, skipping completed ones, and return the final output.

    Stages are identified by name only, so changing the stages or their settings requires a new warehouse.
    Raises ``InputChangedError`` before any write if a file was added, removed or modified since the first run.
    """
    _record_or_verify_input(warehouse, source_df)
    df = source_df
    for name, stage in stages:
        if name not in warehouse.snapshot():
            result = stage(df)
            with warehouse.transaction() as transaction, freeing_shuffles(
                warehouse.spark
            ):
                transaction.replace(name, result)
        df = warehouse.read(name)
        log.info("%s: %d rows", name, df.count())
    return df


def _record_or_verify_input(warehouse: Warehouse, source_df: DataFrame) -> None:
    files = source_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    if INPUT_TABLE not in warehouse.snapshot():
        with warehouse.transaction() as transaction:
            transaction.replace(INPUT_TABLE, files)
        return
    file_counts = (
        warehouse.read(INPUT_TABLE).union(files).groupBy(*files.columns).count()
    )
    if changed_file := file_counts.filter(col("count") == 1).first():
        raise InputChangedError(
            f"{changed_file.file_path} differs from the first run: start a new warehouse"
        )
