"""Broadcast and partitioning decisions based on size estimates, without executing the query."""

from pyspark.sql import DataFrame

# Below this much compressed input per task, scheduling overhead outweighs the gain in parallelism.
MIN_TASK_BYTES = 320 << 10
# A shuffle is worthwhile only if it increases parallelism by at least this factor.
MIN_PARALLELISM_GAIN = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark will broadcast these rows in a join, by ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a suitable partition count: one per core, fewer for small inputs and more for large ones."""
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, size_bytes // MIN_TASK_BYTES),
        size_bytes // _get_sql_conf(df).filesMaxPartitionBytes(),
    )


def repartition_scan(scan: DataFrame, unique_id_col: str) -> DataFrame:
    """Repartition a Parquet scan if it would otherwise leave most cores idle.

    Each row group is read by a single task, so a table with few row groups would be parsed on only a few
    cores. Larger tables are returned unchanged to avoid the shuffle.
    """
    num_tasks = min(
        estimate_num_partitions(scan), scan.sparkSession.sparkContext.defaultParallelism
    )
    if num_tasks < MIN_PARALLELISM_GAIN or _has_more_row_groups(
        scan, than=num_tasks // MIN_PARALLELISM_GAIN
    ):
        return scan
    return scan.repartition(num_tasks, unique_id_col)


def has_enough_parallelism(scan: DataFrame, num_parts: int) -> bool:
    """Return whether each of a Parquet scan's ``num_parts`` parts has row groups for at least half its usable cores."""
    num_tasks = min(
        estimate_num_partitions(scan), scan.sparkSession.sparkContext.defaultParallelism
    )
    return _has_more_row_groups(scan, than=(num_parts * num_tasks - 1) // 2)


def _has_more_row_groups(scan: DataFrame, than: int) -> bool:
    """Return whether the row group count exceeds ``than``, reading footers only if the file count is inconclusive."""
    files = scan._jdf.inputFiles()
    if len(files) > than:
        return True
    jvm = scan.sparkSession._jvm
    hadoop_conf = scan.sparkSession._jsc.hadoopConfiguration()
    paths = (jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in files)
    footers = (
        jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(hadoop_conf, path)
        for path in paths
    )
    return sum(footer.getBlocks().size() for footer in footers) > than
