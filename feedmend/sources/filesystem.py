"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import itertools
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

# Hidden marker and metadata entries left by writers and desktop tools. These are not data files.
_IGNORED_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:started|committed)_\d+|\..*\.crc|\.DS_Store|\.git\w*"
)


def uri_to_path(uri: Column) -> Column:
    """Convert a URI reported by Spark (``file:///a%20b``) to a path its readers accept (``file:/a b``)."""
    return url_decode(
        replace(regexp_replace(uri, r"^(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, including empty ones. Spark's file listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).select(uri_to_path(col("value")).alias("path"))


class Folder:
    """A local, HDFS or object-store folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern. Unlike ``names``, this makes no per-entry JVM calls."""
        return len(self._files.globStatus(self._new_path(self._path, pattern)) or ())

    def hidden_data(self) -> list[str]:
        """Recursively list the hidden paths that Spark's readers skip, excluding markers and metadata."""
        depth_prefixes = itertools.takewhile(
            lambda prefix: self.count(f"{prefix}*"),
            ("*/" * depth for depth in itertools.count()),
        )
        statuses_by_depth = (
            self._files.globStatus(self._new_path(self._path, f"{prefix}[_.]*"))
            for prefix in depth_prefixes
        )
        paths = (
            status.getPath().toString()
            for statuses in statuses_by_depth
            for status in statuses
        )
        return [
            path
            for path in paths
            if not any(
                map(
                    _IGNORED_NAME_PATTERN.fullmatch,
                    path.removeprefix(self.location).split("/"),
                )
            )
        ]

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.location}/{name}")

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()
