"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place is not atomic, and neither is writing two tables in sequence.
So every write goes to a new folder, and a load commits by publishing one JSON manifest that lists
the files of each table. If a load fails before committing, the previous version remains current.
Reading a table is a plain scan: updates are copy-on-write and rewrite only the affected files.
Files are never deleted; ``Warehouse.unused_folders`` lists the folders that can be cleaned up.
"""

import bisect
import copy
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from feedmend.operators.conform import conform, create_empty_df, union_labelled
from feedmend.operators.joins import semi_join, anti_join
from feedmend.operators.sizing import can_broadcast
from feedmend.schemas import UPLOAD_PATH_COLUMN, SOURCE_FILE_COLUMN, STRING, LONG
from feedmend.sources.filesystem import Folder, literal_path, uri_to_path
from feedmend.sources.scratch import scratch_table

# Maximum rows per data file, which bounds the rewrite cost of updating a single row.
ROWS_PER_FILE = 2_000_000
# A table's clustering key is the first of these columns it contains. Rewritten rows are clustered by it.
KEY_COLUMNS = (SOURCE_FILE_COLUMN, "file_path", "order_id", "source_key")


class UnknownTableError(LookupError):
    """The requested table does not exist in the warehouse."""


class StreamMismatchError(RuntimeError):
    """A stream's checkpoint differs from the one that produced its committed batches."""


class DataFile(TypedDict):
    """Statistics for a Parquet file: row count, min/max clustering key, and the maximum of a leading id column."""

    path: str
    rows: int
    first_key: str | None
    last_key: str | None
    last_id: int | None


class Table(TypedDict):
    """Table metadata: the Spark JSON schema, ``files`` with statistics, and ``folders`` without statistics yet."""

    schema: dict
    files: list[DataFile]
    folders: list[str]


class Snapshot:
    """A view of all tables as of one commit."""

    def __init__(self, spark: SparkSession, manifest: dict):
        self.spark = spark
        self._tables: dict[str, Table] = manifest.get("tables", {})
        self._streams: dict[str, dict] = manifest.get("streams", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._table(table)["schema"])

    def read(self, table: str) -> DataFrame:
        return self._scan(self.schema(table), self._paths(table))

    def read_key(self, table: str, key: str | None) -> DataFrame:
        """Read the rows for one clustering key value, such as a source file, pruning files by key range."""
        df = self._scan(self.schema(table), self._paths(table, key, key))
        return df.filter(col(self._key_of(table)) == key)

    def has_batch(self, stream_name: str, query_id: str, batch_id: int) -> bool:
        """Return whether the stream's micro-batch has already been committed.

        Batch ids restart with every new checkpoint, so they are not comparable across query ids.
        """
        last_batch = self._streams.get(
            stream_name, {"query_id": query_id, "batch_id": -1}
        )
        if last_batch["query_id"] != query_id:
            raise StreamMismatchError(
                f"The checkpoint of stream {stream_name!r} is new: restore it, or rename the stream"
            )
        return batch_id <= last_batch["batch_id"]

    def folders(self) -> set[str]:
        """Return every folder referenced by a table."""
        unindexed = {
            folder for table in self._tables.values() for folder in table["folders"]
        }
        return unindexed | {
            file["path"].rpartition("/")[0]
            for table in self._tables.values()
            for file in table["files"]
        }

    def _table(self, table: str) -> Table:
        if table not in self:
            raise UnknownTableError(
                f"No table {table!r}; there are {self.table_names()}"
            )
        return self._tables[table]

    def _key_of(self, table: str) -> str | None:
        return next(
            (name for name in KEY_COLUMNS if name in self.schema(table).names), None
        )

    def _paths(
        self, table: str, min_key: str | None = None, max_key: str | None = None
    ) -> list[str]:
        """Return the paths to scan for the whole table, or for a range of its clustering key."""

        def may_overlap(file: DataFile) -> bool:
            if min_key is None or file["first_key"] is None:
                return True
            return file["first_key"] <= max_key and min_key <= file["last_key"]

        return [
            file["path"] for file in self._table(table)["files"] if may_overlap(file)
        ] + self._table(table)["folders"]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))


class Transaction(Snapshot):
    """A mutable snapshot that commits as ``version``. It reads its own writes; others see them after the commit.

    Input rows may include ``UPLOAD_PATH_COLUMN``. This hidden column is stored and can be used as a match
    key when replacing rows, but it is not part of the table schema.
    """

    def __init__(
        self, spark: SparkSession, manifest: dict, data_folder: str, version: int
    ):
        super().__init__(spark, manifest)
        self.version = version
        self._data_folder = data_folder
        self._written: set[str] = set()

    def create(self, table: str, schema: StructType, *existing_paths: str) -> None:
        """Create a table if it does not exist, registering any Parquet ``existing_paths`` without copying them."""
        folders = [Folder(self.spark, location).location for location in existing_paths]
        self._tables.setdefault(
            table,
            Table(
                schema=_drop_owner_field(schema).jsonValue(), files=[], folders=folders
            ),
        )

    def adopt(self, table: str, source: Snapshot) -> None:
        """Shallow-clone a table from another warehouse's snapshot, unless it already exists."""
        self._tables.setdefault(table, copy.deepcopy(source._table(table)))

    def drop(self, *tables: str) -> None:
        """Drop the tables if they exist."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        schema = _drop_owner_field(df.schema).jsonValue()
        self._tables[table] = Table(
            schema=schema, files=[], folders=[self._write(table, df)]
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and append it without rewriting files. Return the rows as stored."""
        folder = self._write(table, conform(df, self._stored_schema(table)))
        self._table(table)["folders"].append(folder)
        return self._scan(self.schema(table), [folder])

    def read_matching(self, table: str, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys`` on all its columns. ``keys`` should be cheap to evaluate.

        For a large table, only the join keys are scanned first; only files with a match are then read in full.
        """
        df = self.read(table)
        if not can_broadcast(df):
            paths, keys = self._find(table, keys)
            df = self._scan(self.schema(table), paths)
        return semi_join(df, keys, keys.columns)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        on: Sequence[str],
        keys: DataFrame | None = None,
    ) -> None:
        """Delete the stored rows that match ``keys`` on the ``on`` columns, and insert ``df``.

        ``keys`` defaults to the keys of ``df``; a key with no rows in ``df`` is a deletion.
        """
        schema = self._stored_schema(table)
        folder = self._write(table, conform(df, schema))
        if self._paths(table):
            self._remove(
                table,
                (
                    self._scan(schema, [folder])
                    if keys is None
                    else scratch_table(keys.select(*on))
                ),
                on,
            )
        self._table(table)["folders"].append(folder)

    def delete(self, table: str, keys: DataFrame) -> int:
        """Delete the rows that match ``keys`` on all its columns, and return the number of keys."""
        keys = scratch_table(keys)
        if key_count := keys.count():
            self._remove(table, keys, keys.columns)
        return key_count

    def compact(self, table: str, below_rows: int = ROWS_PER_FILE) -> None:
        """Compact the files that have fewer than ``below_rows`` rows."""
        self._look_into_folders(table)
        small_files = [
            file["path"]
            for file in self._table(table)["files"]
            if file["rows"] < below_rows
        ]
        if len(small_files) > 1:
            self._rewrite(
                table,
                small_files,
                self._clustered(
                    table, self._scan(self._stored_schema(table), small_files)
                ),
            )

    def last_id(self, table: str) -> int:
        """Return the maximum of the first column, or 0 if there is none. Files with statistics are not rescanned."""
        self._look_into_folders(table)
        return max(
            (
                file["last_id"]
                for file in self._table(table)["files"]
                if file["last_id"] is not None
            ),
            default=0,
        )

    def record_batch(self, stream_name: str, query_id: str, batch_id: int) -> None:
        self._streams[stream_name] = {"query_id": query_id, "batch_id": batch_id}

    def written_tables(self) -> list[str]:
        return sorted(self._written & set(self._tables))

    def to_json(self) -> str:
        self._look_into_folders(*self.written_tables())
        return json.dumps({"tables": self._tables, "streams": self._streams})

    def _stored_schema(self, table: str) -> StructType:
        return StructType(
            [*self.schema(table), StructField(UPLOAD_PATH_COLUMN, STRING)]
        )

    def _find(self, table: str, keys: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the files that contain any of ``keys``, and the keys to look up in them.

        Min/max statistics prune most files; the key columns of the rest are scanned for matches. A large key set
        is reduced to the keys present in the table, which are often few enough to broadcast against the wide rows.
        """
        self._look_into_folders(table)
        key_column, on = self._key_of(table), keys.columns
        candidate_paths = self._paths(table)
        range_filter = lit(True)
        if key_column in on and len(candidate_paths) > 1:
            min_key, max_key = keys.agg(F.min(key_column), F.max(key_column)).first()
            candidate_paths = (
                [] if min_key is None else self._paths(table, min_key, max_key)
            )
            if ranges := self._key_ranges(table, candidate_paths):
                file_mins, file_maxes = zip(*ranges)
                range_filter = col(key_column).between(
                    max(min_key, min(file_mins)), min(max_key, max(file_maxes))
                )
        if not candidate_paths:
            return [], keys
        stored = self._scan(self._stored_schema(table), candidate_paths).filter(
            range_filter
        )
        matched = _match_on_keys(
            stored.select(*on, col("_metadata.file_path").alias("_uri")),
            keys.filter(range_filter),
        )
        if not can_broadcast(keys):
            matched = scratch_table(matched)
            keys = matched.select(*on)
        # Spark groups long strings much faster when they are cast to binary.
        files = (
            matched.select(col("_uri").cast("binary"))
            .distinct()
            .select(uri_to_path(col("_uri").cast(STRING)))
        )
        return [path for (path,) in files.collect()], keys

    def _key_ranges(self, table: str, paths: list[str]) -> list[tuple[str, str]]:
        """Return the sorted (min, max) key ranges of the given files, skipping files without keys."""
        path_set = set(paths)
        files = (
            file for file in self._table(table)["files"] if file["path"] in path_set
        )
        return sorted(
            (file["first_key"], file["last_key"])
            for file in files
            if file["first_key"] is not None
        )

    def _remove(self, table: str, keys: DataFrame, on: Sequence[str]) -> None:
        """Remove matching rows. Recluster the rest only if file key ranges may overlap or the join needs a shuffle."""
        affected_paths, keys = self._find(table, keys.select(*on))
        if not affected_paths:
            return
        remaining = anti_join(
            self._scan(self._stored_schema(table), affected_paths), keys, on
        )
        ranges = self._key_ranges(table, affected_paths)
        disjoint = len(ranges) == len(affected_paths) and all(
            prev[1] <= curr[0] for prev, curr in itertools.pairwise(ranges)
        )
        self._rewrite(
            table,
            affected_paths,
            (
                remaining
                if disjoint and can_broadcast(keys)
                else self._clustered(table, remaining)
            ),
        )

    def _clustered(self, table: str, df: DataFrame) -> DataFrame:
        """Sort by the clustering key, then by the first column so that a hot key can be split across partitions."""
        return df.orderBy(
            *(name for name in (self._key_of(table), df.columns[0]) if name)
        )

    def _rewrite(self, table: str, paths: list[str], df: DataFrame) -> None:
        metadata = self._table(table)
        replaced_paths = set(paths)
        metadata["folders"].append(self._write(table, df))
        metadata["files"] = [
            file for file in metadata["files"] if file["path"] not in replaced_paths
        ]

    def _look_into_folders(self, *tables: str) -> None:
        """Compute file statistics for new folders from the key and id columns, collecting one row per file."""
        scans = {}
        for table in tables:
            if folders := self._table(table)["folders"]:
                schema = self.schema(table)
                key_column = self._key_of(table)
                scans[table] = self._scan(schema, folders).select(
                    col("_metadata.file_path").alias("uri"),
                    (col(key_column) if key_column else lit(None))
                    .cast(STRING)
                    .alias("key"),
                    (col(schema.names[0]) if schema[0].dataType == LONG else lit(None))
                    .cast(LONG)
                    .alias("id"),
                )
        if not scans:
            return
        by_file = union_labelled(scans, "table").groupBy("table", "uri")
        stats = by_file.agg(count("*"), F.min("key"), F.max("key"), F.max("id"))
        for table, *file_stats in stats.withColumn(
            "uri", uri_to_path(col("uri"))
        ).collect():
            self._table(table)["files"].append(
                DataFile(zip(DataFile.__annotations__, file_stats))
            )
        for table in scans:
            self._table(table)["folders"] = []

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"{self._data_folder}/{table}-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
        self._written.add(table)
        return folder


def _match_on_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys``. Names and ids share prefixes, so the join sorts by their hash first."""
    string_columns = [
        field.name
        for field in keys.schema
        if field.dataType == STRING == df.schema[field.name].dataType
    ]
    hashed = (
        side.withColumn("_hash", xxhash64(lit(0), *string_columns))
        for side in (df, keys)
    )
    return semi_join(*hashed, ["_hash", *keys.columns]).drop("_hash")


def _drop_owner_field(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != UPLOAD_PATH_COLUMN])


class Warehouse:
    """A folder of tables that supports a single writer and concurrent readers. Manifests store absolute paths."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._commits = Folder(spark, f"{location}/commits")
        self._data = Folder(spark, f"{location}/data")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self._contents(self._latest_version()))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception.

        Raises ``FileExistsError`` if another writer committed in the meantime.
        """
        version = self._latest_version()
        transaction = Transaction(
            self.spark, self._contents(version), self._data.location, version + 1
        )
        yield transaction
        self._commits.publish_text(
            _commit_file_name(version + 1), transaction.to_json()
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted loads. Delete them only while no job is running."""
        all_folders = {f"{self._data.location}/{name}" for name in self._data.names()}
        return sorted(all_folders - self.snapshot().folders())

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as streams commit many. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        upper_bound = next(
            filter(is_missing, (1 << power for power in itertools.count()))
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _contents(self, version: int) -> dict:
        return (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
