"""Read tables from a folder with one Parquet file or subfolder per table, named ``TABLE.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedmend import schemas
from feedmend.operators.conform import conform
from feedmend.operators.sizing import repartition_scan
from feedmend.sources.filesystem import Folder
from feedmend.sources.scratch import create_scratch_folder
from feedmend.sources.warehouse import Snapshot, Warehouse

TABLE_SCHEMAS = {
    **{feed.name: feed.schema for feed in schemas.FEEDS},
    **schemas.UNIFIED_TABLE_SCHEMAS,
    "uploads": schemas.UPLOADS_SCHEMA,
    "file_registry": schemas.FILE_REGISTRY_SCHEMA,
    "load_outcomes": schemas.LOAD_OUTCOMES_SCHEMA,
    "column_rules": schemas.COLUMN_RULES_SCHEMA,
    "model_replies": schemas.MODEL_REPLIES_SCHEMA,
}


def get_table_file_name(table: str) -> str:
    """Return the name of a table's Parquet file or subfolder."""
    return (
        f"stored_{table}.parquet"
        if table in schemas.UNIFIED_TABLE_SCHEMAS
        else f"{table}.parquet"
    )


@dataclass(frozen=True)
class TableFolder:
    """Read access to raw feeds, upload metadata, and the unified tables (``stored_TABLE.parquet``).

    If the folder is also a warehouse, its committed tables take precedence, so reports reflect completed loads.
    """

    spark: SparkSession
    location: str

    @cached_property
    def _committed(self) -> Snapshot:
        return Warehouse(self.spark, self.location).snapshot()

    def path(self, table: str) -> str:
        return f"{self.location}/{get_table_file_name(table)}"

    def has(self, table: str) -> bool:
        return table in self._committed or Folder(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Missing columns are null and unknown columns are dropped."""
        if table in self._committed:
            return conform(self._committed.read(table), TABLE_SCHEMAS[table])
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def read_around(self, table: str, source_file: str | None) -> DataFrame:
        """Read a superset of one source file's rows from a unified table. Warehouse reads use file pruning."""
        if table in self._committed:
            return conform(
                self._committed.read_key(table, source_file), TABLE_SCHEMAS[table]
            )
        return self.read(table)

    def read_as_written(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its Parquet files."""
        return self.spark.read.parquet(self.path(table))

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a table partitioned across all cores, for processing that costs much more than the scan."""
        return repartition_scan(self.read(table), TABLE_SCHEMAS[table].names[0])

    def feeds(self) -> dict[str, DataFrame]:
        return {feed.name: self.read_for_parsing(feed.name) for feed in schemas.FEEDS}

    def unified_tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in schemas.UNIFIED_TABLE_SCHEMAS}

    def attach_to(self, warehouse: Warehouse, *tables: str) -> Warehouse:
        """Initialize the given warehouse tables from this folder's files, without copying or modifying the files."""
        with warehouse.transaction() as transaction:
            for table in tables:
                if table in self._committed:
                    transaction.adopt(table, self._committed)
                else:
                    transaction.create(table, TABLE_SCHEMAS[table], self.path(table))
        return warehouse

    def trial_warehouse(self, *tables: str) -> Warehouse:
        """Create a temporary warehouse seeded with the given tables. It is deleted when the application exits."""
        warehouse = Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse")
        )
        return self.attach_to(warehouse, *tables) if tables else warehouse
