"""Command-line interface. Run ``python -m feedmend COMMAND ...``, or pass ``feedmend/__main__.py`` to ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmend import schemas
from feedmend.jobs import (
    full_load,
    incremental,
    masters,
    orders,
    quarantine,
    registry,
    uploads,
)
from feedmend.jobs.common import REGISTRY_TABLE, LoadClock
from feedmend.mapping import language_model, name_similarity
from feedmend.plans import registry as registry_plans
from feedmend.plans import routing
from feedmend.queries import discover_queries
from feedmend.reports import questions
from feedmend.schemas import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    RECON_FEED,
    Feed,
)
from feedmend.session import build_session
from feedmend.sources.column_rules import default_column_rules
from feedmend.sources.exports import EXPORT_FORMATS, read_feed_files
from feedmend.sources.filesystem import Folder
from feedmend.sources.landing import write_landing_feeds, read_landed_feed
from feedmend.sources.tables import TABLE_SCHEMAS, TableFolder
from feedmend.sources.uploads import profile, read_upload_folder, unreadable
from feedmend.sources.warehouse import Warehouse
from feedmend.streaming.customers import maintain_customers
from feedmend.streaming.files import read_file_stream
from feedmend.streaming.orders import (
    append_shop_lines,
    maintain_monthly_revenue,
    maintain_recon_orders,
)
from feedmend.streaming.registry import maintain_registry
from feedmend.streaming.sink import WarehouseSink
from feedmend.streaming.unified import stream_unified_load

# Stream name -> (input schema, function that starts the streaming query).
STREAMS = {
    "shop-lines": (ORDER_FEED.schema, append_shop_lines),
    "recon-orders": (RECON_FEED.schema, maintain_recon_orders),
    "customers": (
        CUSTOMER_FEED.schema,
        lambda stream, sink: maintain_customers(stream, sink, LoadClock().day),
    ),
    "registry": (schemas.UPLOADS_SCHEMA, maintain_registry),
    "monthly-revenue": (schemas.ORDERS_SCHEMA, maintain_monthly_revenue),
}


class Commands:
    """Subcommand handlers, one method each. A returned DataFrame is printed or written to ``--output``."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def full_load(self) -> None:
        """Rebuild the four unified tables from the four feeds."""
        job = full_load.keyed_full_load if self._options.keyed else full_load.full_load
        job(
            self._warehouse,
            {feed.name: self._feed(feed) for feed in FEEDS},
            self._clock,
        )

    def land(self) -> None:
        """Write Parquet feeds as JSON and CSV files, preserving each record's position."""
        write_landing_feeds(
            self._spark,
            TableFolder(self._spark, self._options.input).feeds(),
            self._options.landing,
        )

    def load_customers(self) -> None:
        """Load customer files, replacing rows previously loaded from the same files."""
        masters.load_customers(self._warehouse, self._feed(CUSTOMER_FEED), self._clock)

    def load_products(self) -> None:
        """Load catalog files, replacing rows previously loaded from the same files."""
        masters.load_products(self._warehouse, self._feed(PRODUCT_FEED), self._clock)

    def refresh_orders(self) -> None:
        """Rebuild the orders and order items from both order line feeds."""
        orders.refresh_orders(
            self._warehouse, self._feed(ORDER_FEED), self._feed(RECON_FEED), self._clock
        )

    def append_items(self) -> None:
        """Append rows from both order line feeds to the order items table."""
        orders.append_order_items(
            self._warehouse, self._feed(ORDER_FEED), self._feed(RECON_FEED), self._clock
        )

    def load_pending(self) -> None:
        """Load the feed files that the registry lists as pending, customers and products first."""
        warehouse = self._warehouse
        clock = self._clock
        file_names = incremental.get_pending_file_names(self._warehouse)
        customer_feed, product_feed, order_feed, recon_feed = (
            self._feed(feed, only=file_names) for feed in FEEDS
        )
        incremental.load_pending_masters(warehouse, customer_feed, product_feed, clock)
        incremental.load_pending_orders(warehouse, order_feed, recon_feed, clock)

    def load_files(self) -> None:
        """Load the given file ids, or all pending files, from their registered paths."""
        load_options = {
            "entity_type": self._options.entity_type,
            "file_format": self._options.format,
        }
        uploads.load_registered_files(
            self._warehouse,
            self._column_rules,
            self._clock,
            self._options.file_id,
            **load_options,
        )

    def load_lines(self) -> None:
        """Load both order line feeds and quarantine the lines that cannot be loaded yet."""
        quarantine.load_with_quarantine(
            self._warehouse, self._feed(ORDER_FEED), self._feed(RECON_FEED), self._clock
        )

    def replay_rejected(self) -> DataFrame:
        """Retry quarantined lines against the current customers and products, and list each line's outcome."""
        return quarantine.replay_rejected_lines(self._warehouse, self._clock)

    def register(self) -> DataFrame:
        """Profile and register the files in a folder, and list the unreadable ones."""
        registry.register_uploads(self._warehouse, self._uploads)
        return unreadable(profile(self._uploads))

    def preflight(self) -> DataFrame:
        """Validate the columns of each file in a folder before loading."""
        results_df = routing.preflight(profile(self._uploads), self._column_rules)
        return (
            self._uploads.select("upload_id", "file_path")
            .join(results_df, "upload_id")
            .drop("upload_id")
        )

    def suggest(self) -> DataFrame:
        """Suggest column mappings from the input files to the unified tables or a custom schema."""
        spark, targets = self._spark, self._options.target
        rules = (
            name_similarity.build_rules_for_targets(spark, targets)
            if targets
            else self._column_rules
        )
        profiles = profile(routing.with_route(self._uploads))
        model_config = language_model.get_model_config(spark)
        return language_model.infer_mappings_with_model(
            profiles, rules, **model_config, targets=targets or language_model.TARGETS
        )

    def process_uploads(self) -> DataFrame:
        """Load each uploaded file according to its format and header, and list each file's outcome."""
        load_options = {
            "file_path": self._options.file_path,
            "entity_type": self._options.entity_type,
        }
        files = self._uploads
        snapshot = self._warehouse.snapshot()
        if REGISTRY_TABLE in snapshot:
            files = registry_plans.with_registered_entity(
                files, snapshot.read(REGISTRY_TABLE)
            )
        uploads.process_uploads(
            self._warehouse, files, self._column_rules, self._clock, **load_options
        )
        return self._warehouse.read(uploads.RESULTS_TABLE)

    def files(self) -> DataFrame:
        """List the registered files, newest first."""
        files = self._warehouse.read(REGISTRY_TABLE)
        if self._options.file_id:
            files = registry_plans.filter_by_ids(files, self._options.file_id)
        return registry_plans.with_queue_position(
            registry_plans.pending(files) if self._options.pending else files
        )

    def adopt(self) -> None:
        """Register existing Parquet files as warehouse tables without copying them."""
        TableFolder(self._spark, self._options.input).attach_to(
            self._warehouse, *self._options.tables
        )

    def drop_orphans(self) -> None:
        """Delete orders with no matching customer and items with no matching order."""
        orders.drop_orphans(self._warehouse)

    def compact(self) -> None:
        """Compact a table's small files and print the folders no longer referenced by any table."""
        with self._warehouse.transaction() as transaction:
            transaction.compact(self._options.table)
        print(*self._warehouse.unused_folders(), sep="\n")

    def stream(self) -> None:
        """Process new files in a folder, resuming from the stream's last checkpoint."""
        options = self._options
        schema, start_query = STREAMS[options.name]
        stream_df = read_file_stream(
            self._spark, options.input, schema, options.files_per_batch, options.format
        )
        start_query(
            stream_df, WarehouseSink(self._warehouse, options.name, options.interval)
        ).awaitTermination()

    def stream_load(self) -> None:
        """Stream the available files from each feed's landing folder into the unified tables, then stop."""
        options = self._options

        def read_feed_stream(feed: Feed) -> DataFrame:
            folder = f"{options.input}/{feed.name}"
            schema = (
                self._spark.read.parquet(folder).schema
                if options.parquet
                else feed.schema
            )
            file_format = "parquet" if options.parquet else feed.file_format
            return read_file_stream(
                self._spark, folder, schema, options.files_per_batch, file_format
            )

        stream_unified_load(
            self._warehouse,
            {feed.name: read_feed_stream(feed) for feed in self._present_feeds()},
            self._clock,
        )

    def rows(self) -> DataFrame:
        """Fetch the rows loaded into a table from one source file."""
        return self._warehouse.snapshot().read_key(
            self._options.table, self._options.file_name
        )

    def sql(self) -> DataFrame:
        """Run a SQL query against the warehouse tables."""
        snapshot = self._warehouse.snapshot()
        sql_text = self._options.question
        parameters = self._options.parameters
        return questions.ask(
            self._spark, snapshot.read, sql_text, parameters, snapshot.table_names()
        )

    def query(self) -> DataFrame:
        """Run a predefined query against a folder of Parquet tables or a warehouse."""
        return discover_queries()[self._options.name](self._spark, self._options.input)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._options.warehouse)

    @property
    def _clock(self) -> LoadClock:
        return (
            LoadClock(self._options.loaded_at)
            if self._options.loaded_at
            else LoadClock()
        )

    @property
    def _uploads(self) -> DataFrame:
        if self._options.input.endswith(".parquet"):
            return self._spark.read.schema(schemas.UPLOADS_SCHEMA).parquet(
                self._options.input
            )
        return read_upload_folder(
            self._spark, self._options.input, self._options.entity_type
        )

    @property
    def _column_rules(self) -> DataFrame:
        if not self._options.column_rules:
            return default_column_rules(self._spark)
        return self._spark.read.schema(schemas.COLUMN_RULES_SCHEMA).parquet(
            self._options.column_rules
        )

    def _present_feeds(self) -> list[Feed]:
        """Return the feeds that have a subfolder. Raise if none do, so a mistyped path cannot empty the warehouse."""
        if present_feeds := [
            feed
            for feed in FEEDS
            if Folder(self._spark, self._options.input).has(feed.name)
        ]:
            return present_feeds
        raise FileNotFoundError(
            f"{self._options.input} has no subfolder named after a feed"
        )

    def _feed(self, feed: Feed, only: Collection[str] | None = None) -> DataFrame:
        folder = self._options.input
        if self._options.layout == "parquet":
            return TableFolder(self._spark, folder).read_as_written(feed.name)
        self._present_feeds()
        if self._options.layout == "landed":
            return read_landed_feed(self._spark, f"{folder}/{feed.name}", feed)
        dialect = {
            "multi_line": not self._options.single_line,
            "null_texts": self._options.null_text,
        }
        read_options = {"file_format": self._options.format, "only": only}
        return read_feed_files(
            self._spark, f"{folder}/{feed.name}", feed, **dialect, **read_options
        )


def _option(name: str, description: str, **kwargs: object) -> tuple[str, dict]:
    return name, {"help": description, **kwargs}


_WAREHOUSE_ARG = _option("warehouse", "the folder of the written tables")
_TABLE_ARG = _option("table", "the name of a table in the warehouse")
_LOADED_AT_ARG = _option(
    "--loaded-at",
    "the load time, which also dates ages (default: now)",
    type=datetime.fromisoformat,
)
_COLUMN_RULES_ARG = _option(
    "--column-rules",
    "a Parquet table of accepted column names (default: the built-in ones)",
)
_FILE_ID_ARG = _option(
    "--file-id",
    "only the registered file of this id; may be repeated",
    type=int,
    action="append",
)
_BATCH_SIZE_ARG = _option("--files-per-batch", "the most files in one batch", type=int)
_FEED_ARGS = (
    _option("input", "a folder with a subfolder, or a Parquet table, for each feed"),
    _option(
        "--layout",
        "what the input holds",
        choices=("exports", "landed", "parquet"),
        default="exports",
    ),
    _option(
        "--format",
        "the format of all exports, whatever their names end in",
        choices=EXPORT_FORMATS,
    ),
    _option(
        "--single-line",
        "no CSV field of the exports holds a line break, so split them",
        action="store_true",
    ),
    _option(
        "--null-text",
        "a text that means null in the exports, such as NA",
        action="append",
        default=[],
    ),
    _WAREHOUSE_ARG,
    _LOADED_AT_ARG,
)
_UPLOAD_ARGS = (
    _option("input", "a file, a folder of files, or a Parquet table of uploads"),
    _option(
        "--entity-type",
        "what the files hold: order, " + ", ".join(feed.entity for feed in FEEDS),
    ),
)
_OUTPUT_ARGS = (
    _option(
        "--output", "write all rows to this new Parquet folder instead of printing some"
    ),
    _option("--show", "how many rows to print", type=int, default=20),
)
_COMMAND_ARGS: dict[Callable, Sequence[tuple[str, dict]]] = {
    Commands.full_load: (
        *_FEED_ARGS,
        _option(
            "--keyed", "use the tolerant rules and enforce keys", action="store_true"
        ),
    ),
    Commands.land: (
        _option("input", "a folder of Parquet tables"),
        _option("landing", "a new folder for the files"),
    ),
    Commands.load_customers: _FEED_ARGS,
    Commands.load_products: _FEED_ARGS,
    Commands.refresh_orders: _FEED_ARGS,
    Commands.append_items: _FEED_ARGS,
    Commands.load_pending: _FEED_ARGS,
    Commands.load_files: (
        _WAREHOUSE_ARG,
        _FILE_ID_ARG,
        _UPLOAD_ARGS[1],
        _COLUMN_RULES_ARG,
        _LOADED_AT_ARG,
        _option(
            "--format",
            "the files' format, whatever their names end in",
            choices=("csv", "tsv", "json"),
        ),
    ),
    Commands.load_lines: _FEED_ARGS,
    Commands.replay_rejected: (_WAREHOUSE_ARG, _LOADED_AT_ARG, *_OUTPUT_ARGS),
    Commands.register: (*_UPLOAD_ARGS, _WAREHOUSE_ARG, *_OUTPUT_ARGS),
    Commands.preflight: (*_UPLOAD_ARGS, _COLUMN_RULES_ARG, *_OUTPUT_ARGS),
    Commands.suggest: (
        *_UPLOAD_ARGS,
        _COLUMN_RULES_ARG,
        *_OUTPUT_ARGS,
        _option(
            "--target",
            "a table.column of your own schema; may be repeated",
            action="append",
        ),
    ),
    Commands.process_uploads: (
        *_UPLOAD_ARGS,
        _WAREHOUSE_ARG,
        _COLUMN_RULES_ARG,
        _LOADED_AT_ARG,
        *_OUTPUT_ARGS,
        _option("--file-path", "load only the upload with this path"),
    ),
    Commands.files: (
        _WAREHOUSE_ARG,
        _FILE_ID_ARG,
        _option("--pending", "only those that await loading", action="store_true"),
        *_OUTPUT_ARGS,
    ),
    Commands.adopt: (
        _option("input", "a folder of Parquet tables"),
        _WAREHOUSE_ARG,
        _option(
            "tables",
            "the tables to adopt",
            nargs="+",
            choices=list(TABLE_SCHEMAS),
            metavar="table",
        ),
    ),
    Commands.drop_orphans: (_WAREHOUSE_ARG,),
    Commands.compact: (_WAREHOUSE_ARG, _TABLE_ARG),
    Commands.stream: (
        _option("name", "the stream to run", choices=list(STREAMS)),
        _option("input", "the folder in which files arrive"),
        _WAREHOUSE_ARG,
        _option(
            "--format",
            "the files' format",
            choices=("parquet", "csv", "json"),
            default="parquet",
        ),
        _option(
            "--interval", "keep running with a batch this often, such as '1 minute'"
        ),
        _BATCH_SIZE_ARG,
    ),
    Commands.stream_load: (
        _option("input", "a landing folder with a subfolder for each feed"),
        _WAREHOUSE_ARG,
        _LOADED_AT_ARG,
        _BATCH_SIZE_ARG,
        _option(
            "--parquet", "the files are Parquet, not JSON and CSV", action="store_true"
        ),
    ),
    Commands.rows: (
        _WAREHOUSE_ARG,
        _TABLE_ARG,
        _option("file_name", "the name of a source file"),
        *_OUTPUT_ARGS,
    ),
    Commands.sql: (
        _WAREHOUSE_ARG,
        _option("question", "SQL text, in which :name marks a parameter"),
        _option("--parameters", "a JSON object of parameter values", type=json.loads),
        *_OUTPUT_ARGS,
    ),
    Commands.query: (
        _option(
            "name",
            "one of the queries below",
            choices=list(discover_queries()),
            metavar="name",
        ),
        _option("input", "a folder of Parquet tables, or a warehouse"),
        *_OUTPUT_ARGS,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``Commands`` method, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="feedmend", description="Reconcile messy exports into unified tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arguments in _COMMAND_ARGS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=method)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(
        Commands(SparkSession.getActiveSession() or build_session(), args)
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
