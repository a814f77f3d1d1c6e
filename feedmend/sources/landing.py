"""Read and write a landing folder: the four feeds as JSON Lines or CSV files with position columns.

Because the files store ``row_id``, ``source_file_name`` and ``row_no``, a feed can be split across any
number of files and read back in parallel without losing record order. For files exported by other
systems, see ``feedmend.sources.exports``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmend.operators.conform import conform, create_empty_df
from feedmend.schemas import FEEDS, Feed
from feedmend.session import run_concurrently
from feedmend.sources.filesystem import Folder

# Quotes are escaped by doubling. No other character is special, including backslash and NUL.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Spark's CSV defaults also trim values and end a record at a quoted line break.
_CSV_DIALECT = {**CSV_QUOTING, "header": True, "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}
# With a non-empty nullValue, an unquoted empty field is still null, but a quoted empty field stays ''.
# With enforceSchema disabled, a header that does not match the schema raises an error instead of being ignored.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff null \uffff",
    }
}
# Multi-line CSV is not splittable, so cap each file at roughly the input size of one task.
RECORDS_PER_FILE = 500_000


def write_landing_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each feed to a new subfolder named after the feed."""

    def write_feed(feed: Feed) -> None:
        writer = conform(feeds[feed.name], feed.schema).write.option(
            "maxRecordsPerFile", RECORDS_PER_FILE
        )
        writer.save(
            f"{folder}/{feed.name}",
            feed.file_format,
            **_WRITE_OPTIONS.get(feed.file_format, {}),
        )

    run_concurrently(
        spark, *(partial(write_feed, feed) for feed in FEEDS if feed.name in feeds)
    )


def read_landed_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's subfolder with its declared text schema. Return an empty DataFrame if there are no files."""
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, feed.schema)
    return spark.read.load(
        folder, feed.file_format, feed.schema, **read_options(feed.file_format)
    )


def read_options(file_format: str) -> dict[str, object]:
    """Return reader options for landing files. They are machine-generated, so a malformed one fails the job."""
    return {"mode": "FAILFAST", **_READ_OPTIONS.get(file_format, {})}
