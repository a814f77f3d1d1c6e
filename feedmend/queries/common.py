"""Shared helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame

from feedmend.jobs.common import LoadClock
from feedmend.plans import lines, references
from feedmend.session import run_concurrently
from feedmend.sources.tables import TableFolder

# Use a fixed clock so that ages and load timestamps are deterministic.
CLOCK = LoadClock(datetime(2025, 2, 28))


def read_stored_keys(tables: TableFolder) -> references.KnownKeys:
    """Read the keys of the stored customers and products."""
    return references.KnownKeys.of(tables.read("customers"), tables.read("products"))


def read_resolved_recon_feed(tables: TableFolder) -> DataFrame:
    """Read all recon (accounting system) lines and resolve their references against the stored keys."""
    return references.resolve_recon_lines(
        tables.read_for_parsing("recon_feed"), read_stored_keys(tables)
    )


def read_resolved_order_feed(tables: TableFolder) -> DataFrame:
    """Read all shop lines and resolve their references against the stored keys."""
    return references.resolve_shop_lines(
        tables.read_for_parsing("order_feed"), read_stored_keys(tables)
    )


def read_typed_lines(tables: TableFolder) -> list[DataFrame]:
    """Return the typed recon lines and shop lines, in that order. The two plans are built concurrently."""
    return run_concurrently(
        tables.spark,
        lambda: lines.recon_lines(read_resolved_recon_feed(tables)),
        lambda: lines.shop_lines(read_resolved_order_feed(tables)),
    )
