"""Ad hoc SQL over the unified tables."""

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmend.schemas import UNIFIED_TABLE_SCHEMAS


def ask(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    query: str,
    parameters: Mapping[str, object] | None = None,
    table_names: Iterable[str] = tuple(UNIFIED_TABLE_SCHEMAS),
) -> DataFrame:
    """Run a SQL query that references tables by name and uses ``:name`` parameter markers.

    Referenced tables are loaded with ``read_table`` and exposed as CTEs, so the session's views
    are unaffected. Parameters are bound as values and never parsed as SQL; a ``datetime`` is
    bound as ``TIMESTAMP_NTZ`` to match the timestamps in the tables.
    """
    tables = {
        name: read_table(name)
        for name in table_names
        if re.search(rf"\b{name}\b", query, re.IGNORECASE)
    }
    if tables:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        query = f"WITH {ctes} (\n{escaped_query}\n)"
    bound_parameters = {
        name: (
            expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")
            if isinstance(value, datetime)
            else value
        )
        for name, value in (parameters or {}).items()
    }
    return spark.sql(query, args=bound_parameters, **tables)
