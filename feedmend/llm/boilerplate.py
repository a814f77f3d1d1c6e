"""Remove boilerplate lines based on their document frequency within each host.

A menu or footer appears on a large fraction of a host's pages, whether the host has ten pages or ten
million, so lines are classified by that fraction rather than by a corpus-wide count. Only line hashes
are counted, with map-side partial aggregation, so hot hosts and hot lines do not cause partition
skew. The texts are shuffled once, and are not partitioned by host alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from feedmend.llm.frames import (
    materialize,
    restore_columns,
    stash_columns,
    apply_bloom_filter,
)
from feedmend.operators.joins import lookup

# HTML elements that start a new line, and the HTML entities to decode.
_BLOCK_ELEMENTS = "p|li|br|div|h[1-6]|ul|ol|tr|td|th|nav|title|article|section|header|footer|aside|blockquote|pre"
_HTML_ENTITIES = {
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
    "amp": "&",
}
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def visible_lines(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per block element."""
    hidden_pattern = r"(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    text = regexp_replace(
        html,
        rf"(?is)<(?:{hidden_pattern}|(?!/?(?:{_BLOCK_ELEMENTS})\b)[a-z/!][^<>]*>)",
        "",
    )
    block_pattern = rf"</?(?i:{_BLOCK_ELEMENTS})\b[^<>]*>"
    text = btrim(
        regexp_replace(text, rf"{block_pattern}(?:\s*+{block_pattern})*+", "\n"),
        lit(_WHITESPACE_CHARS + "\n"),
    )
    for name, character in _HTML_ENTITIES.items():
        text = replace(text, lit(f"&{name};"), lit(character))
    return text


def drop_boilerplate(
    pages_df: DataFrame,
    host: str = "host",
    ratio: float = 0.05,
    min_pages: int = 5,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the pages with the same ``host``.

    Lines are trimmed before comparison and counted once per page. Lines on fewer than ``min_pages``
    pages are always kept, so that small sites do not lose all their content. Pages with the same host
    and identical text count as one, so duplicate pages or rows do not turn body text into boilerplate.
    Duplicate rows all get the same result. If set, ``count_as`` names an output column with the number
    of lines removed from each page. All other columns are unchanged.

    Blank lines and lines exactly at the ratio are kept. Null texts stay null and do not count as pages;
    empty texts do count. A page with every line removed becomes empty. Texts are never truncated,
    pages without a host are grouped as one site, and empty input produces empty output.
    """
    lines = split("text", "\n")
    keyed_df = stash_columns(pages_df, host=host, text="text").withColumn(
        "digest", unhex(md5("text"))
    )
    hashed_df = keyed_df.filter(col("text").isNotNull()).select(
        "host", "digest", transform(lines, _line_key).alias("keys")
    )
    distinct_pages_df = materialize(hashed_df.distinct())
    boilerplate_df = materialize(
        _find_frequent_lines(distinct_pages_df, ratio, min_pages)
    )

    exploded_df = distinct_pages_df.select(
        "host", "digest", posexplode("keys").alias("line_no", "line_key")
    )
    matched_df = lookup(
        apply_bloom_filter(exploded_df, boilerplate_df, "line_key"),
        boilerplate_df,
        ["host", "line_key"],
        "left_semi",
    )
    dropped_lines_df = matched_df.groupBy("host", "digest").agg(
        collect_list("line_no").alias("dropped")
    )

    annotated_df = lookup(keyed_df, dropped_lines_df, ["host", "digest"]).withColumn(
        "lines", when(col("dropped").isNotNull(), lines)
    )
    retained_indices = array_except(
        transform("lines", lambda _, line_no: line_no), "dropped"
    )
    cleaned_text = coalesce(
        array_join(
            transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
        ),
        "text",
    )
    count_columns = (
        {count_as: coalesce(array_size("dropped"), lit(0)).cast("long")}
        if count_as
        else {}
    )
    return restore_columns(annotated_df, pages_df, text=cleaned_text, **count_columns)


def _line_key(line: Column) -> Column:
    trimmed = btrim(line, lit(_WHITESPACE_CHARS))
    return when(trimmed != "", xxhash64("host", trimmed))


def _find_frequent_lines(
    pages_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    host_totals_df = pages_df.groupBy("host").agg(count("*").alias("host_pages"))
    page_lines_df = pages_df.select(
        "host", explode(array_distinct("keys")).alias("line_key")
    )
    line_counts_df = page_lines_df.groupBy("host", "line_key").agg(
        count("line_key").alias("pages")
    )
    candidates_df = lookup(
        line_counts_df.filter(col("pages") >= min_pages),
        host_totals_df,
        ["host"],
        "inner",
    )
    return candidates_df.filter(col("pages") / col("host_pages") > ratio)
