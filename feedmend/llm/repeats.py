"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A position starts a duplicate if its LPF is at least ``length`` bytes. A suffix array of the whole corpus
would be several times the corpus size, so only the parts that can contain such a factor are built
(see ``feedmend.llm.suffix_order`` for the definitions of window, anchor and lead):

1. Split each text into *runs* of windows that share an anchor, each represented by a few integers.
2. Skip runs whose anchor substring occurs only once, since they are unique. Deduplicate runs with identical
   bytes and pass on only the first occurrence. This handles duplicate groups of any size.
3. Group the bytes of the remaining runs by anchor substring and sort the suffixes within each group.
4. Split skewed groups by lead and regroup the parts by the longer substring that their windows share.
   This stops at single windows in the worst case and never misses a match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmend.llm.batches import (
    SLICE_BYTES,
    flatten_to_bytes,
    map_texts,
    cache_per_worker,
    slice_by_weight,
)
from feedmend.llm.frames import materialize, apply_bloom_filter
from feedmend.llm.suffix_order import (
    CHUNK_WINDOWS,
    Winnower,
    merge_ranges,
    max_lead,
    find_repeated_windows,
)
from feedmend.operators.conform import union_all
from feedmend.operators.joins import lookup

# Approximate number of runs per suffix sort. Keys with more runs than this are treated as skewed and split.
RUNS_PER_SORT = 4096
_PARTS_PER_SPLIT = 8

_DOCUMENT_KEY = ("doc_id", "text_hash")
_WINDOW_COLUMNS = (*_DOCUMENT_KEY, "first", "last")
_RUN_FIELDS = ("first", "last", "anchor", "key", "digest")
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    runs_per_sort: int = RUNS_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset. If ``keep_first`` is false, the first occurrence
    is removed too. Matches may overlap or occur within one document, never cross document boundaries, and
    are computed on the original input. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes for each row. Removal can split a multi-byte character;
    use ``make_valid_utf8`` to repair the output.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id and text count
    as one document and get the same result; null ids sort first. Other columns are ignored, and empty
    input returns no rows.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long")
    text = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text")
    )
    windows = union_all(
        _find_repeated_window_ranges(texts, length, keep_first, runs_per_sort)
    )
    span = struct(col("first").alias("start"), (col("last") + length).alias("end"))
    with_spans = lookup(
        texts,
        windows.groupBy(*_DOCUMENT_KEY).agg(collect_set(span).alias("spans")),
        _DOCUMENT_KEY,
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    return with_spans.mapInArrow(
        lambda batches: _remove_spans_from_batches(batches, arrow_schema), schema
    )


def _find_repeated_window_ranges(
    texts: DataFrame, length: int, keep_first: bool, runs_per_sort: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of window ranges to remove, from ``first`` to ``last`` inclusive."""
    runs = materialize(_extract_anchored_runs(texts, length, keep_first))
    yield runs.where(col("anchor") < 0).select(*_WINDOW_COLUMNS)
    runs = runs.where(col("anchor") >= 0)
    shared_keys = materialize(_find_shared_keys(runs))
    runs = materialize(
        lookup(
            apply_bloom_filter(runs, shared_keys, "key"),
            shared_keys,
            ["key"],
            "left_semi",
        )
    )

    leads_per_part = _PARTS_PER_SPLIT ** math.ceil(
        math.log(length + 1, _PARTS_PER_SPLIT)
    )
    while True:
        duplicates, distinct_runs = _deduplicate_runs(runs, keep_first)
        yield duplicates
        candidates = lookup(
            distinct_runs, _find_shared_keys(distinct_runs), ["key"], "inner"
        )
        candidates = materialize(
            candidates
            if "bytes" in candidates.columns
            else _with_run_bytes(candidates, texts, length)
        )
        is_skewed = (col("runs") > runs_per_sort) & (leads_per_part > 1)
        yield _sort_suffixes(
            candidates.where(~is_skewed), length, keep_first, runs_per_sort
        )
        if candidates.where(is_skewed).isEmpty():
            return
        leads_per_part //= _PARTS_PER_SPLIT
        runs = _split_by_lead(candidates.where(is_skewed), leads_per_part, length)


def _extract_anchored_runs(
    texts: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    get_winnower = cache_per_worker(texts.sparkSession, Winnower, length)

    def extract_runs(batch: pa.Array) -> dict:
        chunk_runs = [np.empty((len(_RUN_FIELDS), 0), np.int64)]
        row_indices = [0]
        for row_idx, text in enumerate(batch.to_pylist()):
            for start in range(0, len(text) - length + 1, CHUNK_WINDOWS):
                runs = _extract_chunk_runs(
                    text[start : start + CHUNK_WINDOWS + length - 1],
                    get_winnower(),
                    length,
                    keep_first,
                )
                runs[:2] += start
                runs[2, runs[2] >= 0] += start
                chunk_runs.append(runs)
                row_indices.append(row_idx)
        fields = dict(zip(_RUN_FIELDS, np.concatenate(chunk_runs, axis=1)))
        return {
            "row": np.repeat(row_indices, [runs.shape[1] for runs in chunk_runs]),
            **fields,
        }

    return map_texts(
        texts, extract_runs, ", ".join(f"{name} long" for name in _RUN_FIELDS)
    )


def _extract_chunk_runs(
    chunk: bytes, winnower: Winnower, length: int, keep_first: bool
) -> np.ndarray:
    """Return the ``_RUN_FIELDS`` of a chunk's distinct runs, plus its internal duplicate ranges with anchor -1.

    Periodic text produces one run per period; deduplicating these locally keeps them out of the shuffle.
    """
    first, last, anchor, key = winnower.runs(chunk)
    digests = [
        xxhash.xxh3_64_intdigest(chunk[a : b + length])
        for a, b in zip(first.tolist(), last.tolist())
    ]
    runs = np.array(
        [first, last, anchor, key, np.array(digests, np.uint64).view(np.int64)]
    )
    if len(set(digests)) == len(digests):
        return runs
    _, first_indices, group_ids, counts = np.unique(
        runs[-1], return_index=True, return_inverse=True, return_counts=True
    )
    is_duplicate = counts[group_ids] > 1
    if keep_first:
        is_duplicate[first_indices] = False
    starts, ends = merge_ranges(first[is_duplicate], last[is_duplicate] + 1)
    duplicate_ranges = np.full((len(_RUN_FIELDS), len(starts)), -1)
    duplicate_ranges[:2] = starts, ends - 1
    return np.concatenate([runs[:, first_indices], duplicate_ranges], axis=1)


def _find_shared_keys(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(count("*").alias("runs")).where(col("runs") > 1)


def _deduplicate_runs(runs: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Return the window ranges of exact duplicate runs, and the first occurrence of each distinct run."""
    content_key = ["key", "digest"]
    position = struct(*_DOCUMENT_KEY, "first")
    run = struct(*_WINDOW_COLUMNS, *runs.drop(*content_key, *_WINDOW_COLUMNS).columns)
    groups = materialize(
        runs.groupBy(*content_key).agg(
            F.min(run).alias("run"), F.max(position).alias("latest")
        )
    )
    first_runs = groups.select(*content_key, "latest", "run.*").withColumn(
        "earliest", position
    )
    duplicate_groups = first_runs.where(col("earliest") != col("latest")).select(
        *content_key, "earliest"
    )
    duplicates = lookup(runs, duplicate_groups, content_key, "inner")
    duplicates = (
        duplicates.where(position != col("earliest")) if keep_first else duplicates
    )
    return duplicates.select(*_WINDOW_COLUMNS), groups.select("key", "run.*")


def _with_run_bytes(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each run's ``bytes``. Runs are grouped by document before the join so each text is fetched once."""
    doc_runs = runs.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct(*runs.drop(*_DOCUMENT_KEY).columns)).alias("wanted")
    )
    doc_runs = materialize(doc_runs)
    joined = lookup(
        apply_bloom_filter(texts, doc_runs, "doc_id"), doc_runs, _DOCUMENT_KEY, "inner"
    ).select("*", inline("wanted"))
    start = (col("first") + 1).cast("int")
    size = (col("last") - col("first") + length).cast("int")
    return joined.select(
        *runs.columns, substring("text", start, size).alias("bytes")
    ).distinct()


def _split_by_lead(runs: DataFrame, leads_per_part: int, length: int) -> DataFrame:
    """Split runs into ranges of ``leads_per_part`` leads, keyed by the bytes that all windows in a range share."""
    anchor = col("anchor")
    lead_low = col("part") * leads_per_part
    lead_high = least(lead_low + leads_per_part - 1, lit(max_lead(length)))
    first = greatest("first", anchor - lead_high)
    last = least("last", anchor - lead_low)

    def slice_bytes(start, end):
        return substring(
            "bytes", (start - col("first") + 1).cast("int"), (end - start).cast("int")
        )

    part_ids = sequence(
        *(floor((anchor - col(bound)) / leads_per_part) for bound in ("last", "first"))
    )
    split_runs = runs.withColumn("part", explode(part_ids)).select(
        *_DOCUMENT_KEY,
        first.alias("first"),
        last.alias("last"),
        "anchor",
        xxhash64(
            slice_bytes(anchor - lead_low, anchor - lead_high + length), "part"
        ).alias("key"),
        slice_bytes(first, last + length).alias("bytes"),
    )
    return split_runs.withColumn("digest", xxhash64("bytes"))


def _sort_suffixes(
    runs: DataFrame, length: int, keep_first: bool, runs_per_sort: int
) -> DataFrame:
    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_runs(bucket, length, keep_first)

    num_buckets = max(1, math.ceil(runs.count() / runs_per_sort))
    bucketed = runs.withColumn("sort", pmod(xxhash64("key"), lit(num_buckets)))
    return bucketed.groupBy("sort").applyInArrow(
        find_repeats, runs.select(*_WINDOW_COLUMNS).schema
    )


def _find_repeats_in_runs(runs: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Find repeats by stacking runs in corpus order, aligned on their anchors so equal windows share a column."""
    sort_keys = [(name, "ascending") for name in (*_DOCUMENT_KEY, "first")]
    runs = runs.sort_by(sort_keys, null_placement="at_start")
    origin = runs["anchor"].to_numpy() - max_lead(length)
    first, last = (
        (runs[bound].to_numpy() - origin)[:, None] for bound in ("first", "last")
    )
    columns = np.arange(max_lead(length) + length)
    aligned = np.zeros((len(runs), len(columns)), np.uint8)
    aligned[(columns >= first) & (columns < last + length)], _ = flatten_to_bytes(
        runs["bytes"].combine_chunks()
    )
    is_repeated = find_repeated_windows(
        aligned, (columns >= first) & (columns <= last), length, keep_first
    )
    rows, edges = np.nonzero(np.diff(is_repeated, axis=1, prepend=False, append=False))
    offsets = origin[rows] + edges
    doc_keys = runs.select(_DOCUMENT_KEY).take(rows[::2])
    return doc_keys.append_column("first", pa.array(offsets[::2])).append_column(
        "last", pa.array(offsets[1::2] - 1)
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_weight(sizes, SLICE_BYTES):
            spans, deduplicated = zip(
                *map(
                    _remove_spans,
                    batch["text"][row_slice].to_pylist(),
                    batch["spans"][row_slice],
                )
            )
            yield pa.record_batch(
                [batch["doc_id"][row_slice], sizes[row_slice], spans, deduplicated],
                schema=schema,
            )


def _remove_spans(
    text: bytes, spans: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    if not spans.is_valid:
        return [], text
    starts, ends = (
        bounds.tolist()
        for bounds in merge_ranges(
            *(field.to_numpy() for field in spans.values.flatten())
        )
    )
    return list(zip(starts, ends)), b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
    )
