"""Apply NumPy and Arrow functions to a DataFrame's text column in size-bounded batches."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Target size of a slice of texts, in bytes. A single long text can exceed it.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is below ``limit``."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(weights)]))


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], dict[str, Any]], output_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the fields in ``output_ddl``, computed by ``func`` for each slice of texts.

    ``func`` receives null texts as empty strings. For each field it returns one value per text, or any number
    of values along with ``row``, the index of each value's source text. Other columns pass through unless an
    output field has the same name. Sets the session's Arrow batch byte limit if none is configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    output_schema = StructType.fromDDL(output_ddl)
    df = df.drop(*output_schema.names)
    arrow_fields = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_weight(sizes + 100, SLICE_BYTES):
                values = func(batch["text"][row_slice].fill_null(""))
                result = batch[row_slice].drop_columns("text")
                if "row" in values:
                    result = result.take(values["row"])
                for field in arrow_fields:
                    result = result.append_column(
                        field, pa.array(values[field.name], field.type)
                    )
                yield result

    return df.mapInArrow(
        process_batches,
        StructType(df.drop("text").schema.fields + output_schema.fields),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast plain-data ``args`` and return a getter that calls ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_byte_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the segments of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
