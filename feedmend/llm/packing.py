"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. The pieces
are then sorted by descending length, and each is assigned to the open sequence with the smallest
remaining capacity that fits it (Ding et al., "Fewer truncations improve language modeling", 2024).

The algorithm is sequential, so pieces are hash-partitioned into groups of bounded size, each with a
representative length distribution, and every group is packed by its own task. Token ids are shuffled
once, and the result does not depend on the input partitioning.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedmend.llm.batches import (
    split_at_byte_offsets,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
)
from feedmend.llm.byte_pairs import ByteLevelEncoder
from feedmend.llm.word_cache import read_vocabulary

ID_BYTES = 4


class OpenSequences:
    """Open sequences indexed by remaining capacity. A segment tree finds the best fit in O(log window)."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = {}

    def add(self, sequence_id: int, capacity: int) -> None:
        self._waiting.setdefault(capacity, []).append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._waiting[capacity].pop()
        if not self._waiting[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def pack_best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Pack pieces in the given order and return the sequence id and offset of each."""
    open_sequences = OpenSequences(window)
    num_sequences = 0
    placements = []
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences += sequence_id == num_sequences
        placements.append((sequence_id, window - capacity))
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return placements


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str = "byte_bpe_50k.json",
    window: int = 1024,
    end_id: int = 0,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its document, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` within that sequence.
    ``group_pieces`` bounds the expected number of pieces per group.

    Null or empty text produces only the end id, and long text is never truncated. Ties on piece length
    are broken by ``doc_id`` and ``start``. Duplicate rows are packed separately, a null ``doc_id`` is
    passed through, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    texts = documents.select("doc_id", "text")
    get_encoder = cache_per_worker(
        documents.sparkSession, ByteLevelEncoder, read_vocabulary(tokenizer_path)
    )
    pieces = map_texts(
        texts,
        lambda batch: _split_into_pieces(get_encoder().encode(batch), window, end_id),
        "start long, length long, doc_tokens long, ids binary",
    )
    # Each token covers at least one byte, which gives an upper bound on the piece count without tokenizing.
    num_docs, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    num_groups = max(
        1, math.ceil((num_docs + (total_bytes or 0) / window) / group_pieces)
    )
    schema = StructType(
        pieces.schema.fields
        + StructType.fromDDL("sequence_id long, offset long").fields
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group.drop_columns("group"), group["group"][0].as_py(), num_groups, window
        )

    bucketed = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "start", "ids"), lit(num_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack, schema)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``n_tokens``, ``piece_lengths`` and ``ids``.

    ``ids`` are padded to the window size unless the token count is a power of two. ``piece_lengths``
    gives the attention mask boundaries.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little") * window)
    padded = concat(
        aggregate("parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)),
        padding,
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    ids = substring(padded, 1, (length * ID_BYTES).cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.length").alias("piece_lengths"),
        ids.alias("ids"),
    )


def _split_into_pieces(encoded: pa.ListArray, window: int, end_id: int) -> dict:
    """Append ``end_id`` to each document and split it into full windows and a remainder."""
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // window)
    row = np.repeat(np.arange(len(token_counts)), piece_counts)
    start = concat_ranges(0, piece_counts) * window
    length = np.minimum(window, token_counts[row] - start)
    pieces = split_at_byte_offsets(ids, lengths_to_offsets(length) * ID_BYTES)
    return {
        "row": row,
        "start": start,
        "length": length,
        "doc_tokens": token_counts[row],
        "ids": pieces,
    }


def _pack_group(
    pieces: pa.Table, group_id: int, num_groups: int, window: int
) -> pa.Table:
    """Pack one group. Sequence ids satisfy ``id % num_groups == group_id``, so they are unique across groups."""
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("doc_id", "start", "ids")),
    ]
    order = pc.sort_indices(pieces, sort_keys).to_numpy()
    placements = np.empty((len(order), 2), np.int64)
    placements[order] = pack_best_fit(
        pieces["length"].to_numpy()[order].tolist(), window
    )
    packed = pieces.append_column(
        "sequence_id", pa.array(placements[:, 0] * num_groups + group_id)
    )
    return packed.append_column("offset", pa.array(placements[:, 1]))
