"""SentencePiece encoding (using batched Viterbi search) and decoding.

Texts are split into words, and ``feedmend.llm.viterbi`` segments each distinct word once. The
``sentencepiece`` library only loads the model and normalises the text. Neither operation needs a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from feedmend.llm.batches import (
    SLICE_BYTES,
    split_at_byte_offsets,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    slice_by_weight,
)
from feedmend.llm.piece_model import NO_PIECE, WORD_START, PieceModel
from feedmend.llm.viterbi import segment
from feedmend.llm.word_cache import WordCache, read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceEncoder:
    """Encode texts as token ids. Out-of-vocabulary characters use byte fallback if available, else the unknown id."""

    def __init__(self, model_proto: bytes):
        self._model = PieceModel(model_proto)
        self._byte_ids = np.array(
            [
                self._model.processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in range(256)
            ]
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(
            pa.array(
                map(self._model.processor.normalize, texts.to_pylist()), pa.string()
            )
        )
        first, second, third = WORD_START.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return self._cache.encode(data, offsets, is_word_start)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, splitting at boundaries no piece can span so that scripts without spaces also batch well."""
        code_points = np.frombuffer(
            flatten_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._model.joinable(code_points)
        is_boundary[word_offsets] = True
        return self._spelt_out(
            segment(self._model, code_points, np.flatnonzero(is_boundary)),
            code_points,
            word_offsets,
        )

    def _spelt_out(
        self, path: np.ndarray, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> pa.ListArray:
        is_fallback = (path == self._model.unknown) & (
            self._byte_ids[0] != self._model.unknown
        )
        counts = (path != NO_PIECE).astype(np.int64)
        counts[is_fallback] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_fallback], side="right"
        )
        ids = np.repeat(path, counts)
        offsets = lengths_to_offsets(counts)
        fallback_bytes = np.frombuffer(
            code_points[is_fallback].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[:-1][is_fallback], counts[is_fallback])] = (
            self._byte_ids[fallback_bytes]
        )
        return pa.ListArray.from_arrays(offsets[word_offsets], ids)


class PieceDecoder:
    """Decode token ids to texts with a single gather from a table of piece bytes."""

    def __init__(self, model_proto: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(piece_id: int) -> bytes:
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            piece = processor.id_to_piece(piece_id)
            return (
                bytes([int(piece[1:-1], 16)])
                if processor.is_byte(piece_id)
                else piece.replace(WORD_START, " ").encode()
            )

        self._surfaces = pa.array(
            map(id_to_bytes, range(len(processor))), pa.large_binary()
        )
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(WORD_START) else b""
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [pa.array([], pa.string())]
        for batch in slice_by_weight(counts, SLICE_BYTES // 4):
            data, offsets = flatten_to_bytes(
                self._surfaces.take(ids[batch].flatten()).fill_null(b"")
            )
            texts = split_at_byte_offsets(
                data, offsets[lengths_to_offsets(counts[batch])]
            ).to_pylist()
            texts = [
                text.removeprefix(self._added_prefix).decode(errors="replace")
                for text in texts
            ]
            decoded.append(
                pa.array(
                    texts,
                    pa.string(),
                    mask=ids[batch].is_null().to_numpy(zero_copy_only=False),
                )
            )
        return pa.concat_arrays(decoded)


def encode_pieces(
    documents: DataFrame, model_path: str = DEFAULT_MODEL, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` using a unigram or BPE SentencePiece model.

    If ``verify`` is set, also add ``round_trip``, indicating whether decoding the ids reproduces the text.

    Null or empty text has no ids, and long text is never truncated. Ties between unigram paths go to
    the one with the longer last piece. Rows are encoded independently, including duplicates. Other
    columns are preserved unless they share a name with an output column. Empty input produces empty output.
    """
    model_proto = read_vocabulary(model_path)
    get_encoder, get_decoder = (
        cache_per_worker(documents.sparkSession, codec_class, model_proto)
        for codec_class in (PieceEncoder, PieceDecoder)
    )

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_encoder().encode(texts)
        return {
            "ids": ids,
            "round_trip": verify and pc.equal(get_decoder().decode(ids), texts),
        }

    return map_texts(
        documents, encode_batch, "ids array<int>" + ", round_trip boolean" * verify
    )


def decode_pieces(encoded: DataFrame, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

    The result is the original text after model normalisation, except that the whitespace marker U+2581
    decodes to a space. A null array produces null text, control ids and null elements are skipped, and
    invalid UTF-8 is replaced with U+FFFD. An id outside the vocabulary fails the job.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, PieceDecoder, read_vocabulary(model_path)
    )

    @arrow_udf(StringType())
    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids)

    return encoded.withColumn("text", decode_batch("ids"))
