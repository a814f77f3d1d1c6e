"""Word-level tokenization cache. Tokens never cross word boundaries, and most words in a corpus are repeats."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmend.llm.batches import split_at_byte_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against the ``TOKENIZER_DIR`` environment variable."""
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_bytes()


class WordCache:
    """Encodes texts word by word, caching words and their token ids until the cache reaches ``capacity`` bytes."""

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        capacity: int = 16 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Encode the UTF-8 texts in ``data``. Words start at each text offset and where ``is_word_start`` is set."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_byte_offsets(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.binary())).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids, encoding any cache misses. The hash table is built on ``words``, the smaller side."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_indices >= 0)
        misses = np.delete(np.arange(len(words)), match_indices[hits])
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words.cast(pa.string()))
        ids = pa.concat_arrays([self._ids.take(hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([match_indices[hits], misses])))
