"""Shingle sets and their circulant MinHash signatures.

C-MinHash (Li and Li, ICML 2022) uses two permutations instead of one per signature element. The first
maps shingles to positions in a circular array. Element k is the minimum over those positions of the second
permutation, circularly shifted by k. All hash values for one shingle are therefore contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from feedmend.llm.batches import map_texts, lengths_to_offsets, cache_per_worker

PERMUTATION_BITS = 20
_SHINGLES_PER_STEP = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``shingle_size``-word shingles. Shorter texts form one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with no words has no shingles.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    shingle_size = min(shingle_size, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class CirculantHasher:
    """Computes C-MinHash signatures using two permutations generated from the seed."""

    def __init__(self, num_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter, self.values = (
            rng.permutation(1 << PERMUTATION_BITS).astype(np.uint32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.concatenate([self.values[-num_hashes:], self.values]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature, where element k (1-based) is the minimum ``values[position - k]`` over all shingles."""
        positions = self.scatter[shingles >> np.uint64(64 - PERMUTATION_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 1 << PERMUTATION_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes[::-1]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Two sets with Jaccard similarity s share no band with probability about ``(1 - s**band_rows) ** bands``.

    With the defaults, this false negative rate is 6 in 100,000 at s = 0.8 and 3 in 10 million at s = 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.band_rows) ** self.bands

    def sign(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, a 128-bit ``digest`` of the shingle set, and LSH ``buckets``, one per band."""
        get_hasher = cache_per_worker(
            documents.sparkSession,
            CirculantHasher,
            self.bands * self.band_rows,
            self.seed,
        )
        band_multipliers = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.bands, self.band_rows), np.uint64
        )

        def hash_batch(texts: pa.Array) -> dict:
            shingle_sets = self._sets(texts)
            signatures = np.stack(
                [get_hasher().signature(shingles) for shingles in shingle_sets]
            )
            buckets = (
                (
                    signatures.reshape(len(shingle_sets), *band_multipliers.shape)
                    * band_multipliers
                )
                .sum(axis=2)
                .view(np.int64)
            )
            return {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(buckets),
            }

        return map_texts(
            documents, hash_batch, "n_shingles long, digest binary, buckets array<long>"
        )

    def shingle(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its full set of hashed ``shingles``."""

        def shingle_batch(texts: pa.Array) -> dict:
            shingle_sets = self._sets(texts)
            offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
            return {
                "shingles": pa.ListArray.from_arrays(
                    offsets, np.concatenate(shingle_sets).view(np.int64)
                )
            }

        return map_texts(documents, shingle_batch, "shingles array<long>")

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            hash_shingles(text, self.shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
