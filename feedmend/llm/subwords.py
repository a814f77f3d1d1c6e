"""Hashed character n-gram features for the language and toxicity classifiers."""

import sys
from collections.abc import Sequence

import numpy as np

_BOUNDARY = ord(" ")
_UNSEEN = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SubwordHasher:
    """Hashes the character n-grams of words: lowercased runs of letters with a boundary marker at each end."""

    def __init__(self, ngram_sizes: Sequence[int], hash_bits: int):
        self._sizes = ngram_sizes
        self._shift = np.uint32(32 - hash_bits)
        self._folded = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def buckets(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram in every word, or an empty array if the text has no letters."""
        code_points = self._fold(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
        is_letter = code_points != _BOUNDARY
        hashes = code_points * _HASH_MULTIPLIER
        within_word = is_letter
        ngram_hashes = []
        for size in range(1, max(self._sizes) + 1):
            if size in self._sizes:
                ngram_hashes.append(hashes[within_word])
            hashes = (
                (hashes ^ (hashes >> np.uint32(15)))[:-1] + code_points[size:]
            ) * _HASH_MULTIPLIER
            within_word = (
                is_letter[:-1] | is_letter[1:]
                if size == 1
                else within_word[:-1] & is_letter[size - 1 : -1]
            )
        return np.concatenate(ngram_hashes) >> self._shift

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash buckets of a text and their counts."""
        return np.unique(self.buckets(text).view(np.int32), return_counts=True)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase letters and map other characters to the boundary marker, caching each on first use."""
        folded = self._folded[code_points]
        if folded.all():
            return folded
        for code_point in np.unique(code_points[folded == _UNSEEN]).tolist():
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0])
                if chr(code_point).isalpha()
                else _BOUNDARY
            )
        return self._folded[code_points]
