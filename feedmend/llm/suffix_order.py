"""NumPy routines for ``feedmend.llm.repeats``: winnowing, suffix arrays and longest previous factors (LPF).

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the start of its quarter-length
substring with the minimum hash, and its *lead* is the distance from the window start to the anchor.
Equal windows have equal anchor substrings and equal leads, regardless of their position.
"""

from collections.abc import Iterator

import numpy as np

# Number of windows per chunk when computing anchors.
CHUNK_WINDOWS = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def max_lead(length: int) -> int:
    """Return the maximum lead for a window of ``length`` bytes."""
    return length - max(1, length // 4)


class Winnower:
    """Groups the windows of a text into runs that share an anchor (winnowing: Schleimer et al., 2003)."""

    def __init__(self, length: int):
        self._choices = max_lead(length) + 1
        self._core = length - max_lead(length)
        size = CHUNK_WINDOWS + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def runs(
        self, chunk: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's first window, last window, anchor and anchor substring hash."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(chunk, np.uint8) * self._powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        num_hashes = len(prefix_sums) - self._core
        hashes = (
            prefix_sums[self._core :] - prefix_sums[:num_hashes]
        ) * self._inverses[:num_hashes]
        minima = hashes & ~self._place_mask | self._places[:num_hashes]
        width = 1
        while width < self._choices:
            step = min(width, self._choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        bounds = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        anchors = (minima[bounds[:-1]] & self._place_mask).view(np.int64)
        return bounds[:-1], bounds[1:] - 1, anchors, hashes[anchors].view(np.int64)


def iter_suffix_arrays(
    aligned: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the rows of a byte matrix by suffix, for each starting column where a full window fits.

    Yields the column, the row order and the longest common prefix (LCP) array. Only the last column uses
    a comparison sort. Each earlier order is induced from the next by a stable sort on one byte, and its
    LCP values are range minima of the next column's LCP array (Durbin, "PBWT", 2014).
    """
    column = aligned.shape[1] - length
    suffixes = np.ascontiguousarray(aligned[:, column:])
    order = np.argsort(suffixes.view(f"S{length}").ravel())
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    lcp = np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)
    ).astype(np.int32)
    yield column, order, lcp
    while column:
        column -= 1
        first_bytes = aligned[order, column]
        permutation = np.argsort(first_bytes, kind="stable")
        range_minima = np.minimum.reduceat(
            np.append(lcp, np.int32(0)), permutation + 1
        )[:-1]
        first_bytes = first_bytes[permutation]
        order = order[permutation]
        lcp = np.append(
            np.int32(0), (range_minima + 1) * (first_bytes[1:] == first_bytes[:-1])
        )
        yield column, order, lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each sorted suffix shares with a suffix at a smaller position.

    The best match is the previous or next smaller position in suffix order (Crochemore and Ilie, 2008).
    ``lcp`` holds each suffix's common prefix length with its predecessor, and 0 for the first suffix.
    """
    prev_match = _match_with_previous_smaller(positions, lcp)
    next_match = _match_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    return np.maximum(prev_match, next_match[::-1])


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position, using vectorized pointer jumping."""
    candidate = np.arange(-1, len(positions) - 1)
    match_length = lcp.copy()
    active = np.arange(len(positions))
    while True:
        active = active[
            (match_length[active] > 0)
            & (positions[candidate[active]] > positions[active])
        ]
        if not active.size:
            return match_length
        skipped = candidate[active]
        match_length[active], candidate[active] = (
            np.minimum(match_length[active], match_length[skipped]),
            candidate[skipped],
        )


def find_repeated_windows(
    aligned: np.ndarray, window_mask: np.ndarray, length: int, keep_first: bool
) -> np.ndarray:
    """Flag windows in ``window_mask`` that match one in an earlier row, or any other row if not ``keep_first``.

    Only full-window matches matter, so suffixes that share fewer than ``length`` bytes with both neighbours
    are filtered out before computing the LPF array.
    """
    rows, columns, lcps = [], [], []
    for column, order, lcp in iter_suffix_arrays(aligned, length):
        if (ranks := np.flatnonzero(window_mask[order, column])).size:
            lcp = np.append(0, np.minimum.reduceat(np.append(lcp, 0), ranks + 1)[:-1])
            lcp *= lcp >= length
            has_match = (lcp > 0) | (np.roll(lcp, -1) > 0)
            rows.append(order[ranks[has_match]])
            columns.append(np.full(len(rows[-1]), column))
            lcps.append(lcp[has_match])
    rows, columns, lcps = map(np.concatenate, (rows, columns, lcps))
    lpf = longest_previous_factors(rows, lcps)
    if not keep_first:
        lpf = np.maximum(lpf, longest_previous_factors(-rows, lcps))
    is_repeated = np.zeros_like(window_mask)
    is_repeated[rows, columns] = lpf >= length
    return is_repeated


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges. Requires at least one range."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return starts[np.append(True, gaps)], max_ends[np.append(gaps, True)]
