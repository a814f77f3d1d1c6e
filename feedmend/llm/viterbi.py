"""Viterbi segmentation of words into subword pieces.

Words of equal length are batched as matrix rows, with one NumPy step per character. Longer words rarely
share a length, so they are padded to a power of two. Words with thousands of characters, such as a line
of dashes or a DNA sequence, are processed individually, with lookups vectorized across positions
instead. All three strategies produce the same path.
"""

import numpy as np

from feedmend.llm.piece_model import HASH_BASE, NO_PIECE, PieceModel

# Words longer than LONGEST_UNPADDED are padded; those longer than LONGEST_BATCHED are segmented individually.
LONGEST_UNPADDED, LONGEST_BATCHED = 16, 4096
_POSITIONS_PER_PROBE = 4096


def segment(
    model: PieceModel, code_points: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Segment the words between ``word_offsets``. Return the piece ending at each code point, or ``NO_PIECE``."""
    starts = word_offsets[:-1]
    lengths = np.diff(word_offsets)
    path = np.empty(len(code_points), np.int32)
    widths = np.where(
        lengths > LONGEST_UNPADDED, 1 << np.ceil(np.log2(lengths)).astype(int), lengths
    )
    for width in np.unique(widths[widths <= LONGEST_BATCHED]):
        in_batch = widths == width
        columns = np.arange(width)
        indices = starts[in_batch, None] + columns
        in_word = columns < lengths[in_batch, None]
        path[indices[in_word]] = segment_batch(
            model, code_points.take(indices, mode="clip"), lengths[in_batch]
        )[in_word]
    for word_idx in np.flatnonzero(widths > LONGEST_BATCHED):
        indices = slice(word_offsets[word_idx], word_offsets[word_idx + 1])
        path[indices] = segment_word(model, code_points[indices])
    return path


def segment_batch(
    model: PieceModel, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Segment each row of code points up to its length, ignoring any padding."""
    num_words, width = words.shape
    rows = np.arange(num_words)
    codes = words.astype(np.uint64) + np.uint64(1)
    prefix_hashes = np.zeros((num_words, width + 1), np.uint64)
    best_scores = np.zeros((num_words, width + 1))
    last_piece = np.full((num_words, width + 1), NO_PIECE, np.int32)
    backpointers = np.zeros((num_words, width + 1), np.int32)
    for end in range(1, lengths.max() + 1):
        prefix_hashes[:, end] = (
            prefix_hashes[:, end - 1] * np.uint64(HASH_BASE) + codes[:, end - 1]
        )
        starts = slice(max(0, end - model.longest), end)
        hashes = (
            prefix_hashes[:, end, None]
            - prefix_hashes[:, starts] * model.powers[end - starts.start : 0 : -1]
        )
        pieces = model.find(hashes)
        path_scores = best_scores[:, starts] + model.step_scores(
            last_piece[:, starts], pieces
        )
        best_idx = path_scores.argmax(axis=1)
        best_scores[:, end], last_piece[:, end] = (
            path_scores[rows, best_idx],
            pieces[rows, best_idx],
        )
        backpointers[:, end] = starts.start + best_idx

    path = np.full((num_words, width), NO_PIECE, np.int32)
    ends = lengths
    while rows.size:
        pieces = last_piece[rows, ends]
        path[rows, ends - 1] = np.where(pieces == NO_PIECE, model.unknown, pieces)
        ends = backpointers[rows, ends]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return path


def segment_word(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Segment one word whose characters are all in the vocabulary. Only path selection runs in pure Python."""
    # Scalar access is several times faster through a memoryview than through the NumPy array.
    best_scores, last_piece, last_size = (
        np.full(len(word) + 1, value).data for value in (-np.inf, NO_PIECE, 1)
    )
    best_scores[0] = 0.0
    for offset in range(0, len(word), _POSITIONS_PER_PROBE):
        *edges, scores = _steps(model, word, offset, offset + _POSITIONS_PER_PROBE)
        scores_view = scores.data
        for i, (start, end, piece) in enumerate(
            zip(*(values.tolist() for values in edges))
        ):
            if (
                path_score := best_scores[start]
                + scores_view[i, model.longest - last_size[start]]
            ) > best_scores[end]:
                best_scores[end], last_piece[end], last_size[end] = (
                    path_score,
                    piece,
                    end - start,
                )

    path = np.full(len(word), NO_PIECE, np.int32)
    end = len(word)
    while end:
        path[end - 1] = last_piece[end]
        end -= last_size[end]
    return path


def _steps(
    model: PieceModel, word: np.ndarray, after: int, until: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, id and per-predecessor scores of each piece that ends in ``(after, until]``.

    Pieces with the same end, and the predecessors of each piece, are ordered longest first.
    """
    origin = max(0, after - 2 * model.longest)
    hashes = codes = word[origin:until].astype(np.uint64) + np.uint64(1)
    pieces_by_end = np.full((len(codes) + 1, model.longest), NO_PIECE, np.int32)
    for size in range(1, model.longest + 1):
        pieces_by_end[size:, -size] = model.find(hashes)
        hashes = hashes[:-1] * np.uint64(HASH_BASE) + codes[size:]
    first_end = after + 1 - origin
    ends, columns = np.nonzero(pieces_by_end[first_end:] != NO_PIECE)
    ends += first_end
    starts = ends - model.longest + columns
    pieces = pieces_by_end[ends, columns]
    scores = model.step_scores(
        pieces_by_end[starts], pieces[:, None].repeat(model.longest, axis=1)
    )
    return origin + starts, origin + ends, pieces, scores
