"""NumPy lookup tables and transition scores for the pieces of a SentencePiece model.

In a unigram model, the transition score is the log probability of the next piece. A BPE model has merge
priorities instead, and summing them would not reproduce its encoding. However, a piece sequence is the
BPE encoding of its text if and only if every adjacent pair is the encoding of its own text. Scoring such
pairs 0 and all others negative infinity therefore makes the best path the BPE encoding.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import sentencepiece

NO_PIECE = -1
WORD_START = "▁"
HASH_BASE = 0x9E3779B97F4A7C15

# Field numbers and enum values in the model protobuf.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL_PIECE, _UNSUPPORTED_PIECES = 1, {4, 5}
_UNKNOWN_PENALTY = 10.0
_SLOT_BITS = 20


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf field numbers and values. Needed because the library does not expose model or piece types."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field, wire_type = divmod(read_varint(byte), 8)
        value = (
            read_varint(next(stream))
            if wire_type in (0, 2)
            else {1: 8, 5: 4}[wire_type]
        )
        yield field, bytes(itertools.islice(stream, value)) if wire_type else value


def _key(piece: str) -> int:
    key = 0
    for character in piece:
        key = (key * HASH_BASE + ord(character) + 1) % 2**64
    return key


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(HASH_BASE) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class _SortedKeyIndex:
    """Binary search over sorted keys. Most substrings are not pieces, so an occupied-slot table prefilters them."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._in_use = np.zeros(1 << _SLOT_BITS, bool)
        self._in_use[_hash_to_slots(keys)] = True

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the sorted array, or -1 if it is missing."""
        indices = np.full(keys.shape, -1)
        is_candidate = self._in_use[_hash_to_slots(keys)]
        probes = keys[is_candidate]
        positions = np.minimum(np.searchsorted(self._keys, probes), len(self._keys) - 1)
        indices[is_candidate] = np.where(self._keys[positions] == probes, positions, -1)
        return indices


class PieceModel:
    """A SentencePiece vocabulary indexed by the polynomial hash of each piece's code points."""

    def __init__(self, model_proto: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        messages = [
            (field, dict(_iter_protobuf_fields(message)))
            for field, message in _iter_protobuf_fields(model_proto)
            if field <= _TRAINER_FIELD
        ]
        piece_types = [
            message.get(_TYPE_FIELD, _NORMAL_PIECE)
            for field, message in messages
            if field == _PIECES_FIELD
        ]
        model_type = dict(messages).get(_TRAINER_FIELD, {}).get(_TYPE_FIELD, _UNIGRAM)
        pieces = self.processor.id_to_piece(list(range(len(piece_types))))
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL_PIECE
        }
        if model_type not in (_UNIGRAM, _BPE) or _UNSUPPORTED_PIECES & set(piece_types):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(
            WORD_START in piece.lstrip(WORD_START)
            or not set(piece) <= piece_to_id.keys()
            for piece in piece_to_id
        ):
            raise ValueError(
                "No piece may span words, or hold a character that is not a piece itself"
            )

        self.unknown = self.processor.unk_id()
        self.longest = max(map(len, piece_to_id))
        self.powers = np.array(
            [pow(HASH_BASE, power, 2**64) for power in range(self.longest + 1)],
            np.uint64,
        )
        self._key_of = np.array([_key(piece) for piece in pieces], np.uint64)
        self._shift_of = self.powers[
            [min(len(piece), self.longest) for piece in pieces]
        ]
        sorted_ids = sorted(piece_to_id.values(), key=self._key_of.tolist().__getitem__)
        self._sorted_keys = _SortedKeyIndex(self._key_of[sorted_ids])
        self._sorted_ids = np.array([*sorted_ids, NO_PIECE], np.int32)
        bigrams = {
            piece[index : index + 2]
            for piece in piece_to_id
            for index in range(len(piece) - 1)
        }
        self._pair_keys = _SortedKeyIndex(
            np.array(sorted(map(_key, bigrams)), np.uint64)
        )
        self._scores = np.array(
            [*self.processor.get_score(list(range(len(pieces)))), -np.inf]
        )
        self._scores[self.unknown] = self._scores[sorted_ids].min() - _UNKNOWN_PENALTY
        self._is_bpe = model_type == _BPE
        if self._is_bpe:
            self._record_merges(piece_to_id)
            self._memo_pairs = np.full(1 << _SLOT_BITS, -1)
            self._memo_answers = np.zeros(1 << _SLOT_BITS, bool)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``NO_PIECE`` if there is no match."""
        return self._sorted_ids[self._sorted_keys.places(keys)]

    def joinable(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent code points occurs in any piece."""
        keys = code_points.astype(np.uint64) + np.uint64(1)
        return self._pair_keys.places(keys[:-1] * np.uint64(HASH_BASE) + keys[1:]) >= 0

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Score each transition from ``prev_ids`` to ``piece_ids``. The previous id is ``NO_PIECE`` at a word start."""
        if not self._is_bpe:
            return self._scores[piece_ids]
        allowed = self._is_whole[piece_ids]
        needs_pair_check = allowed & (prev_ids != NO_PIECE)
        allowed[needs_pair_check] = self._stay_apart(
            prev_ids[needs_pair_check], piece_ids[needs_pair_check]
        )
        return np.where(allowed, 0.0, -np.inf)

    def _record_merges(self, piece_to_id: dict[str, int]) -> None:
        """Run BPE on each piece's characters, recording each merge's score and the first and last symbols before it."""
        shape = (len(self._scores), self.longest)
        scores = self._scores.tolist()
        self._first_symbols, self._last_symbols = np.zeros(shape, np.int32), np.zeros(
            shape, np.int32
        )
        self._merge_scores, self._is_whole = np.full(shape, -np.inf), np.zeros(
            len(scores), bool
        )
        for piece, piece_id in piece_to_id.items():
            symbols = list(piece)
            for step in range(len(piece)):
                (
                    self._first_symbols[piece_id, step],
                    self._last_symbols[piece_id, step],
                ) = (piece_to_id[symbols[0]], piece_to_id[symbols[-1]])
                pair_scores = [
                    scores[piece_to_id.get(left + right, NO_PIECE)]
                    for left, right in itertools.pairwise(symbols)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._merge_scores[piece_id, step], index = (
                    best_score,
                    pair_scores.index(best_score),
                )
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._is_whole[piece_id] = len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize ``_replay`` with a fixed-size cache of recent pairs."""
        pairs = left.astype(np.int64) << 32 | right
        slots = _hash_to_slots(pairs.view(np.uint64))
        results = self._memo_answers[slots]
        if (misses := np.flatnonzero(self._memo_pairs[slots] != pairs)).size:
            results[misses] = self._replay(left[misses], right[misses])
            misses = misses[np.unique(slots[misses], return_index=True)[1]]
            self._memo_pairs[slots[misses]], self._memo_answers[slots[misses]] = (
                pairs[misses],
                results[misses],
            )
        return results

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order, returning True where no cross-boundary merge is chosen."""
        is_valid_pair = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(pending)
        right_step = np.zeros_like(pending)
        while pending.size:
            left_state = (left[pending], left_step[pending])
            right_state = (right[pending], right_step[pending])
            last = self._last_symbols[left_state]
            first = self._first_symbols[right_state]
            cross_score = self._scores[
                self.find(
                    self._key_of[last] * self._shift_of[first] + self._key_of[first]
                )
            ]
            left_score = self._merge_scores[left_state]
            right_score = self._merge_scores[right_state]
            keeps_boundary = (cross_score <= left_score) | (cross_score < right_score)
            finished = np.maximum(left_score, right_score) == -np.inf
            is_valid_pair[pending] = keeps_boundary & finished
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[keeps_boundary & ~finished]
        return is_valid_pair
