"""Fast byte-level BPE encoding that produces the same token ids as the ``tokenizers`` library.

Each distinct word is encoded once and cached. Simple words take a fast path through ``tiktoken``, configured with
the tokenizer's merges. The rest fall back to the tokenizer, because the two libraries' Unicode tables may differ.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from feedmend.llm.batches import flatten_to_bytes, lengths_to_offsets
from feedmend.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the tokenizer file.
# All other bytes map to characters starting at U+0100.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# One space or newline, then visible ASCII, Latin or Cyrillic characters. These words are safe to concatenate.
_PLAIN_WORD = r"^[ \n][!-~À-ɏЀ-џ]{1,64}$"


class ByteLevelEncoder:
    """Encodes texts as token ids without adding special tokens."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not splits_words
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or type(tokenizer.model) is not models.BPE
        ):
            raise ValueError(
                "A byte-level BPE tokenizer without a normalizer or a prefix space is needed"
            )
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

        model = json.loads(tokenizer_json)["model"]
        merged_tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
        tokens = list(
            dict.fromkeys([*pre_tokenizers.ByteLevel.alphabet(), *merged_tokens])
        )
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - _VISIBLE_BYTES), start=0x100)
        )
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for rank, token in enumerate(tokens)
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ids = np.array([model["vocab"][token] for token in tokens], np.int32)
        self._sizes = np.array([len(token) for token in tokens])
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word, splitting where whitespace follows a visible character, which no token spans."""
        data, offsets = flatten_to_bytes(texts)
        follows_visible = np.zeros(len(data), bool)
        follows_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        follows_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        return self._cache.encode(
            data, offsets, follows_visible & ((data == 0x20) | (data == 0x0A))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        use_fast_path = np.array(pc.match_substring_regex(words, _PLAIN_WORD))
        for token in self._added_tokens:
            use_fast_path &= ~np.array(pc.match_substring(words, token))
        fast_indices = np.flatnonzero(use_fast_path)
        fallback_indices = np.flatnonzero(~use_fast_path)
        data, offsets = flatten_to_bytes(words.take(fast_indices))
        ranks = np.array(
            self._merger.encode_ordinary(data.tobytes().decode()), np.int32
        )
        fast_ids = pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._sizes[ranks]), offsets),
            self._ids[ranks],
        )
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.take(fallback_indices).to_pylist()
        ]
        return pa.concat_arrays(
            [fast_ids, pa.array(fallback_ids, TOKEN_IDS_TYPE)]
        ).take(np.argsort(np.concatenate([fast_indices, fallback_indices])))
