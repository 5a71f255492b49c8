"""Tokenization from a ``tokenizers`` file, with a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termwarp.kernels.ragged import offsets, concat_ranges
from termwarp.llm.kernels.words import bucket, run_starts, span_hashes, text_bytes

CACHE_WORDS = 1 << 21
CACHE_IDS = 1 << 23
_CALL_BYTES = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters. Other characters share them too.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class WordCachingTokenizer:
    """Produces the same ids as the tokenizer defined by ``tokenizer_json``, without special tokens.

    A plain byte-level BPE never merges across the whitespace preceding a word, so texts are split
    there and each word's token ids are stored in a fixed-size cache. Other tokenizers encode whole
    texts. When the instance is broadcast, all tasks in a Python worker share one cache.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._by_word = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            == ("ByteLevel", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and model["type"] == "BPE"
            and not any(
                map(model.get, ("continuing_subword_prefix", "end_of_word_suffix"))
            )
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and all(
                "!" <= char <= "~"
                for token in added_tokens
                for char in token["content"]
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _WHITESPACE_LEAD_BYTES
            + [ord(token["content"][0]) for token in added_tokens]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = text_bytes(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = (byte_values[:-1] == ord(" ")) | (byte_values[:-1] == ord("\n"))
        whitespace_positions = np.flatnonzero(is_boundary)
        is_boundary[whitespace_positions] = self._opens_word[
            byte_values[whitespace_positions + 1]
        ]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, counts = self._encode_words(data, word_offsets[:-1], np.diff(word_offsets))
        return ids, np.diff(
            offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(np.min_scalar_type(len(self._token_bytes) - 1))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_words(
        self, data: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = span_hashes(data, starts, sizes)
        cache_offsets, counts = self._cache.find(hashes)
        if len(misses := np.flatnonzero(counts == 0)):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            ids, new_counts = self._encode_new(
                data, starts[misses[first_indices]], sizes[misses[first_indices]]
            )
            cache_offsets[misses] = self._cache.add(new_hashes, ids, new_counts)[
                inverse
            ]
            counts[misses] = new_counts[inverse]
        return (
            self._cache.ids[concat_ranges(cache_offsets, counts)].astype(np.uint32),
            counts,
        )

    def _encode_new(
        self, data: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words in chunks, concatenating only where tokens cannot span two words."""
        byte_values = np.frombuffer(data, np.uint8)
        concatenated = byte_values[concat_ranges(starts, sizes)].tobytes()
        word_offsets = offsets(sizes)
        can_concat = (
            (byte_values[starts] == ord(" "))
            & (sizes > 1)
            & self._opens_word[byte_values[starts + 1]]
        )
        chunk_starts = word_offsets[
            run_starts(np.cumsum(~can_concat), word_offsets[:-1] // _CALL_BYTES)
        ].tolist()
        texts = [
            concatenated[start:end].decode()
            for start, end in zip(chunk_starts, [*chunk_starts[1:], None])
        ]
        ids, _ = self._encode_whole(texts)
        return ids, np.diff(
            np.searchsorted(offsets(self._token_bytes[ids]), word_offsets)
        )


class _WordCache:
    """Direct-mapped cache from word hash to a range of ``ids``. Collisions evict the old entry."""

    def __init__(self, id_dtype: np.dtype):
        self._slots = np.zeros(
            CACHE_WORDS, [("hash", "u8"), ("place", "u4"), ("count", "u4")]
        )
        self.ids = np.zeros(CACHE_IDS, id_dtype)
        self._used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset into ``ids`` and its token count, which is 0 on a cache miss."""
        if self._used > CACHE_IDS:
            self._slots["count"] = self._used = 0
        entries = self._slots.take(bucket(hashes, len(self._slots)))
        counts = np.where(entries["hash"] == hashes, entries["count"], 0)
        return entries["place"].astype(np.int64), counts.astype(np.int64)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache the token ids of new words and return their offsets."""
        cache_offsets = self._used + offsets(counts)
        if cache_offsets[-1] > len(self.ids):
            self.ids = np.pad(self.ids, (0, cache_offsets[-1] - len(self.ids)))
        self.ids[self._used : cache_offsets[-1]] = ids
        self._used = cache_offsets[-1]
        entries = np.rec.fromarrays(
            [hashes, cache_offsets[:-1], counts], self._slots.dtype
        )
        self._slots[bucket(hashes, len(self._slots))] = entries
        return cache_offsets[:-1]
