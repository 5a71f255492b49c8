"""Stem token arrays without exploding them.

Spark has no built-in stemmer, so these are Arrow UDFs. Each batch is dictionary-encoded and only
its distinct tokens are stemmed, using a bounded cache. Unlike exploding the tokens and joining a
stem lookup table, this avoids a shuffle and skew from hot keys.
"""

import re
import string
from collections.abc import Callable
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from termwarp.kernels.memory import release_memory
from termwarp.kernels.porter import stem_word
from termwarp.kernels.ragged import list_lengths, offsets, to_lists

TOKEN_CACHE_SIZE = 1 << 18

_PUNCTUATION = re.compile(f"[{re.escape(string.punctuation)}]")
_TERM = re.compile(r"[^\W_]{2,}")


def _stem_words(words: pa.Array) -> pa.Array:
    encoded = words.dictionary_encode()
    stems = pa.array(map(stem_word, encoded.dictionary.to_pylist()), pa.string())
    return stems.take(encoded.indices)


def _token_terms(token: str) -> list[str]:
    return _TERM.findall(stem_word(_PUNCTUATION.sub("", token)))


def _encode_terms(
    tokens: pa.Array, get_terms: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct terms, each occurrence's term index, and the document lengths."""
    words = tokens.flatten().dictionary_encode()
    word_terms = pa.array(
        map(get_terms, words.dictionary.to_pylist()), pa.list_(pa.string())
    )
    terms = word_terms.flatten().dictionary_encode()
    token_term_ids = to_lists(terms.indices, list_lengths(word_terms)).take(
        words.indices
    )
    doc_lengths = np.diff(
        token_term_ids.offsets.to_numpy()[offsets(list_lengths(tokens))]
    )
    return terms.dictionary, token_term_ids.flatten().to_numpy(), doc_lengths


def stem(word: Column | str) -> Column:
    """Return the Porter stem of a lowercase word."""
    return F.arrow_udf(_stem_words, "string")(word)


def stem_tokens(tokens: Column | str) -> Column:
    """Replace every token in an array with its Porter stem."""

    @F.arrow_udf("array<string>")
    def stem_lists(token_lists: pa.Array) -> pa.Array:
        return to_lists(_stem_words(token_lists.flatten()), list_lengths(token_lists))

    return stem_lists(tokens)


def stemmed_terms(tokens: Column | str) -> Column:
    """Compute ``extract_terms(stem_tokens(strip_punctuation(tokens)))``, cached per token."""

    @F.arrow_udf("array<string>")
    def extract_stemmed_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_terms = lru_cache(TOKEN_CACHE_SIZE)(_token_terms)
        for batch in batches:
            terms, term_ids, doc_lengths = _encode_terms(batch, get_terms)
            yield to_lists(terms.take(term_ids), doc_lengths)
        release_memory()

    return extract_stemmed_terms(tokens)


def stemmed_term_counts(tokens: Column | str) -> Column:
    """Count :func:`stemmed_terms`, returning a struct of distinct ``terms`` and ``counts``."""

    @F.arrow_udf("struct<terms: array<string>, counts: array<int>>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_terms = lru_cache(TOKEN_CACHE_SIZE)(_token_terms)
        for batch in batches:
            terms, term_ids, doc_lengths = _encode_terms(batch, get_terms)
            doc_idx = np.repeat(np.arange(len(batch)), doc_lengths)
            packed_keys, counts = np.unique(
                doc_idx << 32 | term_ids, return_counts=True
            )
            sizes = np.bincount(packed_keys >> 32, minlength=len(batch))
            fields = terms.take(packed_keys & 0xFFFFFFFF), counts.astype(np.int32)
            yield pa.StructArray.from_arrays(
                [to_lists(field, sizes) for field in fields], ["terms", "counts"]
            )
        release_memory()

    return count_terms(tokens)
