"""Top-k search by Jaccard distance within one tile.

Frequent terms are counted with a matrix product and all others with posting lists, so memory use
is independent of the vocabulary size. Examples are grouped by size, and distances are computed
only for groups whose maximum overlap could reach a query's top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from termwarp.kernels.bitmaps import Matches
from termwarp.kernels.ragged import Ragged, top_k_per_row, offsets

STRIP_CELLS = 1 << 22
GROUP_SIZE = 32
# A float32 holds three one-byte counters exactly, which makes the matrix product three times
# smaller. The counters cannot overflow as long as the product covers at most 255 terms.
LANES = 3
MATRIX_TERMS = 255
# A term is included in the matrix product when more than this fraction of a tile's pairs share it.
MATRIX_SHARE = 0.001


def possible_neighbors(examples: pa.Table, k: int) -> pa.Table:
    """Sort a block of examples by ``id``, keeping the first k per distinct set of ``codes``."""
    if len(examples) <= k:
        return examples.sort_by("id")
    sets = Ragged.of(examples["codes"])
    digests = np.concatenate([_hash_sets(sets.take(chunk)) for chunk in sets.pieces()])
    keep_idx = top_k_per_row(digests, k, examples["id"].to_numpy())
    return examples.take(
        pc.take(keep_idx, pc.sort_indices(examples["id"].take(keep_idx)))
    )


def _hash_sets(sets: Ragged) -> np.ndarray:
    # Codes start at -1. Shift them to be positive, because zero hashes to zero.
    hashes = hash_array(sets.flat().astype(np.int64) + 2)
    return np.add.reduceat(hashes, offsets(sets.lengths)[:-1])


class IntersectionCounts:
    """Intersection sizes between a tile's queries and examples, all non-empty sets of codes.

    Each query's counts form a byte grid with one column per group of examples. Every fourth
    column is padding, so that four adjacent cells can also be read as one 32-bit integer.
    """

    def __init__(self, queries: Ragged, examples: Ragged, k: int):
        self._k, self._sizes = k, examples.lengths
        encoded = pa.array(
            np.concatenate((queries.flat(), examples.flat()))
        ).dictionary_encode()
        query_terms, example_terms = np.split(
            encoded.indices.to_numpy(), [queries.lengths.sum()]
        )
        self._queries = Ragged(
            query_terms, offsets(queries.lengths)[:-1], queries.lengths
        )
        self._lay_out()
        self._index(
            example_terms, self._cells[examples.owners()], len(encoded.dictionary)
        )

    def _lay_out(self) -> None:
        num_examples = len(self._sizes)
        group_size = min(max(num_examples // (8 * self._k), 1), GROUP_SIZE)
        width = 4 * -(-num_examples // (group_size * LANES))
        group, grid_row = np.divmod(np.argsort(np.argsort(self._sizes)), group_size)
        self._cells = grid_row * width + group // LANES * 4 + group % LANES
        self.examples = np.full((group_size, width), -1)
        self.examples.flat[self._cells] = np.arange(num_examples)
        sizes = self._sizes.astype(np.float32)[self.examples]
        is_used = self.examples >= 0
        self._smallest = sizes.min(axis=0, where=is_used, initial=np.inf)
        self._largest = sizes.max(axis=0, where=is_used, initial=1)

    def _index(self, terms: np.ndarray, cells: np.ndarray, vocabulary: int) -> None:
        doc_freq = np.bincount(terms, minlength=vocabulary)
        pair_freq = doc_freq * np.bincount(self._queries.values, minlength=vocabulary)
        frequent = np.flatnonzero(
            pair_freq > MATRIX_SHARE * len(self._queries) * len(self._sizes)
        )
        frequent = frequent[np.argsort(-pair_freq[frequent])[:MATRIX_TERMS]]
        # All other terms map to a dummy last row, which is excluded from the product.
        self._slots = np.full(vocabulary, -1)
        self._slots[frequent] = np.arange(len(frequent))
        incidence = np.zeros((len(frequent) + 1, self.examples.size), np.uint8)
        incidence[self._slots[terms], cells] = 1
        self._matrix = incidence[:-1].view("<i4").astype(np.float32)

        posting_lengths = doc_freq * ((self._slots < 0) & (pair_freq > 0))
        has_postings = posting_lengths[terms] > 0
        cells_by_term = cells[has_postings][np.argsort(terms[has_postings])]
        self._postings = Ragged(
            cells_by_term, offsets(posting_lengths)[:-1], posting_lengths
        )

    def strips(self, multiple: int = 1) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (query slice, counts) batches, with counts ordered like ``examples.flat``.

        The batch size is a multiple of ``multiple``.
        """
        batch_size = multiple * max(1, STRIP_CELLS // (multiple * self.examples.size))
        for start in range(0, len(self._queries), batch_size):
            queries = self._queries.take(slice(start, start + batch_size))
            terms = queries.flat()
            query_idx = queries.owners()
            incidence = np.zeros((len(queries), len(self._matrix) + 1), np.float32)
            incidence[query_idx, self._slots[terms]] = 1
            counts = (incidence[:, :-1] @ self._matrix).astype("<i4").view(np.uint8)
            counts = counts.astype(
                np.min_scalar_type(queries.lengths.max()), copy=False
            )
            postings = self._postings.take(terms)
            cells = (
                np.repeat(query_idx * counts.shape[1], postings.lengths)
                + postings.flat()
            )
            np.add.at(counts.reshape(-1), cells, counts.dtype.type(1))
            yield slice(start, start + batch_size), counts

    def nearest(self, batch: slice, counts: np.ndarray, pad: bool) -> Matches:
        """Return (query, example, distance) for the k nearest examples of each query.

        Ties are broken by lowest index. Examples with no overlap are included only with ``pad``.
        """
        sizes = self._queries.lengths[batch]
        rows, examples, overlap = self._contenders(
            sizes.astype(np.float32)[:, None], counts
        )
        if pad:
            pad_rows, pad_examples = np.nonzero(counts[:, self._cells[: self._k]] == 0)
            rows = np.append(rows, pad_rows)
            examples = np.append(examples, pad_examples)
            overlap = np.append(overlap, np.zeros_like(pad_examples))
        union = sizes[rows] + self._sizes[examples] - overlap
        distances = (union - overlap) / union
        top_k = top_k_per_row(rows, self._k, distances, examples)
        return rows[top_k] + batch.start, examples[top_k], distances[top_k]

    def _contenders(self, sizes: np.ndarray, counts: np.ndarray) -> Matches:
        """Return (row, example, count) for all overlapping candidates for a row's top k.

        The score count / (sum of sizes) increases with similarity. A group's best score is bounded
        by scoring its maximum count with its largest size (lower) and its smallest size (upper).
        """
        grid = counts.reshape(len(counts), *self.examples.shape)
        max_counts = grid.max(axis=1).astype(np.float32)
        threshold = np.full_like(sizes, np.finfo(np.float32).tiny)
        if max_counts.shape[1] >= self._k:
            lower_bounds = np.partition(
                max_counts / (sizes + self._largest), -self._k, axis=1
            )
            threshold = np.maximum(threshold, lower_bounds[:, [-self._k]])
        rows, groups = np.nonzero(max_counts / (sizes + self._smallest) >= threshold)
        overlap = grid[rows, :, groups]
        examples = self.examples.T[groups]
        size_sums = sizes[rows] + self._sizes[examples].astype(np.float32)
        keep_idx = np.nonzero(overlap.astype(np.float32) / size_sums >= threshold[rows])
        return rows[keep_idx[0]], examples[keep_idx], overlap[keep_idx]
