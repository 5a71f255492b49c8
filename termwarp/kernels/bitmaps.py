"""Nearest-neighbour search by Jaccard distance, using bitmaps of up to 64 examples per word.

Each term has a bitmap of the examples that contain it. Carry-save adders sum a query's bitmaps into
bit-sliced intersection counts (Rinfret, O'Neil and O'Neil, 2001). Examples are searched in panels
of similar set size, so a query's distance limit implies a minimum overlap, and only the few words
that reach it are unpacked. A query skips panels that cannot contain a match within its limit, and
each panel tightens the limit for the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from termwarp.kernels.ragged import Ragged, top_k_per_row

# Words per strip, sized so that its bit slices fit in the CPU cache.
STRIP_WORDS = 3 << 13
# Panel width in words, sized so that the bitmaps of frequent terms also fit in the cache.
PANEL_WORDS = 128
# A panel is split in half if its bitmaps would exceed this many words.
BITMAP_WORDS = 1 << 23
# With ties, one word can yield 64 matches, so cap the number of words unpacked at a time.
MAX_UNPACKED_WORDS = 1 << 11
# Sorting takes several times the memory of the matches, so they are ranked in batches of this size.
RANKED_MATCHES = 1 << 16
# Tolerance that keeps rounding errors from pruning a set that lies exactly on a bound.
SCORE_EPSILON = 1e-12

# Parallel arrays of (query index, example index, distance).
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_MATCHES = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
# Parallel arrays of (query index, word index), plus one row per bit slice of those words' counts.
BitmapWords = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BucketFilters:
    """Filters for additional searches, each limited to examples that share a bucket with the query.

    ``asked`` holds one (bands, queries) matrix of bucket IDs per filter, and ``held`` lists the
    bucket IDs of each example. All IDs are less than ``buckets``.
    """

    asked: Sequence[np.ndarray]
    held: Ragged
    buckets: int


def find_nearest_sets(
    queries: Ragged,
    examples: Ragged,
    k: int,
    limits: np.ndarray | None = None,
    filters: BucketFilters | None = None,
) -> Matches:
    """Return each query's k nearest examples within its limit, unordered; lower indices win ties.

    All sets must be non-empty. Each of the ``filters`` adds another copy of the queries, both in
    ``limits`` and in the result, but overlaps are computed only once.
    """
    return concat_matches(iter_nearest_batches(queries, examples, k, limits, filters))


def iter_nearest_batches(
    queries: Ragged,
    examples: Ragged,
    k: int,
    limits: np.ndarray | None = None,
    filters: BucketFilters | None = None,
) -> Iterator[Matches]:
    """Yield :func:`find_nearest_sets` results in query batches, to avoid copying all at once."""
    if not len(queries) or not len(examples):
        return
    sizes = np.tile(queries.lengths, 1 + len(filters.asked) if filters else 1)
    limits = np.ones(len(sizes)) if limits is None else limits
    query_terms, example_terms, num_terms = _encode_shared_terms(queries, examples)
    # With many more words than k, the per-word maximum counts tightly bound the k-th distance.
    sets_per_word = min(max(len(examples) // (8 * k), 1), 64)
    width = max(PANEL_WORDS, 8 * k, STRIP_WORDS // len(queries))
    panels = _split_by_size(
        examples.lengths, width * sets_per_word, np.median(queries.lengths)
    )
    top_k = _TopKBuffer(limits, k)
    while panels:
        members = panels.pop()
        bitmaps = _BitmapIndex(example_terms.take(members), num_terms, sets_per_word)
        masks = _FilterMasks(filters, members, sets_per_word)
        if bitmaps.words + masks.words > BITMAP_WORDS and len(members) > 1:
            panels += np.array_split(members, 2)
            continue
        panel = _PanelSearch(
            members, examples.lengths[members], sets_per_word, sizes, top_k.tighten(), k
        )
        for matches in panel.search(bitmaps, masks, query_terms):
            top_k.add(matches)
    for rows, best in top_k.best():
        unfiltered_limits = limits[: len(queries)][rows]
        yield concat_matches(
            [
                best,
                _padding_matches(
                    best, rows.start, unfiltered_limits, min(k, len(examples))
                ),
            ]
        )


def concat_matches(batches: Iterable[Matches]) -> Matches:
    """Concatenate batches of matches."""
    return tuple(map(np.concatenate, zip(NO_MATCHES, *batches)))


def split_into_batches(matches: Matches, k: int) -> Iterator[tuple[int, Matches]]:
    """Yield (batch ID, matches), grouping queries so their top k fit in ``RANKED_MATCHES``."""
    batch_ids = matches[0] // _queries_per_batch(k)
    for batch_id in np.flatnonzero(np.bincount(batch_ids)).tolist():
        indices = np.flatnonzero(batch_ids == batch_id)
        yield batch_id, tuple(array[indices] for array in matches)


def top_k_matches(batches: Iterable[Matches], k: int) -> Matches:
    """Return each query's top k matches across batches, which must not contain duplicates."""
    rows, columns, distances = concat_matches(batches)
    best = top_k_per_row(rows, k, distances, columns)
    return rows[best], columns[best], distances[best]


def tighten_limits(limits: np.ndarray, best: Matches, k: int) -> np.ndarray:
    """Return the limits, lowered to the k-th distance for queries with k matches in ``best``."""
    max_distances = np.zeros(len(limits))
    np.maximum.at(max_distances, best[0], best[2])
    return np.where(
        np.bincount(best[0], minlength=len(limits)) == k, max_distances, limits
    )


def _queries_per_batch(k: int) -> int:
    return max(RANKED_MATCHES // k, 1)


def _top_k_unordered(matches: Matches, k: int) -> Matches:
    """Like :func:`top_k_matches`, but unordered. Queries with at most k matches skip the sort."""
    exceeds_k = np.bincount(matches[0])[matches[0]] > k
    ranked = top_k_matches([[array[exceeds_k] for array in matches]], k)
    return concat_matches([[array[~exceeds_k] for array in matches], ranked])


def _split_by_size(
    sizes: np.ndarray, count: int, typical_size: float
) -> list[np.ndarray]:
    """Split indices by set size into even panels of up to ``count``, nearest typical size last."""
    panels = np.array_split(np.argsort(sizes, kind="stable"), -(-len(sizes) // count))
    return sorted(
        panels, key=lambda panel: -abs(np.log(sizes[panel].mean() / typical_size))
    )


def _allocate_aligned(rows: int, width: int) -> np.ndarray:
    """Allocate a zeroed word matrix, aligned to a cache line for fast vector instructions."""
    padded = np.zeros(rows * width + 7, "<u8")
    return padded[-padded.ctypes.data % 64 // 8 :][: rows * width].reshape(rows, width)


class _TopKBuffer:
    """Running top-k matches, stored with int32 indices. A batch is trimmed when it overflows."""

    def __init__(self, limits: np.ndarray, k: int):
        self._limits, self._k = limits, k
        self._parts, self._unranked = defaultdict(list), 0

    def add(self, matches: Matches) -> None:
        """Add matches, which must not duplicate any added earlier."""
        self._unranked += len(matches[0])
        for batch_id, batch in split_into_batches(matches, self._k):
            self._keep(batch_id, batch)
            if (
                sum(len(rows) for rows, *_ in self._parts[batch_id])
                > 1.5 * RANKED_MATCHES
            ):
                self._keep(batch_id, self._take(batch_id))

    def tighten(self) -> np.ndarray:
        """Return the limits, updating them first if enough new matches justify a sort."""
        if 2 * self._unranked > self._k * len(self._limits):
            for batch_id in list(self._parts):
                best = self._take(batch_id)
                self._limits = tighten_limits(self._limits, best, self._k)
                self._keep(batch_id, best)
            self._unranked = 0
        return self._limits

    def best(self) -> Iterator[tuple[slice, Matches]]:
        """Drain the buffer, yielding each batch's query slice and top-k matches."""
        batch_size = _queries_per_batch(self._k)
        for batch_id, start in enumerate(range(0, len(self._limits), batch_size)):
            yield slice(start, start + batch_size), self._take(batch_id)

    def _keep(self, batch_id: int, matches: Matches) -> None:
        rows, columns, distances = matches
        self._parts[batch_id].append(
            (rows.astype(np.int32), columns.astype(np.int32), distances)
        )

    def _take(self, batch_id: int) -> Matches:
        return _top_k_unordered(concat_matches(self._parts.pop(batch_id, [])), self._k)


class _BitmapIndex:
    """Bitmap index of the sets containing each code below ``codes``, ``sets_per_word`` per word."""

    def __init__(self, sets: Ragged, codes: int, sets_per_word: int):
        self._codes = sets.flat()
        self._lengths = sets.lengths
        self._per_word = sets_per_word
        is_present = np.bincount(self._codes, minlength=codes + 1) > 0
        self._rows = np.cumsum(is_present) * is_present
        self._shape = is_present.sum() + 1, -(-len(sets) // sets_per_word)
        self.words = self._shape[0] * self._shape[1]

    @cached_property
    def _table(self) -> np.ndarray:
        table = _allocate_aligned(*self._shape)
        words, bits = np.divmod(np.arange(len(self._lengths)), self._per_word)
        cells = self._rows[self._codes] * self._shape[1] + np.repeat(
            words, self._lengths
        )
        np.add.at(
            table.ravel(), cells, np.repeat(1 << bits.astype("<u8"), self._lengths)
        )
        return table

    def of(self, codes: np.ndarray, pool: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the bitmaps for each row of ``codes`` in a ``pool`` buffer; -1 maps to no bits."""
        take = self._table.take
        return (take(rows, 0, pool.pop(), "clip") for rows in self._rows[codes])


class _FilterMasks:
    """Bitmasks of the panel ``members`` that pass each bucket filter, if there are any filters."""

    def __init__(
        self, filters: BucketFilters | None, members: np.ndarray, sets_per_word: int
    ):
        self._asked, self.words = (), 0
        if filters:
            self._bitmaps = _BitmapIndex(
                filters.held.take(members), filters.buckets, sets_per_word
            )
            self._asked, self.words = filters.asked, self._bitmaps.words

    def of(self, rows: np.ndarray, pool: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield one mask per filter for the given queries. Each overwrites the previous one."""
        for buckets in self._asked:
            bands = self._bitmaps.of(buckets[:, rows], pool)
            mask = next(bands)
            for band in bands:
                mask |= band
                pool.append(band)
            yield mask
            pool.append(mask)


class _PanelSearch:
    """Search over one panel: the examples ``members``, sorted by ascending ``sizes``.

    The score, overlap / (sum of set sizes), increases with Jaccard similarity, so a distance limit
    implies a minimum score.
    """

    def __init__(
        self,
        members: np.ndarray,
        sizes: np.ndarray,
        sets_per_word: int,
        query_sizes: np.ndarray,
        limits: np.ndarray,
        k: int,
    ):
        self._sizes = sizes
        self._per_word = sets_per_word
        self._query_sizes = query_sizes
        self._members = members
        self._limits = limits
        self._k = k
        self._smallest = sizes[::sets_per_word].astype(float)
        self._largest = np.maximum.reduceat(
            sizes, np.arange(0, len(sizes), sets_per_word)
        )
        min_similarity = np.maximum(1 - limits - SCORE_EPSILON, SCORE_EPSILON)
        self._floors = min_similarity / (1 + min_similarity)
        min_overlap = np.maximum(
            self._floors * (query_sizes + sizes[0]), min_similarity * query_sizes
        )
        self._needed = np.ceil(min_overlap).astype(int)

    def search(
        self, bitmaps: _BitmapIndex, masks: _FilterMasks, queries: Ragged
    ) -> Iterator[Matches]:
        """Yield the best matches that share a term; ``queries`` has only terms in the block."""
        pending, count = [], 0
        for words in self._promising_words(bitmaps, masks, queries):
            pending.append(words)
            count += len(words[0])
            if count >= STRIP_WORDS:
                yield concat_matches(self._take_apart(pending))
                pending, count = [], 0
        if count:
            yield concat_matches(self._take_apart(pending))

    def _take_apart(self, pending: list[BitmapWords]) -> Iterator[Matches]:
        arrays = list(map(np.hstack, zip(*pending)))
        for start in range(0, len(arrays[0]), MAX_UNPACKED_WORDS):
            yield self._matches(
                *(array[..., start : start + MAX_UNPACKED_WORDS] for array in arrays)
            )

    def _promising_words(
        self, bitmaps: _BitmapIndex, masks: _FilterMasks, queries: Ragged
    ) -> Iterator[BitmapWords]:
        min_overlap = self._needed.reshape(-1, len(queries)).min(axis=0)
        eligible = np.flatnonzero(
            min_overlap <= np.minimum(queries.lengths, self._sizes[-1])
        )
        eligible = eligible[
            np.lexsort((self._needed[eligible], queries.lengths[eligible]))
        ]
        width = len(self._smallest)
        bit_depth = int(queries.lengths.max()).bit_length()
        height = max(min(STRIP_WORDS // width, len(eligible)), 1)
        buffers = [_allocate_aligned(height, width) for _ in range(2 * bit_depth + 3)]
        for rows in (
            eligible[start : start + height]
            for start in range(0, len(eligible), height)
        ):
            rows = rows[np.argsort(self._needed[rows])]
            strip = queries.take(rows)
            pool = [buffer[: len(rows)] for buffer in buffers]
            terms = strip.columns()
            terms[np.arange(len(terms))[:, None] >= strip.lengths] = -1
            bit_slices = _bit_sliced_sum(bitmaps.of(terms, pool), pool)
            starts = np.flatnonzero(np.diff(self._needed[rows], prepend=0))
            candidates = pool.pop()
            for search_index, mask in enumerate(chain([None], masks.of(rows, pool))):
                search_rows = rows + search_index * len(queries)
                _mark_candidates(
                    candidates, bit_slices, self._needed[search_rows], starts
                )
                if mask is not None:
                    candidates &= mask
                yield self._contenders(search_rows, bit_slices, candidates, bit_depth)

    def _contenders(
        self,
        rows: np.ndarray,
        bit_slices: list[np.ndarray],
        candidates: np.ndarray,
        bit_depth: int,
    ) -> BitmapWords:
        """Select the words in which an example marked in ``candidates`` may be in a row's top k.

        A word's best score lies between the scores of its maximum count at its largest and at its
        smallest set size. When many words are marked, these bounds raise the minimum scores.
        """
        selected = np.flatnonzero(candidates != 0)
        if len(selected) > 2 * self._k * len(rows):
            max_counts = _max_count_per_word(bit_slices, candidates).astype(float)
            sizes = self._query_sizes[rows, None].astype(float)
            kth_bound = np.partition(
                max_counts / (sizes + self._largest), -self._k, axis=1
            )[:, -self._k]
            self._floors[rows] = np.maximum(
                self._floors[rows], kth_bound - SCORE_EPSILON
            )
            selected = np.flatnonzero(
                max_counts >= self._floors[rows, None] * (sizes + self._smallest)
            )
        selected_slices = np.zeros((bit_depth, len(selected)), "<u8")
        for bit_slice, row in zip(bit_slices, selected_slices):
            bit_slice.take(selected, out=row, mode="clip")
        local_rows, words = np.divmod(selected, candidates.shape[1])
        return rows[local_rows], words, selected_slices & candidates.take(selected)

    def _matches(
        self, rows: np.ndarray, words: np.ndarray, bit_slices: np.ndarray
    ) -> Matches:
        """Unpack the words whose maximum count reaches the minimum overlap for their set sizes."""
        min_overlap = np.ceil(
            self._floors[rows] * (self._query_sizes[rows] + self._smallest[words])
        )
        max_counts = _max_count_per_word(bit_slices, ~np.zeros_like(bit_slices[0]))
        selected = np.flatnonzero(max_counts >= min_overlap)
        overall_max = int(max_counts.max())
        counts = np.zeros((len(selected), 64), np.min_scalar_type(overall_max))
        for bit_slice in reversed(bit_slices[: overall_max.bit_length()]):
            bits = np.unpackbits(
                bit_slice.take(selected).view(np.uint8), bitorder="little"
            )
            counts += counts + bits.reshape(counts.shape)
        cells = np.flatnonzero(
            counts >= min_overlap[selected].astype(counts.dtype)[:, None]
        )
        indices = selected[cells >> 6]
        overlap = counts.take(cells)
        rows = rows[indices]
        positions = words[indices] * self._per_word + (cells & 63)
        union = self._query_sizes[rows] + self._sizes[positions] - overlap
        matches = rows, self._members[positions], (union - overlap) / union
        is_within = matches[2] <= self._limits[rows]
        return _top_k_unordered([array[is_within] for array in matches], self._k)


def _encode_shared_terms(
    queries: Ragged, examples: Ragged
) -> tuple[Ragged, Ragged, int]:
    """Return both sides with only their shared codes, renumbered from 0, and the code count."""
    shared = np.intersect1d(queries.distinct(), examples.distinct(), assume_unique=True)
    return queries.places_in(shared), examples.places_in(shared), len(shared)


def _bit_sliced_sum(
    bitmaps: Iterable[np.ndarray], pool: list[np.ndarray]
) -> list[np.ndarray]:
    """Count the bitmaps that have each bit set, returning bit slices, least significant first.

    Overwrites the input bitmaps and returns buffers that are no longer needed to ``pool``.
    """
    columns = []

    def carry_save_add(
        total: np.ndarray, target_columns: list[list[np.ndarray]]
    ) -> None:
        for column in target_columns:
            if len(column) < 2:
                column.append(total)
                return
            partial_sum, carry = column
            partial_sum ^= carry
            carry ^= total
            total ^= partial_sum
            carry |= partial_sum
            carry ^= total
            pool.append(partial_sum)
            column[:], total = [total], carry
        columns.append([total])

    for bitmap in bitmaps:
        carry_save_add(bitmap, columns)
    for bit, column in enumerate(columns):
        if len(column) == 2:
            carry_save_add(np.bitwise_and(*column, pool.pop()), columns[bit + 1 :])
            column[0] ^= column[1]
            pool.append(column.pop())
    return [column.pop() for column in columns]


def _mark_candidates(
    out: np.ndarray,
    bit_slices: list[np.ndarray],
    counts: np.ndarray,
    starts: np.ndarray,
) -> None:
    """For each row group in ``starts``, mark the bits that may reach the group's minimum count."""
    min_counts = np.minimum(
        np.minimum.reduceat(counts, starts), 2 ** len(bit_slices) - 1
    )
    for count, rows in zip(
        min_counts.tolist(), map(slice, starts, [*starts[1:], None])
    ):
        mask = out[rows]
        mask.fill(2**64 - 1)
        for bit, bit_slice in enumerate(bit_slices):
            (np.bitwise_and if count >> bit & 1 else np.bitwise_or)(
                mask, bit_slice[rows], mask
            )


def _max_count_per_word(
    bit_slices: list[np.ndarray] | np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the maximum count in each word, considering only the bits set in ``mask``."""
    max_counts = np.zeros_like(mask)
    candidates = mask.copy()
    for bit_slice in reversed(bit_slices):
        is_set = np.sign(candidates & bit_slice)
        max_counts += max_counts + is_set
        candidates &= bit_slice | is_set - 1
    return max_counts.view(np.int64)


def _padding_matches(
    matches: Matches, first: int, limits: np.ndarray, target_count: int
) -> Matches:
    """Return the first unmatched examples, at distance 1, to pad queries with too few matches.

    Only the queries covered by ``limits`` are padded; their indices start at ``first``.
    """
    in_range = matches[0] < first + len(limits)
    matched_rows = matches[0][in_range] - first
    matched_columns = matches[1][in_range]
    num_missing = (target_count - np.bincount(matched_rows, minlength=len(limits))) * (
        limits >= 1
    )
    is_unmatched = np.ones((len(limits), target_count + 1), bool)
    is_unmatched[matched_rows, np.minimum(matched_columns, target_count)] = False
    rows_to_pad = np.flatnonzero(num_missing)
    is_unmatched = is_unmatched[rows_to_pad, :target_count]
    rows, columns = np.nonzero(
        is_unmatched & (is_unmatched.cumsum(axis=1) <= num_missing[rows_to_pad, None])
    )
    return first + rows_to_pad[rows], columns, np.ones(len(rows))
