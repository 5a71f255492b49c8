"""Nearest-neighbour search among sets that share an LSH bucket, over all buckets of one block.

To avoid duplicates, a pair is assigned to the first band in which it shares a bucket. Small buckets
score only their assigned pairs. Large buckets are searched in bulk, which is far cheaper per pair,
after removing large groups that already collided in an earlier band. They also return only their
assigned pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwarp.kernels.bitmaps import (
    Matches,
    top_k_matches,
    concat_matches,
    find_nearest_sets,
    tighten_limits,
)
from termwarp.kernels.overlap import IntersectionCounts
from termwarp.kernels.ragged import Ragged, offsets, factorize_jointly

# Setting up a bulk search costs about as much as scoring this many pairs individually.
BULK_PAIRS = 2_000
# Below this many examples, the bitmaps are underfilled and a matrix product is faster.
BITMAP_EXAMPLES = 3_000
STRIP_CELLS = 1 << 22
CODES_PER_STEP = 1 << 17

# Maps (query, example, bucket) arrays to a mask of the pairs to keep in that bucket.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray | int], np.ndarray]


def filter_by_shared_bucket(sets: pa.Table, others: pa.Table) -> pa.Table:
    """Return the rows that share at least one of their ``buckets`` with a row of ``others``."""
    return filter_by_buckets(sets, pc.list_flatten(others["buckets"]).combine_chunks())


def filter_by_buckets(sets: pa.Table, buckets: pa.Array) -> pa.Table:
    """Return the rows whose ``buckets`` column contains any of the given buckets."""
    is_shared = pc.is_in(pc.list_flatten(sets["buckets"]), buckets)
    return sets.take(
        pc.unique(pc.list_parent_indices(sets["buckets"]).filter(is_shared))
    )


def nearest_candidates(
    queries: pa.Table,
    examples: pa.Table,
    k: int,
    tile_col: str | None = None,
    limits: np.ndarray | None = None,
) -> Matches:
    """Return (query, example, distance) for each query's top k candidates; lower indices win ties.

    Both tables must be non-empty, with non-empty ``codes`` and one ``buckets`` entry per band. A
    query with a ``bucket`` column is searched only in that bucket. If ``tile_col`` is given, rows
    are compared only within the same tile. Candidates beyond a query's limit are dropped.
    """
    sides = queries, examples
    bucket_ids = [
        Ragged.of(side["buckets"]).values.reshape(len(side), -1) for side in sides
    ]
    join_keys = (
        [side[tile_col].to_numpy()[:, None] for side in sides]
        if tile_col
        else bucket_ids
    )
    if not tile_col and "bucket" in queries.column_names:
        join_keys = [queries["bucket"].to_numpy()[:, None], bucket_ids[1]]
    shared_keys, query_groups, example_groups = _members(*join_keys)
    first_rows = query_groups.values[query_groups.starts]
    buckets = queries["bucket"].to_numpy()[first_rows] if tile_col else shared_keys
    bands = (bucket_ids[0][first_rows] == buckets[:, None]).argmax(axis=1)

    def is_first_collision(
        rows: np.ndarray, columns: np.ndarray, bucket: np.ndarray | int
    ) -> np.ndarray:
        return (bucket_ids[0][rows] == bucket_ids[1][columns]).argmax(axis=1) == bands[
            bucket
        ]

    left, right = factorize_jointly(
        Ragged.of(queries["codes"]), Ragged.of(examples["codes"])
    )
    is_large = query_groups.lengths * example_groups.lengths > BULK_PAIRS
    limits = np.ones(len(left)) if limits is None else limits.copy()
    batches = []
    for bucket in np.flatnonzero(is_large):
        earlier_bands = [side[:, : bands[bucket]] for side in bucket_ids]
        for query_rows, example_rows in _split_skewed_bucket(
            query_groups.row(bucket), example_groups.row(bucket), *earlier_bands
        ):
            best = nearest_in_bulk(
                left.take(query_rows), right.take(example_rows), k, limits[query_rows]
            )
            limits[query_rows] = tighten_limits(limits[query_rows], best, k)
            matches = query_rows[best[0]], example_rows[best[1]], best[2]
            batches.append(_chosen(matches, is_first_collision(*matches[:2], bucket)))

    small_groups = Ragged(
        query_groups.values, query_groups.starts, query_groups.lengths * ~is_large
    )
    for matches in pair_distances(
        left, right, small_groups, example_groups, is_first_collision
    ):
        batches.append(_chosen(matches, matches[2] <= limits[matches[0]]))
    matches = concat_matches(batches)
    return top_k_matches([_chosen(matches, matches[2] <= limits[matches[0]])], k)


def nearest_in_bulk(
    queries: Ragged, examples: Ragged, k: int, limits: np.ndarray
) -> Matches:
    """Return each query's k nearest examples within its limit, considering all pairs."""
    if len(examples) >= BITMAP_EXAMPLES:
        return find_nearest_sets(queries, examples, k, limits)
    overlaps = IntersectionCounts(queries, examples, k)
    matches = concat_matches(
        overlaps.nearest(*strip, pad=True) for strip in overlaps.strips()
    )
    return _chosen(matches, matches[2] <= limits[matches[0]])


def pair_distances(
    left: Ragged,
    right: Ragged,
    asked: Ragged,
    offered: Ragged,
    wanted: PairPredicate | None = None,
) -> Iterator[Matches]:
    """Yield Jaccard distances for the pairs in small buckets, using a lookup table of query codes.

    Codes must be factorized. ``asked`` and ``offered`` list each bucket's query and example rows.
    """
    order = np.argsort(asked.flat())
    query_rows = asked.flat()[order]
    buckets = asked.owners()[order]
    width = left.values.max(initial=0) + 2
    height = max(STRIP_CELLS // width, 1)
    for start in np.unique(query_rows // height) * height:
        strip = left.take(slice(start, start + height))
        lookup = np.zeros((len(strip), width), np.uint8)
        lookup[strip.owners(), strip.flat()] = 1
        in_strip = slice(*np.searchsorted(query_rows, [start, start + height]))
        candidates = offered.take(buckets[in_strip])
        pairs = np.stack(
            [np.repeat(query_rows[in_strip], candidates.lengths), candidates.flat()]
        )
        if wanted:
            pairs = pairs[
                :, wanted(*pairs, np.repeat(buckets[in_strip], candidates.lengths))
            ]
        num_chunks = min(
            right.lengths[pairs[1]].sum() // CODES_PER_STEP + 1, pairs.shape[1]
        )
        for rows, columns in (
            np.array_split(pairs, num_chunks, axis=1) if num_chunks else ()
        ):
            sets = right.take(columns)
            cells = np.repeat((rows - start) * width, sets.lengths)
            cells += np.minimum(sets.flat(), width - 1)
            overlap = np.add.reduceat(
                lookup.take(cells), offsets(sets.lengths)[:-1], dtype=int
            )
            union = left.lengths[rows] + sets.lengths - overlap
            yield rows, columns, (union - overlap) / union


def _chosen(matches: Matches, mask: np.ndarray) -> Matches:
    return tuple(array[mask] for array in matches)


def _members(*sides: np.ndarray) -> tuple[np.ndarray, Ragged, Ragged]:
    """Return the keys common to both sides, and each side's sorted row indices grouped by key."""
    shared_keys, groups = np.intersect1d(*sides), []
    for keys in sides:
        order = np.argsort(keys.ravel(), kind="stable")
        starts, ends = (
            np.searchsorted(keys.ravel()[order], shared_keys, edge)
            for edge in ("left", "right")
        )
        groups.append(Ragged(order // keys.shape[1], starts, ends - starts))
    return shared_keys, *groups


def _split_skewed_bucket(
    query_rows: np.ndarray,
    example_rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a bucket's rows into blocks where no earlier-band bucket covers half of the pairs."""
    if not len(query_rows) or not len(example_rows):
        return
    for query_band, example_band in zip(left[query_rows].T, right[example_rows].T):
        # A bucket that holds the majority of the rows must be the median in sorted order.
        hot_bucket = np.sort(query_band)[len(query_rows) // 2]
        query_band = query_band == hot_bucket
        example_band = example_band == hot_bucket
        if query_band.mean() * example_band.mean() >= 0.5:
            yield from _split_skewed_bucket(
                query_rows[query_band], example_rows[~example_band], left, right
            )
            yield from _split_skewed_bucket(
                query_rows[~query_band], example_rows, left, right
            )
            return
    yield query_rows, example_rows
