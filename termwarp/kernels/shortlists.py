"""Track the nearest examples of each query over a stream of example blocks."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from termwarp.kernels.bitmaps import Matches, split_into_batches


class TopKMatches:
    """Running top-k matches per query; ``limits`` holds the distance cutoff for new matches."""

    def __init__(self, limits: np.ndarray, k: int):
        self.limits, self._k = np.array(limits, float), k
        self._lots, self._unranked = defaultdict(list), 0

    def add(self, examples: pa.Table, matches: Matches) -> None:
        """Buffer the matches against a block of examples with ``id`` and ``label`` columns."""
        for batch_id, (rows, columns, distances) in split_into_batches(
            matches, self._k
        ):
            fields = {name: examples[name].take(columns) for name in ("id", "label")}
            self._lots[batch_id].append(
                pa.table({"row": rows, "distance": distances, **fields})
            )
            self._unranked += len(rows)

    def tighten(self) -> np.ndarray:
        """Return the limits, updating them if there are enough new matches to justify a sort."""
        if 2 * self._unranked > self._k * len(self.limits):
            self._rank()
        return self.limits

    def best(self) -> list[pa.Table]:
        """Return the matches as small tables of ``row``, ``distance``, ``id`` and ``label``."""
        self._rank(fewest_parts=2)
        return [table for tables in self._lots.values() for table in tables]

    def _rank(self, fewest_parts: int = 1) -> None:
        for tables in self._lots.values():
            if len(tables) >= fewest_parts:
                tables[:] = [self._ranked(tables)]
        self._unranked = 0

    def _ranked(self, tables: list[pa.Table]) -> pa.Table:
        """Keep each query's top k by dense rank over (distance, id), and update the limits."""
        sort_keys = "row", "distance", "id"
        merged = pa.concat_tables(tables).combine_chunks()
        merged = merged.sort_by([(name, "ascending") for name in sort_keys])
        rows, distances, ids = (merged[name].to_numpy() for name in sort_keys)
        is_new_rank = np.ones(len(rows), bool)
        is_new_rank[1:] = (distances[1:] != distances[:-1]) | (ids[1:] != ids[:-1])
        ranks = np.cumsum(is_new_rank)
        ranks -= ranks[np.searchsorted(rows, rows)]
        is_kth = ranks == self._k - 1
        self.limits[rows[is_kth]] = distances[is_kth]
        return merged.filter(ranks < self._k)
