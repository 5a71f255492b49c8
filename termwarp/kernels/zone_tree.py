"""Partition sets into zones by content and size, and bound their Jaccard distance to each zone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwarp.kernels.ragged import Ragged, offsets

# The initial (soft) iterations use continuous set scores; the final (hard) ones use only the sign.
SOFT_STEPS, HARD_STEPS = 12, 3
# In a sample, a term counts as absent from one side only if this many sets on the other contain it.
MIN_DOCUMENT_FREQUENCY = 8
SETS_PER_CHUNK = 256

# (zone, weights, threshold): sets whose summed weights exceed the threshold move to a new zone.
Split = tuple[int, np.ndarray, int]


@dataclass(frozen=True)
class ZoneTree:
    """A binary partitioning tree, with splits ordered by the zone they create.

    Each entry of ``terms`` has its own slot (feature index); all other terms share one slot.
    """

    terms: pa.Array
    splits: list[Split]

    @classmethod
    def fit(cls, sample: Ragged, max_zones: int, max_terms: int) -> ZoneTree:
        """Repeatedly split the largest zone by size or content, whichever has the higher gain."""
        codes, doc_freqs = np.unique(sample.flat(), return_counts=True)
        tree = cls(
            pa.array(codes[np.argsort(-doc_freqs, kind="stable")[:max_terms]]), []
        )
        splittable = {0: tree.slots(sample)} if len(sample) else {}
        while splittable and tree.zones < max_zones:
            zone = max(splittable, key=lambda zone_id: len(splittable[zone_id]))
            sets = splittable.pop(zone)
            if rule := _best_split_rule(sets, len(tree.terms) + 1):
                mask = _split_mask(sets, *rule)
                splittable |= {zone: sets.take(~mask), tree.zones: sets.take(mask)}
                tree.splits.append((zone, *rule))
        return tree

    @property
    def zones(self) -> int:
        """The number of zones."""
        return len(self.splits) + 1

    def slots(self, sets: Ragged) -> Ragged:
        """Map each set's term codes to slot indices."""
        slots = pc.index_in(sets.values, self.terms).fill_null(len(self.terms))
        return Ragged(slots.to_numpy(), sets.starts, sets.lengths)

    def homes(self, sets: Ragged) -> np.ndarray:
        """Return the zone assigned to each set."""
        sets, zone_ids = self.slots(sets), np.zeros(len(sets), np.int32)
        for new_zone, (zone, *rule) in enumerate(self.splits, 1):
            rows = np.flatnonzero(zone_ids == zone)
            zone_ids[rows[_split_mask(sets.take(rows), *rule)]] = new_zone
        return zone_ids


@dataclass(frozen=True)
class ZoneStats:
    """Per-zone statistics: term presence (one row of ``holds`` per slot) and min/max set size."""

    holds: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def least_distances(self, sets: Ragged) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield lower bounds on the distance from slot-encoded sets to each zone, in chunks."""
        for rows in (
            slice(i, i + SETS_PER_CHUNK) for i in range(0, len(sets), SETS_PER_CHUNK)
        ):
            chunk = sets.take(rows)
            starts = offsets(chunk.lengths)[:-1]
            sizes = chunk.lengths[:, None]
            max_overlap = np.add.reduceat(
                self.holds[chunk.flat()], starts, dtype=np.int32
            )
            yield rows, _distance_lower_bounds(
                max_overlap, sizes, self.smallest, self.largest
            )


def _distance_lower_bounds(
    max_overlap: np.ndarray,
    sizes: np.ndarray,
    min_size: np.ndarray,
    max_size: np.ndarray,
) -> np.ndarray:
    """Return the minimum possible Jaccard distance given ``max_overlap`` and the size range."""
    other_size = np.clip(max_overlap, min_size, max_size)
    intersection = np.minimum(max_overlap, other_size)
    union = sizes + other_size - intersection
    return (union - intersection) / union


def _split_mask(sets: Ragged, weights: np.ndarray, threshold: int) -> np.ndarray:
    return np.bincount(sets.owners(), weights[sets.flat()], len(sets)) > threshold


def _best_split_rule(sets: Ragged, num_slots: int) -> tuple[np.ndarray, int] | None:
    size_threshold = min(int(np.median(sets.lengths)), sets.lengths.max() - 1)
    rules = (np.ones(num_slots, np.int8), size_threshold), (
        _reciprocal_averaging_weights(sets, num_slots),
        0,
    )
    gains = [_split_gain(sets, _split_mask(sets, *rule), num_slots) for rule in rules]
    return rules[np.argmax(gains)] if max(gains) >= 0 else None


def _reciprocal_averaging_weights(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute term weights that separate low-overlap sets by reciprocal averaging (Hill, 1973)."""
    set_indices, terms = sets.owners(), sets.flat()
    doc_freqs = np.bincount(terms, minlength=num_slots) + 1
    scores = np.random.default_rng(0).standard_normal(len(sets))
    for step in range(SOFT_STEPS + HARD_STEPS):
        scores -= np.average(scores, weights=sets.lengths) if step <= SOFT_STEPS else 0
        assignments = scores if step < SOFT_STEPS else np.sign(scores)
        weights = np.bincount(terms, assignments[set_indices], num_slots) / doc_freqs
        scores = np.bincount(set_indices, weights[terms]) / sets.lengths
    return np.round(127 * weights).astype(np.int8)


def _split_gain(sets: Ragged, mask: np.ndarray, num_slots: int) -> float:
    """Sum the distance lower bounds of the pairs a split separates; -1 if either side is empty."""
    if mask.all() or not mask.any():
        return -1.0
    sides = [sets.take(mask), sets.take(~mask)]
    doc_freqs = [np.bincount(side.flat(), minlength=num_slots) for side in sides]
    total = 0.0
    for side, other, freqs, other_freqs in zip(
        sides, sides[::-1], doc_freqs, doc_freqs[::-1]
    ):
        max_overlap = np.bincount(
            side.owners(),
            ((other_freqs > 0) | (freqs < MIN_DOCUMENT_FREQUENCY))[side.flat()],
        )
        size_range = other.lengths.min(), other.lengths.max()
        total += _distance_lower_bounds(
            max_overlap, side.lengths, *size_range
        ).sum() * len(other)
    return total
