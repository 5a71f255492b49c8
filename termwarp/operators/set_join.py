"""Jaccard similarity joins of term sets, using join keys that similar sets share.

Both sides have ``id`` and sorted ``codes``. Sets are deduplicated before comparison, and duplicates
are restored at the end. The candidate join carries only a few numbers per set; the full sets are
fetched only for the pairs that pass its filters.

A set has dozens of signatures. When the left side's are too large to broadcast, they are not
shuffled either: both sides are stored once in blocks, and tasks compute signatures on the fly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwarp.kernels.ragged import Ragged, to_struct_lists
from termwarp.kernels.similar_sets import SignatureIndex
from termwarp.kernels.term_pairs import Signatures, TermPairSignatures
from termwarp.plans.copies import DuplicateGroups
from termwarp.plans.joins import fits_broadcast, lookup, total_bytes
from termwarp.plans.staging import checkpoint, evaluate_once, run_concurrently
from termwarp.plans.tiling import JoinSide, plan_block_nested_loop_join, tile_buckets

SETS_PER_BLOCK = 16_384
SKETCH_WORDS = 4
# Exploded into rows, a set's signatures take up to about this many times the set's size in bytes.
SIGNATURE_GROWTH = 32
# Target sizes, in measured bytes, of the block that a task indexes and of each block it streams.
SWEPT_BYTES = 32 << 20, 16 << 20

ListingFn = Callable[[DataFrame], DataFrame]
SignatureFn = Callable[[Ragged], Signatures]


class SetPairs:
    """Pairs of distinct sets, with columns prefixed ``left_`` and ``right_``.

    A distinct set takes the smallest id among its duplicates. The left side should be the smaller.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, value_cols: Sequence[str] = ("codes",)
    ):
        self.left, self.right = run_concurrently(
            left.sparkSession,
            lambda: DuplicateGroups.of(left, value_cols),
            lambda: DuplicateGroups.of(right, value_cols),
        )

    def sharing_a_key(
        self,
        key_fn: ListingFn,
        left_key_fn: ListingFn | None = None,
        family: str = "key",
    ) -> DataFrame:
        """Return one row per pair and shared ``key``; ``key_fn`` emits a row per set and join key.

        Skewed keys are detected by counting rows per ``family``, which may be coarser than the key.
        """

        def build_keyed_side(
            groups: DuplicateGroups, explode_keys: ListingFn, prefix: str
        ) -> DataFrame:
            keyed = explode_keys(groups.distinct.spread()).drop(
                "codes", "digest", "copies"
            )
            return keyed.toDF(
                *(c if c == "key" else f"{prefix}_{c}" for c in keyed.columns)
            )

        left = build_keyed_side(self.left, left_key_fn or key_fn, "left")
        right = build_keyed_side(self.right, key_fn, "right")
        if fits_broadcast(left.select(total_bytes(left)).first()[0]):
            # Sort so that rows with the same key are adjacent in the broadcast table's memory.
            return right.join(F.broadcast(left.sortWithinPartitions("key")), "key")
        left, right = (
            side.withColumn("family", F.expr(family)) for side in (left, right)
        )
        sides = JoinSide(left, ["left_id"]), JoinSide(right, ["right_id"])
        return (
            tile_buckets(*sides, ["family"], SETS_PER_BLOCK)
            .join(["key"])
            .drop("family")
        )

    def swept(self, scheme: TermPairSignatures) -> DataFrame:
        """Find the similar pairs and their overlap sizes with a block nested loop join.

        Disk usage is proportional to the sets and result pairs. Neither side may be empty.
        """
        inputs = self.left.distinct, self.right.distinct
        sides = (
            JoinSide(sets.frame.select("digest", "codes"), ["digest"])
            for sets in inputs
        )
        block_rows = (
            sets.rows * size // sets.facts["bytes"] + 1
            for sets, size in zip(inputs, SWEPT_BYTES)
        )
        join_plan = plan_block_nested_loop_join(
            *sides, *(sets.rows for sets in inputs), tuple(block_rows)
        )
        schema = "left_digest binary, right_digest binary, shared int, `union` int"
        return join_plan.apply_to_runs(
            partial(_find_pairs_in_run, scheme=scheme), StructType.fromDDL(schema)
        )

    def with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add intersection (``shared``) and ``union`` sizes to ``left_id``, ``right_id`` pairs."""
        for prefix, groups in (("left", self.left), ("right", self.right)):
            sets = groups.distinct.frame.select(
                *(
                    F.col(name).alias(f"{prefix}_{name}")
                    for name in ("id", "digest", "codes")
                )
            )
            pairs = lookup(
                pairs, sets, [f"{prefix}_id"], size=groups.distinct.facts["bytes"]
            )
        intersection_size = evaluate_once(
            F.size(F.array_intersect("left_codes", "right_codes"))
        )
        union_size = F.size("left_codes") + F.size("right_codes") - F.col("shared")
        return pairs.withColumn("shared", intersection_size).withColumn(
            "union", union_size
        )

    def expand(self, pairs: DataFrame, *columns: Column | str) -> DataFrame:
        """Expand digest pairs to all duplicates, as ``left_id``, ``right_id`` and ``columns``."""
        projected = checkpoint(pairs.select("left_digest", "right_digest", *columns))
        with_left = self.left.expand(projected, "left_digest", "left_id")
        with_both = self.right.expand(with_left, "right_digest", "right_id")
        return with_both.select("left_id", "right_id", *projected.columns[2:])


@dataclass(frozen=True)
class SimilarityThreshold:
    """A minimum similarity as the exact ratio ``part / whole``, so boundary pairs are included."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> SimilarityThreshold:
        """Convert a decimal threshold to a ratio of integers."""
        if not 0 < similarity <= 1:
            raise ValueError("a similarity threshold must lie in (0, 1]")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_reached(self) -> Column:
        """Return whether a pair's ``shared`` and ``union`` sizes meet the threshold."""
        return F.expr(f"shared * {self.whole}L >= `union` * {self.part}L")

    def sketches_allow(self) -> Column:
        """Return a cheap prefilter with no false negatives.

        The Hamming distance of two sketches is a lower bound on the number of differing terms.
        """
        hamming_distance = " + ".join(
            f"bit_count(left_sketch_{word} ^ right_sketch_{word})"
            for word in range(SKETCH_WORDS)
        )
        return F.expr(
            f"({hamming_distance}) * {self.whole + self.part}L"
            f" <= (left_size + right_size) * {self.whole - self.part}L"
        )


def with_sketch(sets: DataFrame) -> DataFrame:
    """Add each set's ``size`` and a sketch of a few 64-bit words in which each code flips a bit."""
    flip_exprs = (
        f"if(shiftright(code, 6) % {SKETCH_WORDS} = {word}, bits ^ shiftleft(1L, code % 64), bits)"
        for word in range(SKETCH_WORDS)
    )
    # Without the coalesce, a join would add null checks that compute every word a second time.
    sketch_exprs = (
        f"coalesce(aggregate(codes, 0L, (bits, code) -> {flip_expr}), 0) AS sketch_{word}"
        for word, flip_expr in enumerate(flip_exprs)
    )
    return sets.selectExpr("*", "size(codes) AS size", *sketch_exprs)


def similarity() -> Column:
    """Return the Jaccard similarity from ``shared`` and ``union``, or 1 for two empty sets."""
    return F.coalesce(F.try_divide("shared", "union"), F.lit(1.0))


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of non-empty sets that meet ``threshold``, with ``shared`` and ``union``.

    Such a pair must share a signature made of two of its rarest terms, so signatures are the only
    join keys (prefix filtering). The later the first shared signature occurs in a set, the smaller
    the matching set must be (positional filtering; Xiao et al., 2008). Two sets cannot each be
    smaller than the other, so late signatures are joined only to early ones.
    """
    min_sim = SimilarityThreshold.of(threshold)
    has_terms = F.size("codes") > 0
    scheme = TermPairSignatures(min_sim.part, min_sim.whole)

    def explode_signatures(
        sets: DataFrame, signature_fn: SignatureFn, early: str, late: str
    ) -> DataFrame:
        exploded = with_sketch(sets).select(
            "*", F.inline(_generate_signatures(signature_fn))
        )
        max_match_size = f"(size - lacked) * {min_sim.part + min_sim.whole}L div {min_sim.part} - size"
        keys = f"if(largest_partner < size, array({late}), array({early}))"
        return exploded.withColumn(
            "largest_partner", F.expr(max_match_size)
        ).selectExpr("* EXCEPT (pair, lacked)", f"explode({keys}) AS key")

    set_pairs = SetPairs(left.where(has_terms), right.where(has_terms))
    signature_bytes = SIGNATURE_GROWTH * set_pairs.left.distinct.facts["bytes"]
    if set_pairs.right.distinct.rows and not fits_broadcast(signature_bytes):
        return set_pairs.expand(set_pairs.swept(scheme), "shared", "union")
    size_filter = F.expr(
        "left_size <= right_largest_partner AND right_size <= left_largest_partner"
    )
    matched_previous = F.expr("(left_previous = right_previous) IS TRUE")
    joined = set_pairs.sharing_a_key(
        lambda df: explode_signatures(df, scheme.of_stored, early="pair", late="~pair"),
        lambda df: explode_signatures(
            df, scheme.of_probing, early="pair, ~pair", late="pair"
        ),
        family="shiftright(key, 32)",
    )
    candidates = joined.where(
        size_filter & min_sim.sketches_allow() & ~matched_previous
    )
    pairs = set_pairs.with_overlap(candidates.select("left_id", "right_id").distinct())
    return set_pairs.expand(pairs.where(min_sim.is_reached()), "shared", "union")


def _find_pairs_in_run(
    left: pa.Table, run: Iterable[pa.Table], scheme: TermPairSignatures
) -> Iterator[dict]:
    left_sets = Ragged.of(left["codes"])
    index = SignatureIndex(left_sets, scheme)
    for right in run:
        right_sets = Ragged.of(right["codes"])
        for rows, columns, overlaps in index.similar(right_sets):
            yield {
                "left_digest": left["digest"].take(rows),
                "right_digest": right["digest"].take(columns),
                "shared": overlaps,
                "union": left_sets.lengths[rows]
                + right_sets.lengths[columns]
                - overlaps,
            }


def _generate_signatures(signature_fn: SignatureFn) -> Column:
    """Return an array of the signatures of a row's ``codes``.

    Each has its term ``pair``, the ``previous`` pair, and the count of terms skipped (``lacked``).
    """

    @F.arrow_udf("array<struct<pair: bigint, previous: bigint, lacked: bigint>>")
    def signatures(codes: pa.Array) -> pa.Array:
        row_indices, pairs, num_skipped = signature_fn(Ragged.of(codes))
        previous = pa.array(np.roll(pairs, 1), mask=num_skipped == 0)
        fields = {"pair": pairs, "previous": previous, "lacked": num_skipped}
        return to_struct_lists(fields, np.bincount(row_indices, minlength=len(codes)))

    return signatures("codes")
