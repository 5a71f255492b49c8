"""Find terms with a high document frequency without shuffling the long tail of rare terms.

A term's document frequency cannot exceed that of any of its prefixes. Prefixes are therefore
counted level by level at increasing widths, and only those that meet the threshold are extended
(based on Fang et al., 1998). Each level filters on the previous level's frequent prefixes using a
bitmap of bounded size. False positives are counted exactly and then discarded, so a saturated
bitmap adds work but does not affect the result.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.llm.frames import written
from termwarp.llm.kernels.prefixes import (
    TERM_END,
    FULL_TERM_WIDTH,
    PrefixFilter,
    count_prefixes,
    filter_bit_positions,
)
from termwarp.llm.kernels.words import slice_batches
from termwarp.plans.joins import lookup
from termwarp.plans.shipping import broadcast_by_value

PREFIX_WIDTHS = (4, 8, 16)
# Tasks pre-aggregate prefix counts over this many bytes of text before returning them to Spark.
SLICE_BYTES = 4 << 20
FILTER_WORDS_PER_PREFIX = 0.5
MAX_SIEVE_WORDS = 1 << 21


def frequent_terms(
    rows: DataFrame, min_documents: int, widths: Sequence[int] = PREFIX_WIDTHS
) -> DataFrame:
    """Return the terms that occur in at least ``min_documents`` rows of each ``part``.

    The result has the columns ``part``, ``term``, ``documents`` and ``uses``. The input string
    columns ``part`` and ``text`` must not be null. While candidate prefixes remain, the input is
    scanned once for each of the ascending prefix ``widths``, then once more to count full terms.
    """
    if list(widths) != sorted(set(widths)) or min(widths, default=1) < 1:
        raise ValueError("the prefix widths must be positive and ascending")
    is_term = F.endswith("prefix", F.lit(TERM_END))
    prefix_filter = None
    term_dfs = []
    for width in (*widths, FULL_TERM_WIDTH):
        counts_df = _prefix_counts(rows, ["part"], width, prefix_filter)
        frequent_df = written(counts_df.where(F.col("documents") >= min_documents))
        term_dfs.append(frequent_df.where(is_term))
        if width == FULL_TERM_WIDTH or not (
            prefix_filter := _broadcast_prefix_filter(
                frequent_df.where(~is_term), width
            )
        ):
            break
    return _prefix_to_term(reduce(DataFrame.union, term_dfs)).select(
        "part", "term", "documents", "uses"
    )


def term_uses(rows: DataFrame, terms: DataFrame, group: str) -> DataFrame:
    """Count the occurrences of ``terms`` per ``group``, joining on ``part`` and ``term``.

    Each row of ``terms`` is returned once per group that contains it, with the count in ``uses``.
    """
    terminated_term = F.concat(F.col("term").cast("binary"), F.lit(TERM_END))
    prefix_filter = _broadcast_prefix_filter(
        terms.select("part", terminated_term.alias("prefix")), FULL_TERM_WIDTH
    )
    counts_df = _prefix_counts(
        rows if prefix_filter else rows.limit(0),
        ["part", group],
        FULL_TERM_WIDTH,
        prefix_filter,
    )
    return lookup(_prefix_to_term(counts_df).drop("documents"), terms, ["part", "term"])


def _prefix_counts(
    rows: DataFrame, keys: Sequence[str], width: int, sieve: Broadcast | None
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield count_prefixes(batch, keys, width, sieve and sieve.value)

    slice_bytes = SLICE_BYTES
    key_schema = ", ".join(f"{key} string" for key in keys)
    partial_counts_df = rows.select(*keys, "text").mapInArrow(
        count_partition, f"{key_schema}, prefix binary, documents bigint, uses bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("documents", "uses"))
    return partial_counts_df.groupBy(*keys, "prefix").agg(*sums)


def _broadcast_prefix_filter(prefixes_df: DataFrame, width: int) -> Broadcast | None:
    """Broadcast a filter of materialized (``part``, ``prefix``) rows, or return None if empty."""
    if not (num_prefixes := prefixes_df.count()):
        return None
    num_words = min(int(num_prefixes * FILTER_WORDS_PER_PREFIX) + 1, MAX_SIEVE_WORDS)

    @F.arrow_udf("bigint")
    def hash_to_bit_position(parts: pa.Array, prefixes: pa.Array) -> pa.Array:
        return pa.array(filter_bit_positions(parts, prefixes, 64 * num_words))

    nonzero_words = (
        prefixes_df.select(hash_to_bit_position("part", "prefix").alias("mark"))
        .groupBy(F.expr("mark div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, "<i8")
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return broadcast_by_value(
        prefixes_df.sparkSession, PrefixFilter(bitmap.view(np.uint8), width)
    )


def _prefix_to_term(full_terms_df: DataFrame) -> DataFrame:
    term = F.expr("substring(prefix, 1, length(prefix) - 1)").cast("string")
    return full_terms_df.withColumn("term", term).drop("prefix")
