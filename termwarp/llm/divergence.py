"""Measure term-distribution divergence between corpus sources and find their distinctive terms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwarp.functions.common import total
from termwarp.kernels.ragged import list_lengths
from termwarp.llm.frames import select_texts, written
from termwarp.llm.iceberg import PREFIX_WIDTHS, frequent_terms, term_uses
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.tiling import JoinSide, tile_buckets

SCALE = 1_000_000_000
# Approximate tile size for pairwise comparison: terms per tile and sources per join side.
TILE_TERMS = 4_096
TILE_SOURCES = 256

_EXCESS_SCHEMA = (
    "part string, source string, item string, baseline bigint, excess bigint"
)


def source_divergence(
    docs: DataFrame,
    within: str = "lang",
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    widths: Sequence[int] = PREFIX_WIDTHS,
) -> DataFrame:
    """Compare the sources within each group (``part``) defined by the column ``within``.

    A group's vocabulary is the V terms that occur in at least ``min_documents`` of its documents;
    see :mod:`termwarp.llm.iceberg`. In a source or group with N occurrences of those terms, a term
    that occurs c times has the smoothed fixed-point frequency
    ``1 + floor(SCALE * (c + smoothing) / (N + smoothing * V))``.
    The output columns are ``part``, ``source``, ``kind``, ``item``, ``value`` and ``rank``:

    - ``pair``: every other source in the group, with the L1 distance over all V frequencies;
    - ``term``: the ``top_terms`` occurring in the source whose frequency most exceeds the group's.

    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order. Null
    texts, groups and sources are treated as empty strings, and long texts are not truncated.
    Sources without terms are still compared, and all pairs have value 0 if the vocabulary is empty.
    Every row counts as a document, including duplicates. Other columns are ignored; empty input
    returns no rows.
    """
    if smoothing < 1:
        raise ValueError("the smoothing must be positive")
    texts = select_texts(
        docs,
        _string_or_empty(within).alias("part"),
        _string_or_empty("source").alias("source"),
    )
    terms = frequent_terms(texts, min_documents, widths)
    group_stats = stage_with_size(
        terms.groupBy("part").agg(F.count("*").alias("terms"), _total_occurrences())
    )

    def with_group_stats(df: DataFrame, *columns: str) -> DataFrame:
        stats = group_stats.frame.select("part", *columns)
        return lookup(df, stats, ["part"], "left", group_stats.facts["bytes"]).fillna(
            0, columns
        )

    frequency = _smoothed_frequency("uses", smoothing)
    group_frequencies = with_group_stats(terms, "terms", "all_uses").select(
        "part", "term", frequency.alias("usual")
    )
    term_counts = written(term_uses(texts, group_frequencies, "source"))
    source_rows = term_counts.unionByName(texts.drop("text"), allowMissingColumns=True)
    sources = stage_with_size(
        with_group_stats(
            source_rows.groupBy("part", "source").agg(_total_occurrences()), "terms"
        )
    )
    frequencies = lookup(
        term_counts, sources.frame, ["part", "source"], size=sources.facts["bytes"]
    )
    frequencies = frequencies.withColumn("share", frequency)

    order = [F.desc("value"), F.asc("item")]
    pairs = _pair_distances(frequencies, sources.frame, smoothing).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("part", "source").orderBy(*order)),
    )
    frequency_diffs = frequencies.selectExpr(
        "part", "source", "term AS item", "share - usual AS value"
    )
    distinctive_terms = top_n_per_group(
        frequency_diffs.where("value > 0"), ["part", "source"], order, top_terms
    )
    report = pairs.withColumn("kind", F.lit("pair")).unionByName(
        distinctive_terms.withColumn("kind", F.lit("term"))
    )
    return report.select("part", "source", "kind", "item", "value", "rank")


def _string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _total_occurrences() -> Column:
    return total("uses").alias("all_uses")


def _smoothed_frequency(uses: str, smoothing: int) -> Column:
    """Compute the frequency as a decimal, since a common term's scaled count overflows 64 bits."""
    scaled = f"cast({uses} + {smoothing} AS decimal(20, 0)) * {SCALE}"
    return F.expr(f"1 + {scaled} div greatest(all_uses + {smoothing} * terms, 1)")


def _pair_distances(shares: DataFrame, sources: DataFrame, smoothing: int) -> DataFrame:
    """Return the L1 distance (``value``) between each ``source`` and every other one (``item``).

    Zero-count terms are never materialized as rows. ``baseline`` is the distance if all counts in
    both sources were zero, and each slice of the vocabulary adds its ``excess`` over that. Every
    source appears in every slice.
    """
    num_slices = F.expr(f"terms div {TILE_TERMS} + 1")
    entries = shares.withColumns(
        {
            "slice": F.pmod(F.xxhash64("term"), num_slices),
            "entry": F.struct("term", "share"),
        }
    )
    source_slices = sources.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    profiles = written(
        entries.unionByName(source_slices, allowMissingColumns=True)
        .groupBy("part", "source", "slice", "terms", "all_uses")
        .agg(F.collect_list("entry").alias("entries"))
        .withColumn("unused", _smoothed_frequency("0", smoothing))
    )
    join_side = JoinSide(profiles, ["source"])
    return (
        tile_buckets(join_side, join_side, ["part", "slice"], TILE_SOURCES)
        .apply(_compare_sources, StructType.fromDDL(_EXCESS_SCHEMA))
        .where("source != item")
        .groupBy("part", "source", "item")
        .agg((F.max("baseline") + F.sum("excess")).alias("value"))
    )


def _compare_sources(left: pa.Table, right: pa.Table) -> Iterator[dict]:
    combined = pa.concat_tables([left, right])
    terms, observed_freqs = combined["entries"].combine_chunks().flatten().flatten()
    terms = terms.dictionary_encode()
    default_freqs = combined["unused"].to_numpy()
    freqs = np.repeat(default_freqs[:, None], len(terms.dictionary), axis=1)
    freqs[
        np.repeat(np.arange(len(combined)), list_lengths(combined["entries"])),
        terms.indices,
    ] = observed_freqs

    left_freqs, right_freqs = np.split(freqs, [len(left)])
    distances = np.concatenate(
        [np.abs(right_freqs - row).sum(axis=1) for row in left_freqs]
    )
    left_indices, right_indices = np.indices((len(left), len(right))).reshape(2, -1)
    default_diffs = np.abs(
        default_freqs[left_indices] - default_freqs[len(left) + right_indices]
    )
    yield {
        "part": left["part"].take(left_indices),
        "source": left["source"].take(left_indices),
        "item": right["source"].take(right_indices),
        "baseline": default_diffs * left["terms"][0].as_py(),
        "excess": distances - default_diffs * len(terms.dictionary),
    }
