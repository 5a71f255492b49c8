"""Audit how document filters interact by counting what each removes in every possible order.

Five filters have 32 subsets, so a 32-bit mask holds a document's full truth table: bit s is set if
the document passes every filter in subset s. A positional popcount over a group's masks gives the
survivor count of each subset. Every metric for all 120 orderings is derived from differences of
those 32 counts, so the texts are scanned once and each filter is evaluated only once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import bind_once
from termwarp.llm.frames import drop_null_ids, repartition_if_small, words, written
from termwarp.llm.kernels.popcounts import WORD_BITS, positional_popcounts
from termwarp.plans.joins import lookup

MAX_FILTERS = WORD_BITS.bit_length() - 1


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a document if one with a smaller id has the same string ``value``.

    The earlier document counts regardless of its group or whether another filter removes it. Null
    is treated as the empty string.
    """

    value: Column


Filter = Column | DuplicateFilter


def is_too_short(text: Column, least_words: int) -> Column:
    """Return whether the text has fewer than ``least_words`` words."""
    return F.size(words(text)) < least_words


def is_too_repetitive(text: Column, distinct_percent: int) -> Column:
    """Return whether under ``distinct_percent`` percent of words are distinct (case-sensitive)."""
    return bind_once(
        words(text),
        lambda tokens: 100 * _count(F.array_distinct(tokens))
        < distinct_percent * _count(tokens),
    )


def has_excess_uppercase(text: Column, capitals_percent: int) -> Column:
    """Return whether over ``capitals_percent`` percent of code points are uppercase A-Z."""
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    return 100 * uppercase_count > capitals_percent * F.length(text).cast("bigint")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    part: Column,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Report the effect of up to five named ``filters`` on each group (``part``), in every order.

    A filter is either a predicate on ``docs`` that is true when the document fails, or a
    :class:`DuplicateFilter`. ``labels`` has ``doc_id`` and any number of boolean columns. The
    output has one row per ``part``, ``filter_order`` (a list of names) and 1-based ``step``, with
    that step's ``filter`` and these document counts:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: fail this filter but were already removed by an earlier step;
    - ``unique_fails``: fail only this filter;
    - ``<label>_lost`` for each label: removed documents that have the label;
    - ``shapley``: removed by this filter, summed over all orderings.

    A null predicate counts as a pass, and a null group is treated as the empty string. Texts are
    never truncated. Rows with a null id are dropped. Repeated rows are each counted, and rows that
    share an id are not duplicates of each other. A label applies if it is true in any ``labels``
    row for the id. Other columns are ignored, and empty input returns no rows. Duplicates are
    detected by SHA-256 digest.
    """
    survivors = count_subset_survivors(
        compute_survival_bitmasks(docs, filters, part), labels
    )
    return build_order_report(survivors, list(filters))


def compute_survival_bitmasks(
    docs: DataFrame, filters: Mapping[str, Filter], part: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and survival bitmask (``word``).

    Subset s contains the i-th filter if bit i of s is set, and bit s of the mask is set if the
    document passes all filters in that subset.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"a survival word holds the subsets of 1 to {MAX_FILTERS} filters"
        )
    filters_by_column = {
        f"test_{index}": doc_filter for index, doc_filter in enumerate(filters.values())
    }
    results = repartition_if_small(drop_null_ids(docs)).select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        *(
            _verdict_or_digest(doc_filter).alias(name)
            for name, doc_filter in filters_by_column.items()
        ),
    )
    digest_columns = [
        name
        for name, doc_filter in filters_by_column.items()
        if isinstance(doc_filter, DuplicateFilter)
    ]
    if digest_columns:
        results = reduce(_flag_duplicates, digest_columns, written(results))

    bitmask = F.lit((1 << WORD_BITS) - 1)
    for index, name in enumerate(filters_by_column):
        subsets_without_filter = sum(
            1 << subset for subset in range(WORD_BITS) if not subset >> index & 1
        )
        bitmask = bitmask.bitwiseAND(
            F.when(F.col(name), subsets_without_filter).otherwise(-1)
        )
    return results.select("doc_id", "part", bitmask.alias("word"))


def count_subset_survivors(
    bitmasks: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Count survivors per ``part`` and ``subset``: ``kept`` overall, ``<label>_kept`` per label."""
    label_names = [] if labels is None else labels.drop("doc_id").columns
    flagged = bitmasks.withColumn("kept", F.lit(True))
    if label_names:
        label_flags = (
            F.bool_or(F.col(f"`{name}`")).alias(f"{name}_kept") for name in label_names
        )
        labels_by_id = labels.groupBy(
            F.col("doc_id").cast("bigint").alias("doc_id")
        ).agg(*label_flags)
        flagged = lookup(flagged, labels_by_id, ["doc_id"], "left")
    count_columns = ["kept", *(f"{name}_kept" for name in label_names)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["part"].dictionary_encode()
            group_sizes = np.bincount(groups.indices)
            batch = batch.take(np.argsort(groups.indices))
            group_indices, subsets = np.indices(
                (len(group_sizes), WORD_BITS), np.int32
            ).reshape(2, -1)
            columns = {"part": groups.dictionary.take(group_indices), "subset": subsets}
            for name in count_columns:
                selected_masks = np.where(
                    batch[name].fill_null(False), batch["word"], 0
                )
                columns[name] = positional_popcounts(
                    selected_masks, group_sizes
                ).ravel()
            yield pa.record_batch(columns)

    schema = ", ".join(
        ["part string, subset int", *(f"`{name}` bigint" for name in count_columns)]
    )
    partial_counts = flagged.drop("doc_id").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("part", "subset").agg(
        *(F.sum(f"`{n}`").alias(n) for n in count_columns)
    )


def build_order_report(survivors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build the :func:`audit_filters` report from the survivor counts of the named filters."""
    count_columns = survivors.drop("part", "subset").columns
    by_subset = F.sort_array(
        F.collect_list(F.struct("subset", *(f"`{n}`" for n in count_columns)))
    )
    applied_subset = F.col("before")
    filter_bit = F.expr("shiftleft(1, place)")

    def count_removed(
        subset: Column | int, bit: Column | int, name: str = "kept"
    ) -> Column:
        return F.col("subsets")[subset][name] - F.col("subsets")[subset + bit][name]

    def shapley(bit: int) -> Column:
        other_subsets = (
            subset for subset in range(1 << len(names)) if not subset & bit
        )
        return sum(
            _count_orderings(s.bit_count(), len(names)) * count_removed(s, bit)
            for s in other_subsets
        )

    loss_columns = {
        f"{name.removesuffix('_kept')}_lost": name for name in count_columns[1:]
    }
    return (
        survivors.groupBy("part")
        .agg(by_subset.alias("subsets"))
        .withColumn(
            "shapleys", F.array(*(shapley(1 << index) for index in range(len(names))))
        )
        .select("*", F.inline(_permutation_steps(names)))
        .select(
            "part",
            "filter_order",
            "step",
            F.col("subsets")[applied_subset + filter_bit]["kept"].alias("kept"),
            count_removed(applied_subset, filter_bit).alias("removed"),
            (
                count_removed(0, filter_bit) - count_removed(applied_subset, filter_bit)
            ).alias("redundant"),
            count_removed((1 << len(names)) - 1 - filter_bit, filter_bit).alias(
                "unique_fails"
            ),
            *(
                count_removed(applied_subset, filter_bit, kept).alias(lost)
                for lost, kept in loss_columns.items()
            ),
            F.col("shapleys")[F.col("place")].alias("shapley"),
            F.element_at("filter_order", F.col("step")).alias("filter"),
        )
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _verdict_or_digest(doc_filter: Filter) -> Column:
    """Return the filter's predicate or, for a duplicate filter, the digest to compare."""
    if isinstance(doc_filter, DuplicateFilter):
        return F.unhex(F.sha2(F.coalesce(doc_filter.value, F.lit("")), 256))
    return doc_filter


def _flag_duplicates(rows: DataFrame, digest: str) -> DataFrame:
    """Replace the ``digest`` column with a flag for whether a smaller id has the same digest."""
    id_ranges = rows.groupBy(digest).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = lookup(
        rows, id_ranges.where("first < last").drop("last"), [digest], "left"
    )
    return joined.withColumn(digest, F.col("first") < F.col("doc_id")).drop("first")


def _count_orderings(num_preceding: int, num_filters: int) -> int:
    """Count the orderings in which exactly a given set of ``num_preceding`` precedes a filter."""
    return factorial(num_preceding) * factorial(num_filters - num_preceding - 1)


def _permutation_steps(names: Sequence[str]) -> Column:
    """List each ordering's steps, with the filter index (``place``) and prior subset (``before``)."""
    steps = [
        {
            "filter_order": [names[index] for index in order],
            "step": position + 1,
            "place": order[position],
            "before": sum(1 << index for index in order[:position]),
        }
        for order in permutations(range(len(names)))
        for position in range(len(names))
    ]
    schema = (
        "array<struct<filter_order: array<string>, step: int, place: int, before: int>>"
    )
    return F.from_json(F.lit(json.dumps(steps)), schema)
