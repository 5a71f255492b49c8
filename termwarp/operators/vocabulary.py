"""Build a vocabulary by document frequency and encode bag-of-words documents with it."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.kernels.memory import release_memory
from termwarp.kernels.ragged import list_lengths, offsets, to_lists
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.ranking import with_global_index
from termwarp.plans.shipping import broadcast_by_value
from termwarp.plans.staging import CheckpointedFrame, checkpoint
from termwarp.sources.files import read_json, write_json

COUNTS_SCHEMA = "term string, documents bigint, occurrences bigint"
_CODE_SORT_COLUMNS = ["documents", "term"]


@dataclass(frozen=True)
class TermRule:
    """Criteria for including a term in the vocabulary and in a document's term set.

    Both document frequency bounds are inclusive. With ``by_mean``, a document keeps only the terms
    whose count is at least their mean count per training document.
    """

    min_df: int = 1
    max_df_pct: int = 100
    by_mean: bool = False

    def keeps(self, doc_freq: Column, corpus_size: int) -> Column:
        """Return whether a term in ``doc_freq`` of ``corpus_size`` documents is within bounds."""
        return (doc_freq >= self.min_df) & (
            doc_freq * 100 <= self.max_df_pct * corpus_size
        )


NEWS_RULE = TermRule(min_df=70, max_df_pct=80)
REVIEW_RULE = TermRule(min_df=200, by_mean=True)


def _document_columns(bags: DataFrame) -> list[str]:
    return [name for name in bags.columns if name not in ("terms", "counts")]


def term_uses(bags: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode bags into one row per document and ``term``, with the term frequency in ``uses``.

    With ``keep_empty``, an empty document produces one row in which both columns are null.
    """
    unnest = F.inline_outer if keep_empty else F.inline
    entries = unnest(F.arrays_zip("terms", "counts")).alias("term", "uses")
    return bags.select(*_document_columns(bags), entries)


def count_terms(bags: DataFrame) -> DataFrame:
    """Return the document frequency (``documents``) and total ``occurrences`` of each ``term``."""
    by_term = term_uses(bags).groupBy("term")
    return by_term.agg(
        F.count("*").alias("documents"), F.sum("uses").alias("occurrences")
    )


class Vocabulary:
    """The terms that a rule selects from the term counts of ``corpus_size`` training documents.

    A vocabulary grows with its corpus, so only its head is broadcast: the most frequent terms whose
    measured size fits the broadcast limit. They cover nearly all occurrences, which then need no
    shuffle. The remaining occurrences are joined to the tail of rare terms.
    """

    def __init__(self, counts: DataFrame, corpus_size: int, rule: TermRule):
        selected = counts.where(rule.keeps(F.col("documents"), corpus_size))
        self._terms = stage_with_size(
            selected.select("term", "documents", "occurrences")
        )
        self.table = self._terms.frame
        self.size = self._terms.rows
        self.corpus_size = corpus_size
        self.rule = rule

    def means(self) -> DataFrame:
        """Return the term counts with ``mean_count``, averaged over all training documents."""
        return self.table.withColumn(
            "mean_count", F.col("occurrences") / self.corpus_size
        )

    def rarity(self) -> Column:
        """Return the smoothed inverse document frequency (IDF) from the ``documents`` column."""
        return F.log((1 + self.corpus_size) / (1 + F.col("documents"))) + 1

    def describe(self) -> DataFrame:
        """Return :meth:`means` with ``term_index``, which numbers the terms in code point order."""
        indexed = with_global_index(self.means(), ["term"], "term_index")
        index = F.col("term_index").cast("int")
        return indexed.select("term", index, "documents", "occurrences", "mean_count")

    def save(self, path: str, described: bool = False) -> None:
        """Write the terms and the settings to a new directory."""
        (self.describe() if described else self.table).write.parquet(path)
        settings = {"corpus_size": self.corpus_size, "rule": asdict(self.rule)}
        write_json(self.table.sparkSession, f"{path}/_settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a saved vocabulary."""
        settings = read_json(spark, f"{path}/_settings.json")
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(path)
        return cls(counts, settings["corpus_size"], TermRule(**settings["rule"]))

    def restrict(self, doc_terms: DataFrame) -> DataFrame:
        """Keep the rows whose ``term`` is in the vocabulary, and add its ``documents`` count."""
        head, tail = self._head_and_tail
        columns = [*doc_terms.columns, "documents"]
        matched = doc_terms.join(F.broadcast(head.frame), "term").select(columns)
        return (
            matched
            if tail is None
            else matched.union(self._join_tail(doc_terms).select(columns))
        )

    def encode(self, bags: DataFrame) -> DataFrame:
        """Encode each bag as a set, given both as unordered ``terms`` and as sorted ``codes``.

        Codes are assigned in ascending order of document frequency. Documents left with no terms
        keep their row, and documents that are identical in all other columns are not merged.
        """
        has_tail = self._head_and_tail[1] is not None
        if has_tail:
            bags = checkpoint(bags.withColumn("_row", F.monotonically_increasing_id()))
        sets = self._encode_with_head(bags)
        columns = _document_columns(bags)
        if has_tail:
            tail_terms = self._join_tail(term_uses(bags)).where(
                F.col("uses") >= self._least_uses()
            )
            partial_sets = sets.union(
                tail_terms.select(*columns, F.array("term"), F.array("code"))
            )
            merge_exprs = (
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("terms", "codes")
            )
            sets = partial_sets.groupBy(*columns).agg(*merge_exprs).drop("_row")
        return sets.withColumn("codes", F.sort_array("codes"))

    def decode(self, doc_codes: DataFrame) -> DataFrame:
        """Replace ``code`` with its ``term``, and add that term's ``documents`` count."""
        indexed = with_global_index(
            self.table.select(_CODE_SORT_COLUMNS), _CODE_SORT_COLUMNS, "code"
        )
        decoded = lookup(
            doc_codes, indexed.withColumn("code", F.col("code").cast("int")), ["code"]
        )
        columns = ("term" if name == "code" else name for name in doc_codes.columns)
        return decoded.select(*columns, "documents")

    def _least_uses(self) -> Column:
        """Return the minimum term frequency for including a term in a document's set."""
        mean_rounded_up = f"(occurrences - 1) div {max(self.corpus_size, 1)} + 1"
        return F.expr(mean_rounded_up) if self.rule.by_mean else F.lit(1)

    @cached_property
    def _head_and_tail(self) -> tuple[CheckpointedFrame, DataFrame | None]:
        head = self._terms
        if fits_broadcast(head.facts["bytes"]):
            return head, None
        indexed = with_global_index(self.table, _CODE_SORT_COLUMNS, "code")
        while not fits_broadcast(head.facts["bytes"]):
            head = stage_with_size(
                indexed.where(F.col("code") >= self.size - head.rows // 2)
            )
        tail = indexed.where(F.col("code") < self.size - head.rows)
        return head, tail.withColumn("code", F.col("code").cast("int"))

    def _join_tail(self, doc_terms: DataFrame) -> DataFrame:
        head, tail = self._head_and_tail
        unmatched = doc_terms.join(
            F.broadcast(head.frame.select("term")), "term", "left_anti"
        )
        return lookup(unmatched, tail, ["term"])

    @cached_property
    def _head_by_code(self) -> Broadcast:
        head = (
            self._head_and_tail[0]
            .frame.withColumn("least_uses", self._least_uses())
            .toArrow()
        )
        ordered = head.sort_by([(name, "ascending") for name in _CODE_SORT_COLUMNS])
        columns = (ordered[name].combine_chunks() for name in ("term", "least_uses"))
        return broadcast_by_value(self.table.sparkSession, _BroadcastTerms(*columns))

    def _encode_with_head(self, bags: DataFrame) -> DataFrame:
        head = self._head_by_code
        first_code = self.size - self._head_and_tail[0].rows

        @F.arrow_udf("array<int>")
        def lookup_codes(terms: pa.Array, counts: pa.Array) -> pa.Array:
            indices, sizes = head.value.look_up(terms, counts)
            return to_lists(indices.to_numpy() + first_code, sizes)

        @F.arrow_udf("array<string>")
        def filter_terms(terms: pa.Array, counts: pa.Array) -> pa.Array:
            indices, sizes = head.value.look_up(terms, counts)
            return to_lists(head.value.terms.take(indices), sizes)

        return bags.select(
            *_document_columns(bags),
            filter_terms("terms", "counts").alias("terms"),
            lookup_codes("terms", "counts").alias("codes"),
        )


@dataclass(frozen=True)
class _BroadcastTerms:
    """The broadcast terms, ordered by code. Each worker builds the hash index once."""

    terms: pa.Array
    least_uses: pa.Array

    def look_up(self, terms: pa.Array, counts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the indices of the terms retained from a batch of bags, and the count per bag."""
        encoded = terms.flatten().dictionary_encode()
        positions = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = pa.array(positions, pa.int32(), mask=positions < 0).take(
            encoded.indices
        )
        keep_mask = pc.greater_equal(
            counts.flatten(), self.least_uses.take(indices)
        ).fill_null(False)
        prefix_sums = offsets(keep_mask.to_numpy(zero_copy_only=False))
        release_memory()
        return indices.filter(keep_mask), np.diff(
            prefix_sums[offsets(list_lengths(terms))]
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms.to_numpy(zero_copy_only=False), object)
