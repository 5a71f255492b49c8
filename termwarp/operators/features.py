"""Bag-of-words features and vocabulary reports for the training and test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.operators.cleaning import TextCleaner
from termwarp.operators.vocabulary import TermRule, Vocabulary, count_terms, term_uses
from termwarp.plans.joins import lookup
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import (
    CheckpointedFrame,
    run_concurrently,
    spread,
    checkpoint_with_metrics,
)

TRAIN, TEST = "train", "test"
# Below this input size, starting another Python task takes longer than the cleaning itself.
CLEANING_PARTITION_BYTES = 96 << 10


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return F.col("split") == name


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named split, without the ``split`` column."""
    return df.where(in_split(name)).drop("split")


def _union_with_split_column(
    train: DataFrame, test: DataFrame | None = None
) -> DataFrame:
    train_df = train.select(F.lit(TRAIN).alias("split"), "*")
    if test is None:
        return train_df
    return train_df.unionByName(
        test.withColumn("split", F.lit(TEST)), allowMissingColumns=True
    )


def combine_splits(train: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """Union both splits, adding a ``split`` column, and distribute the rows across the cluster."""
    return spread(_union_with_split_column(train, test))


def clean_splits(
    train: DataFrame, test: DataFrame | None, cleaner: TextCleaner
) -> CheckpointedFrame:
    """Clean both splits once. The ``train`` and ``test`` metrics hold their document counts.

    The splits are checkpointed separately, so a filter on ``split`` scans only the matching one.
    """

    def clean_split(documents: DataFrame) -> CheckpointedFrame:
        return checkpoint_with_metrics(
            cleaner.bags(spread(documents, task_bytes=CLEANING_PARTITION_BYTES))
        )

    splits = [train] if test is None else [train, test]
    cleaned = run_concurrently(
        train.sparkSession, *(partial(clean_split, split) for split in splits)
    )
    row_counts = {
        TRAIN: cleaned[0].rows,
        TEST: sum(split.rows for split in cleaned[1:]),
    }
    return CheckpointedFrame(
        _union_with_split_column(*(split.frame for split in cleaned)),
        sum(row_counts.values()),
        row_counts,
    )


@dataclass(frozen=True)
class Features:
    """The cleaned documents of both splits, and a vocabulary fitted on the training split alone."""

    bags: CheckpointedFrame
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        test: DataFrame | None,
        cleaner: TextCleaner,
        rule: TermRule,
    ) -> Features:
        """Fit on documents with ``id`` and ``text``; other columns are passed through."""
        return cls.from_bags(clean_splits(train, test, cleaner), rule)

    @classmethod
    def from_bags(cls, bags: CheckpointedFrame, rule: TermRule) -> Features:
        """Fit on the result of :func:`clean_splits`."""
        counts = count_terms(filter_split(bags.frame, TRAIN))
        return cls(bags, Vocabulary(counts, bags.facts[TRAIN], rule))

    def sets(self, split: str | None = None) -> DataFrame:
        """Return each document's term set as ``terms`` and ``codes``, optionally for one split."""
        bags = self.bags.frame
        return self.vocabulary.encode(filter_split(bags, split) if split else bags)

    def counts(self) -> DataFrame:
        """Return one row per document and vocabulary ``term``, with ``uses`` and ``documents``."""
        return self.vocabulary.restrict(term_uses(self.bags.frame))

    def summary(self) -> dict[str, int]:
        """Return document and term counts without another pass over the data."""
        return {
            "train_documents": self.bags.facts[TRAIN],
            "test_documents": self.bags.facts[TEST],
            "terms": self.vocabulary.size,
        }

    def shape(self) -> DataFrame:
        """Count ``documents``, ``terms``, set ``entries`` and ``empty_documents`` per split."""
        set_size = F.size("codes")
        split_stats = (
            F.struct(
                F.lit(name).alias("split"),
                F.count_if(in_split(name)).alias("documents"),
                F.lit(self.vocabulary.size).cast("bigint").alias("terms"),
                total(F.when(in_split(name), set_size)).alias("entries"),
                F.count_if(in_split(name) & (set_size == 0)).alias("empty_documents"),
            )
            for name in (TRAIN, TEST)
        )
        return (
            self.sets()
            .agg(F.array(*split_stats).alias("splits"))
            .select(F.inline("splits"))
        )

    def keywords(self, limit: int = 10) -> DataFrame:
        """Return each document's top terms by TF-IDF ``weight``, using smoothed IDF."""
        idf = self.vocabulary.rarity()
        weighted = (
            self.counts().withColumn("weight", F.col("uses") * idf).drop("documents")
        )
        sort_order = [F.rint(F.col("weight") * 1e9).desc(), "term"]
        return top_n_per_group(weighted, ["id", "split"], sort_order, limit)


def sweep_frequency_bounds(
    bags: CheckpointedFrame, rules: Sequence[TermRule]
) -> DataFrame:
    """Count the retained ``terms`` and ``entries`` and the ``empty_documents`` for up to 63 rules.

    Each term gets a bitmask with one bit per rule, so all rules share one pass over the documents.
    """
    if not 0 < len(rules) < 64:
        raise ValueError("a sweep takes 1 to 63 rules")
    train = filter_split(bags.frame, TRAIN)
    corpus_size = bags.facts[TRAIN]
    rule_mask = sum(
        rule.keeps(F.col("documents"), corpus_size).cast("bigint") * (1 << bit)
        for bit, rule in enumerate(rules)
    )
    base_vocabulary = Vocabulary(
        count_terms(train), corpus_size, TermRule(min(rule.min_df for rule in rules))
    )
    document_terms = base_vocabulary.restrict(term_uses(train).select("id", "term"))
    masks = base_vocabulary.table.withColumn("bits", rule_mask).unionByName(
        document_terms.groupBy("id").agg(F.bit_or(rule_mask).alias("bits")),
        allowMissingColumns=True,
    )

    def aggregate_rule_stats(bit: int, rule: TermRule) -> Column:
        is_set = F.getbit("bits", F.lit(bit)) == 1
        return F.struct(
            F.lit(rule.min_df).alias("min_df"),
            F.lit(rule.max_df_pct).alias("max_df_pct"),
            F.count(F.when(is_set, F.col("term"))).alias("terms"),
            total(F.when(is_set, F.col("documents"))).alias("entries"),
            (corpus_size - F.count(F.when(is_set, F.col("id")))).alias(
                "empty_documents"
            ),
        )

    rule_stats = F.array(
        *(aggregate_rule_stats(bit, rule) for bit, rule in enumerate(rules))
    )
    return masks.agg(rule_stats.alias("outcomes")).select(F.inline("outcomes"))


def vocabulary_coverage(
    bags: CheckpointedFrame, rule: TermRule, group_col: str
) -> DataFrame:
    """Count out-of-vocabulary term occurrences in the test split, grouped by ``group_col``."""
    train_terms = count_terms(filter_split(bags.frame, TRAIN)).select(
        "term", rule.keeps(F.col("documents"), bags.facts[TRAIN]).alias("is_kept")
    )
    test_term_counts = term_uses(filter_split(bags.frame, TEST), keep_empty=True)
    per_document = (
        lookup(
            test_term_counts.select("id", group_col, "term", "uses"),
            train_terms,
            ["term"],
            "left",
        )
        .groupBy("id", group_col)
        .agg(
            total("uses").alias("all"),
            total(F.when(F.col("is_kept"), F.col("uses"))).alias("kept"),
            total(F.when(F.col("is_kept").isNull(), F.col("uses"))).alias("unseen"),
        )
    )
    dropped_count = F.sum("all") - F.sum("kept")
    return per_document.groupBy(group_col).agg(
        F.count("*").alias("documents"),
        F.sum("all").alias("term_uses"),
        dropped_count.alias("dropped_uses"),
        F.sum("unseen").alias("unseen_uses"),
        F.try_divide(dropped_count, F.sum("all")).alias("dropped_share"),
        F.count_if(F.col("kept") == 0).alias("empty_documents"),
    )


def vocabulary_growth(bags: DataFrame, period_col: str) -> DataFrame:
    """Count documents, distinct terms and cumulative distinct terms per calendar period.

    Distinct counts come from HyperLogLog sketches with an error of about 1%. Only one sketch per
    period and partition is shuffled, and the running union reads one row per period.
    """
    exploded_terms = bags.select(
        period_col, F.posexplode_outer("terms").alias("position", "term")
    )
    sketches = exploded_terms.groupBy(period_col).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("documents"),
        F.hll_sketch_agg("term", 14).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period_col))
    return sketches.select(
        period_col,
        "documents",
        F.hll_sketch_estimate("sketch").alias("distinct_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_terms_so_far"),
    )
