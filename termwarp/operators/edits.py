"""Apply inserts, updates and deletes to stored articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS
from termwarp.functions.common import total
from termwarp.operators.cleaning import TextCleaner
from termwarp.operators.vocabulary import TermRule, Vocabulary, term_uses
from termwarp.plans.joins import broadcast_if_small, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import checkpoint, spread, checkpoint_with_metrics
from termwarp.sources.store import MergeOnReadTable
from termwarp.sources.tables import SCHEMAS

VERSION_SCHEMA = (
    f"{SCHEMAS['news_train']}, edit_id bigint, edited_at timestamp, removed boolean"
)


def version_sort_key() -> Column:
    """Return the sort key for article versions: ``edited_at``, then ``edit_id``, nulls lowest."""
    return F.struct("edited_at", "edit_id")


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to article versions keyed by ``id``, defaulting ``removed`` to false."""
    return edits.withColumnRenamed("article_id", "id").fillna({"removed": False})


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each article, regardless of arrival order or duplicates."""
    return top_n_per_group(versions, ["id"], [version_sort_key().desc()], 1).drop(
        "rank"
    )


def _merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the stored articles. Unedited articles bypass the ranking shuffle."""
    is_original = F.col("edit_id").isNull()
    edited_ids = broadcast_if_small(stage_with_size(changes.select("id")))
    unedited = stored.where(is_original).join(edited_ids, "id", "left_anti")
    return unedited.unionByName(
        get_latest_versions(stored.where(~is_original).unionByName(changes))
    )


class ArticleTable:
    """A merge-on-read article table that supports upserts and deletes without a full rewrite.

    Deletes are kept as tombstones, so edit batches can arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = MergeOnReadTable(spark, path, VERSION_SCHEMA, _merge_versions)

    def create(self, articles: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already exists."""
        version_defaults = {
            "edit_id": F.lit(None).cast("bigint"),
            "edited_at": F.lit(None).cast("timestamp"),
            "removed": F.lit(False),
        }
        if self._log.version() is None:
            self._log.add_snapshot(0, articles.withColumns(version_defaults))

    def apply(self, edits: DataFrame) -> None:
        """Commit a batch of edits atomically."""
        version = self._log.version()
        if version is None:
            raise ValueError("the article table has not been created")
        self._log.add_change(version + 1, get_latest_versions(edits_to_versions(edits)))

    def read(self) -> DataFrame:
        """Return the current articles, each with the ``edit_id`` of its latest edit."""
        return self._log.read().where(~F.col("removed")).drop("edited_at", "removed")


def update_term_counts(
    vocabulary: Vocabulary, articles: DataFrame, edits: DataFrame, cleaner: TextCleaner
) -> Vocabulary:
    """Update the unfiltered term counts of ``articles``, cleaning only the edited articles."""
    latest_versions = checkpoint(get_latest_versions(edits_to_versions(edits)))
    replaced = articles.join(
        broadcast_if_small(stage_with_size(latest_versions.select("id"))),
        "id",
        "left_semi",
    )
    retractions = NEWS.labelled(replaced, F.lit(-1).alias("sign"))
    additions = NEWS.labelled(
        latest_versions.where(~F.col("removed")), F.lit(1).alias("sign")
    )
    bags = checkpoint_with_metrics(
        cleaner.bags(spread(retractions.unionByName(additions))), growth=total("sign")
    )
    deltas = term_uses(bags.frame).select("term", "sign", F.col("sign") * F.col("uses"))
    counts = (
        vocabulary.table.union(deltas)
        .groupBy("term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
        )
    )
    return Vocabulary(
        counts, vocabulary.corpus_size + bags.facts["growth"], vocabulary.rule
    )


def diff_vocabularies(
    before: Vocabulary, after: Vocabulary, rule: TermRule
) -> DataFrame:
    """Compare two unfiltered vocabularies and label terms added, dropped or kept under ``rule``."""
    old_counts = before.table.select(
        "term", F.col("documents").alias("documents_before")
    )
    new_counts = after.table.select("term", F.col("documents").alias("documents_after"))
    was_kept = rule.keeps(F.col("documents_before"), before.corpus_size)
    is_kept = rule.keeps(F.col("documents_after"), after.corpus_size)
    change_type = (
        F.when(was_kept & is_kept, "kept").when(is_kept, "added").otherwise("dropped")
    )
    joined = old_counts.join(new_counts, "term", "full").fillna(0)
    return joined.where(was_kept | is_kept).withColumn("change", change_type)
