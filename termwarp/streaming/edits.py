"""Maintain each edited article's latest label and terms, handling late and duplicate edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwarp.corpora import NEWS
from termwarp.operators.cleaning import news_cleaner
from termwarp.operators.edits import edits_to_versions, version_sort_key
from termwarp.plans.staging import checkpoint_with_metrics
from termwarp.sources.inputs import read_stop_words
from termwarp.sources.store import MergeOnReadTable
from termwarp.streaming.runner import Feed

_SCHEMA = (
    "id bigint, edit_id bigint, edited_at timestamp, edits bigint, removed boolean, target int, "
    "terms array<string>"
)


def _select_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return each article's latest version and total ``edits``, using map-side partial aggregation."""
    version = F.struct(*versions_df.drop("id", "edits").columns)
    aggregated_df = versions_df.groupBy("id").agg(
        F.sum("edits").alias("edits"),
        F.max_by(version, version_sort_key()).alias("winner"),
    )
    return aggregated_df.select("id", "edits", "winner.*")


def open_edited_articles(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    """Open the table maintained by :func:`track_edits`, with one row per edited article."""

    def upsert(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return _select_latest_versions(snapshot_df.unionByName(changes_df))

    return MergeOnReadTable(spark, f"{output_path}/articles", _SCHEMA, upsert)


def track_edits(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    stop_words_path: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each edited article, with its terms and edit count.

    Duplicates can arrive arbitrarily late, so deduplication uses no watermark: the state store
    retains every edit id and nothing else.
    """
    articles = open_edited_articles(spark, output_path)
    cleaner = news_cleaner(read_stop_words(spark, stop_words_path))
    deduplicated_df = edits_to_versions(
        feed.read(spark, "news_edits").dropDuplicates(["edit_id"])
    )
    edit_count = F.lit(1).alias("edits")
    versions_df = NEWS.documents(
        deduplicated_df, "edit_id", "edited_at", "removed", "target", edit_count
    )
    null_if_removed = {
        name: F.when(~F.col("removed"), F.col(name)) for name in ("target", "terms")
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume a replayed batch even if it is already committed, or the state would miss its ids.
        latest_versions = checkpoint_with_metrics(_select_latest_versions(batch_df))
        cleaned_df = cleaner.bags(latest_versions.spread()).withColumn(
            "terms", F.sort_array("terms")
        )
        articles.add_change(batch_id, cleaned_df.withColumns(null_if_removed))

    return feed.start(versions_df.writeStream.foreachBatch(upsert_batch), output_path)
