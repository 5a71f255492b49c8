"""Incrementally update word and term counts from document streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwarp.corpora import NEWS, REVIEWS
from termwarp.functions.common import utc_week_start
from termwarp.operators.cleaning import REVIEW_CLEANER
from termwarp.operators.profiles import WORD_CLOUD_STOP_WORDS, count_lowercase_words
from termwarp.operators.vocabulary import (
    COUNTS_SCHEMA,
    REVIEW_RULE,
    TermRule,
    Vocabulary,
    count_terms,
)
from termwarp.plans.staging import spread
from termwarp.sources.inputs import read_stop_words
from termwarp.sources.store import MergeOnReadTable
from termwarp.streaming.runner import Feed, running_totals

# Sentinel term appended to every review, so its row holds the review count and is committed
# atomically with the term counts. Real terms are never empty, so it cannot collide with one.
_DOCUMENT_COUNT_KEY = ""


def open_weekly_word_counts(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    """Open the counts table maintained by :func:`count_weekly_words`."""
    schema = "week_start date, label int, word string, occurrences bigint"
    return running_totals(
        spark, f"{output_path}/counts", schema, ["week_start", "label", "word"]
    )


def count_weekly_words(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    stop_words_path: str | None = None,
) -> StreamingQuery:
    """Count words in streamed articles per week and label; late data updates its event-time week."""
    counts = open_weekly_word_counts(spark, output_path)
    stop_words = read_stop_words(spark, stop_words_path) | WORD_CLOUD_STOP_WORDS
    timestamped_df = feed.read(spark, "news_train").where(
        F.col("published_at").isNotNull()
    )
    articles_df = NEWS.labelled(
        timestamped_df, utc_week_start("published_at").alias("week_start")
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = count_lowercase_words(
            spread(batch_df), ["week_start", "label"], stop_words
        )
        counts.add_change(batch_id, batch_counts_df)

    return feed.start(articles_df.writeStream.foreachBatch(update_counts), output_path)


def _open_review_term_counts(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    return running_totals(spark, f"{output_path}/counts", COUNTS_SCHEMA, ["term"])


def count_review_terms(
    spark: SparkSession, feed: Feed, output_path: str
) -> StreamingQuery:
    """Count all terms in streamed labelled reviews, including those below the frequency threshold."""
    counts = _open_review_term_counts(spark, output_path)
    reviews_df = REVIEWS.labelled(feed.read(spark, "reviews_train"))
    columns_with_sentinel = {
        "terms": F.array_append("terms", _DOCUMENT_COUNT_KEY),
        "counts": F.array_append("counts", 0),
    }

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        bags_df = REVIEW_CLEANER.bags(spread(batch_df))
        counts.add_change(
            batch_id, count_terms(bags_df.withColumns(columns_with_sentinel))
        )

    return feed.start(reviews_df.writeStream.foreachBatch(update_counts), output_path)


def read_current_review_vocabulary(
    spark: SparkSession, output_path: str, rule: TermRule = REVIEW_RULE
) -> Vocabulary:
    """Return the vocabulary of all reviews processed so far by :func:`count_review_terms`."""
    counts_df = _open_review_term_counts(spark, output_path).read()
    is_sentinel = F.col("term") == _DOCUMENT_COUNT_KEY
    sentinel_row = counts_df.where(is_sentinel).first()
    return Vocabulary(
        counts_df.where(~is_sentinel),
        sentinel_row.documents if sentinel_row else 0,
        rule,
    )
