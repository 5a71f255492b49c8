"""Maintenance jobs for stored articles, term counts and predictions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS
from termwarp.functions.common import utc_month
from termwarp.learning.encoder import Encoder
from termwarp.learning.neighbor_model import NeighborModel
from termwarp.operators.cleaning import news_cleaner
from termwarp.operators.edits import ArticleTable, update_term_counts, diff_vocabularies
from termwarp.operators.features import Features
from termwarp.operators.vocabulary import NEWS_RULE, TermRule, Vocabulary
from termwarp.plans.staging import run_concurrently
from termwarp.sources.inputs import read_corpus, read_stop_words
from termwarp.sources.store import PartitionedTable, commit_run, build_manifest
from termwarp.sources.tables import SCHEMAS

UNKNOWN_MONTH = "unknown"
MONTHS_PER_PASS = 60


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def store_articles(spark: SparkSession, articles_path: str, table_path: str) -> None:
    """Create an article table from Parquet articles, unless the table already exists."""
    ArticleTable(spark, table_path).create(_read(spark, "news_train", articles_path))


def merge_edits(spark: SparkSession, edits_path: str, table_path: str) -> None:
    """Merge Parquet edits into an article table. The merge is idempotent."""
    ArticleTable(spark, table_path).apply(_read(spark, "news_edits", edits_path))


def count_news_terms(
    spark: SparkSession,
    articles_path: str,
    counts_path: str,
    stop_words_path: str | None = None,
) -> str:
    """Save the counts of all news terms, with no frequency cutoff, and return the output folder."""

    def write(folder: str) -> None:
        articles = NEWS.labelled(read_corpus(spark, articles_path, NEWS, labelled=True))
        cleaner = news_cleaner(read_stop_words(spark, stop_words_path))
        Encoder(
            cleaner, Features.fit(articles, None, cleaner, TermRule()).vocabulary
        ).save(folder)

    manifest = build_manifest(
        spark, "news term counts", [articles_path, stop_words_path]
    )
    return commit_run(spark, counts_path, write, manifest)


def refresh_news_vocabulary(
    spark: SparkSession,
    counts_folder: str,
    articles_path: str,
    edits_path: str,
    output_path: str,
    min_df: int = NEWS_RULE.min_df,
) -> str:
    """Incrementally update saved term counts after edits, cleaning only the edited articles.

    The returned folder contains the updated ``counts`` and ``vocabulary`` and a ``changes`` table.
    """

    def write(folder: str) -> None:
        encoder = Encoder.load(spark, counts_folder)
        rule = TermRule(min_df, NEWS_RULE.max_df_pct)
        articles = read_corpus(spark, articles_path, NEWS, labelled=True)
        edits = _read(spark, "news_edits", edits_path)
        updated = update_term_counts(
            encoder.vocabulary, articles, edits, encoder.cleaner
        )
        changes = diff_vocabularies(encoder.vocabulary, updated, rule)
        run_concurrently(
            spark,
            lambda: Encoder(encoder.cleaner, updated).save(f"{folder}/counts"),
            lambda: Vocabulary(updated.table, updated.corpus_size, rule).save(
                f"{folder}/vocabulary"
            ),
            lambda: changes.write.parquet(f"{folder}/changes"),
        )

    input_paths = counts_folder, articles_path, edits_path
    manifest = build_manifest(spark, "refreshed vocabulary", input_paths, min_df=min_df)
    return commit_run(spark, output_path, write, manifest)


def monthly_predictions_table(
    spark: SparkSession, output_path: str
) -> PartitionedTable:
    """Return the backfill output table, partitioned by month."""
    return PartitionedTable(spark, output_path, "id bigint, predicted int", "month")


def compact_model(spark: SparkSession, model_folder: str) -> None:
    """Compact the batches of a saved neighbour model or LSH index to keep searches fast.

    Predictions are unaffected, and a stream can continue appending to the index afterwards.
    """
    NeighborModel(spark, model_folder).compact()


def backfill_news_predictions(
    spark: SparkSession,
    model_folder: str,
    archive_path: str,
    output_path: str,
    articles_per_pass: int = 1_000_000,
) -> list[str]:
    """Classify a Parquet archive by month, skipping partitions that are already complete.

    Small months are batched into one pass of up to ``articles_per_pass`` articles. Returns the
    months processed in this run.
    """
    output = monthly_predictions_table(spark, output_path)
    model = NeighborModel(spark, model_folder)
    month = F.coalesce(utc_month("published_at"), F.lit(UNKNOWN_MONTH)).alias("month")
    archive = NEWS.documents(
        _read(spark, "news_test", archive_path), month, "published_at"
    )
    month_stats = _collect_month_stats(
        archive.where(~F.col("month").isin(list(output.parts())))
    )
    for batch in _batch_months(month_stats, articles_per_pass):
        articles = archive.where(reduce(or_, map(_month_range_filter, batch))).drop(
            "published_at"
        )
        output.add_all([row.month for row in batch], model.predict(articles))
    return [row.month for row in month_stats]


def _collect_month_stats(articles: DataFrame) -> list[Row]:
    """Collect the article count and min/max timestamp of each calendar month, sorted by month."""
    micros = F.unix_micros("published_at")
    aggs = (
        F.count("*").alias("articles"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )
    return sorted(articles.groupBy("month").agg(*aggs).collect())


def _month_range_filter(month: Row) -> Column:
    """Build a timestamp range predicate for a month, so it can be pushed down to the scan."""
    if month.first is None:
        return F.col("published_at").isNull()
    start, end = (
        F.timestamp_micros(F.lit(micros)) for micros in (month.first, month.last)
    )
    return F.col("published_at").between(start, end)


def _batch_months(month_stats: list[Row], max_articles: int) -> Iterator[list[Row]]:
    batch = []
    for month in month_stats:
        exceeds_limit = sum(row.articles for row in [*batch, month]) > max_articles
        if batch and (exceeds_limit or len(batch) == MONTHS_PER_PASS):
            yield batch
            batch = []
        batch.append(month)
    if batch:
        yield batch
