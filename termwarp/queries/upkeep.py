"""Queries that run an incremental batch job in a new scratch directory and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwarp.jobs import refreshing
from termwarp.jobs import upkeep as job
from termwarp.jobs.models import fit_news_model
from termwarp.operators.edits import ArticleTable
from termwarp.plans.staging import new_scratch_path
from termwarp.queries.inputs import Tables


def merge_news_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all upserts and deletes to the article table and return its contents.

    An article's latest edit replaces the entire row. ``edit_id`` is null for unedited articles.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "articles")
    job.store_articles(spark, tables.path("news_train"), path)
    job.merge_edits(spark, tables.path("news_edits"), path)
    return ArticleTable(spark, path).read()


def refresh_news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms added to, dropped from or retained in the news vocabulary after the edits.

    The counts match a full refit, although only the edited articles are reprocessed.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "news-terms")
    articles_path, edits_path, stop_words_path = map(
        tables.path, ("news_train", "news_edits", "stop_words")
    )
    before_path = job.count_news_terms(
        spark, articles_path, f"{path}/before", stop_words_path
    )
    after_path = job.refresh_news_vocabulary(
        spark, before_path, articles_path, edits_path, f"{path}/after"
    )
    return spark.read.parquet(f"{after_path}/changes")


def backfill_news_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for the test articles month by month, using a saved model.

    Months are in UTC. Articles without a timestamp go to the ``unknown`` partition.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "backfill")
    train_path, archive_path, stop_words_path = map(
        tables.path, ("news_train", "news_test", "stop_words")
    )
    model_path = fit_news_model(spark, train_path, f"{path}/model", stop_words_path)
    output_path = f"{path}/months"
    job.backfill_news_predictions(spark, model_path, archive_path, output_path)
    predictions_df = job.monthly_predictions_table(spark, output_path).read(
        with_part=True
    )
    return predictions_df.select("id", "month", "predicted")


def refresh_news_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test article's predicted class and neighbors before and after the edits.

    The vocabulary stays frozen. The incremental result matches a full nearest-neighbor search.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "news-refresh")
    train_path, test_path, stop_words_path = map(
        tables.path, ("news_train", "news_test", "stop_words")
    )
    before_path = refreshing.save_news_predictions(
        spark, train_path, test_path, f"{path}/before", stop_words_path
    )
    edits_path = tables.path("news_edits")
    after_path = refreshing.refresh_news_predictions(
        spark, before_path, edits_path, f"{path}/after"
    )

    def read_snapshot(snapshot_path: str) -> DataFrame:
        predictions_df = spark.read.parquet(f"{snapshot_path}/predictions")
        return refreshing.read_saved_neighbors(spark, snapshot_path).join(
            predictions_df, "id"
        )

    joined_df = (
        read_snapshot(before_path)
        .alias("before")
        .join(read_snapshot(after_path).alias("after"), "id")
    )
    distance_sum_expr = (
        "aggregate(after.neighbors.distance, 0D, (so_far, next) -> so_far + next)"
    )
    return joined_df.selectExpr(
        "id",
        "before.predicted AS predicted_before",
        "after.predicted AS predicted_after",
        "size(array_except(after.neighbors.id, before.neighbors.id)) AS new_neighbors",
        f"try_divide({distance_sum_expr}, size(after.neighbors)) AS mean_distance",
    )
