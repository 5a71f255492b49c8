"""Queries for vocabularies, term sets and feature reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS
from termwarp.functions.common import utc_month
from termwarp.operators import features
from termwarp.operators.features import TEST, Features, clean_splits, filter_split
from termwarp.operators.vocabulary import NEWS_RULE, TermRule, Vocabulary
from termwarp.plans.staging import run_concurrently, new_scratch_path, spread
from termwarp.queries.inputs import Tables

MIN_DF_GRID = (5, 70, 100, 200)
MAX_DF_PCT_GRID = (50, 80, 100)

_ARTICLE_COLUMN_RENAMES = {"documents": "articles", "empty_documents": "empty_articles"}


def _save_and_reload(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    path = new_scratch_path(spark, "vocabulary")
    vocabulary.save(path, described=True)
    return spark.read.parquet(path)


def _select_term_sets(fitted_features: Features, label_alias: str) -> DataFrame:
    terms = F.sort_array("terms").alias("terms")
    return fitted_features.sets().select(
        "split", "id", F.col("label").alias(label_alias), terms
    )


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved news vocabulary: terms in at least 70 and at most 80% of training articles."""
    vocabulary = Tables(spark, data_dir).news_features(with_test=False).vocabulary
    return _save_and_reload(spark, vocabulary).select("term", "term_index", "documents")


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved review vocabulary: terms in 200 or more training reviews, with mean counts."""
    return _save_and_reload(
        spark, Tables(spark, data_dir).review_features(with_test=False).vocabulary
    )


def news_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test articles as sets of vocabulary terms.

    Training rows need a valid label. An article without vocabulary terms has an empty set.
    """
    return _select_term_sets(Tables(spark, data_dir).news_features(), "target")


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse term counts for test articles, dropping terms not in the training vocabulary."""
    counts = filter_split(Tables(spark, data_dir).news_features().counts(), TEST)
    return counts.select(
        "id", "term", F.col("uses").cast("bigint").alias("occurrences")
    )


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test reviews as sparse counts of vocabulary terms."""
    counts = Tables(spark, data_dir).review_features().counts()
    return counts.select(
        "split", "id", "term", F.col("uses").cast("bigint").alias("occurrences")
    )


def review_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review as the set of terms whose count is at least the training mean.

    This excludes very common words unless the review uses them heavily.
    """
    return _select_term_sets(Tables(spark, data_dir).review_features(), "sentiment")


def feature_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and density of the feature matrices of both corpora.

    Always returns four rows. Many empty documents suggest that the frequency bounds are too tight.
    """
    tables = Tables(spark, data_dir)
    fitted_features = run_concurrently(
        spark, tables.news_features, tables.review_features
    )
    news, reviews = (
        corpus_features.shape().select(F.lit(name).alias("corpus"), "*")
        for name, corpus_features in zip(("news", "reviews"), fitted_features)
    )
    return news.union(reviews)


def news_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms of each article."""
    keywords = Tables(spark, data_dir).news_features().keywords()
    occurrences = F.col("uses").cast("bigint").alias("occurrences")
    return keywords.select("split", "id", "rank", "term", occurrences, "weight")


def vocabulary_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how document frequency bounds affect the size and density of the news features."""
    tables = Tables(spark, data_dir)
    bags = clean_splits(
        NEWS.labelled(tables["news_train"]), None, tables.news_cleaner()
    )
    rules = [
        TermRule(min_df, max_df_pct)
        for min_df in MIN_DF_GRID
        for max_df_pct in MAX_DF_PCT_GRID
    ]
    return features.sweep_frequency_bounds(bags, rules).withColumnsRenamed(
        _ARTICLE_COLUMN_RENAMES
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-vocabulary rate of each publisher's test articles.

    Dropped occurrences are out of vocabulary; unseen ones appear in no training article at all. A
    high rate indicates a publisher that is poorly represented in the training data.
    """
    tables = Tables(spark, data_dir)
    test_df = NEWS.documents(tables["news_test"], "publisher_id")
    bags = clean_splits(
        NEWS.labelled(tables["news_train"]), test_df, tables.news_cleaner()
    )
    coverage = features.vocabulary_coverage(bags, NEWS_RULE, "publisher_id")
    return coverage.withColumnsRenamed(_ARTICLE_COLUMN_RENAMES)


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct news terms."""
    tables = Tables(spark, data_dir)
    dated_df = tables["news_train"].where(F.col("published_at").isNotNull())
    articles = spread(
        NEWS.documents(dated_df, utc_month("published_at").alias("month"))
    )
    growth = features.vocabulary_growth(tables.news_cleaner().bags(articles), "month")
    return growth.withColumnsRenamed(_ARTICLE_COLUMN_RENAMES)
