"""Text cleaning queries: the full article and review pipelines, and each step for inspection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS, REVIEWS
from termwarp.functions import text
from termwarp.functions.stemming import stem_tokens
from termwarp.operators import cleaning
from termwarp.operators.cleaning import REVIEW_CLEANER, TextCleaner
from termwarp.queries.inputs import Tables


def _select_article_column(
    spark: SparkSession, data_dir: str, column: Column, alias: str
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .all_articles()
        .select("split", "id", column.alias(alias))
    )


def _select_review_column(
    spark: SparkSession, data_dir: str, column: Column, alias: str
) -> DataFrame:
    return (
        Tables(spark, data_dir).all_reviews().select("split", "id", column.alias(alias))
    )


def normalize_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each article's title and body, strip digits, lowercase and collapse whitespace."""
    return _select_article_column(spark, data_dir, text.normalize("text"), "text")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase tokens, separating punctuation and clitics."""
    return _select_review_column(
        spark, data_dir, REVIEW_CLEANER.tokens("text"), "tokens"
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the reviews with its stem and frequency.

    This shows which words the classifier treats as the same term.
    """
    return cleaning.build_stem_dictionary(
        Tables(spark, data_dir).all_reviews(), REVIEW_CLEANER
    )


def clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article stems in order, without digits, short tokens, stop words or punctuation."""
    terms = Tables(spark, data_dir).news_cleaner().terms("text")
    return _select_article_column(spark, data_dir, terms, "terms")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stems in order, keeping digits and stop words."""
    return _select_review_column(spark, data_dir, REVIEW_CLEANER.terms("text"), "terms")


def project_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project reviews with valid labels to the text operators' input schema: id, label, text."""
    return REVIEWS.labelled(Tables(spark, data_dir)["reviews_train"])


def filter_by_label(
    spark: SparkSession, data_dir: str, class_name: str = "health"
) -> DataFrame:
    """Return the articles of one class. The predicate is pushed down to the scan."""
    articles = NEWS.labelled(Tables(spark, data_dir)["news_train"])
    return articles.where(F.col("label") == NEWS.class_names.index(class_name))


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article's title and body without a separator."""
    return Tables(spark, data_dir).all_articles()


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove decimal digits from each article's text."""
    return _select_article_column(spark, data_dir, text.strip_digits("text"), "text")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each review to lowercase using Unicode case mapping."""
    return _select_review_column(spark, data_dir, text.lower_case("text"), "text")


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each article's text and collapse whitespace to single spaces."""
    return _select_article_column(
        spark, data_dir, text.collapse_whitespace("text"), "text"
    )


def tokenize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each normalized article without filtering any tokens."""
    return _select_article_column(
        spark, data_dir, TextCleaner(drop_digits=True).tokens("text"), "tokens"
    )


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens shorter than three characters from each article."""
    return tokenize_news(spark, data_dir).withColumn(
        "tokens", text.drop_short_tokens("tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each article's tokens."""
    filtered_tokens = text.remove_stop_words(
        "tokens", Tables(spark, data_dir).stop_words()
    )
    return tokenize_news(spark, data_dir).withColumn("tokens", filtered_tokens)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ASCII punctuation from each review's tokens."""
    return tokenize_reviews(spark, data_dir).withColumn(
        "tokens", text.strip_punctuation("tokens")
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each punctuation-free review token to its Porter stem."""
    stripped_df = strip_punctuation(spark, data_dir)
    return stripped_df.select("split", "id", stem_tokens("tokens").alias("stems"))


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the terms from each review's stems, one row per ``position``."""
    terms = F.posexplode(text.extract_terms("stems")).alias("position", "term")
    return stem_corpus(spark, data_dir).select("split", "id", terms)
