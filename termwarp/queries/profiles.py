"""Queries for the top words and phrases per class and publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS, REVIEWS
from termwarp.jobs import profiles as job
from termwarp.operators import profiles
from termwarp.operators.profiles import WORD_CLOUD_STOP_WORDS, ClassWordCounts
from termwarp.plans.staging import new_scratch_path, spread
from termwarp.queries.inputs import Tables
from termwarp.sources.outputs import read_result

# Tokens left over from HTML line-break tags in reviews.
MARKUP_WORDS = frozenset({"br"})


def _load_articles_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, frozenset]:
    tables = Tables(spark, data_dir)
    return (
        spread(NEWS.labelled(tables["news_train"])),
        tables.stop_words() | WORD_CLOUD_STOP_WORDS,
    )


def _count_merged_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.merge_word_variants(
        profiles.word_counts(*_load_articles_and_stop_words(spark, data_dir))
    )


def _rename_to_news_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"label": "target", "documents": "articles"})


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the class profiles job and return the word cloud of each news class.

    Each class has up to 200 words and phrases, ranked by count and then alphabetically. ``weight``
    is the relative display size, with a maximum of 1.
    """
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "class-profiles")
    job.class_profiles(
        spark, tables.path("news_train"), output_path, tables.path("stop_words")
    )
    return read_result(spark, output_path, job.PROFILES_SCHEMA)


def sentiment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word clouds of negative and positive reviews."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words() | WORD_CLOUD_STOP_WORDS | MARKUP_WORDS
    profiles_df = ClassWordCounts(
        spread(REVIEWS.labelled(tables["reviews_train"])), stop_words
    ).profiles()
    return profiles_df.withColumnRenamed("label", "sentiment")


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unnormalized words per news class, excluding numbers and stop words.

    ``occurrences`` is the total count and ``articles`` is the document frequency.
    """
    return _rename_to_news_columns(
        profiles.word_counts(*_load_articles_and_stop_words(spark, data_dir))
    )


def fold_term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per news class, merging case variants and plurals.

    "Film", "film" and "films" become one term, so it appears only once in a word cloud.
    """
    return _rename_to_news_columns(
        _count_merged_variants(spark, data_dir).drop("family")
    )


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 words per news class, with variants merged and phrases excluded."""
    return _rename_to_news_columns(
        profiles.top_terms(_count_merged_variants(spark, data_dir), ["label"])
    )


def class_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams per news class that occur significantly more often than by chance.

    Bigrams never span articles or contain a stop word. Only those scoring above 30 are kept.
    """
    collocations_df = ClassWordCounts(
        *_load_articles_and_stop_words(spark, data_dir)
    ).collocations()
    phrase = F.col("term").alias("phrase")
    return _rename_to_news_columns(
        collocations_df.select("label", phrase, "occurrences", "score")
    )


def publisher_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 lowercased words per publisher, with word cloud weights."""
    tables = Tables(spark, data_dir)
    group_cols = ["publisher_id"]
    articles_df = spread(
        NEWS.documents(tables["news_train"].dropna(subset=group_cols), *group_cols)
    )
    counts_df = profiles.count_lowercase_words(
        articles_df, group_cols, tables.stop_words() | WORD_CLOUD_STOP_WORDS
    )
    return profiles.top_terms(counts_df, group_cols, "word")


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that rank in the top 200 of every news class.

    These words do not discriminate between classes, so they are good candidates for the stop word
    list.
    """
    return profiles.shared_top_words(
        _count_merged_variants(spark, data_dir), len(NEWS.class_names)
    )


def approx_class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the frequent words per news class using fixed-size sketches.

    Words with a frequency of at least 0.2% in their class are always included; those below 0.1%
    never are.
    """
    return _rename_to_news_columns(
        profiles.frequent_words(*_load_articles_and_stop_words(spark, data_dir))
    )


def class_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most discriminative vocabulary terms per news class, ranked by chi-square."""
    term_sets = Tables(spark, data_dir).news_features(with_test=False).sets()
    return _rename_to_news_columns(profiles.distinctive_terms(term_sets))
