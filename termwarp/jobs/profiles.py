"""Compute word cloud term weights for each news class."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS
from termwarp.operators.profiles import (
    WORD_CLOUD_SIZE,
    WORD_CLOUD_STOP_WORDS,
    ClassWordCounts,
)
from termwarp.plans.staging import spread
from termwarp.sources.files import require_path_absent
from termwarp.sources.inputs import read_corpus, read_stop_words
from termwarp.sources.outputs import write_csv

PROFILES_SCHEMA = "target int, class_name string, term string, occurrences bigint, weight double, rank int"


def class_profiles(
    spark: SparkSession,
    train_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    terms: int = WORD_CLOUD_SIZE,
    separator: str = NEWS.separator,
) -> None:
    """Write the weighted words and phrases of each news class as CSV for word cloud rendering.

    The separator is inserted between each article's title and body.
    """
    require_path_absent(spark, output_path)
    corpus = replace(NEWS, separator=separator)
    articles_df = corpus.labelled(read_corpus(spark, train_path, corpus, labelled=True))
    stop_words = read_stop_words(spark, stop_words_path) | WORD_CLOUD_STOP_WORDS
    profiles_df = ClassWordCounts(spread(articles_df), stop_words).profiles(terms)
    output_df = profiles_df.select(
        F.col("label").alias("target"),
        NEWS.class_name(F.col("label")).alias("class_name"),
        *profiles_df.drop("label").columns,
    )
    write_csv(output_df, output_path, ["target", "rank"], terms * len(NEWS.class_names))
