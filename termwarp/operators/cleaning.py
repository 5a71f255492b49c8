"""Convert raw text to stemmed terms without a shuffle."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.stemming import stem, stemmed_term_counts, stemmed_terms
from termwarp.functions.text import (
    drop_short_tokens,
    lower_case,
    remove_stop_words,
    strip_digits,
    tokenize,
    without_punctuation,
)


@dataclass(frozen=True)
class TextCleaner:
    """Tokenizes, filters and stems text.

    The length and stop word filters apply to the raw token, before punctuation removal and
    stemming, so ``n't`` is kept as ``nt``.
    """

    drop_digits: bool = False
    min_token_length: int = 1
    stop_words: Collection[str] = ()

    def tokens(self, text: Column | str) -> Column:
        """Return the lowercase tokens that pass the filters, in order."""
        tokens = tokenize(lower_case(strip_digits(text) if self.drop_digits else text))
        if self.min_token_length > 1:
            tokens = drop_short_tokens(tokens, self.min_token_length)
        return remove_stop_words(tokens, self.stop_words) if self.stop_words else tokens

    def terms(self, text: Column | str) -> Column:
        """Return the stemmed terms in order, including duplicates."""
        return stemmed_terms(self.tokens(text))

    def bags(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with a bag of words: its distinct ``terms`` and their ``counts``."""
        other_columns = [name for name in documents.columns if name != "text"]
        bags_df = documents.select(
            *other_columns, stemmed_term_counts(self.tokens("text")).alias("bag")
        )
        return bags_df.select(*other_columns, "bag.terms", "bag.counts")


REVIEW_CLEANER = TextCleaner()


def news_cleaner(stop_words: Collection[str]) -> TextCleaner:
    """Return a cleaner for news articles that removes digits, short tokens and stop words.

    ``REVIEW_CLEANER`` keeps all three.
    """
    return TextCleaner(
        drop_digits=True, min_token_length=3, stop_words=tuple(sorted(stop_words))
    )


def build_stem_dictionary(documents: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Return each distinct ``word`` in a corpus with its ``stem`` and ``occurrences``."""
    tokens = documents.select(F.explode(cleaner.tokens("text")).alias("token"))
    return (
        tokens.groupBy("token")
        .count()
        .groupBy(without_punctuation("token").alias("word"))
        .agg(
            F.sum(F.when(without_punctuation("token") != "", F.col("count"))).alias(
                "occurrences"
            )
        )
        .dropna()
        .select("word", stem("word").alias("stem"), "occurrences")
    )
