"""Load the standard tables and prepare them as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwarp.corpora import NEWS, REVIEWS
from termwarp.operators.cleaning import REVIEW_CLEANER, TextCleaner, news_cleaner
from termwarp.operators.features import Features, combine_splits
from termwarp.operators.vocabulary import NEWS_RULE, REVIEW_RULE
from termwarp.sources.inputs import read_stop_words
from termwarp.sources.tables import read_table, table_path


class Tables:
    """Accessor for the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self._data_dir, name)

    def stop_words(self) -> frozenset[str]:
        """Load the stop words."""
        return read_stop_words(self._spark, self.path("stop_words"))

    def news_cleaner(self) -> TextCleaner:
        """Return the text cleaner for articles, configured with the stop words."""
        return news_cleaner(self.stop_words())

    def all_articles(self) -> DataFrame:
        """Return ``split``, ``id`` and ``text`` for all articles, labelled or not."""
        return combine_splits(
            NEWS.documents(self["news_train"]), NEWS.documents(self["news_test"])
        )

    def all_reviews(self) -> DataFrame:
        """Return ``split``, ``id`` and ``text`` for all reviews, labelled or not."""
        train_df = self["reviews_train"]
        test_df = self["reviews_test"]
        return combine_splits(REVIEWS.documents(train_df), REVIEWS.documents(test_df))

    def news_features(self, with_test: bool = True) -> Features:
        """Build features for the labelled training articles and, optionally, the test articles."""
        test_df = NEWS.documents(self["news_test"]) if with_test else None
        return Features.fit(
            NEWS.labelled(self["news_train"]), test_df, self.news_cleaner(), NEWS_RULE
        )

    def review_features(
        self, with_test: bool = True, extra_cols: tuple[str, ...] = ()
    ) -> Features:
        """Build features for the labelled training reviews and, optionally, the test reviews."""
        test_df = (
            REVIEWS.documents(self["reviews_test"], *extra_cols) if with_test else None
        )
        train_df = REVIEWS.labelled(self["reviews_train"], *extra_cols)
        return Features.fit(train_df, test_df, REVIEW_CLEANER, REVIEW_RULE)
