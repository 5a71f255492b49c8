"""Encode new text into the term set representation that a model was fitted on."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwarp.functions.minhash import Banding
from termwarp.operators.cleaning import TextCleaner
from termwarp.operators.features import TEST, TRAIN, Features
from termwarp.operators.lsh import with_buckets
from termwarp.operators.vocabulary import Vocabulary
from termwarp.plans.staging import checkpoint, run_concurrently, spread
from termwarp.sources.files import read_json, write_json


@dataclass(frozen=True)
class Encoder:
    """A text cleaner and the vocabulary fitted on its output."""

    cleaner: TextCleaner
    vocabulary: Vocabulary

    def sets(self, documents: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``terms`` and ``codes``."""
        return self.vocabulary.encode(self.cleaner.bags(spread(documents)))

    def save(self, path: str) -> None:
        """Save the cleaner and vocabulary to a model directory."""
        self.vocabulary.save(f"{path}/vocabulary")
        spark = self.vocabulary.table.sparkSession
        write_json(spark, f"{path}/cleaner.json", asdict(self.cleaner))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load the cleaner and vocabulary from a model directory."""
        cleaner = TextCleaner(**read_json(spark, f"{path}/cleaner.json"))
        return cls(cleaner, Vocabulary.load(spark, f"{path}/vocabulary"))


def to_search_format(sets: DataFrame, banding: Banding | None) -> DataFrame:
    """Convert sets to the compact search format: ``codes``, plus LSH ``buckets`` if banded."""
    return with_buckets(sets, banding) if banding else sets.drop("terms")


def prepare_search_splits(
    features: Features, banding: Banding | None = None
) -> tuple[DataFrame, DataFrame]:
    """Encode the train and test splits once for search and checkpoint them separately."""
    train, test = (
        to_search_format(features.sets(split), banding) for split in (TRAIN, TEST)
    )
    tasks = (partial(checkpoint, sets) for sets in (train, test.drop("label")))
    return tuple(run_concurrently(train.sparkSession, *tasks))
