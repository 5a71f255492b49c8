"""LSH results are fully determined by the MinHash signatures and approximate exact search."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import SparkSession

from termwarp.functions.minhash import Banding, minhash_signature
from termwarp.learning.encoder import prepare_search_splits
from termwarp.operators.lsh import count_candidates
from termwarp.queries.inputs import Tables
from tests.plain import sets
from tests.support import assert_rows_equal, collect_rows


class MinHashedCorpus:
    """A corpus with its MinHash signatures and the Jaccard similarity of every test-train pair."""

    def __init__(self, corpus):
        self.corpus, spark = corpus, SparkSession.active()
        term_sets = [
            *corpus.queries.values(),
            *(terms for *_, terms in corpus.examples),
        ]
        df = spark.createDataFrame(
            [(sorted(s),) for s in term_sets], "terms array<string>"
        )
        signatures = np.array(
            collect_rows(df.select(minhash_signature("terms")))
        ).reshape(-1, 64)
        self.test, self.train = np.split(signatures, [len(corpus.queries)])
        self.equal = self.test[:, None] == self.train
        distances = [
            sets.distance(q, t)
            for q in corpus.queries.values()
            for *_, t in corpus.examples
        ]
        self.similarity = 1 - np.array(distances).reshape(self.equal.shape[:2])

    def agreeing_bands(self, num_bands, size):
        by_band = self.equal[..., : num_bands * size].reshape(
            *self.similarity.shape, num_bands, size
        )
        return by_band.all(axis=3).sum(axis=2)

    def candidates(self, num_bands, size):
        return {
            query_id: [self.corpus.examples[i] for i in np.flatnonzero(row)]
            for query_id, row in zip(
                self.corpus.queries, self.agreeing_bands(num_bands, size)
            )
        }

    def neighbors(self, num_bands, size):
        for query_id, candidates in self.candidates(num_bands, size).items():
            if len(candidates) >= 15:
                yield query_id, sets.nearest(
                    self.corpus.queries[query_id], candidates
                ), True
            else:
                yield query_id, self.corpus.neighbors[query_id], False

    def predictions(self, num_bands, size):
        return [
            (i, sets.vote(matches), used_lsh)
            for i, matches, used_lsh in self.neighbors(num_bands, size)
        ]

    def pairs(self, mask):
        query_ids = list(self.corpus.queries)
        return {
            (query_ids[i], self.corpus.examples[j][0]): (i, j)
            for i, j in np.argwhere(mask)
        }


get_minhashed_corpus = cache(MinHashedCorpus)


def chance(similarity, num_bands, size):
    return 1 - (1 - similarity**size) ** num_bands


def test_signatures_estimate_similarity(spark, sample):
    reviews = get_minhashed_corpus(sample.reviews)
    errors = np.abs(reviews.equal.mean(axis=2) - reviews.similarity)
    assert errors.mean() <= 0.1
    assert (errors > 0.25).mean() <= 0.01


def test_bands_separate_similar_from_dissimilar_pairs(spark, sample):
    reviews = get_minhashed_corpus(sample.reviews)
    is_candidate = reviews.agreeing_bands(5, 11) > 0
    is_recalled = is_candidate[reviews.similarity >= 0.9]
    assert (~is_recalled).sum() <= 20 + 0.2 * len(is_recalled)
    assert is_candidate[reviews.similarity < 0.5].mean() <= 0.01


def band_values(dataset):
    return {
        (d.id, band): (band, *signature[11 * band : 11 * band + 11])
        for d, signature in zip(
            dataset.reviews.train, get_minhashed_corpus(dataset.reviews).train
        )
        for band in range(5)
    }


def test_counts_candidates_with_many_bands(spark, awkward):
    reviews = get_minhashed_corpus(awkward.reviews)
    banding = Banding(16, 4)
    train_df, test_df = prepare_search_splits(
        Tables(spark, awkward.path).review_features(), banding
    )
    candidate_counts = (reviews.agreeing_bands(16, 4) > 0).sum(axis=1)
    exact_match_counts = (reviews.similarity == 1).sum(axis=1)
    expected = zip(
        awkward.reviews.queries,
        candidate_counts,
        exact_match_counts,
        candidate_counts >= 15,
    )
    assert_rows_equal(count_candidates(test_df, train_df, banding), expected)
