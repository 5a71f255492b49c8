"""Test operators on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from termwarp.functions.minhash import Banding
from termwarp.learning.linear import fit_logistic
from termwarp.learning.medoids import cluster_medoids
from termwarp.learning.propagation import propagate_labels
from termwarp.learning.themes import SetKMeans
from termwarp.operators.lsh import with_buckets
from termwarp.operators.neighbors import NeighborSearch, vote
from termwarp.operators.profiles import ClassWordCounts
from termwarp.operators.set_join import find_similar_pairs
from termwarp.operators.vocabulary import TermRule, Vocabulary, count_terms
from tests.support import assert_rows_equal, collect_rows


def bags(spark, texts, labels=None):
    rows = []
    for i, words in enumerate(map(str.split, texts)):
        terms = list(dict.fromkeys(words))
        rows.append(
            (i, labels and labels[i], terms, [words.count(term) for term in terms])
        )
    return spark.createDataFrame(
        rows, "id long, label int, terms array<string>, counts array<int>"
    )


def fit(documents, rule=TermRule()):
    return Vocabulary(count_terms(documents), documents.count(), rule)


def term_sets(vocabulary, documents):
    rows = sorted(collect_rows(vocabulary.encode(documents).select("id", "terms")))
    return [" ".join(sorted(terms)) for _, terms in rows]


def test_document_frequency_bounds_are_inclusive(spark):
    train_df = bags(spark, ["aa bb cc", "aa bb cc", "aa bb", "aa bb", "aa dd"])
    vocabulary = fit(train_df, TermRule(min_df=2, max_df_pct=80))
    assert_rows_equal(
        vocabulary.describe().select("term", "term_index"), [("bb", 0), ("cc", 1)]
    )
    assert term_sets(vocabulary, bags(spark, ["aa cc zz", "zz"])) == ["cc", ""]


def test_mean_count_threshold_is_inclusive_after_save_and_load(spark, tmp_path):
    train_df = bags(spark, ["aa aa aa aa bb", "aa aa", "aa" + " cc" * 200, "aa"])
    fit(train_df, TermRule(by_mean=True)).save(f"{tmp_path}/saved")
    loaded_vocabulary = Vocabulary.load(spark, f"{tmp_path}/saved")
    assert term_sets(loaded_vocabulary, train_df) == ["aa bb", "aa", "cc", ""]


def test_merges_case_variants_and_plurals_within_class(spark):
    rows = [
        (0, "Film film films said 2014 actor's"),
        (1, "the glass glass chips"),
        (2, "chip"),
    ]
    word_counts = ClassWordCounts(
        spark.createDataFrame(rows, "label int, text string"), {"said", "the"}
    )
    expected = [
        (0, "film", 3, 1),
        (0, "actor", 1, 1 / 3),
        (1, "glass", 2, 1),
        (1, "chips", 1, 0.5),
    ]
    assert_rows_equal(
        word_counts.profiles().drop("rank"), [*expected, (2, "chip", 1, 1)]
    )


def test_exact_search_handles_ties_empty_sets_and_disjoint_sets(spark):
    rows = [
        (1, [0, 1, 2], "c"),
        (2, [0, 1], "b"),
        (3, [0, 3], "a"),
        (4, [4], "d"),
        (5, [], "d"),
    ]
    schema = "id long, codes array<int>"
    examples_df = spark.createDataFrame(
        [*rows, (6, [0, 1], "b")], f"{schema}, label string"
    )
    queries_df = spark.createDataFrame(list(enumerate([[0, 1], [0], [4], []])), schema)
    neighbors_df = NeighborSearch(examples_df, k=3).exact(queries_df)
    result_df = neighbors_df.withColumns(
        {"ids": F.col("neighbors.id"), "gaps": F.col("neighbors.distance")}
    )
    expected = [
        (0, [2, 6, 1], [0, 0, 1 / 3], "b"),
        (1, [2, 3, 6], [0.5, 0.5, 0.5], "b"),
        (2, [4, 1, 2], [0, 1, 1], "b"),
        (3, [5, 1, 2], [0, 1, 1], "b"),
    ]
    assert_rows_equal(vote(result_df), expected)


def test_lsh_votes_on_candidate_labels_and_falls_back_with_too_few_candidates(spark):
    train_df = bags(spark, ["aa bb"] * 3 + ["xx yy"] * 3, [0, 0, 0, 1, 1, 1])
    vocabulary = fit(train_df)
    banding = Banding.tuned(64, 0.8)
    examples_df, queries_df = (
        with_buckets(vocabulary.encode(documents), banding)
        for documents in (train_df, bags(spark, ["xx yy", "zz"]))
    )
    result_df = vote(NeighborSearch(examples_df, k=3).approximate(queries_df))
    assert_rows_equal(
        result_df.select("id", "predicted", "used_lsh"), [(0, 1, True), (1, 0, False)]
    )


def test_similarity_threshold_is_inclusive(spark):
    schema = "id long, codes array<int>"
    left_df = spark.createDataFrame([(0, [0, 1, 2, 3, 4]), (1, [])], schema)
    right_df = spark.createDataFrame(
        [(0, [2, 3, 4]), (1, []), (2, [2, 3, 4, 5])], schema
    )
    assert_rows_equal(find_similar_pairs(left_df, right_df, 0.6), [(0, 0, 3, 5)])


def test_labels_propagate_one_hop_per_step(spark):
    chain = [(i, None if i else 2, [i, i + 1]) for i in range(6)]
    sets_df = spark.createDataFrame(chain, "id long, label int, codes array<int>")
    expected = [(1, 2, 2), (2, 2, 1), (3, 2, 1), (4, None, 0), (5, None, 0)]
    assert_rows_equal(propagate_labels(sets_df, steps=3), expected)


@pytest.mark.parametrize(
    "labels, rule, chances",
    [
        ([1, 1, 1, 1], TermRule(), {1: 1}),
        ([0, 1, 1, 1], TermRule(min_df=9), {0: 0.25, 1: 0.75}),
    ],
    ids=["one label", "no terms"],
)
def test_logistic_model_predicts_class_priors_on_degenerate_input(
    spark, labels, rule, chances
):
    train_df = bags(spark, ["aa", "bb", "aa bb", ""], labels)
    vocabulary = fit(train_df, rule)
    sets_df = vocabulary.encode(train_df)
    for row in fit_logistic(sets_df, vocabulary).predict(sets_df).collect():
        assert (row.predicted, row.probabilities) == (1, pytest.approx(chances))


@pytest.mark.parametrize("different", [1, 3, 8])
def test_kmeans_assigns_one_cluster_per_set_with_few_distinct_sets(spark, different):
    train_df = bags(
        spark, [f"same t{i}" for i in range(different)] * 2 + ["t0 same"] * 40 + [""]
    )
    vocabulary = fit(train_df)
    kmeans = SetKMeans(vocabulary.encode(train_df), vocabulary)
    rows = collect_rows(kmeans.members(kmeans.centres()))
    assert {cluster for _, cluster, _ in rows} == set(range(different))
    assert [distance for *_, distance in rows] == pytest.approx(
        [0] * (2 * different + 40)
    )


def test_returns_fewer_medoids_with_few_distinct_series(spark):
    rows = [(i, [0.0] * (i % 3 + 1)) for i in range(2_000)] + [
        (-1, [1.0, 2.0]),
        (-2, [5.0]),
    ]
    assignments = collect_rows(
        cluster_medoids(spark.createDataFrame(rows, "id long, points array<double>"))
    )
    assert len({medoid for _, medoid, _ in assignments}) == 3
    assert [distance for *_, distance in assignments] == [0] * len(rows)
