"""Tests for majority voting, MinHash signatures, LSH banding and series expressions."""

import pytest
from pyspark.sql import functions as F

from termwarp.functions.minhash import Banding, minhash_signature
from termwarp.functions.series import parse_points, standardize
from termwarp.functions.voting import majority_vote
from tests.support import collect_rows


def test_majority_vote(spark):
    label_lists = [[2, 1, 2], [3, 1, 3, 1], [None, None, 5], [], None]
    df = spark.createDataFrame(
        [(labels,) for labels in label_lists], "labels array<int>"
    )
    assert collect_rows(df.select(majority_vote(F.col("labels")))) == [
        (2,),
        (1,),
        (5,),
        (None,),
        (None,),
    ]


def test_minhash_of_union_is_elementwise_minimum(spark):
    term_sets = [["aa"], ["bb", "é"], ["é", "aa", "bb"], []]
    df = spark.createDataFrame([(terms,) for terms in term_sets], "terms array<string>")
    rows = collect_rows(
        df.select(minhash_signature("terms", 64), minhash_signature("terms", 16))
    )
    left_sig, right_sig, union_sig, empty_sig = (long_sig for long_sig, _ in rows)
    assert union_sig == list(map(min, left_sig, right_sig))
    assert min(empty_sig) > max(left_sig + right_sig)
    assert all(long_sig[:16] == short_sig for long_sig, short_sig in rows)


@pytest.mark.parametrize(
    "num_perm, threshold, expected",
    [(64, 0.8, (5, 11)), (16, 0.4, (6, 2)), (1, 0.5, (1, 1))],
)
def test_tuned_banding(num_perm, threshold, expected):
    assert Banding.tuned(num_perm, threshold) == Banding(*expected)


def test_banding_for_recall():
    assert Banding.for_recall(128, 0.8, 0.98) == Banding(18, 7)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(2, 0.1, 0.99)


def test_standardize_is_shift_and_scale_invariant(spark):
    series = [
        [1.0, 3.0],
        [-1.7e308, 1.7e308],
        [1e-300, 2e-300],
        [1e15, 1e15 + 2],
        [0.1] * 3,
    ]
    df = spark.createDataFrame([(points,) for points in series], "points array<double>")
    rows = collect_rows(df.select(standardize(F.col("points"))))
    assert rows == [([-1, 1],)] * 4 + [([0, 0, 0],)]


def test_parses_very_long_series_without_truncation(spark):
    points = [i / 8 for i in range(200_000)]
    df = spark.createDataFrame([(str(points),)], "text string")
    assert collect_rows(df.select(parse_points("text"))) == [(points,)]
