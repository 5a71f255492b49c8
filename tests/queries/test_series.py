"""Test the series queries against a brute-force, all-pairs DTW reference implementation."""

import math
from functools import cache

import numpy as np
import pytest

from termwarp.learning.medoids import cluster_medoids
from termwarp.queries import series as queries
from tests.plain import series, sets
from tests.support import assert_rows_equal


def get_first_series(data):
    return {series_id: points for series_id, points, _ in data.pairs if points}


def get_standardized_series(data):
    return {
        series_id: series.standardize(points)
        for series_id, points in get_first_series(data).items()
    }


def rank_by_distance(points, candidates):
    """Return (id, distance) for each series in ``candidates``, sorted by rounded distance, then id."""
    neighbors = zip(candidates, series.distances(points, list(candidates.values())))
    return sorted(neighbors, key=lambda neighbor: (round(neighbor[1], 6), neighbor[0]))


@cache
def close_pairs(data):
    series_by_id = get_first_series(data)
    return [
        (i, j, distance)
        for i, points in series_by_id.items()
        for j, distance in rank_by_distance(
            points, {j: b for j, b in series_by_id.items() if j > i}
        )
        if round(distance, 6) <= 5
    ]


def get_templates(data):
    """Return the standardized points and shape labels of valid templates, both keyed by template id."""
    points, labels = {}, {}
    for row in data.rows("series_templates"):
        if row["shape"] is not None and (parsed := series.parse(row["points"])):
            points[row["template_id"]] = series.standardize(parsed)
            labels[row["template_id"]] = row["shape"]
    return points, labels


@cache
def shapes(data):
    templates, labels = get_templates(data)
    neighbors = {
        i: rank_by_distance(points, templates)[:3]
        for i, points in get_standardized_series(data).items()
        if templates
    }
    return {
        i: (sets.vote([(labels[j],) for j, _ in top_k]), *top_k[0])
        for i, top_k in neighbors.items()
    }


def test_no_shapes_without_templates(spark, untrained):
    expected = [(series_id, None, None, None) for series_id, *_ in untrained.pairs]
    assert_rows_equal(queries.classify_series(spark, untrained.path), expected)
    assert_rows_equal(queries.series_barycenters(spark, untrained.path), [])


@pytest.mark.parametrize("gap, medoids", [(7.3e-7, 2), (4e-7, 1)])
def test_medoids_are_distinct_only_if_rounded_distance_is_nonzero(spark, gap, medoids):
    df = spark.createDataFrame(
        [(1, [0.0]), (2, [gap])], "id bigint, points array<double>"
    )
    assert len({row.medoid_id for row in cluster_medoids(df).collect()}) == medoids


def test_successive_halving_approximates_medoid_of_large_cluster(spark):
    values = np.random.default_rng(0).exponential(size=3000)
    df = spark.createDataFrame(enumerate(values[:, None].tolist()), ["id", "points"])
    total_distance = sum(
        row.distance for row in cluster_medoids(df, 1, tolerance=0.01).collect()
    )
    assert total_distance <= 1.02 * np.abs(values - np.median(values)).sum()
