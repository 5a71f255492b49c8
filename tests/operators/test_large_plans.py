"""Test that the execution plans for large data give the same results as those for small data.

Size limits are lowered so that the skewed edge-case tables, in which one value accounts for a third
of the rows, exercise split vocabularies, salted joins, many tiles and repeated graph contraction.
"""

import random

import pytest
from pyspark.sql import functions as F

from termwarp.learning import templates
from termwarp.learning.medoids import cluster_medoids
from termwarp.operators import (
    components,
    motifs,
    neighbors,
    series_zones,
    set_join,
    stretches,
)
from termwarp.operators.series_log import distances_from_readings
from termwarp.operators.series_pairs import (
    alignments,
    banded_distances,
    distances,
    parse_pairs,
)
from termwarp.plans import copies, joins, tiling
from termwarp.plans.staging import checkpoint_with_metrics
from termwarp.sources.tables import read_table
from tests.operators import test_wide_models
from tests.operators.test_examples import bags, fit
from tests.plain import series
from tests.support import assert_rows_equal, collect_rows

LOW_LIMIT_OVERRIDES = [
    (joins, "BROADCAST_BYTES", 400),
    (joins, "LOOKUP_BLOCK", 50),
    (tiling, "BROADCAST_BUCKETS", 40),
    (tiling, "MAX_TASKS", 8),
    (tiling, "MANY_COPIES", 3),
    (copies, "ATTACH_BLOCK", 5),
    (copies, "EXPAND_BLOCK", 10),
    (neighbors, "SETS_PER_BLOCK", 64),
    (neighbors, "BOUNDED_BLOCKS", 2),
    (neighbors, "FOREST_PAIRS_PER_ROW", 0),
    (set_join, "SETS_PER_BLOCK", 32),
    (series_zones, "SERIES_PER_BLOCK", 8),
    (series_zones, "SERIES_PER_ZONE", 3),
    (series_zones, "QUANTILES", 3),
    (stretches, "SERIES_PER_BLOCK", 4),
    (components, "FINAL_LINKS", 30),
    (templates, "BROADCAST_TEMPLATES", 2),
]


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    for override in LOW_LIMIT_OVERRIDES:
        monkeypatch.setattr(*override)


def test_blockwise_distances_match_reference(spark, awkward):
    result = distances(
        parse_pairs(read_table(spark, awkward.path, "series_pairs")), chunk=10
    )
    assert sorted(collect_rows(result.frame)) == sorted(awkward.distances.items())
    assert result.facts["invalid"] == list(awkward.distances.values()).count(None)


@pytest.fixture
def long_pairs(spark):
    """Return series pairs with many tied warping paths, most spanning several seven-point blocks."""
    rng = random.Random(4)
    lengths = [(21, 20), (14, 14), (8, 19), (20, 9), (15, 15), (3, 30), (0, 9)]
    rows = [
        (i, *(rng.choices([0.0, 0.5, 1.0], k=n) for n in pair_lengths))
        for i, pair_lengths in enumerate(lengths)
    ]
    return rows, spark.createDataFrame(
        rows, "id long, a array<double>, b array<double>"
    )


@pytest.mark.parametrize("percent", [0, 10])
def test_blockwise_banded_distances_match_reference(long_pairs, percent):
    rows, pairs_df = long_pairs
    actual = sorted(collect_rows(banded_distances(pairs_df, percent, chunk=7)))
    assert actual == sorted(collect_rows(banded_distances(pairs_df, percent)))
    for (_, a, b), (_, radius, distance) in zip(rows, actual, strict=True):
        assert distance == series.distance(a, b, radius)


def test_blockwise_alignments_match_reference(long_pairs):
    rows, pairs_df = long_pairs
    expected = [
        (key, step, i, j, abs(a[i - 1] - b[j - 1]))
        for key, a, b in rows[:-1]
        for step, (i, j) in enumerate(series.path(a, b), 1)
    ]
    assert_rows_equal(alignments(pairs_df, chunk=7), expected)


@pytest.mark.parametrize("width, block", [(3, 5), (4, 2)])
def test_blockwise_matrix_profile_matches_reference(
    long_pairs, monkeypatch, width, block
):
    monkeypatch.setattr(motifs, "STRETCHES_PER_BLOCK", block)
    monkeypatch.setattr(motifs, "BLOCKS_PER_TILE", 6)
    rows, pairs_df = long_pairs
    profile_df = motifs.compute_matrix_profile(
        pairs_df.selectExpr("id % 3 AS id", "a AS points"), width
    )
    expected = [
        (i % 3, *row)
        for i, a, _ in rows
        for row in series.find_subsequence_matches(a, width)
    ]
    assert sorted(collect_rows(profile_df)) == sorted(expected)


def test_medoids_above_broadcast_threshold_fall_back_to_join(long_pairs, monkeypatch):
    series_df = long_pairs[1].selectExpr("id", "b AS points").coalesce(2)
    join_results = collect_rows(cluster_medoids(series_df, 2))
    monkeypatch.undo()
    assert_rows_equal(cluster_medoids(series_df, 2), join_results)


@pytest.mark.parametrize("count", [500, 20_000])
def test_zone_size_stays_bounded_as_collection_grows(spark, count):
    series_df = spark.range(count).selectExpr("array(pow(id + 1000, 1.1)) AS points")
    zones = series_zones.SeriesZones.of(
        checkpoint_with_metrics(series_df, **series_zones.SeriesZones.facts())
    )
    zone_sizes_df = (
        series_df.selectExpr("points[0] AS mean").groupBy(zones.likeliest()).count()
    )
    assert (
        max(row["count"] for row in zone_sizes_df.collect())
        <= 2 * series_zones.SERIES_PER_BLOCK
    )


def test_split_vocabulary_does_not_merge_rows_with_duplicate_ids(spark):
    texts = [" ".join(f"term{i}" for i in range(start, 40, 2)) for start in (0, 1, 1)]
    documents_df = bags(spark, texts, [0] * 3).withColumn("id", F.lit(1))
    encoded_rows = fit(documents_df).encode(documents_df).collect()
    assert sorted(sorted(row.terms) for row in encoded_rows) == sorted(
        sorted(t.split()) for t in texts
    )


def test_lookup_does_not_checkpoint_input_twice(spark, monkeypatch):
    df = checkpoint_with_metrics(
        spark.range(300).selectExpr("id % 100 AS key")
    ).frame.where("key > 4")
    lookup_table = joins.stage_with_size(spark.range(100).toDF("key"))
    checkpointed_columns = []
    original_checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpointed_columns.extend(self.columns)
        or original_checkpoint(self),
    )
    assert (
        joins.lookup(
            df, lookup_table.frame, ["key"], size=lookup_table.facts["bytes"]
        ).count()
        == 285
    )
    assert "key" not in checkpointed_columns


def test_blockwise_distances_from_readings_match_reference(spark):
    rng = random.Random(2)
    lengths = {0: (21, 14), 1: (8, 3), 2: (1, 16), 3: (9, 0), 4: (7, 7)}
    pairs = {
        key: [[rng.random() for _ in range(n)] for n in pair_lengths]
        for key, pair_lengths in lengths.items()
    }
    rows = [
        (key, side == 0, time, value)
        for key, pair in pairs.items()
        for side, points in enumerate(pair)
        for time, value in enumerate(points)
    ]
    schema = "key long, is_a boolean, time long, value double"
    readings_df = spark.createDataFrame(rng.sample(rows, len(rows)), schema)
    expected = [
        (key, *lengths[key], series.distance(*pair)) for key, pair in pairs.items()
    ]
    assert_rows_equal(distances_from_readings(readings_df, ["time"], chunk=7), expected)


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 80)]
        + [(900, 901)]
    )
    edges_df = spark.createDataFrame(edges, "left long, right long")
    actual = dict(collect_rows(components.connected_components(edges_df)))
    expected_groups = series.groups({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected_groups.keys() and len(set(actual.values())) == 3
    assert all(component in expected_groups[node] for node, component in actual.items())


def test_wide_topic_model_works_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    test_wide_models.test_topics_take_in_rare_terms(spark)
