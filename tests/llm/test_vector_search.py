"""Test graph search and pivot search against a brute-force reference."""

import math

import numpy as np
import pytest

from termwarp.llm import vector_shards
from termwarp.llm.graph_search import build_graphs, search_graphs
from termwarp.llm.pivot_search import PivotTable, build_pivot_tables, top_inner_products
from tests.llm.made_up import table
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]


def cosine(a, b):
    return (a * b).sum() / (math.sqrt((a * a).sum()) * math.sqrt((b * b).sum()))


def product(a, b):
    return int(np.floor(256 * a) @ np.floor(256 * b))


def brute_force_search(rows, queries, score_fn, k=5):
    rows, results = [(vec_id, np.array(vector)) for vec_id, vector in rows], []
    for query_id, query in ((vec_id, np.array(vector)) for vec_id, vector in queries):
        scores = {
            (-score_fn(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id and len(v) == len(query)
        }
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def _make_edge_case_vectors():
    """Return valid rows, and the same rows with repeated and invalid rows appended.

    The valid vectors have three different dimensions and include many ties and duplicates.
    """
    grid = np.random.default_rng(0).integers(-2, 3, (90, 2)) / 2
    valid_rows = list(
        enumerate([*grid.tolist(), *[[1.0, 0.5]] * 45, [1.0], [-2.0], [1.0, 2.0, 3.0]])
    )
    invalid_rows = [*enumerate(INVALID_VECTORS, 900), (None, [1.0, 0.5])]
    return valid_rows, valid_rows + valid_rows[:20] + invalid_rows


@pytest.mark.parametrize(
    "shard_rows, one_pass", [(8192, 16), (20, 16), (20, 2), (3, 2)]
)
def test_pivot_search_is_exact_on_edge_case_vectors(
    spark, monkeypatch, shard_rows, one_pass
):
    monkeypatch.setattr(vector_shards, "ONE_PASS_SHARDS", one_pass)
    monkeypatch.setattr(vector_shards, "QUERY_BLOCK", 3 * max(shard_rows, 20))
    valid_rows, rows = _make_edge_case_vectors()
    extreme_rows = [(950, []), (951, []), (990, [2e7, 0.0])]
    vectors_df = table(spark, [*rows, *extreme_rows], VECTORS_SCHEMA)
    result_df = top_inner_products(
        build_pivot_tables(vectors_df, shard_rows=shard_rows), vectors_df
    )
    assert_rows_equal(
        result_df,
        brute_force_search(
            valid_rows + extreme_rows, valid_rows + extreme_rows, product
        ),
    )


def test_raises_only_when_output_overflows_int64(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [-3e15, 0.0]), (4, [0.0, 3e15])]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    index = build_pivot_tables(vectors_df)
    query_df = vectors_df.where("vec_id = 0")
    assert_rows_equal(
        top_inner_products(index, query_df, k=2),
        [(0, 1, 1, 2**17 * 10**7), (0, 2, 4, 0)],
    )
    with pytest.raises(Exception, match="the score of 0 and 2 does not fit"):
        top_inner_products(index, query_df, k=3).collect()
    with pytest.raises(Exception, match="component of 7 does not fit"):
        build_pivot_tables(table(spark, [(7, [1e30])], VECTORS_SCHEMA))


@pytest.fixture
def group_sizes(monkeypatch):
    """Record whether each grouped DataFrame contains queries, and the sizes of its groups."""
    calls = []

    def group_and_record(df, keys, num_groups):
        sizes = df.groupBy(keys).count().collect()
        calls.append(("floor" in df.columns, [row["count"] for row in sizes]))
        return df.groupBy(keys)

    monkeypatch.setattr(vector_shards, "_grouped", group_and_record)
    return calls


@pytest.mark.parametrize(
    "build, search, score, spread, least_recall, most_visits",
    [
        (build_pivot_tables, top_inner_products, product, 0.03, 1.0, 0.15),
        (build_graphs, search_graphs, cosine, 0.03, 0.95, 0.15),
        (build_graphs, search_graphs, cosine, 100, 0.95, 1.0),
    ],
    ids=["pivots", "graphs", "graphs of uniform vectors"],
)
def test_distant_shards_are_pruned(
    spark, group_sizes, build, search, score, spread, least_recall, most_visits
):
    rng = np.random.default_rng(4)
    points = rng.normal(0, 0.2, (40, 24)).repeat(120, 0) + rng.normal(
        0, spread, (4800, 24)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    results = collect_rows(
        search(build(vectors_df, shard_rows=70), vectors_df.where("vec_id % 150 = 0"))
    )
    assert recall(results, brute_force_search(rows, rows[::150], score)) >= least_recall
    num_shards = len(group_sizes[0][1])
    num_visits = sum(sum(sizes) for has_queries, sizes in group_sizes if has_queries)
    assert num_shards >= 64 and num_visits <= most_visits * num_shards * len(
        rows[::150]
    )


def test_hot_id_does_not_skew_group_sizes(spark, group_sizes, monkeypatch):
    monkeypatch.setattr(vector_shards, "QUERY_BLOCK", 50)
    points = np.random.default_rng(5).normal(size=(500, 4)).tolist()
    rows = [(min(i, 400), point) for i, point in enumerate(points)] + [
        (400, points[-1])
    ] * 100
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    results = collect_rows(
        top_inner_products(
            build_pivot_tables(vectors_df, shard_rows=50), vectors_df, k=1
        )
    )
    assert (
        sorted(results)[:20] == brute_force_search(rows, rows[:20], product, k=1)
        and len(results) == 401
    )
    assert max(max(sizes) for _, sizes in group_sizes) < 70


def test_pivots_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 24)).repeat(60, 0) + rng.normal(0, 0.1, (1800, 24))
    rows = list(enumerate(points.tolist()))
    index = PivotTable(build_pivot_tables(table(spark, rows, VECTORS_SCHEMA)).toArrow())
    expected = brute_force_search(rows, rows[::90], product)
    num_scored = 0
    for query_id, query in rows[::90]:
        ids, scores, count = index.search(
            query_id, np.floor(256 * np.array(query)).astype(int), 5
        )
        assert list(zip(ids, scores)) == [
            row[2:] for row in expected if row[0] == query_id
        ]
        num_scored += count
    assert num_scored < 0.2 * len(rows) * len(rows[::90])


def test_score_floor_prunes_candidates_in_shard_without_close_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2020, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = list(enumerate(points[20:].tolist()))
    index = PivotTable(build_pivot_tables(table(spark, rows, VECTORS_SCHEMA)).toArrow())
    scored_without_floor = scored_with_floor = 0
    for query in np.floor(256 * points[:20]).astype(int):
        scored_without_floor += index.search(-1, query, 5)[2]
        scored_with_floor += index.search(
            -1, query, 5, floor=int(0.99 * query @ query)
        )[2]
    assert scored_with_floor < scored_without_floor / 5


@pytest.mark.parametrize("one_pass", [16, 2])
def test_graph_search_breaks_ties_by_id_and_skips_invalid_rows(
    spark, monkeypatch, one_pass
):
    monkeypatch.setattr(vector_shards, "ONE_PASS_SHARDS", one_pass)
    monkeypatch.setattr(vector_shards, "QUERY_BLOCK", 60)
    valid_rows, rows = _make_edge_case_vectors()
    valid_rows = [row for row in valid_rows if any(row[1])]
    vectors_df = table(spark, [*rows, (950, [])], VECTORS_SCHEMA)
    result_df = search_graphs(build_graphs(vectors_df, shard_rows=40), vectors_df)
    assert_rows_equal(result_df, brute_force_search(valid_rows, valid_rows, cosine))


def test_graph_search_recall_on_random_and_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 64))
    points[::3] = points[0] + rng.normal(0, 0.05, (2000, 64))
    rows = list(enumerate((points * rng.uniform(0.1, 9, (6000, 1))).tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    index = build_graphs(vectors_df)
    assert sorted(
        vec_id for node in index.select("ids").collect() for vec_id in node.ids
    ) == [*range(6000)]
    results = collect_rows(search_graphs(index, vectors_df.where("vec_id % 200 = 0")))
    assert recall(results, brute_force_search(rows, rows[::200], cosine)) >= 0.95
    for query_id, _, neighbor_id, score in results:
        assert score == pytest.approx(
            cosine(points[query_id], points[neighbor_id]), rel=1e-12
        )
