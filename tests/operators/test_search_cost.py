"""The supporting stages of an exact search avoid redundant work and match brute-force results."""

from pyspark.sql import functions as F

from termwarp.operators import neighbors
from termwarp.operators.set_zones import SetZones
from termwarp.plans import joins, tiling
from tests.operators.test_memory import random_sets
from tests.operators.test_pruning import brute_force_neighbours, make_sets_df
from tests.operators.test_sweeps import record_merge_sizes
from tests.support import get_physical_plan


def make_sets_by_size(count, *sizes):
    """Return (id, label, set) rows with ``count`` random sets of each size."""
    code_sets = [
        codes
        for size in sizes
        for codes in random_sets(count, size, size)["codes"].to_pylist()
    ]
    return [(i, i % 2, frozenset(codes)) for i, codes in enumerate(code_sets)]


def test_zone_statistics_aggregate_before_sorting(spark, monkeypatch):
    staged_sets = joins.stage_with_size(
        make_sets_df(spark, make_sets_by_size(50, 4, 5, 20, 21))
    )
    plans = []
    df_class = type(staged_sets.frame)
    collect = type(staged_sets.frame).collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    zones = SetZones(staged_sets, 100)
    (sort_input_plan,) = (
        plan.rpartition("Sort ")[2] for plan in plans if "bitmap" in plan
    )
    assert "HashAggregate" in sort_input_plan
    candidate_zones_df = zones.placed.select(
        "zone", zones.within(F.lit(0.0))
    ).distinct()
    assert sorted(candidate_zones_df.collect()) == [(0, [0]), (1, [1])]


def test_distance_bound_uses_one_neighbor_list_per_query(spark, monkeypatch):
    for name in ("SCANNING_QUERIES", "SHUFFLED_VISITS", "BOUNDED_BLOCKS"):
        monkeypatch.setattr(neighbors, name, 0)
    monkeypatch.setattr(neighbors, "SETS_PER_BLOCK", 100)
    monkeypatch.setattr(tiling, "cores", lambda df: 2)
    examples = make_sets_by_size(100, 4, 8, 16, 32)
    merge_sizes = record_merge_sizes(monkeypatch, neighbors)
    queries = examples[::10]
    result_df = neighbors.NeighborSearch(make_sets_df(spark, examples), 3).exact(
        make_sets_df(spark, queries)
    )
    assert dict(result_df.drop("label").collect()) == brute_force_neighbours(
        queries, examples, 3
    )
    assert merge_sizes[0] == 3 * len(queries)
