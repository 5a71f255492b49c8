"""Test that disk usage for searches in skewed LSH buckets scales with rows, not with pairs."""

import random

import pytest
from pyspark.sql import functions as F

from termwarp.kernels import candidates
from termwarp.operators import neighbors
from termwarp.plans import joins, tiling
from tests.operators.test_pruning import make_sets_df
from tests.operators.test_sweeps import record_merge_sizes
from tests.plain import sets


@pytest.mark.parametrize("bulk_pairs", [candidates.BULK_PAIRS, 50])
def test_candidate_match_count_does_not_grow_with_bucket_size(
    spark, monkeypatch, bulk_pairs
):
    """Bucket each set by its first and last code. The last query shares no bucket with any example."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(candidates, "BULK_PAIRS", bulk_pairs)
    monkeypatch.setattr(neighbors, "SHUFFLED_PAIRS", 0)
    monkeypatch.setattr(neighbors, "SETS_PER_BLOCK", 40)
    monkeypatch.setattr(tiling, "cores", lambda df: 2)
    rng, k, bands = random.Random(0), 3, 2
    code_sets = [
        {i % 2, *rng.sample(range(5, 30), i % 7), 40 + i % 3} for i in range(660)
    ]
    rows = [
        (i, i % 4, frozenset(codes)) for i, codes in enumerate([*code_sets, {7, 8, 9}])
    ]
    examples, queries = rows[:600], rows[600:]
    buckets = F.array(
        *(F.xxhash64(F.lit(pos), F.element_at("codes", pos)) for pos in (1, -1))
    )
    examples_df, queries_df = (
        make_sets_df(spark, side).withColumn("buckets", buckets)
        for side in (examples, queries)
    )
    merge_sizes = record_merge_sizes(monkeypatch, neighbors)
    expected = {}
    for query_id, _, query_codes in queries:
        candidate_rows = [
            row
            for row in examples
            if min(row[2]) == min(query_codes) or max(row[2]) == max(query_codes)
        ]
        expected[query_id] = sets.nearest(
            query_codes, candidate_rows or examples, k
        ), bool(candidate_rows)
    results = neighbors.NeighborSearch(examples_df, k).approximate(queries_df).collect()
    assert {row.id: (row.neighbors, row.used_lsh) for row in results} == expected
    assert 0 < max(merge_sizes) <= 2 * bands * k * len(queries)
