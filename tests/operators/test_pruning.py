"""Pruning reduces the comparisons and input reads of a search without changing its results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termwarp.functions.minhash import Banding
from termwarp.kernels import candidates, mutual, overlap
from termwarp.kernels.ragged import Ragged
from termwarp.operators import lsh, neighbors, set_zones
from termwarp.operators.features import TEST
from termwarp.operators.neighbor_lists import (
    build_neighbor_lists,
    update_neighbor_lists,
)
from termwarp.operators.neighbors import NeighborSearch, build_bucket_index
from termwarp.operators.set_join import SetPairs, find_similar_pairs
from termwarp.plans import joins
from termwarp.plans.tiling import TILE
from termwarp.queries.inputs import Tables
from tests.plain import sets
from tests.support import assert_rows_equal, get_physical_plan

SETS_SCHEMA = "id bigint, label int, codes array<int>"


@pytest.fixture(scope="module")
def families():
    """Groups of six near-duplicate sets of varying size, plus some empty and isolated sets."""
    rng, code_sets = random.Random(0), [set()] * 4 + [{999}, set(range(2000, 2100))]
    for size in range(2, 62):
        base_set = rng.sample(range(400), size)
        code_sets += [
            set(rng.sample(base_set, size - rng.randrange(2))) for _ in range(6)
        ]
    return [(i, i % 3, frozenset(codes)) for i, codes in enumerate(code_sets)]


def make_sets_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:2], sorted(row[2])) for row in rows], SETS_SCHEMA
    ).coalesce(2)


def brute_force_neighbours(queries, examples, k):
    return {i: sets.nearest(codes, examples, k) for i, _, codes in queries}


@pytest.fixture
def zoned_pairs(monkeypatch):
    """Force the large-table plan and record the number of pairs compared in each pass."""
    monkeypatch.setattr(neighbors, "SCANNING_QUERIES", 0)
    monkeypatch.setattr(neighbors, "SETS_PER_BLOCK", 40)
    monkeypatch.setattr(neighbors, "BOUNDED_BLOCKS", 2)
    tile_buckets = neighbors.tile_buckets
    pair_counts = []

    def spy_tile_buckets(left, right, keys, block):
        pair_counts.append(left.frame.select(keys).join(right.frame, keys).count())
        return tile_buckets(left, right, keys, 100 * block)

    monkeypatch.setattr(neighbors, "tile_buckets", spy_tile_buckets)
    return pair_counts


def test_size_zones_prune_most_pairs(spark, families, zoned_pairs):
    examples_df = make_sets_df(spark, families)
    result_df = NeighborSearch(examples_df, 3).exact(examples_df.drop("label"))
    assert dict(result_df.collect()) == brute_force_neighbours(families, families, 3)
    assert (
        0
        < sum(zoned_pairs)
        < 0.3 * len(families) * len({codes for *_, codes in families})
    )


@pytest.mark.parametrize("slots, share", [(1 << 15, 0.25), (20, 1.0)])
def test_content_zones_prune_sets_of_equal_size(
    spark, zoned_pairs, monkeypatch, slots, share
):
    """Eight topics share some common terms. With few slots, most terms collide."""
    monkeypatch.setattr(set_zones, "SLOTS", slots)
    monkeypatch.setattr(set_zones, "SAMPLE_BYTES", 70_000)
    rng = random.Random(1)

    def make_topic_set(topic):
        topic_terms = rng.sample(range(100 * topic, 100 * topic + 25), 10)
        return frozenset(topic_terms + rng.sample(range(1000, 1010), 3))

    examples = [(i, i % 3, make_topic_set(i % 8)) for i in range(800)]
    queries = [(i, None, make_topic_set(i % 8)) for i in range(100)]
    queries += [
        (-1, None, frozenset()),
        (-2, None, {5000}),
        (-3, None, make_topic_set(0) | make_topic_set(1)),
    ]
    result_df = NeighborSearch(make_sets_df(spark, examples), 5).exact(
        make_sets_df(spark, queries)
    )
    assert dict(result_df.drop("label").collect()) == brute_force_neighbours(
        queries, examples, 5
    )
    assert sum(zoned_pairs) <= share * len(queries) * len(examples)


def test_lsh_fallback_compares_fewer_pairs_than_exact_search(
    spark, zoned_pairs, monkeypatch
):
    """No buckets match, and each query's neighbors are smaller sets that fall in other zones."""
    monkeypatch.setattr(neighbors, "FOREST_PAIRS_PER_ROW", 0)
    rng, examples, queries = random.Random(2), [], []
    for i in range(72):
        size = 10 * 2 ** (i % 4)
        base_set, unrelated_set = (rng.sample(range(600), size) for _ in range(2))
        queries.append((i, None, frozenset(base_set)))
        result = [rng.sample(base_set, size * 9 // 10) for _ in range(4)]
        result += [[*unrelated_set[:-1], 1000 + offset] for offset in range(4)]
        examples += [
            (8 * i + n, n % 2, frozenset(codes)) for n, codes in enumerate(result)
        ]
    examples_df, queries_df = (
        make_sets_df(spark, rows).withColumn("buckets", F.array(F.xxhash64("codes")))
        for rows in (examples, queries)
    )
    search = NeighborSearch(examples_df, 3)
    pair_counts = []
    for search_fn in (search.exact, search.approximate):
        result = search_fn(queries_df).select("id", "neighbors")
        assert dict(result.collect()) == brute_force_neighbours(queries, examples, 3)
        pair_counts.append(sum(zoned_pairs) - sum(pair_counts))
    assert pair_counts[1] < 0.6 * pair_counts[0]


@pytest.mark.parametrize("bulk_pairs", [candidates.BULK_PAIRS, 500])
def test_each_candidate_pair_is_scored_once(spark, families, monkeypatch, bulk_pairs):
    """Similar sets share some of three bands, and a large near-duplicate group shares all three."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(candidates, "BULK_PAIRS", bulk_pairs)
    rows = list(
        {codes: (i, label, codes) for i, label, codes in families if codes}.values()
    )
    rows += [(1000 + i, 0, frozenset({5000, 5001, 5002 + i, 6000})) for i in range(40)]
    bands = {
        i: {*enumerate(sorted(codes)[:2]), (-1, max(codes))} for i, _, codes in rows
    }
    rows = [row for row in rows if len(bands[row[0]]) == 3]
    candidates_by_id = {
        i: [row for row in rows if bands[i] & bands[row[0]]] for i, *_ in rows
    }

    scored_pairs = spark.sparkContext.accumulator(0)
    nearest_in_bulk = candidates.nearest_in_bulk
    pair_distances = candidates.pair_distances

    def spy_nearest_in_bulk(queries, examples, *args):
        scored_pairs.add(len(queries) * len(examples))
        return nearest_in_bulk(queries, examples, *args)

    def spy_pair_distances(*args):
        return [
            scored_pairs.add(len(batch[0])) or batch for batch in pair_distances(*args)
        ]

    monkeypatch.setattr(candidates, "nearest_in_bulk", spy_nearest_in_bulk)
    monkeypatch.setattr(candidates, "pair_distances", spy_pair_distances)
    buckets = (
        F.xxhash64(F.lit(position), F.element_at("codes", position))
        for position in (1, 2, -1)
    )
    examples_df = make_sets_df(spark, rows).withColumn("buckets", F.array(*buckets))
    result_df = (
        NeighborSearch(examples_df, 3).approximate(examples_df).where("used_lsh")
    )
    expected = {
        i: sets.nearest(codes, candidates_by_id[i], 3)
        for i, _, codes in rows
        if len(candidates_by_id[i]) >= 3
    }
    assert dict(result_df.select("id", "neighbors").collect()) == expected
    assert scored_pairs.value == sum(map(len, candidates_by_id.values()))


@pytest.mark.parametrize("threshold", [0.6, 0.25])
def test_signatures_yield_fewer_candidates_than_prefix_filter(
    spark, families, monkeypatch, threshold
):
    join, candidate_dfs = SetPairs.sharing_a_key, []

    def spy_join(*args, **kwargs):
        candidate_dfs.append(join(*args, **kwargs))
        return candidate_dfs[0]

    monkeypatch.setattr(SetPairs, "sharing_a_key", spy_join)
    left, right = families[::2], families[1::2]
    result_df = find_similar_pairs(
        make_sets_df(spark, left), make_sets_df(spark, right), threshold
    )
    pairs = [(i, j, a, b) for i, _, a in left for j, _, b in right if a & b]
    overlaps = [(i, j, len(a & b), len(a | b)) for i, j, a, b in pairs]
    assert_rows_equal(
        result_df, [row for row in overlaps if row[2] / row[3] >= threshold]
    )

    def get_prefix(codes):
        return set(sorted(codes)[: int(len(codes) * (1 - threshold)) + 1])

    assert candidate_dfs[0].count() < 0.5 * sum(
        len(get_prefix(a) & get_prefix(b)) for *_, a, b in pairs
    )


def find_overlapping_neighbours(queries, examples, k):
    neighbors_by_id = brute_force_neighbours(queries, examples, k)
    return {
        i: [match for match in matches if match[0] < 1]
        for i, matches in neighbors_by_id.items()
    }


def test_self_join_compares_each_pair_once(spark, families, monkeypatch):
    monkeypatch.setattr(neighbors, "SETS_PER_BLOCK", 40)
    tile_triangle = neighbors.tile_triangle
    pair_counts = []

    def spy_tile_triangle(*args):
        tiles = tile_triangle(*args)
        pair_counts.append(tiles.left.select(TILE).join(tiles.right, TILE).count())
        return tiles

    monkeypatch.setattr(neighbors, "tile_triangle", spy_tile_triangle)
    result_df = NeighborSearch(make_sets_df(spark, families), 8).mutual()
    assert dict(result_df.collect()) == find_overlapping_neighbours(
        families, families, 8
    )
    assert 0.5 < sum(pair_counts) / len(families) ** 2 < 0.6


@pytest.mark.parametrize("seed", range(30))
def test_mutual_nearest_returns_neighbors_for_both_sides(seed, monkeypatch):
    rng = random.Random(seed)
    for module in (mutual, overlap):
        monkeypatch.setattr(module, "STRIP_CELLS", rng.choice([50, 5000, 1 << 22]))
    monkeypatch.setattr(mutual, "HELD_GROUPS", rng.choice([1, 3, 32]))
    k = rng.choice([1, 2, 16])
    vocab_size = rng.choice([3, 40, 700])

    def make_block():
        sizes = [
            rng.randint(1, rng.choice([2, vocab_size]))
            for _ in range(rng.choice([1, 9, 203]))
        ]
        return [
            (i, None, set(rng.sample(range(vocab_size), size)))
            for i, size in enumerate(sizes)
        ]

    sides = make_block(), make_block()
    arrays = (
        Ragged.of(pa.array([sorted(codes) for *_, codes in side])) for side in sides
    )
    for actual, (queries, examples) in zip(
        mutual.mutual_nearest(*arrays, k), (sides, sides[::-1])
    ):
        expected = find_overlapping_neighbours(queries, examples, k).items()
        assert sorted(zip(*actual)) == sorted(
            (i, j, d) for i, matches in expected for d, j, _ in matches
        )


def test_small_query_pushes_bucket_filter_down_to_stored_index(
    spark, families, tmp_path, monkeypatch
):
    buckets = (
        F.xxhash64(F.lit(position), F.try_element_at("codes", F.lit(position)))
        for position in (1, -1)
    )
    examples_df = make_sets_df(spark, families).withColumn("buckets", F.array(*buckets))
    index_df = build_bucket_index(examples_df, 3)
    index_df.write.option("maxRecordsPerFile", 10).parquet(f"{tmp_path}/index")
    stored_index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = examples_df.where("id IN (100, 200)").drop("label")
    expected = sorted(NeighborSearch(examples_df, 3).approximate(queries_df).collect())

    seek, seek_results = neighbors._seek, []
    monkeypatch.setattr(
        neighbors,
        "_seek",
        lambda *args: seek_results.append(seek(*args)) or seek_results[0],
    )
    result_df = NeighborSearch(examples_df, 3, entries=stored_index_df).approximate(
        queries_df
    )
    assert sorted(result_df.collect()) == expected
    assert "PushedFilters: [In(bucket" in get_physical_plan(seek_results[0])
    seek_results[0].collect()
    scan = seek_results[0]._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0 < scan.metrics().apply("numOutputRows").value() < stored_index_df.count() / 4
    )


def test_reading_test_split_does_not_scan_training_split(spark, awkward):
    plan = get_physical_plan(Tables(spark, awkward.path).review_features().sets(TEST))
    assert plan.count("Scan ExistingRDD") == 1 and "split" not in plan


def test_update_recomputes_only_lists_that_exhaust_spare_neighbors(spark, families):
    queries, deleted = families[::6], families[60:90]
    lists_df = build_neighbor_lists(
        make_sets_df(spark, queries), make_sets_df(spark, families), 2
    )
    upserts = [(-1, 0, families[200][2]), (61, 2, families[300][2])]
    current_rows = [row for row in families if row not in deleted] + upserts
    dfs = (
        make_sets_df(spark, rows)
        for rows in (deleted + upserts[:1], upserts, current_rows)
    )
    updated_df, num_recomputed = update_neighbor_lists(lists_df, *dfs, 2)
    actual = {row.id: row.neighbors[:2] for row in updated_df.collect()}
    assert actual == brute_force_neighbours(queries, current_rows, 2)
    assert 0 < num_recomputed < len(queries) / 5


def test_only_queried_buckets_are_counted(spark, monkeypatch):
    """Each example shares its first bucket with one other example, and its last with two others."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup, lookup_sizes = lsh.lookup, []

    def spy_lookup(rows, counts, *args):
        lookup_sizes.append(counts.count())
        return lookup(rows, counts, *args)

    monkeypatch.setattr(lsh, "lookup", spy_lookup)
    buckets_expr = "array(xxhash64(0, id div 2), xxhash64(1, id), xxhash64(2, id div 3)) AS buckets"
    sets_df = spark.range(1001, numPartitions=2).selectExpr(
        "id", "array(int(id)) AS codes", buckets_expr
    )
    queries_df = sets_df.where("id IN (0, 2, 1000)")
    examples_df = sets_df.where("id < 900")
    result_df = lsh.count_candidates(queries_df, examples_df, Banding(3, 1), 4)
    assert_rows_equal(
        result_df, [(0, 3, 1, False), (2, 4, 1, True), (1000, 0, 0, False)]
    )
    # Examples 0 and 2 have eight keys each, one of them shared; 1 and 3 each add a full-set key.
    assert lookup_sizes == [17]
