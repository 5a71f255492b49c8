"""Large searches materialize each row once and still match brute-force results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termwarp.functions import stemming
from termwarp.kernels import bitmaps
from termwarp.kernels.ragged import Ragged
from termwarp.operators import neighbors
from termwarp.operators.neighbors import NeighborSearch
from termwarp.plans import joins, tiling
from tests.operators.test_pruning import (
    brute_force_neighbours,
    make_sets_df,
    find_overlapping_neighbours,
)


@pytest.fixture(scope="module")
def texts():
    """Sets from two vocabularies, with many ties, some empty sets and a group of duplicates."""
    rng = random.Random(0)
    sizes = [rng.randint(1, 12) for _ in range(300)]
    code_sets = [rng.sample(range(i % 2, 60, 2), size) for i, size in enumerate(sizes)]
    code_sets += [[]] * 3 + [[999]] + [[1, 2, 3]] * 9
    return [
        (i, rng.choice([i % 2] * 9 + [2]), frozenset(codes))
        for i, codes in enumerate(code_sets)
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the thresholds so that a few hundred rows use the large-search plan on two cores."""
    for name in ("SCANNING_QUERIES", "SHUFFLED_PAIRS", "SHUFFLED_VISITS"):
        monkeypatch.setattr(neighbors, name, 0)
    monkeypatch.setattr(neighbors, "SETS_PER_BLOCK", 40)
    monkeypatch.setattr(tiling, "cores", lambda df: 2)


def record_merge_sizes(monkeypatch, module):
    """Patch ``module.merge_matches`` and return a list that records each call's input row count."""
    merge_matches = module.merge_matches
    row_counts = []

    def spy_merge_matches(matches, keys, k):
        staged = joins.stage_with_size(matches)
        row_counts.append(staged.rows)
        return merge_matches(staged.frame, keys, k)

    monkeypatch.setattr(module, "merge_matches", spy_merge_matches)
    return row_counts


@pytest.mark.parametrize("k", [1, 4, 16])
@pytest.mark.parametrize("words", [100, bitmaps.BITMAP_WORDS])
def test_ties_break_by_example_order_regardless_of_set_size(
    texts, monkeypatch, k, words
):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", words)
    sets = Ragged.of(pa.array([sorted(codes) or [-1] for *_, codes in texts]))
    expected = brute_force_neighbours(texts, texts, k).items()
    actual = sorted(zip(*bitmaps.find_nearest_sets(sets, sets, k)))
    assert actual == sorted((i, j, d) for i, matches in expected for d, j, _ in matches)


@pytest.mark.parametrize("unzoned_blocks", [2, 100])
def test_merge_input_does_not_grow_with_block_count(
    spark, texts, small_blocks, monkeypatch, unzoned_blocks
):
    monkeypatch.setattr(neighbors, "BOUNDED_BLOCKS", unzoned_blocks)
    examples_df = make_sets_df(spark, texts)
    merge_sizes = record_merge_sizes(monkeypatch, neighbors)
    result_df = NeighborSearch(examples_df, 4).exact(examples_df.drop("label"))
    assert dict(result_df.collect()) == brute_force_neighbours(texts, texts, 4)
    assert 0 < max(merge_sizes) <= 2 * 4 * len(texts)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_improve_merges_new_examples_into_neighbor_lists(
    spark, texts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", 500)
    lists_df = make_sets_df(spark, texts)
    for batch in (texts[2:], texts[:2]):
        lists_df = NeighborSearch(make_sets_df(spark, batch), 4).improve(lists_df)
    rows = lists_df.collect()
    assert {row.id: row.neighbors for row in rows} == brute_force_neighbours(
        texts, texts, 4
    )
    assert {row.id: row.codes for row in rows} == {
        i: sorted(codes) for i, _, codes in texts
    }


def test_grouped_search_handles_large_and_small_groups(
    spark, texts, small_blocks, monkeypatch
):
    monkeypatch.setattr(neighbors, "SHUFFLED_PAIRS", 1_000)
    fold = F.expr("CASE WHEN id < 10 THEN 0 WHEN id < 160 THEN 1 END")
    examples_df = make_sets_df(spark, texts).withColumn("fold", fold)
    merge_sizes = record_merge_sizes(monkeypatch, neighbors)
    expected = {}
    for group in (texts[:10], texts[10:160], texts[160:]):
        expected |= brute_force_neighbours(group, group, 4)
    result_df = NeighborSearch(examples_df, 4, within=["fold"]).exact(examples_df)
    assert dict(result_df.select("id", "neighbors").collect()) == expected
    assert 0 < max(merge_sizes) <= 2 * 4 * len(texts)


def test_large_self_join_has_bounded_merge_input(
    spark, texts, small_blocks, monkeypatch
):
    merge_sizes = record_merge_sizes(monkeypatch, neighbors)
    result_df = NeighborSearch(make_sets_df(spark, texts), 4).mutual()
    assert dict(result_df.collect()) == find_overlapping_neighbours(texts, texts, 4)
    assert 0 < max(merge_sizes) <= 2 * 4 * len(texts)


def test_tasks_release_memory(spark, texts, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    sets_df = make_sets_df(spark, texts)
    for module in (stemming, tiling):
        monkeypatch.setattr(module, "release_memory", lambda: release_count.add(1))
    sets_df.select(
        stemming.stemmed_term_counts(F.col("codes").cast("array<string>"))
    ).collect()
    assert release_count.value == 2
    NeighborSearch(sets_df, 4).exact(sets_df).collect()
    assert release_count.value == 4


def test_worker_batches_have_no_null_padding(spark, texts, small_blocks, monkeypatch):
    swept_blocks = tiling._swept_blocks
    examples_df = make_sets_df(spark, texts)
    row_count, null_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def record_batch(batch):
        row_count.add(len(batch))
        null_count.add(sum(column.null_count for column in batch.columns))
        return batch

    monkeypatch.setattr(
        tiling,
        "_swept_blocks",
        lambda batches: swept_blocks(map(record_batch, batches)),
    )
    result_df = NeighborSearch(examples_df, 4).exact(examples_df.drop("label"))
    assert dict(result_df.collect()) == brute_force_neighbours(texts, texts, 4)
    assert row_count.value > 0 and null_count.value == 0
