"""Test that Python worker memory stays within a small multiple of one block, regardless of workload."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from termwarp.kernels import bitmaps, ragged
from termwarp.operators import neighbors
from termwarp.plans import tiling
from tests.operators.test_pruning import brute_force_neighbours


def random_sets(num_sets, size, seed=0):
    """Return a block of random sets, each with one code from every consecutive range of ten."""
    codes = np.random.default_rng(seed).integers(
        10, size=(num_sets, size)
    ) + 10 * np.arange(size)
    ids = np.arange(num_sets) + seed * num_sets
    code_lists = ragged.to_lists(
        codes.astype(np.int32).ravel(), np.full(num_sets, size)
    )
    return pa.table({"id": ids, "digest": ids, "label": ids % 3, "codes": code_lists})


def test_search_peak_memory_is_proportional_to_match_count():
    """All sets have the same size, so many distances are tied."""
    queries = random_sets(20_000, 20)
    example_blocks = [random_sets(8_400, 20, 1)]
    tracemalloc.start()
    try:
        num_matches = sum(
            len(batch["id"])
            for batch in neighbors._top_k_matches_in_run(queries, example_blocks, 15)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_matches == 15 * len(queries)
    assert peak_bytes < 150 * num_matches


@pytest.mark.parametrize("k", [1, 4, 30])
def test_batch_and_chunk_sizes_do_not_change_matches(monkeypatch, k):
    monkeypatch.setattr(bitmaps, "RANKED_MATCHES", 20)
    monkeypatch.setattr(ragged, "PIECE_VALUES", 7)
    queries, *example_blocks = (random_sets(50, 2, seed) for seed in range(4))
    batches = map(pa.table, neighbors._top_k_matches_in_run(queries, example_blocks, k))
    actual = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    query_rows, example_rows = (
        [(row["id"], row["label"], set(row["codes"])) for row in side.to_pylist()]
        for side in (queries, pa.concat_tables(example_blocks))
    )
    expected = brute_force_neighbours(query_rows, example_rows, k).items()
    assert actual == [
        (query_id, *match) for query_id, matches in expected for match in matches
    ]


def measure_peak_memory(func):
    """Call `func` and return its result and the peak traced memory in bytes, including NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_shared_terms_uses_less_memory_than_input_codes():
    sides = [
        ragged.Ragged.of(random_sets(60_000, size, size)["codes"]) for size in (50, 60)
    ]
    (queries, examples, num_terms), peak_bytes = measure_peak_memory(
        lambda: bitmaps._encode_shared_terms(*sides)
    )
    assert num_terms == 500 and set(queries.lengths) == set(examples.lengths) == {50}
    assert peak_bytes < sum(side.values.nbytes for side in sides)


@pytest.mark.parametrize("shared", [0, 127, 128, 129, 32_767, 32_768, 32_769])
def test_shared_term_count_does_not_overflow(shared):
    queries = [[-1, *range(shared)]]
    examples = [[*range(shared + 1)], [*range(shared // 2, shared + 1)]]
    matches = bitmaps.find_nearest_sets(
        *(ragged.Ragged.of(pa.array(s)) for s in (queries, examples)), 2
    )
    distances = 2 / (shared + 2), (shared // 2 + 2) / (shared + 2)
    assert sorted(zip(*matches)) == [
        (0, i, distance) for i, distance in enumerate(distances)
    ]


def measure_arrow_allocations(func):
    """Call `func` and return its result and the total bytes Arrow allocated during the call."""
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    return func(), pa.default_memory_pool().total_bytes_allocated() - bytes_before


def test_block_is_pruned_and_sorted_with_single_copy():
    block = random_sets(20_000, 50).sort_by([("id", "descending")])
    sorted_block, single_copy_bytes = measure_arrow_allocations(
        lambda: block.sort_by("id")
    )
    pruned_block, allocated_bytes = measure_arrow_allocations(
        lambda: neighbors.possible_neighbors(block, 15)
    )
    assert pruned_block == sorted_block
    assert allocated_bytes < 1.5 * single_copy_bytes


def test_tile_is_assembled_with_single_copy():
    block = random_sets(20_000, 50)
    struct_lists = ragged.to_lists(
        block.to_struct_array().combine_chunks(), np.ones(len(block), int)
    )
    rows = pa.table(
        {
            tiling.TILE: np.arange(len(block)) // 7_000,
            "left": struct_lists,
            "right": struct_lists,
        }
    )
    tiles, allocated_bytes = measure_arrow_allocations(
        lambda: list(tiling._swept_blocks(rows.to_batches(3_000)))
    )
    assert tiles == [
        [block.slice(offset, 7_000)] * 2 for offset in range(0, len(block), 7_000)
    ]
    assert allocated_bytes < 1.5 * rows.nbytes


def test_long_match_lists_are_not_copied_in_full():
    queries = random_sets(40_000, 20)
    example_blocks = [random_sets(500, 20, 1)]
    batches = neighbors._top_k_matches_in_run(queries, example_blocks, 30)
    num_matches, peak_bytes = measure_peak_memory(
        lambda: sum(len(batch["id"]) for batch in batches)
    )
    assert num_matches == 30 * len(queries)
    assert peak_bytes < 2 * 24 * num_matches
