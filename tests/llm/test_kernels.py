"""Tests for the executor-side kernels against pure-Python reference implementations."""

from bisect import bisect_left
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwarp.llm.kernels.count_tree import CountTree, IntersectionCounter
from termwarp.llm.kernels.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from termwarp.llm.kernels.elias_fano import (
    EliasFano,
    TrieLevel,
    longest_prefix_values,
    read_levels,
    lexicographic_order,
    write_levels,
)
from termwarp.llm.kernels.lists import group_by_shard, flat
from termwarp.llm.kernels.pruned_graph import PrunedGraph
from termwarp.llm.kernels.words import (
    hash_lowercase_words,
    hashed_shingle_sets,
    slice_batches,
)
from termwarp.llm.task_files import open_memory_mapped, published
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    words_of,
)

fast_settings = settings(max_examples=60, deadline=None)
text_lists = st.lists(st.text("aAbé \n\t\x00\u00a0", max_size=40), max_size=6)


@fast_settings
@given(text_lists)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_lowercase_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.flat().tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len(set(sum(expected, [])))


@fast_settings
@given(text_lists, st.integers(1, 5))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed_sets = hashed_shingle_sets(
        hash_lowercase_words(pa.array(texts, pa.string())), width
    )
    reference_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in map(words_of, texts)
    ]
    for i, j in product(range(len(texts)), repeat=2):
        intersection = np.intersect1d(
            hashed_sets.row(i), hashed_sets.row(j), assume_unique=True
        )
        assert len(intersection) == len(reference_sets[i] & reference_sets[j])


def test_slice_batches_preserves_all_rows():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS[1:]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], 1000))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch


@fast_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 3, 256, 70_000]), st.integers(-(2**63), 2**63 - 1)
        )
    )
)
def test_group_by_shard_preserves_values_and_order(records):
    shards, values = np.array(records, np.int64).reshape(-1, 2).T
    grouped = group_by_shard(7, shards, value=values)
    assert grouped.to_pylist() == [
        {"block": 7, "shard": shard, "value": values[shards == shard].tolist()}
        for shard in sorted(set(shards))
    ]
    assert np.array_equal(
        flat(grouped, "value")[0], values[np.argsort(shards, kind="stable")]
    )


@fast_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1),
    st.integers(0, 2**46),
)
def test_elias_fano_access_and_successor_match_sorted_list(values, extra_target):
    values.sort()
    sequence = EliasFano.of(np.array(values))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [extra_target, 0, *values, *(value + 1 for value in values)]
    indices, is_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, value) for value in targets]
    assert is_match.tolist() == [value in values for value in targets]


def test_elias_fano_size_is_near_information_theoretic_bound():
    sequence = EliasFano.of(
        np.sort(np.random.default_rng(0).integers(0, 1 << 24, 1 << 14))
    )
    assert 8 * (sequence.high.nbytes + sequence.low.bits.nbytes) / (1 << 14) < 10 + 2.1


def test_memory_mapped_trie_supports_zero_copy_lookup(tmp_path):
    levels = [
        TrieLevel.of(np.array([0, 2]), np.array([0, 9]), np.array([-1, -2])),
        TrieLevel.of(np.array([0, 2, 3]), np.array([0, 4, 0]), np.array([10, 20, 30])),
    ]
    with published(f"{tmp_path}/a b/trie") as sink:
        write_levels(levels, sink)
    allocated_before = pa.total_allocated_bytes()
    with open_memory_mapped(f"file:{tmp_path}/a b/trie") as source:
        loaded_levels = read_levels(source)
        assert pa.total_allocated_bytes() <= allocated_before
        paths = np.array([[0, 0], [0, 4], [0, 5], [9, 0], [9, 4], [3, 0], [99, 0]]).T
        assert longest_prefix_values(loaded_levels, paths, 77).tolist() == [
            10,
            20,
            -1,
            30,
            -2,
            77,
            77,
        ]


def test_lexicographic_order_handles_large_values_without_overflow():
    rows = np.random.default_rng(0).choice([0, 5, 2**40], (3, 200))
    assert rows.T[lexicographic_order(rows)].tolist() == sorted(rows.T.tolist())


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    texts = [
        apply_random_edits(generate_text(i // 3, 40 + i // 3 * 5), i, i % 3)
        for i in range(150)
    ]
    shingle_sets = hashed_shingle_sets(hash_lowercase_words(pa.array(texts)), 3)
    reference_sets = [
        set(shingle_sets.row(row).tolist()) for row in range(len(shingle_sets))
    ]
    tree = CountTree.of(shingle_sets, np.arange(len(shingle_sets)))
    left, right = map(np.concatenate, zip(*tree.join(tree, Fraction(4, 5))))
    candidate_pairs = list(map(frozenset, zip(left.tolist(), right.tolist())))
    similar_pairs = {
        frozenset((a, b))
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 5 * len(reference_sets[a] & reference_sets[b])
        >= 4 * len(reference_sets[a] | reference_sets[b])
    }
    assert similar_pairs and similar_pairs <= set(candidate_pairs)
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 2 * len(similar_pairs)
    overlaps = IntersectionCounter(shingle_sets).between(left, right)
    assert overlaps.tolist() == [
        len(reference_sets[a] & reference_sets[b]) for a, b in zip(left, right)
    ]


@fast_settings
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_cutting_stock_patterns_meet_demand_exactly(histogram):
    packed_counts = Counter()
    for pattern, num_bins in solve_cutting_stock(histogram, 40).items():
        assert 0 < sum(pattern) <= 40
        for length in pattern:
            packed_counts[length] += num_bins
    assert packed_counts == histogram


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for these items.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(solve_lp_relaxation(histogram, 100).values()) == pytest.approx(9000)
    assert sum(solve_cutting_stock(histogram, 100).values()) == 9000


@pytest.mark.parametrize("seed", range(20))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(range(5, 20), 3, False)
    demand = rng.integers(10**4, 10**5, 3)
    patterns = [counts for counts in np.ndindex(5, 5, 5) if 0 < lengths @ counts <= 24]
    bases = np.array(list(combinations(patterns, 3))).transpose(0, 2, 1)
    basic_solutions = np.linalg.solve(bases[np.abs(np.linalg.det(bases)) > 0.5], demand)
    optimum = basic_solutions[basic_solutions.min(axis=1) > -1e-9].sum(axis=1).min()
    solution = solve_lp_relaxation(dict(zip(lengths.tolist(), demand.tolist())), 24)
    assert sum(solution.values()) == pytest.approx(optimum, rel=3e-4)


def test_pruning_keeps_edges_between_tight_clusters():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16)).repeat(30, 0) + rng.normal(0, 0.02, (1200, 16))
    points = rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    graph = PrunedGraph.build(points.astype(np.float32), degree=16, beam=48, alpha=1.2)
    for node, edges in enumerate(graph.edges):
        assert node not in edges and len(set(edges[edges >= 0])) == np.sum(edges >= 0)
    nearest, visited = graph.search(graph.points[:200], beam=64)
    assert np.mean(nearest[:, 0] == np.arange(200)) >= 0.95
    assert (visited >= 0).sum(axis=1).mean() < len(points) / 10
