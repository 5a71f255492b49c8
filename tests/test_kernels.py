"""Test the task kernels against pure-Python reference implementations on generated input."""

import csv
import io
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwarp.kernels import bitmaps, candidates, corridors, overlap, warping
from termwarp.kernels.bounds import (
    SeriesSummaries,
    coarse_lower_bounds,
    find_pairs_within_limits,
    widen_limits,
)
from termwarp.kernels.linking import merge_components
from termwarp.kernels.point_costs import point_costs
from termwarp.kernels.porter import stem_word
from termwarp.kernels.quoting import LineChunk
from termwarp.kernels.ragged import Ragged
from termwarp.kernels.term_pairs import TermPairSignatures
from tests.plain import series, sets, text

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
numbers = st.one_of(st.integers(-3, 3).map(float), st.floats(-1e6, 1e6))
points = st.lists(numbers, min_size=1, max_size=40)
pairs = st.lists(st.tuples(points, points), min_size=1, max_size=6)
term_sets = st.lists(
    st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=60
)
stemmer_suffixes = [
    rule.split(":")[0]
    for rule in f"{text.STEP_2_RULES} {text.STEP_3_RULES} {text.STEP_4_RULES}".split()
]
stemmer_suffixes += ["s", "y", "e", "ed", "ing"]


def ragged(lists, kind=pa.float64()):
    return Ragged.of(pa.array([list(values) for values in lists], pa.list_(kind)))


def unzip_to_ragged(batch):
    return map(ragged, zip(*batch))


def nearest(queries, examples, k):
    neighbors = [[] for _ in queries]
    intersections = overlap.IntersectionCounts(
        ragged(queries, pa.int32()), ragged(examples, pa.int32()), k
    )
    for strip in intersections.strips():
        for row, column, distance in zip(*intersections.nearest(*strip, pad=True)):
            neighbors[row].append((distance, column, None))
    return neighbors


def reference_nearest(queries, examples, k):
    indexed_examples = [(idx, None, terms) for idx, terms in enumerate(examples)]
    return [sets.nearest(query, indexed_examples, k) for query in queries]


@pytest.mark.parametrize(
    "example",
    "caresses/caress ponies/poni cats/cat feed/feed agreed/agre motoring/motor sing/sing "
    "conflated/conflat hopping/hop falling/fall filing/file happy/happi sky/sky relational/relat "
    "conformabli/conform generalizations/gener oscillators/oscil adoption/adopt controll/control "
    "roll/roll was/wa is/is archaeology/archaeologi".split(),
)
def test_known_stems(example):
    word, stem = example.split("/")
    assert stem_word(word) == stem


@settings(deterministic_settings, max_examples=1500)
@given(st.text("aeyblstwzé1", max_size=6), st.lists(st.sampled_from(stemmer_suffixes)))
def test_stemmer_matches_reference(root, suffixes):
    word = root + "".join(suffixes[:3])
    assert stem_word(word) == text.stem(word)


@deterministic_settings
@given(term_sets, term_sets, st.integers(1, 5))
def test_nearest_sets_match_reference(queries, examples, k):
    assert nearest(queries, examples, k) == reference_nearest(queries, examples, k)


def check_bitmap_search(queries, examples, k, limits):
    actual = bitmaps.find_nearest_sets(
        *(ragged(s, pa.int32()) for s in (queries, examples)), k, limits
    )
    reference = enumerate(reference_nearest(queries, examples, k))
    expected = [
        (row, idx, d)
        for row, neighbors in reference
        for d, idx, _ in neighbors
        if d <= limits[row]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@deterministic_settings
@given(term_sets, term_sets, st.integers(1, 5), st.sampled_from([1, 60, 1 << 23]))
def test_bitmap_search_returns_nearest_sets_within_distance_limits(
    queries, examples, k, max_words
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bitmaps, "BITMAP_WORDS", max_words)
        patch.setattr(bitmaps, "STRIP_WORDS", max(max_words, 30))
        check_bitmap_search(
            queries, examples, k, np.resize([1, 0, 1 / 3, 0.6, 1], len(queries))
        )


def test_bitmap_search_handles_full_words_and_counts_exceeding_one_byte():
    rng = np.random.default_rng(0)
    random_sets = [
        frozenset(rng.integers(0, 900, size).tolist())
        for size in [1, 5, 30, 4_000] * 300
    ]
    check_bitmap_search([*random_sets[:30], {-1}], random_sets[20:], 2, np.ones(31))


@deterministic_settings
@given(term_sets, term_sets, st.sampled_from([(1, 20), (1, 3), (3, 5), (4, 5), (1, 1)]))
def test_similar_sets_share_signature_with_valid_overlap_bound(left, right, threshold):
    def compute_overlap_bounds(signature_fn, input_sets):
        overlap_bounds = [{} for _ in input_sets]
        for row, signature, num_missing in zip(
            *signature_fn(ragged(map(sorted, input_sets), pa.int32()))
        ):
            overlap_bounds[row][signature] = len(input_sets[row]) - num_missing
        return list(zip(input_sets, overlap_bounds))

    scheme = TermPairSignatures(*threshold)
    stored = compute_overlap_bounds(scheme.of_stored, right)
    for a, a_bounds in compute_overlap_bounds(scheme.of_probing, left):
        for b, b_bounds in stored:
            if len(a & b) * scheme.whole >= len(a | b) * scheme.part:
                assert max(
                    min(a_bounds[key], b_bounds.get(key, 0)) for key in a_bounds
                ) >= len(a & b)


@settings(deterministic_settings, max_examples=500)
@given(st.text('"",a\r\n', max_size=30), st.booleans())
def test_record_boundaries_match_csv_reader(content, starts_quoted):
    def parse_csv(csv_text):
        return [
            record for record in csv.reader(io.StringIO(csv_text, newline="")) if record
        ]

    lines = LineChunk(pa.array(content.split("\n")))
    opening_quote = '"' * starts_quoted
    first, *rest = (
        lines.pieces(~lines.quoted_breaks(starts_quoted)).cast("string").to_pylist()
    )
    actual = [
        parse_csv(fragment) for fragment in (opening_quote + first, *rest) if fragment
    ]
    assert actual == [[record] for record in parse_csv(f"{opening_quote}{content}\n")]


def test_possible_neighbors_keeps_k_lowest_ids_of_duplicate_sets():
    codes = [[1], [0, 1], [1], [-1], [1], [0]]
    examples = pa.table(
        {"id": [9, 8, 7, 6, 5, 4], "codes": pa.array(codes, pa.list_(pa.int32()))}
    )
    assert overlap.possible_neighbors(examples, 2)["id"].to_pylist() == [4, 5, 6, 7, 8]


def test_nearest_sets_when_intersection_size_exceeds_counter_capacity(monkeypatch):
    monkeypatch.setattr(overlap, "STRIP_CELLS", 1_000)
    rng = np.random.default_rng(0)
    random_sets = [
        frozenset(rng.integers(0, 900, size).tolist()) for size in [1, 5, 4_000] * 70
    ]
    assert nearest(random_sets[:30], random_sets[20:], 3) == reference_nearest(
        random_sets[:30], random_sets[20:], 3
    )


@pytest.mark.parametrize(
    "a, b, distance",
    [
        ([1, 2, 3], [1, 1, 2, 2, 3], 0),
        ([1, 2, 3], [2, 3, 4], 2),
        ([0], [1, 2, 3], 6),
        ([0, 0], [3, 4], 7),
        ([-1.5, 0.5], [0.5], 2),
        ([], [], 0),
        ([], [1], math.inf),
    ],
)
def test_known_dtw_distances_in_both_directions(a, b, distance):
    assert (
        warping.warp_distances(ragged([a, b]), ragged([b, a])).tolist()
        == [distance] * 2
    )


@deterministic_settings
@given(pairs, st.integers(0, 4))
def test_dtw_distances_match_reference_with_and_without_band(batch, extra_radius):
    radii = np.array([abs(len(a) - len(b)) + extra_radius for a, b in batch])
    assert warping.warp_distances(*unzip_to_ragged(batch)).tolist() == [
        series.distance(*p) for p in batch
    ]
    expected_banded = [
        series.distance(*pair, radius) for pair, radius in zip(batch, radii)
    ]
    assert (
        warping.warp_distances(*unzip_to_ragged(batch), radii).tolist()
        == expected_banded
    )


@deterministic_settings
@given(pairs, st.sampled_from([1, 1 << 23]))
def test_dtw_paths_match_reference_regardless_of_memory_limit(batch, max_cells):
    expected = [
        (idx, i - 1, j - 1)
        for idx, pair in enumerate(batch)
        for i, j in series.path(*pair)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warping, "TRACE_CELLS", max_cells)
        assert list(zip(*warping.dtw_paths(*unzip_to_ragged(batch)))) == expected


@deterministic_settings
@given(pairs, st.integers(1, 3))
def test_approximate_dtw_is_finite_upper_bound(batch, radius):
    a, b = unzip_to_ragged(batch)
    estimates = corridors.approximate_dtw_distances(a, b, radius)
    assert (
        np.isfinite(estimates).all()
        and (estimates >= warping.warp_distances(a, b)).all()
    )
    assert not corridors.approximate_dtw_distances(a, a, radius).any()


@deterministic_settings
@given(term_sets, term_sets, st.integers(1, 5), st.sampled_from([0, 12, 10**6]))
def test_nearest_candidates_in_small_and_large_buckets(
    queries, examples, k, bulk_pairs
):
    def get_buckets(codes):
        return [min(codes), 100 + sum(codes) % 4, 200 + max(codes)]

    def make_table(rows):
        return pa.table(
            {"codes": [*map(sorted, rows)], "buckets": [*map(get_buckets, rows)]}
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(candidates, "BULK_PAIRS", bulk_pairs)
        patch.setattr(candidates, "BITMAP_EXAMPLES", 5)
        patch.setattr(candidates, "STRIP_CELLS", 40)
        patch.setattr(candidates, "CODES_PER_STEP", 5)
        actual = candidates.nearest_candidates(
            make_table(queries), make_table(examples), k
        )
    expected = []
    for row, query in enumerate(queries):
        query_buckets = set(get_buckets(query))
        matches = [
            (idx, 0, terms)
            for idx, terms in enumerate(examples)
            if query_buckets.intersection(get_buckets(terms))
        ]
        expected += [
            (row, idx, distance) for distance, idx, _ in sets.nearest(query, matches, k)
        ]
    assert list(zip(*actual)) == expected


@deterministic_settings
@given(term_sets, term_sets, st.integers(1, 4))
def test_filter_keeps_only_rows_with_shared_bucket(left, right, batch_size):
    def make_table(rows):
        padded_table = pa.table(
            {"id": range(-1, len(rows)), "buckets": [[-1], *map(sorted, rows)]}
        )
        return pa.Table.from_batches(padded_table[1:].to_batches(batch_size))

    matched_ids = candidates.filter_by_shared_bucket(
        make_table(left), make_table(right)
    )["id"].to_pylist()
    assert matched_ids == [
        idx for idx, buckets in enumerate(left) if buckets & set().union(*right)
    ]
    assert not candidates.filter_by_shared_bucket(make_table(left), make_table([{-2}]))


@deterministic_settings
@given(pairs)
def test_approximate_dtw_is_exact_when_window_covers_cost_matrix(batch):
    a, b = unzip_to_ragged(batch)
    assert (
        corridors.approximate_dtw_distances(a, b, 40) == warping.warp_distances(a, b)
    ).all()
    unbatched = [
        corridors.approximate_dtw_distances(*unzip_to_ragged([pair]), 2)[0]
        for pair in batch
    ]
    assert corridors.approximate_dtw_distances(a, b, 2).tolist() == unbatched


@deterministic_settings
@given(pairs, st.sampled_from([0, 1e12]), st.sampled_from([1e-9, 1.0]))
def test_point_costs_match_full_cost_matrix(batch, offset, tolerance):
    batch = [(np.add(x, offset), np.add(y, offset)) for x, y in batch]
    cost_rows = [np.abs(point - y) for x, y in batch for point in x]
    nearest_indices, min_costs, mean_costs, max_costs = point_costs(
        *unzip_to_ragged(batch), tolerance
    )
    assert nearest_indices.tolist() == [
        (row <= row.min() + tolerance).argmax() for row in cost_rows
    ]
    assert (min_costs.tolist(), max_costs.tolist()) == (
        list(map(min, cost_rows)),
        list(map(max, cost_rows)),
    )
    assert mean_costs == pytest.approx([row.mean() for row in cost_rows], rel=1e-12)


@deterministic_settings
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(-2, 2), min_size=1, max_size=9)] * 2),
        min_size=1,
    )
)
def test_best_subsequence_breaks_ties_by_earliest_end_then_latest_start(batch):
    starts, ends, distances = warping.find_best_subsequences(*unzip_to_ragged(batch))
    assert list(zip(starts + 1, ends + 1, distances)) == [
        series.find_best_subsequence(*pair) for pair in batch
    ]


def test_approximate_dtw_is_within_five_percent_for_long_series():
    rng = np.random.default_rng(1)
    a, b = (
        ragged(rng.normal(size=n).cumsum() for n in rng.integers(400, 2_000, 6))
        for _ in "ab"
    )
    assert (
        corridors.approximate_dtw_distances(a, b, 64)
        <= 1.05 * warping.warp_distances(a, b)
    ).all()


@deterministic_settings
@given(points, points, st.data())
def test_block_edges_match_full_cost_matrix(a, b, data):
    matrix = np.array(series.table(a, b))
    i, j = (data.draw(st.integers(0, len(values) - 1)) for values in (a, b))
    bottom, right = warping.compute_block_edges(
        np.array(a[i:]), np.array(b[j:]), matrix[i, j:], matrix[i:, j]
    )
    assert (bottom == matrix[-1, j:]).all() and (right == matrix[i:, -1]).all()


@deterministic_settings
@given(pairs, st.sampled_from([0, 1e15]))
def test_lower_bounds_do_not_prune_pairs_at_distance_limit(batch, offset):
    a, b = unzip_to_ragged([(np.add(x, offset), np.add(y, offset)) for x, y in batch])
    exact = warping.warp_distances(a, b)
    indices = np.arange(len(batch))
    assert (
        coarse_lower_bounds(SeriesSummaries(a), SeriesSummaries(b)).diagonal()
        <= widen_limits(exact)
    ).all()
    assert (
        find_pairs_within_limits(
            SeriesSummaries(a), SeriesSummaries(b), indices, indices, exact
        )[2].tolist()
        == exact.tolist()
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_connected_components_match_reference(edges):
    roots = merge_components(np.arange(30), *np.array(edges).T)
    assert roots.tolist() == [
        min(component) for component in series.groups(range(30), edges).values()
    ]
