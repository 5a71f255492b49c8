"""Test SimHash clustering against reference Python fingerprints and an all-pairs comparison."""

import numpy as np
import pytest
import xxhash

from termwarp.kernels.linking import merge_components
from termwarp.llm import simhash
from termwarp.llm.kernels import vantage_tree
from termwarp.llm.kernels.vantage_tree import VantageTree
from termwarp.operators import components
from termwarp.plans import joins
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_rows_equal, collect_rows


def reference_fingerprint(text, shingle_size):
    words = words_of(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, count in enumerate(bits.sum(axis=0))
        if 2 * count > len(hashes)
    )


def _find_pairs_within_radius(points, radius):
    return np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)


def plain_groups(rows, shingle_size, radius):
    """Return (doc_id, unsigned fingerprint, minimum ID in its component) for each (doc_id, text) row."""
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in rows]
    left, right = _find_pairs_within_radius(np.array(fingerprints, np.uint64), radius)
    labels = np.array([doc_id for doc_id, _ in rows])
    while (labels[left] > labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return [
        (doc_id, fp, label)
        for (doc_id, _), fp, label in zip(rows, fingerprints, labels.tolist())
    ]


def _points(count, seed=0):
    """Generate distinct fingerprints: a third each uniform, densely clustered, and chained by up to 6 bit flips."""
    rng = np.random.default_rng(seed)

    def random_flip_masks(num_bits, max_flips):
        bit_masks = 1 << rng.integers(num_bits, size=(count // 3, max_flips)).astype(
            np.uint64
        )
        return np.bitwise_or.reduce(
            bit_masks * (rng.random(bit_masks.shape) < 0.7), axis=1
        )

    uniform_points = rng.integers(1 << 64, size=count // 3, dtype=np.uint64)
    chains = np.bitwise_xor.accumulate(random_flip_masks(64, 6))
    return np.unique(
        np.concatenate(
            [uniform_points, uniform_points[0] ^ random_flip_masks(24, 8), chains]
        )
    )


@pytest.mark.parametrize(
    "radius, leaf_size", [(0, 8), (1, 1), (4, 1), (4, 20), (9, 5), (4, 5000)]
)
def test_vantage_tree_finds_all_pairs_within_radius(radius, leaf_size, monkeypatch):
    monkeypatch.setattr(vantage_tree, "STEP_QUERIES", 500)
    points = _points(1500)
    batches = VantageTree.of(points, leaf_size).pairs(
        points, np.zeros_like(points), radius
    )
    pairs = {frozenset(pair) for batch in batches for pair in zip(*batch)}
    assert pairs == set(map(frozenset, zip(*_find_pairs_within_radius(points, radius))))


def test_fraction_of_leaves_visited_decreases_with_tree_size():
    visited_fractions = []
    for count in (1 << 12, 1 << 18):
        points = np.unique(
            np.random.default_rng(0).integers(1 << 64, size=count, dtype=np.uint64)
        )
        tree, queries = VantageTree.of(points, 8), points[:: count >> 8]
        leaf_visits = sum(
            len(rows) for rows, *_ in tree.reach(queries, np.zeros_like(queries), 4)
        )
        visited_fractions.append(
            leaf_visits / len(queries) / np.count_nonzero(tree.inner == 0)
        )
    assert (
        visited_fractions[1] < visited_fractions[0] / 4 and visited_fractions[1] < 0.01
    )


@pytest.mark.parametrize("shard_size", [64, 10_000])
def test_sharded_spanning_links_give_same_components_as_brute_force(
    spark, monkeypatch, shard_size
):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(simhash, "LEAST_SHARD_SIZE", shard_size)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 8)
    monkeypatch.setattr(simhash, "STEP_SIZE", 200)
    points = _points(1500)
    fingerprints_df = spark.createDataFrame(
        points.view(np.int64).tolist(), "bigint"
    ).toDF("fingerprint")
    links = (
        np.array(
            collect_rows(simhash.find_spanning_links(fingerprints_df.coalesce(2), 4))
        )
        .view(np.uint64)
        .T
    )
    nodes = np.arange(len(points))
    pairs = _find_pairs_within_radius(points, 4)
    actual = merge_components(nodes, *np.searchsorted(points, links))
    assert np.array_equal(actual, merge_components(nodes, *pairs))
    assert links.shape[1] < len(pairs[0]) / 2


@pytest.mark.parametrize("width, radius, limit", [(4, 4, 1 << 20), (5, 3, 3)])
def test_clusters_match_brute_force(spark, monkeypatch, width, radius, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "LOOKUP_BLOCK", 10 * limit)
    monkeypatch.setattr(components, "FINAL_LINKS", 10 * limit)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A\tb  c\nd e f",
        *[generate_text("hot", 30)] * 45,
    ]
    texts += [
        apply_random_edits(generate_text(i % 5, 600), i, i % 4) for i in range(80)
    ]
    rows = [(-i if i % 3 else i, text) for i, text in enumerate(texts)]
    rows += [rows[4], (rows[60][0], "another text with that id")]
    docs = table(
        spark,
        [(*row, None, None) for row in [*rows, (None, "nameless")]],
        DOCUMENTS_SCHEMA,
    )
    actual = collect_rows(simhash.cluster_by_simhash(docs, width, radius))
    expected = plain_groups(rows, width, radius)
    assert len({row[2] for row in expected}) < 0.7 * len({row[1] for row in expected})
    assert_rows_equal(
        [(doc_id, fp % (1 << 64), component_id) for doc_id, fp, component_id in actual],
        expected,
    )
