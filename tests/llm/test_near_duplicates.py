"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from termwarp.llm import near_duplicates
from termwarp.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from termwarp.plans import joins
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_rows_equal


def reference_groups(texts_by_id, shingle_size, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) rows by comparing all pairs of texts."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingle_sets = {
        doc_id: {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {()}
        for doc_id, words in zip(texts_by_id, map(words_of, texts_by_id.values()))
    }
    components = {doc_id: {doc_id} for doc_id in texts_by_id}
    degrees = dict.fromkeys(texts_by_id, 0)
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and min(len(left), len(right)) * denominator >= numerator * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if overlap * denominator >= numerator * (len(left) + len(right) - overlap):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                if components[a] is not components[b]:
                    merged = components[a] | components[b]
                    components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts_by_id
    ]


def _build_corpus():
    chain_words = [f"step{i}" for i in range(400)]
    shared_prefix = generate_text("shared", 60, vocabulary=5000)
    return [
        *EDGE_CASE_TEXTS * 2,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 200),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -5)),
        *(apply_random_edits(generate_text("hot", 120), i, i % 5) for i in range(150)),
        *(f"{shared_prefix} {generate_text(i, i // 2)}" for i in range(60)),
        *(generate_text(i, 9, vocabulary=2) for i in range(40)),
        *(" ".join("abcdefghijklmnopqrstuvwxyz"[:size]) for size in (23, 20, 16)),
    ]


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.5)])
def test_clusters_and_link_counts_match_brute_force(spark, width, threshold):
    texts = _build_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts), width, threshold)
    assert_rows_equal(
        clusters_df.drop("n_rows"),
        reference_groups(dict(enumerate(texts)), width, threshold),
    )


def test_large_data_plan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 25)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 9000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = _build_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_rows_equal(
        clusters_df.drop("n_rows"), reference_groups(dict(enumerate(texts)), 5, 0.8)
    )


def test_skipping_link_counts_gives_same_components_with_fewer_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 8)
    original_join_tiles = near_duplicates._join_tiles
    tile_visits = []

    def join_tiles_spy(selected_df, routed_df, threshold):
        tile_visits.append(routed_df.groupBy().sum("meets").first()[0])
        return original_join_tiles(selected_df, routed_df, threshold)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    base_text = generate_text("hot", 200, vocabulary=5000)
    outliers = [
        f"{base_text} {generate_text(i // 2, 45 + i // 2 % 6)} end{i}"
        for i in range(24)
    ]
    texts = [*(apply_random_edits(base_text, i, 1) for i in range(400)), *outliers]
    clusters_df = cluster_near_duplicates(documents(spark, texts), count_links=False)
    expected = reference_groups(dict(enumerate(texts)), 5, 0.8)
    assert_rows_equal(clusters_df.drop("n_rows"), [row[:3] for row in expected])
    assert (
        len(tile_visits) == 2
        and 0 < tile_visits[1]
        and sum(tile_visits) < len(texts) ** 2 / 8 / 2
    )


def test_rows_with_skewed_duplicate_id_collapse_to_one_document(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    rows = [
        (i if i % 3 else 0, generate_text(i, 30, vocabulary=5000)) for i in range(300)
    ]
    rows.append((300, max(text for doc_id, text in rows if doc_id == 0)))
    clusters_df = cluster_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    expected = reference_groups(dict(sorted(rows)), 5, 0.8)
    assert_rows_equal(clusters_df, [(*row, 1 if row[0] else 100) for row in expected])


def test_texts_without_shared_shingles_form_singleton_clusters(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, ["one text", "another text", None])
    )
    assert_rows_equal(clusters_df, [(0, 1, 0, 0, 1), (1, 1, 1, 0, 1), (2, 0, 2, 0, 1)])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text, "en", "a"),
        (-3, apply_random_edits(text, 0, 1), None, None),
        *[(5, "only once", "de", "b")] * 3,
        (None, "nameless", "en", "a"),
        (8, None, "en", "a"),
        (9, None, "en", "a"),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select(docs.columns[:4]), [rows[1], rows[2], *rows[-2:]]
    )
