"""Large similarity joins shuffle each set only a few times and match a brute-force join."""

import random

import pyarrow as pa
import pytest

from termwarp.kernels import ragged, similar_sets
from termwarp.kernels.term_pairs import TermPairSignatures
from termwarp.operators import set_join
from termwarp.plans import joins, tiling
from tests.operators.test_pruning import make_sets_df
from tests.support import assert_rows_equal, shuffled_bytes


def make_similar_sets(rng, sizes, vocab_size):
    """Return four rows per size, each holding most of the terms of one random base set."""
    base_sets = [rng.sample(range(vocab_size), size) for size in sizes]
    subsets = [
        rng.sample(base, rng.randint(len(base) // 2 + 1, len(base)))
        for base in base_sets * 4
    ]
    return [(i, 0, frozenset(codes)) for i, codes in enumerate(subsets)]


def reference_join(left, right, numerator, denominator):
    pairs = [
        (i, j, len(a & b), len(a | b)) for i, _, a in left for j, _, b in right if a & b
    ]
    return [row for row in pairs if row[2] * denominator >= row[3] * numerator]


@pytest.mark.parametrize("part, whole", [(3, 5), (1, 4), (9, 10), (1, 1)])
def test_signature_index_finds_each_similar_pair_once(monkeypatch, part, whole):
    monkeypatch.setattr(ragged, "PIECE_VALUES", 900)
    monkeypatch.setattr(similar_sets, "CANDIDATES_PER_STEP", 300)
    rng = random.Random(part)
    raw_rows = make_similar_sets(rng, range(1, 25), 40) + make_similar_sets(
        rng, [130, 160, 200, 2_500, 3_500], 9_000
    )
    rows = [(i, *row[1:]) for i, row in enumerate(raw_rows)]
    sets = ragged.Ragged.of(pa.array([sorted(codes) for *_, codes in rows]))
    batches = similar_sets.SignatureIndex(
        sets, TermPairSignatures(part, whole)
    ).similar(sets)
    expected = [row[:3] for row in reference_join(rows, rows, part, whole)]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_large_join_does_not_shuffle_signatures(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(set_join, "SWEPT_BYTES", (100_000, 50_000), raising=False)
    monkeypatch.setattr(tiling, "cores", lambda df: 2)
    rows = make_similar_sets(random.Random(0), [60] * 300, 2_000)
    shared_rows = [(-1, 0, frozenset()), (-2, 0, rows[0][2]), (-3, 0, rows[0][2])]
    left = rows[:600] + shared_rows
    right = rows[600:] + shared_rows
    with shuffled_bytes(spark) as shuffle_sizes:
        result_df = set_join.find_similar_pairs(
            make_sets_df(spark, left), make_sets_df(spark, right), 0.6
        )
        assert_rows_equal(result_df, reference_join(left, right, 3, 5))
    assert sum(shuffle_sizes) < 20 * sum(len(codes) for *_, codes in rows)
    assert_rows_equal(
        set_join.find_similar_pairs(
            make_sets_df(spark, left), make_sets_df(spark, shared_rows[:1]), 0.6
        ),
        [],
    )
