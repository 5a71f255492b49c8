"""Test that lower bounds prune most exact DTW computations but never a pair within its distance limit."""

import numpy as np
import pyarrow as pa
import pytest

from termwarp.kernels import bounds, warping
from termwarp.kernels.ragged import Ragged
from termwarp.operators import series_search


def make_noisy_waves(count, seed, max_length=70):
    """Generate noisy sine waves with a common baseline, so mean and range bounds prune poorly."""
    rng = np.random.default_rng(seed)
    angle_arrays = (
        np.linspace(*rng.uniform(0, 20, 2), n)
        for n in rng.integers(1, max_length, count)
    )
    return [
        np.round(np.sin(angles) + rng.normal(0, 0.05, len(angles)), 2)
        for angles in angle_arrays
    ]


def compute_pairwise_distances(a, b):
    i, j = np.divmod(np.arange(len(a) * len(b)), len(b))
    return i, j, warping.warp_distances(a.take(i), b.take(j))


@pytest.mark.filterwarnings("ignore:overflow")
@pytest.mark.parametrize(
    "scale, level", [(1, 0), (1e-9, 0), (1, 1e12), (1e6, -5), (3e307, 0)]
)
def test_pair_at_distance_limit_is_not_pruned(monkeypatch, scale, level):
    monkeypatch.setattr(bounds, "LEVELS", 8, raising=False)
    scaled_waves = [
        (wave + idx % 5 * 0.7) * scale + level
        for idx, wave in enumerate(make_noisy_waves(60, 0, 150))
    ]
    a, b = (
        Ragged.of(pa.array([*scaled_waves[side::2], [level], [level] * 13]))
        for side in (0, 1)
    )
    i, j, exact = compute_pairwise_distances(a, b)
    lower_bounds = bounds.coarse_lower_bounds(
        bounds.SeriesSummaries(a), bounds.SeriesSummaries(b)
    )
    assert (lower_bounds.ravel() <= bounds.widen_limits(exact)).all()
    summaries = bounds.SeriesSummaries(a.take(i)), bounds.SeriesSummaries(b)
    assert (
        bounds.find_pairs_within_limits(*summaries, np.arange(len(i)), j, exact)[
            2
        ].tolist()
        == exact.tolist()
    )


def test_prunes_most_exact_dtw_for_series_with_common_baseline(monkeypatch):
    batch_sizes, k, ids = [], 3, np.arange(600)

    def spy_warp_distances(a, b, limits):
        batch_sizes.append(len(a))
        return warping.warp_distances(a, b, limits=limits)

    monkeypatch.setattr(bounds, "warp_distances", spy_warp_distances)
    queries = pa.table(
        {"digest": ids[:30], "points": make_noisy_waves(30, 1), "limit": [np.inf] * 30}
    )
    examples = pa.table(
        {"id": ids, "label": ids, "points": make_noisy_waves(len(ids), 2)}
    )
    (actual,) = series_search._find_nearest_in_tile(queries, examples, k)
    exact = compute_pairwise_distances(
        Ragged.of(queries["points"]), Ragged.of(examples["points"])
    )[2]
    expected_ids = np.argsort(exact.round(6).reshape(len(queries), -1), kind="stable")[
        :, :k
    ]
    assert actual["id"].tolist() == expected_ids.ravel().tolist()
    assert sum(batch_sizes) < 0.06 * len(exact)
