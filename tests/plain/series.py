"""Reference implementations of series parsing and dynamic time warping (DTW)."""

import json
import math

import numpy as np


def parse(text):
    try:
        points = json.loads(text, parse_int=float)
    except (TypeError, ValueError):
        return None
    if isinstance(points, list) and all(
        type(x) is float and math.isfinite(x) for x in points
    ):
        return points
    return None


def table(a, b, radius=math.inf):
    costs = [[math.inf] * (len(b) + 1) for _ in range(len(a) + 1)]
    costs[0][0] = 0.0
    for i, x in enumerate(a, 1):
        prev_row, row = costs[i - 1], costs[i]
        for j, y in enumerate(b, 1):
            if abs(i - j) <= radius:
                row[j] = abs(x - y) + min(prev_row[j], row[j - 1], prev_row[j - 1])
    return costs


def distance(a, b, radius=math.inf):
    return None if a is None or b is None else table(a, b, radius)[-1][-1]


def distances(a, others):
    """Return the DTW distance from ``a`` to each of ``others``, vectorizing the recurrence in ``table``."""
    result = np.empty(len(others))
    lengths = np.array([len(other) for other in others])
    for length_bucket in {int(n).bit_length() for n in lengths}:
        indices = [
            i for i, n in enumerate(lengths) if int(n).bit_length() == length_bucket
        ]
        b = np.array([np.resize(others[i], lengths[indices].max()) for i in indices])
        row = np.cumsum(np.abs(b - a[0]), axis=1)
        for x in a[1:]:
            costs = np.abs(b - x)
            prefix_sums = np.cumsum(costs, axis=1)
            row[:, 1:] = np.minimum(row[:, 1:], row[:, :-1])
            row = prefix_sums + np.minimum.accumulate(row + costs - prefix_sums, axis=1)
        result[indices] = row[np.arange(len(indices)), lengths[indices] - 1]
    return result


def path(a, b):
    costs = table(a, b)
    reversed_path = [(len(a), len(b))]
    while reversed_path[-1] != (1, 1):
        i, j = reversed_path[-1]
        predecessors = (i - 1, j - 1), (i - 1, j), (i, j - 1)
        reversed_path.append(
            min(predecessors, key=lambda cell: round(costs[cell[0]][cell[1]], 6))
        )
    return reversed_path[::-1]


def find_best_subsequence(template, points):
    """Return (start, end, distance) of the closest subsequence, with 1-based inclusive positions."""
    spans = [
        (start, end) for end in range(1, len(points) + 1) for start in range(end, 0, -1)
    ]
    dtw_distances = distances(
        template, [points[start - 1 : end] for start, end in spans]
    )
    best = dtw_distances.round(6).argmin()
    return *spans[best], dtw_distances[best]


def find_subsequence_matches(points, width):
    """Return (start, match start, distance, is motif, is anomaly) for each window with a match."""
    windows = [points[i : i + width] for i in range(len(points) - width + 1)]
    rows = []
    for start, window in enumerate(windows):
        if candidates := [i for i in range(len(windows)) if abs(i - start) >= width]:
            dtw_distances = distances(window, [windows[i] for i in candidates])
            best = dtw_distances.round(6).argmin()
            rows.append((start + 1, candidates[best] + 1, dtw_distances[best]))
    rounded = np.round([row[2] for row in rows], 6)
    return [
        (*row, i == rounded.argmin(), i == rounded.argmax())
        for i, row in enumerate(rows)
    ]


def standardize(points):
    if min(points) == max(points):
        return [0.0] * len(points)
    return ((np.array(points) - np.mean(points)) / np.std(points)).tolist()


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
