"""Locate template patterns inside longer series with subsequence DTW."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from termwarp.kernels.ragged import Ragged
from termwarp.kernels.warping import find_best_subsequences
from termwarp.plans.joins import fits_broadcast, stage_with_size
from termwarp.plans.staging import checkpoint_with_metrics
from termwarp.plans.tiling import Scan, JoinSide, plan_tiled_cross_join

SERIES_PER_BLOCK = 512

_SUBSEQUENCE_MATCHES_SCHEMA = (
    "id bigint, template_id bigint, first_point int, last_point int, distance double"
)


def match_subsequences(series: DataFrame, templates: DataFrame) -> DataFrame:
    """For each series and template, find the contiguous subsequence closest to the whole template.

    Both inputs have ``id`` and non-empty ``points``. ``first_point`` and ``last_point`` are 1-based.
    Ties in DTW ``distance`` (to six decimals) go to the earliest end, then the shortest subsequence.
    """
    patterns = stage_with_size(templates.select("id", "points"))
    series = series.select("id", "points")
    if patterns.rows <= SERIES_PER_BLOCK and fits_broadcast(patterns.facts["bytes"]):
        tiles = Scan(patterns.frame, series, SERIES_PER_BLOCK)
    else:
        staged_series = checkpoint_with_metrics(series)
        sides = JoinSide(patterns.frame, ["id"]), JoinSide(staged_series.frame, ["id"])
        tiles = plan_tiled_cross_join(
            *sides, patterns.rows, staged_series.rows, SERIES_PER_BLOCK
        )
    return tiles.apply(
        _match_subsequences_in_tile, StructType.fromDDL(_SUBSEQUENCE_MATCHES_SCHEMA)
    )


def _match_subsequences_in_tile(
    templates: pa.Table, series: pa.Table
) -> Iterator[dict]:
    template_rows, series_rows = np.divmod(
        np.arange(len(templates) * len(series)), len(series)
    )
    starts, ends, distances = find_best_subsequences(
        Ragged.of(templates["points"]).take(template_rows),
        Ragged.of(series["points"]).take(series_rows),
    )
    yield {
        "id": series["id"].take(series_rows),
        "template_id": templates["id"].take(template_rows),
        "first_point": starts + 1,
        "last_point": ends + 1,
        "distance": distances,
    }
