"""Approximate nearest neighbours of term sets via an LSH forest (Bawa, Condie and Ganesan, 2005).

Standard banding only matches sets that agree on every value in a band, which often yields too few
candidates. Sorting by a band's values instead places each set next to those with the longest common
prefix, however short. One range sort per band therefore gives every query a fixed number of
candidates and avoids bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.minhash import minhash_signature
from termwarp.kernels.bitmaps import top_k_matches
from termwarp.kernels.candidates import pair_distances
from termwarp.kernels.ragged import Ragged, offsets, factorize_jointly

BANDS, BAND_SIZE = 3, 8


def find_forest_matches(queries: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """Return ``digest``, ``distance``, ``id`` and ``label`` of up to k examples per query and band.

    Matches are the nearest among the k examples on either side of the query in sort order.
    Distances are exact, so the k-th smallest is an upper bound on the distance to the true k-th
    neighbour. Both inputs must have non-empty ``codes``.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_example = np.asarray(batch["digest"].is_null())
            query_batch, example_batch = batch.filter(~is_example), batch.filter(
                is_example
            )
            positions = offsets(is_example)[:-1][~is_example]
            starts, ends = (
                np.clip(positions + delta, 0, len(example_batch)) for delta in (-k, k)
            )
            query_groups = Ragged(
                np.arange(len(query_batch)),
                np.arange(len(query_batch)),
                np.ones_like(positions),
            )
            candidate_windows = Ragged(
                np.arange(len(example_batch)), starts, ends - starts
            )
            term_sets = factorize_jointly(
                Ragged.of(query_batch["codes"]), Ragged.of(example_batch["codes"])
            )
            query_idx, example_idx, distances = top_k_matches(
                pair_distances(*term_sets, query_groups, candidate_windows), k
            )
            matches = {
                "digest": query_batch["digest"].take(query_idx),
                "distance": distances,
            }
            yield pa.record_batch(
                matches
                | {
                    name: example_batch[name].take(example_idx)
                    for name in ("id", "label")
                }
            )

    combined = queries.select("digest", "codes").unionByName(
        examples.select("id", "label", "codes"), allowMissingColumns=True
    )
    signature = minhash_signature(
        F.col("codes").cast("array<string>"), BANDS * BAND_SIZE
    )
    bands = F.array(
        *(
            F.slice("signature", 1 + band * BAND_SIZE, BAND_SIZE)
            for band in range(BANDS)
        )
    )
    schema = combined.select(
        "digest", F.lit(0.0).alias("distance"), "id", "label"
    ).schema
    return (
        combined.withColumn("signature", signature)
        .select(*combined.columns, F.posexplode(bands).alias("band", "values"))
        .orderBy("band", "values", F.xxhash64("codes"))
        .drop("band", "values")
        .mapInArrow(score_batches, schema)
    )
