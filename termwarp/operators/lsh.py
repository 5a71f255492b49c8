"""Locality-sensitive hashing of term sets: indexing, candidate generation and similarity joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.functions.minhash import Banding, minhash_signature
from termwarp.operators.neighbors import DEFAULT_NUM_NEIGHBORS
from termwarp.operators.set_join import (
    SetPairs,
    SimilarityThreshold,
    similarity,
    with_sketch,
)
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.staging import checkpoint

MAX_COUNTED_BANDS = 8
# Maximum size in 64-bit words of the broadcast bitmap of query buckets, regardless of query count.
FILTER_WORDS = 1 << 20


def with_buckets(sets: DataFrame, banding: Banding) -> DataFrame:
    """Replace each set's ``terms`` with its ``buckets``, one per band."""
    signatures = sets.withColumn(
        "buckets", minhash_signature("terms", banding.length)
    ).drop("terms")
    return signatures.withColumn("buckets", banding.buckets("buckets"))


def build_band_table(indexed_sets: DataFrame) -> DataFrame:
    """Return one row per set and ``band``, with its hex-encoded ``bucket``."""
    entries = indexed_sets.select(
        "*", F.posexplode_outer("buckets").alias("band", "bucket")
    )
    return entries.withColumn("bucket", F.hex("bucket")).drop("buckets", "codes")


def bucket_size_histogram(band_table: DataFrame) -> DataFrame:
    """Count the ``buckets`` in a band table by ``band`` and ``bucket_size``."""
    bucket_sizes = band_table.groupBy("band", "bucket").agg(
        F.count("*").alias("bucket_size")
    )
    return bucket_sizes.groupBy("band", "bucket_size").agg(
        F.count("*").alias("buckets")
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.withColumn("key", F.explode("buckets")).drop("buckets")


def candidate_pairs(queries: DataFrame, examples: DataFrame) -> DataFrame:
    """Return pairs sharing a bucket, with the count of shared ``bands`` and exact ``similarity``."""
    set_pairs = SetPairs(queries, examples, ["codes", "buckets"])
    collisions = set_pairs.sharing_a_key(_explode_buckets).groupBy(
        "left_id", "right_id"
    )
    pairs = set_pairs.with_overlap(
        collisions.agg(F.count("*").cast("int").alias("bands"))
    )
    return set_pairs.expand(pairs, "bands", similarity().alias("similarity"))


def count_candidates(
    queries: DataFrame,
    examples: DataFrame,
    banding: Banding,
    k: int = DEFAULT_NUM_NEIGHBORS,
) -> DataFrame:
    """Count ``candidates`` and ``equal_sets`` per query, flagging those with k or more candidates."""
    if banding.bands <= MAX_COUNTED_BANDS:
        counts = _count_by_band_subsets(queries, examples, banding)
    else:
        counts = _count_by_join(queries, examples)
    return counts.withColumn("used_lsh", F.col("candidates") >= k)


def _count_by_band_subsets(
    queries: DataFrame, examples: DataFrame, banding: Banding
) -> DataFrame:
    """Count candidates without generating pairs, so cost stays linear even for skewed buckets.

    For each subset of bands, an aggregation counts the examples that match a query in all of them.
    Inclusion-exclusion then gives the number that match in at least one band. Examples are
    prefiltered to the subsets whose buckets may also occur among the queries.
    """
    subset_keys = (
        " ^ ".join(
            f"buckets[{band}]" for band in range(banding.bands) if subset >> band & 1
        )
        for subset in range(1, 2**banding.bands)
    )
    # A key's index is the bitmask of its band subset. The spare index 0 holds the term set's hash.
    keys_sql = f"array(xxhash64(codes), {', '.join(subset_keys)})"
    query_keys = stage_with_size(
        queries.selectExpr("id", f"posexplode({keys_sql}) AS (subset, key)")
    )
    size_bytes = query_keys.facts["bytes"]
    if fits_broadcast(size_bytes):
        example_keys = examples.selectExpr(f"explode({keys_sql}) AS key")
        example_keys = example_keys.join(
            F.broadcast(query_keys.frame.select("key")), "key", "left_semi"
        )
    else:
        example_keys = (
            _with_query_band_mask(examples, queries, banding.bands)
            .where("asked_bands != 0")
            .selectExpr("asked_bands", f"posexplode({keys_sql}) AS (subset, key)")
            .where("subset & asked_bands = subset")
        )
    signed_count = F.expr(
        "if(subset = 0, 0, if(bit_count(subset) % 2 = 1, count, -count))"
    )
    return (
        lookup(
            query_keys.frame,
            example_keys.groupBy("key").count(),
            ["key"],
            "left",
            size_bytes,
        )
        .groupBy("id")
        .agg(
            total(signed_count).alias("candidates"),
            total(F.expr("if(subset = 0, count, 0)")).alias("equal_sets"),
        )
    )


def _with_query_band_mask(
    examples: DataFrame, queries: DataFrame, num_bands: int
) -> DataFrame:
    """Add ``asked_bands``, a bitmask of the bands in which a query may share the example's bucket.

    There are no false negatives. False positives occur when two buckets hash to the same bit.
    """

    def bitmap_position_sql(bucket_sql: str) -> tuple[str, str]:
        return (
            f"pmod(shiftright({bucket_sql}, 6), {FILTER_WORDS})",
            f"int({bucket_sql} & 63)",
        )

    word_sql, bit_sql = bitmap_position_sql("bucket")
    query_buckets = queries.select(F.explode("buckets").alias("bucket"))
    bitmap = checkpoint(
        query_buckets.groupBy(F.expr(word_sql)).agg(
            F.expr(f"bit_or(shiftleft(1L, {bit_sql}))")
        )
    )
    masked_examples = examples.withColumn("asked_bands", F.lit(0))
    for band in range(num_bands):
        word_sql, bit_sql = bitmap_position_sql(f"buckets[{band}]")
        updated_mask = F.expr(
            f"asked_bands + shiftleft(coalesce(getbit(bits, {bit_sql}), 0), {band})"
        )
        masked_examples = (
            masked_examples.withColumn("word", F.expr(word_sql))
            .join(F.broadcast(bitmap.toDF("word", "bits")), "word", "left")
            .withColumn("asked_bands", updated_mask)
            .drop("word", "bits")
        )
    return masked_examples


def _count_by_join(queries: DataFrame, examples: DataFrame) -> DataFrame:
    """Join the deduplicated sets and sum their ``copies``. Used when band subsets are too many."""
    set_pairs = SetPairs(queries, examples, ["codes", "buckets"])
    candidates = (
        set_pairs.sharing_a_key(_explode_buckets)
        .select("left_id", "right_id")
        .distinct()
    )
    query_sets = set_pairs.left.distinct.frame.selectExpr("id AS left_id", "digest")
    example_sets = set_pairs.right.distinct.frame.selectExpr(
        "id AS right_id", "digest AS other", "copies"
    )
    counts = (
        lookup(lookup(candidates, example_sets, ["right_id"]), query_sets, ["left_id"])
        .groupBy("digest")
        .agg(
            total("copies").alias("candidates"),
            total(F.expr("if(digest = other, copies, 0)")).alias("equal_sets"),
        )
    )
    return (
        set_pairs.left.attach(counts).select("id", "candidates", "equal_sets").fillna(0)
    )


def find_similar_candidates(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs of non-empty sets whose exact ``similarity`` is at least ``threshold``.

    There are no false positives; recall depends on the banding (see ``Banding.for_recall``).
    """
    min_similarity = SimilarityThreshold.of(threshold)
    has_terms = F.size("codes") > 0
    set_pairs = SetPairs(
        left.where(has_terms), right.where(has_terms), ["codes", "buckets"]
    )
    collisions = set_pairs.sharing_a_key(lambda df: _explode_buckets(with_sketch(df)))
    candidates = (
        collisions.where(min_similarity.sketches_allow())
        .select("left_id", "right_id")
        .distinct()
    )
    pairs = set_pairs.with_overlap(candidates)
    return set_pairs.expand(
        pairs.where(min_similarity.is_reached()), similarity().alias("similarity")
    )
