"""Test the shared query plan helpers and the physical plan properties that matter at scale."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from termwarp.operators.cleaning import REVIEW_CLEANER
from termwarp.plans import tiling
from termwarp.plans.joins import stage_with_size
from termwarp.plans.ranking import with_global_index
from termwarp.plans.staging import (
    new_scratch_path,
    get_staging_dir,
    spread,
    checkpoint_with_metrics,
)
from termwarp.plans.tiling import TILE, JoinSide, tile_buckets
from termwarp.queries import cleaning, features, profiles, series
from termwarp.sources.tables import read_table
from tests.support import get_physical_plan, collect_rows


@pytest.mark.parametrize("listed_buckets", [1_000_000, 100])
def test_skewed_key_yields_bounded_tiles_and_each_pair_exactly_once(
    spark, monkeypatch, listed_buckets
):
    monkeypatch.setattr(tiling, "BROADCAST_BUCKETS", listed_buckets)
    key_expr = "if(id % 3 = 0, -1, id div 2) AS key"
    left_df, right_df = (
        spark.range(1_200).selectExpr(f"id AS {name}", key_expr) for name in "ab"
    )
    tiles = tile_buckets(
        JoinSide(left_df, ["a"]), JoinSide(right_df, ["b"]), ["key"], block=50
    )
    for side_df in (tiles.left, tiles.right):
        assert side_df.groupBy(TILE).count().agg(F.max("count")).first()[0] <= 75
    pairs = collect_rows(tiles.join(["key"]))
    key_counts = Counter(key for _, key in collect_rows(left_df))
    assert (
        len(pairs) == len(set(pairs)) == sum(count**2 for count in key_counts.values())
    )


def test_tiling_rejects_join_key_types_that_hash_differently(spark):
    left_df = spark.range(3)
    right_df = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(TypeError):
        tile_buckets(
            JoinSide(left_df, ["id"]), JoinSide(right_df, ["id"]), ["id"], block=10
        )


def test_global_index_is_contiguous_across_partitions(spark):
    indexed_df = with_global_index(spark.range(600_000), [F.desc("id")], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.where("id + position = 599999").count() == 600_000


def test_checkpoint_metrics_are_exact_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up task failure")

    flaky_df = spark.range(200_000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id long"
    )
    checkpoint = checkpoint_with_metrics(flaky_df, total=F.sum("id"))
    assert (checkpoint.rows, checkpoint.facts["total"]) == (
        200_000,
        sum(range(200_000)),
    )
    assert checkpoint.frame.count() == 200_000


def test_size_estimate_includes_nested_strings(spark):
    df = spark.range(10).selectExpr("array(struct(repeat('é', 500) AS text)) AS nested")
    assert 10_000 < stage_with_size(df).facts["bytes"] < 11_000


def make_fake_session(master, conf, checkpoint_dirs):
    """Return a fake SparkSession that records ``setCheckpointDir`` calls in ``checkpoint_dirs``."""
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: (
            f"{checkpoint_dirs[-1]}/app" if checkpoint_dirs else None
        ),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


@pytest.mark.parametrize("earlier", [[], ["file:/elsewhere"], ["hdfs://name/shared"]])
def test_scratch_path_uses_configured_checkpoint_dir(earlier):
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://name/shared"}, earlier
    )
    assert new_scratch_path(session, "anything").startswith(
        "hdfs://name/shared/app/anything"
    )
    assert earlier.count("hdfs://name/shared") == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(make_fake_session(master, {}, []))


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(100)))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**12)))


def test_cleaning_plan_has_no_shuffle_and_one_python_eval(spark, sample):
    reviews_df = read_table(spark, sample.path, "reviews_train").selectExpr(
        "id", "review AS text"
    )
    plan = get_physical_plan(REVIEW_CLEANER.bags(reviews_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<id:bigint,review:string>" in plan


def test_label_filters_are_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(cleaning.filter_by_label(spark, sample.path))
    assert "PushedFilters: [IsNotNull(target), EqualTo(target,3)" in plan


def test_encoding_plan_has_no_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(
        features.news_term_sets(spark, sample.path)
    )


@pytest.mark.parametrize(
    "query", [profiles.publisher_top_terms, series.dtw_nearest_series]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample, query):
    plan = get_physical_plan(query(spark, sample.path))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    for forbidden in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert forbidden not in plan
