"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Typical size of a Parquet row group, which cannot be split across tasks.
PARTITION_BYTES = 128 << 20


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder, which lasts until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{normpath(urlparse(configured_dir).path)}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="termwarp-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame, with the row count and metrics observed while writing it."""

    frame: DataFrame
    rows: int
    facts: Mapping[str, Any]

    def spread(self, key: str = "id") -> DataFrame:
        """Return the DataFrame with at least one partition per core, however small it is."""
        if self.frame.rdd.getNumPartitions() >= cores(self.frame):
            return self.frame
        return self.frame.repartition(cores(self.frame), key)


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame to truncate its lineage, computing ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    checkpointed_df = checkpoint(
        frame.observe(observation, F.expr("count(*) AS rows"), *metric_cols)
    )
    return CheckpointedFrame(checkpointed_df, observation.get["rows"], observation.get)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the staging directory."""
    get_staging_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame unless it is a deterministic selection from a checkpoint or files."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    is_materialized = plan.nodeName() in ("LogicalRDD", "LogicalRelation")
    return frame if is_deterministic and is_materialized else checkpoint(frame)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cores(frame: DataFrame) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster runs at once."""
    return frame.sparkSession.sparkContext.defaultParallelism


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate. Use it to size partitions, not as an upper bound."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(frame: DataFrame, key: str = "id", task_bytes: int = 1) -> DataFrame:
    """Repartition an input that may have fewer row groups than cores. Others are not shuffled.

    ``task_bytes`` is the minimum input size per task.
    """
    size_bytes = estimate_size_bytes(frame)
    if size_bytes >= cores(frame) * PARTITION_BYTES:
        return frame
    return frame.repartition(min(cores(frame), max(size_bytes // task_bytes, 1)), key)


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so that predicate pushdown does not re-evaluate it."""
    return F.explode(F.array(column))
