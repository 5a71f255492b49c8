"""Parquet storage with atomic commits, so that interrupted jobs can resume.

Each write goes to a new ``run=<id>`` directory and becomes visible only once its commit marker is
written. Nothing is overwritten or deleted, so readers always see complete results, and uncommitted
output from interrupted runs is ignored. Each location supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwarp.sources.files import fingerprint, glob, read_json, write_json

COMMIT_MARKER = "_COMMITTED"
CHANGES_PER_SNAPSHOT = 16


def find_committed_run(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the committed run under ``path``, or None if there is none."""
    markers = glob(spark, f"{path}/run=*/{COMMIT_MARKER}")
    return markers[0].removesuffix(f"/{COMMIT_MARKER}") if markers else None


def commit_run(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    made_from: dict | None = None,
) -> str:
    """Return the committed run directory under ``path``, calling ``write`` to create it if needed.

    Raises ``FileExistsError`` if an existing run's manifest does not match ``made_from``
    (see :func:`build_manifest`).
    """
    run_dir = find_committed_run(spark, path)
    if run_dir is None:
        run_dir = f"{path}/run={_generate_run_id()}"
        write(run_dir)
        write_json(spark, f"{run_dir}/{COMMIT_MARKER}", made_from or {})
        return find_committed_run(spark, path)
    stored_manifest = (
        read_json(spark, f"{run_dir}/{COMMIT_MARKER}") if made_from else {}
    )
    if mismatched_keys := [
        key for key in made_from or {} if stored_manifest.get(key) != made_from[key]
    ]:
        raise FileExistsError(
            f"{path} holds a result with other {mismatched_keys}; choose a new path"
        )
    return run_dir


def build_manifest(
    spark: SparkSession, kind: str, inputs: Sequence[str | None], **settings
) -> dict:
    """Build a manifest recording a result's kind, input file fingerprints and settings."""
    fingerprints = [path and fingerprint(spark, path) for path in inputs]
    return {"kind": kind, "inputs": fingerprints, **settings}


def _generate_run_id() -> str:
    return f"r{uuid.uuid4().hex}"


@dataclass(frozen=True)
class PartitionedTable:
    """A table of named partitions, such as micro-batches or months, each written exactly once."""

    spark: SparkSession
    path: str
    schema: str
    part_column: str = "batch"

    def parts(self) -> dict[str, str]:
        """Return the run directory of each committed partition, keyed by partition name."""
        markers = glob(
            self.spark, f"{self.path}/{self.part_column}=*/run=*/{COMMIT_MARKER}"
        )
        run_dirs = [
            marker.removesuffix(f"/{COMMIT_MARKER}") for marker in reversed(markers)
        ]
        return {
            run_dir.split("/")[-2].partition("=")[2]: run_dir for run_dir in run_dirs
        }

    def add(self, name: str | int, rows: DataFrame) -> None:
        """Write one partition, unless it is already committed."""
        columns = StructType.fromDDL(self.schema).names
        commit_run(
            self.spark, self._part_path(name), rows.select(*columns).write.parquet
        )

    def add_all(self, names: Collection[str], rows: DataFrame) -> None:
        """Write several uncommitted partitions in one job; ``rows`` must include ``part_column``."""
        run_id = _generate_run_id()
        writer = rows.withColumn("run", F.lit(run_id)).write.partitionBy(
            self.part_column, "run"
        )
        writer.mode("append").parquet(self.path)
        for name in names:
            write_json(
                self.spark, f"{self._part_path(name)}/run={run_id}/{COMMIT_MARKER}", {}
            )

    def read(
        self, names: Collection[str] | None = None, with_part: bool = False
    ) -> DataFrame:
        """Read the named partitions, or all committed partitions by default."""
        if names is not None:
            run_dirs = [
                find_committed_run(self.spark, self._part_path(name)) for name in names
            ]
            return self._scan(run_dirs, with_part)
        return (
            self._scan(list(self.parts().values()), True)
            if with_part
            else self._whole()[1]
        )

    def compact(self, order: Sequence[str] = ()) -> None:
        """Write a compacted copy of the committed partitions for full-table reads to use.

        The original partitions are left unchanged, and new ones may be added concurrently.
        """
        names, df = self._whole()
        df = df.orderBy(*order) if order else df.hint("rebalance")
        path = f"{self.path}/compacted/{len(names):012d}"
        commit_run(self.spark, path, df.write.parquet, {"parts": names})

    def _whole(self) -> tuple[list[str], DataFrame]:
        """Return all partition names and their rows, using the latest compacted copy where possible."""
        markers = glob(self.spark, f"{self.path}/compacted/*/run=*/{COMMIT_MARKER}")
        compacted_names = (
            set(read_json(self.spark, markers[-1])["parts"]) if markers else set()
        )
        partitions = self.parts()
        df = self._scan(
            [
                run_dir
                for name, run_dir in partitions.items()
                if name not in compacted_names
            ]
        )
        if markers:
            compacted_dir = markers[-1].removesuffix(f"/{COMMIT_MARKER}")
            df = self.spark.read.schema(self.schema).parquet(compacted_dir).union(df)
        return sorted(partitions), df

    def _scan(self, run_dirs: Sequence[str], with_part: bool = False) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, {self.part_column} string")
        if run_dirs:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*run_dirs)
            )
        else:
            df = self.spark.createDataFrame([], schema).limit(0)
        return df.select(schema.names if with_part else schema.names[:-1])

    def _part_path(self, name: str | int) -> str:
        return f"{self.path}/{self.part_column}={name}"


class MergeOnReadTable:
    """A table stored as a snapshot plus a versioned change log, merged at read time.

    Writing a change does not rewrite existing data. ``merge(snapshot, changes)`` returns the
    current rows, which are saved as a new snapshot every ``CHANGES_PER_SNAPSHOT`` changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self._changes = PartitionedTable(spark, f"{path}/changes", schema, "version")
        self._snapshots = PartitionedTable(
            spark, f"{path}/snapshots", schema, "version"
        )
        self._merge = merge
        self._written: tuple[list[str], list[str]] | None = None

    def version(self) -> int | None:
        """Return the latest change or snapshot version, or None for a new table."""
        return max(
            map(int, [*self._changes.parts(), *self._snapshots.parts()]), default=None
        )

    def add_snapshot(self, version: int, rows: DataFrame) -> None:
        """Write a full snapshot of the table as of ``version``."""
        self._snapshots.add(version, rows)
        self._written = None

    def add_change(self, version: int, rows: DataFrame) -> None:
        """Append one change to the log. An already committed version is left unchanged.

        The log is listed only on the first call; the single writer then tracks it in memory.
        """
        self._changes.add(version, rows)
        snapshot, changes = self._written or self._current_parts()
        if version > max(map(int, snapshot), default=-1):
            changes = sorted({*changes, str(version)}, key=int)
        if len(changes) >= CHANGES_PER_SNAPSHOT:
            self._snapshots.add(changes[-1], self._merged(snapshot, changes))
            snapshot, changes = changes[-1:], []
        self._written = snapshot, changes

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all subsequent changes."""
        return self._merged(*self._current_parts())

    def _merged(self, snapshot: list[str], changes: list[str]) -> DataFrame:
        return self._merge(self._snapshots.read(snapshot), self._changes.read(changes))

    def _current_parts(self) -> tuple[list[str], list[str]]:
        snapshot = sorted(self._snapshots.parts(), key=int)[-1:]
        snapshot_version = int(snapshot[0]) if snapshot else -1
        changes = sorted(self._changes.parts(), key=int)
        return snapshot, [name for name in changes if int(name) > snapshot_version]
