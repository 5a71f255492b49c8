"""Tests that jobs restarted after a mid-run failure neither lose nor duplicate rows."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from termwarp.sources import store
from termwarp.sources.tables import table_path
from termwarp.streaming import counts, series
from tests.support import assert_rows_equal, write_table


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@pytest.fixture
def stop_at(monkeypatch):
    """Make the n-th upcoming commit fail, before or just after its commit marker is written."""
    write_marker = store.write_json

    def inject_failure(commit_number, after_marker=False):
        countdown = iter(range(commit_number - 1, -(10**6), -1))

        def write_or_fail(*args):
            should_fail = next(countdown) == 0
            if after_marker or not should_fail:
                write_marker(*args)
            if should_fail:
                raise InjectedFailure

        monkeypatch.setattr(store, "write_json", write_or_fail)

    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 2)
    return inject_failure


@pytest.fixture
def with_stops(stop_at):
    """Run a stream to completion, failing once mid-batch and once just after a batch commits."""

    def run_with_restarts(start_query):
        for commit_number, after_marker in ((1, False), (2, True)):
            stop_at(commit_number, after_marker)
            with pytest.raises(StreamingQueryException):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restarts


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def stop_words(awkward):
    return table_path(awkward.path, "stop_words")


def test_compaction_does_not_lose_or_duplicate_partitions(spark, stop_at, output):
    table = store.PartitionedTable(spark, output, "id bigint")
    table.compact()
    for batch_id in range(11):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        if batch_id in (1, 9):
            stop_at(1)
            with pytest.raises(InjectedFailure):
                table.compact()
            assert table.read().count() == batch_id + 1
            table.compact()
            table.compact()
    table.add(0, spark.range(100))
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(11)])
    assert len(table.read().inputFiles()) == 2
    assert_rows_equal(
        table.read(with_part=True),
        [(batch_id, str(batch_id)) for batch_id in range(11)],
    )
