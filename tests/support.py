"""Shared test helpers."""

import math
import uuid
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwarp.sources.tables import SCHEMAS

EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double"
)
TABLE_SCHEMAS = {**SCHEMAS, "events": EVENTS_SCHEMA}


def collect_rows(df):
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value if not isinstance(item, float)]
    return (False, 0) if value is None else (True, value)


def _values_match(got, expected):
    if isinstance(got, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(got) == len(expected) and all(map(_values_match, got, expected))
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_rows_equal(got, expected):
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    got = sorted(got if isinstance(got, list) else collect_rows(got), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert _values_match(
            got_row, expected_row
        ), f"got {got_row}, expected {expected_row}"
    assert len(got) == len(expected)


def write_table(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the named table."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_bytes(spark):
    """Yield a list that is filled on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stage_bytes += [
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    ]
