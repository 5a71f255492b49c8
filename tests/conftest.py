"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from termwarp.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.plain.folder import ReferenceDataset
from tests.support import TABLE_SCHEMAS, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start from another directory so that workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("termwarp-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """The standard tables, small enough to verify in full against the pure-Python reference."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder with sf0.01", pytest.ExitCode.USAGE_ERROR
        )
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def untrained(awkward, tmp_path_factory):
    """The edge-case dataset with empty training and template tables."""
    data_dir = tmp_path_factory.mktemp("untrained")
    for name in TABLE_SCHEMAS:
        rows = [] if name.endswith(("_train", "_templates")) else awkward.rows(name)
        write_table(data_dir / f"{name}.parquet", name, [row.values() for row in rows])
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
