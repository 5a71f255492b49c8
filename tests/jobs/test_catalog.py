"""Tests for running catalog queries by name."""

import pytest
from termwarp.queries.catalog import find_queries, run_query
from tests.support import assert_rows_equal


def test_run_query_does_not_overwrite_existing_output(spark, awkward, tmp_path):
    output_path = str(tmp_path / "distances")
    run_query(spark, "score_series_pairs", awkward.path, output_path)
    with pytest.raises(FileExistsError):
        run_query(spark, "parse_series", awkward.path, output_path)
    assert_rows_equal(spark.read.parquet(output_path), awkward.distances.items())


def test_unknown_query_name_suggests_close_matches(spark, tmp_path):
    with pytest.raises(ValueError, match="dtw_banded"):
        run_query(spark, "dtw_bands", str(tmp_path), str(tmp_path / "out"))
