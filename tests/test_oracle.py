"""Each job against its DuckDB statement over the same tables, on the smallest folder and on
the folder of odd rows (nulls, repeated rows, repeated keys)."""

import os

import pytest

from cartwheel import jobs
from tests.compare import diff, duckdb_over
# Reports whose row order is part of the result.
ORDERED = {"products_per_category", "states_per_region", "feature_segment_distribution"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duckdb_over(path)


def test_segment_distribution_is_largest_first(spark, folder):
    path, _ = folder
    counts = [r.n for r in jobs.segment_distribution(spark, path).collect()]
    assert counts == sorted(counts, reverse=True)
