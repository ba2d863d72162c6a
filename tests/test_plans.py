"""Physical plans: no Python in the hot path, pruning reaches the scan, rankings distribute."""

import os

import pytest

from cartwheel import jobs
from cartwheel.plans import cleaning, features
from cartwheel.sources import landing
from tests.golden import landing_frames

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["clean_transactions", "customer_features", "fact_transactions",
                                  "revenue_by_region", "constraint_violations"])
def test_no_python_in_plans(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_audit_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.redelivery_audit(spark, folder))
    scans = [line for line in plan.splitlines() if "purchase_lines" in line and "ReadSchema" in line]
    assert scans and all("review_rating" not in s and "customer_id" not in s for s in scans)


def _customer_windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line and "customer_id" in line]


def test_rankings_use_no_global_window(spark, folder):
    rollup = jobs.customer_rollup(spark, folder)
    assert not _customer_windows(_plan(features.rfm_scores(rollup)))


def test_lookup_reports_read_only_their_column(spark, folder):
    plan = _plan(jobs.age_group(spark, folder))
    scans = [line for line in plan.splitlines() if "purchase_lines" in line and "ReadSchema" in line]
    assert scans and all("store_note" not in s and "gender" not in s and "age:bigint" in s for s in scans)


def test_stored_columns_equal_those_of_whole_rows(spark):
    landed = landing.landed_purchases(*landing_frames(spark))
    columns = [*features.ROLLUP_COLUMNS, "category", "season"]
    some = cleaning.stored_transactions(landed, columns)
    assert some.columns == columns
    assert sorted(map(str, some.collect())) == sorted(map(str, cleaning.stored_transactions(landed).select(*columns).collect()))
