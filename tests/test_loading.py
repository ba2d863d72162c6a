"""Loads: checked writes, idempotent reruns, approximate statistics within their bounds."""

import os

import numpy as np
import pytest

from cartwheel import jobs
from cartwheel.plans import cleaning, features


def _tables(spark, out):
    names = ["raw/transactions", "raw/quarantine"] + [f"analytics/{t}" for t in [
        "dim_customer", "dim_product", "dim_location", "dim_season", "fact_transactions", "customer_features"]]
    return {n: sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, n)).collect()) for n in names}


def test_catalog_roundtrip_keeps_rows_and_types(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    back = jobs.warehouse_roundtrip(spark, src)
    built = jobs.customer_features(spark, src)
    assert back.schema.simpleString() == built.schema.simpleString()
    rows = sorted(back.collect())
    assert rows == sorted(built.collect())
    again = jobs.warehouse_roundtrip(spark, src)
    assert sorted(again.collect()) == rows


def test_raw_snapshot_replaces_content(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    a = jobs.raw_snapshot(spark, src).count()
    b = jobs.raw_snapshot(spark, src).count()
    assert a == b == jobs.landed_lines(spark, src).count()


def test_approximations_stay_within_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    rollup = jobs.customer_rollup(spark, src)
    approx = {r.measure: r for r in jobs.approx_quartile_edges(spark, src).collect()}
    for measure in ["previous_purchases", "total_spend"]:
        values = np.sort(np.array([r[measure] for r in rollup.select(measure).collect()], dtype=float))
        n = len(values)
        assert approx[measure].q0 == values[0] and approx[measure].q4 == values[-1]
        for p, q in [(0.25, approx[measure].q1), (0.5, approx[measure].q2), (0.75, approx[measure].q3)]:
            ranks = np.nonzero(values == q)[0] + 1
            assert np.any(np.abs(ranks - p * n) <= 0.01 * n + 1), (measure, p)
    count = jobs.approx_customer_count(spark, src).first()
    exact = jobs.clean_transactions(spark, src)
    assert abs(count.customers - exact.select("customer_id").distinct().count()) <= 0.05 * count.customers
    assert count.rows == exact.count()
    medians = {r.category: r for r in jobs.approx_category_medians(spark, src).collect()}
    exact_lines = cleaning.clean_lines(jobs.landed_lines(spark, src))
    from cartwheel.functions import normalize_text
    by_cat = {}
    for r in exact_lines.select(normalize_text("category").alias("c"), "review_rating").collect():
        if r.review_rating is not None:
            by_cat.setdefault(r.c, []).append(r.review_rating)
    for cat, vals in by_cat.items():
        vals = np.sort(vals)
        m = len(vals)
        assert medians[cat].rated_lines == m
        ranks = np.nonzero(vals == medians[cat].median_rating)[0] + 1
        assert np.any(np.abs(ranks - m / 2) <= 0.01 * m + 1), cat
