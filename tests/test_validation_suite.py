"""The whole validation report equals its parts run on their own."""

import os

from cartwheel import jobs


def test_suite_repeats_each_report(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    suite = jobs.validation_suite(spark, folder).collect()
    by_check = {}
    for r in suite:
        by_check.setdefault(r.check, {})[r.item] = r.value
    counts = {r.tbl: str(r["count"]) for r in jobs.table_row_counts(spark, folder).collect()}
    assert by_check["row_count"] == counts
    audit = jobs.fact_null_audit(spark, folder).first().asDict()
    assert by_check["fact_null_audit"] == {k: None if v is None else str(v) for k, v in audit.items()}
    revenue = jobs.revenue_summary(spark, folder).first().asDict()
    assert by_check["revenue_summary"] == {k: None if v is None else str(v) for k, v in revenue.items()}
    products = {r.category: str(r.products) for r in jobs.products_per_category(spark, folder).collect()}
    assert by_check["products_per_category"] == products
    segments = jobs.segment_distribution(spark, folder).collect()
    assert len(by_check["segment_distribution"]) == len(segments)
    assert sorted(int(v) for v in by_check["segment_distribution"].values()) == sorted(r.n for r in segments)
