"""Inputs the job must reject, and boundary cases it must accept."""

import os

import pytest
from cartwheel.plans import cleaning, features
from cartwheel.sources import landing
from tests.golden import HEADER, PURCHASES, landing_frames


def _clean(spark, purchases):
    lines, files = landing_frames(spark, purchases)
    return cleaning.clean_transactions(landing.landed_purchases(lines, files))


def test_category_without_any_rating_fails_naming_it(spark):
    rows = [p[:10] + (None,) + p[11:] if p[4] == "Outerwear" else p for p in PURCHASES]
    with pytest.raises(cleaning.ImputationError, match="Outerwear"):
        _clean(spark, rows)


def test_equal_quartile_edges_fail(spark):
    histories = [1, 2, 2, 2, 5, 9]
    rows = [(i + 1, 30, "Male", "Coat", "Outerwear", 10 * (i + 1), "Ohio", "M", "Red", "Fall", 4.0, "No",
             "Standard", "No", "No", h, "Cash", "Weekly") for i, h in enumerate(histories)]
    rollup = features.customer_rollup(_clean(spark, rows))
    with pytest.raises(features.QuartileError, match="previous_purchases"):
        features.rfm_scores(rollup)


def test_single_customer_fails(spark):
    rollup = features.customer_rollup(_clean(spark, PURCHASES[:1]))
    with pytest.raises(features.QuartileError, match="two customers"):
        features.customer_features(rollup)


def test_bad_flags_and_nulls_are_quarantined_with_first_rule(spark):
    bad = [PURCHASES[0][:11] + ("Y",) + PURCHASES[0][12:],
           PURCHASES[1][:3] + (None,) + PURCHASES[1][4:],
           (None,) + PURCHASES[2][1:13] + ("maybe",) + PURCHASES[2][14:]]
    lines, files = landing_frames(spark, bad + PURCHASES[3:])
    landed = landing.landed_purchases(lines, files)
    reasons = {r.line_no: r.reason for r in cleaning.bad_row_quarantine(landed).collect()}
    assert reasons == {2: "subscription_status", 3: "item_purchased", 4: "customer_id"}
    counts = {r.column_name: r.violations for r in cleaning.input_violations(landed).collect()}
    assert counts["discount_applied"] == 1 and counts["customer_id"] == 1 and counts["location"] == 0


def test_missing_header_rejects_file(spark):
    lines, _ = landing_frames(spark)
    _, files = landing_frames(spark, header=HEADER.replace("Customer ID", "customer id"))
    check = landing.file_header_check(files).first()
    assert not check.accepted and check.missing == ["Customer ID"]
    assert landing.landed_purchases(lines, files).count() == 0


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
