"""De-duplication of landed lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import cleaning
from cartwheel.schemas import LINE_SCHEMA
from cartwheel.sources import landing


@pytest.fixture()
def lines(spark):
    """Lines 2 to 401 of one file, delivered twice; the ages of the second delivery are higher by 100."""
    deliveries = spark.createDataFrame([("a.csv", 2, dt.datetime(2025, 1, 2), 100), ("a.csv", 1, dt.datetime(2025, 1, 1), 0)],
                                       "file_name string, delivery_id long, received_at timestamp, more long")
    rows = spark.range(2, 402).select(F.col("id").alias("line_no"))
    rows = rows.crossJoin(deliveries).withColumn("age", F.col("line_no") % 50 + F.col("more"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA if f.name not in rows.columns]
    return rows.select("*", *missing)


def test_tasks_hold_a_bounded_number_of_lines(monkeypatch, lines):
    monkeypatch.setattr(landing, "LINES_PER_TASK", 50)
    monkeypatch.setattr(landing, "BLOCK_LINES", 10)
    first = landing.earliest_copies(lines)
    sizes = first.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 400 and len(sizes) > 8
    assert {(r.line_no, r.age) for r in first.collect()} == {(n, n % 50) for n in range(2, 402)}


def test_age_groups_of_first_deliveries(monkeypatch, lines):
    monkeypatch.setattr(landing, "LINES_PER_TASK", 50)
    monkeypatch.setattr(landing, "BLOCK_LINES", 10)
    assert {r.age for r in cleaning.age_groups(landing.earliest_copies(lines)).collect()} == set(range(50))
