"""Reports over changed input, repeated loads and values worked out by hand."""

from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.functions.text import normalize_text
from cartwheel.plans import validation

FACT = "purchase_amount_usd int, review_rating double, customer_sk long, product_sk long, location_sk long, season_sk long"


def test_new_deliveries_count_within_one_session(spark, data_dir, scratch_dir):
    for table in ("purchase_lines", "delivered_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert jobs.landed_lines(spark, scratch_dir).count() == 0
    for table in ("purchase_lines", "delivered_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")
    assert jobs.landed_lines(spark, scratch_dir).count() == jobs.landed_lines(spark, f"{data_dir}/sf0.001").count() > 0


def test_null_audit_and_revenue_by_hand(spark):
    fact = spark.createDataFrame([(5, 3.0, 1, 1, None, 1), (None, None, 1, None, None, 1), (6, 4.0, None, 2, 1, 2)], FACT)
    audit = validation.fact_null_audit(fact).first()
    assert tuple(audit) == (3, 1, 1, 1, 1, 2, 0)
    large = spark.range(2_000_001).select(F.when(F.col("id") < 10_000, 1).otherwise(0).alias("purchase_amount_usd"))
    assert str(validation.revenue_summary(large).first().avg_order_value) == "0.00"
    assert str(validation.revenue_summary(fact).first().avg_order_value) == "5.50"


def test_normalizing_twice_changes_nothing(spark):
    df = spark.createDataFrame([("ßab",), ("men's bi-weekly XL",)], "v string").select(normalize_text("v").alias("v"))
    once = [r.v for r in df.collect()]
    assert once == [r.v for r in df.select(normalize_text("v").alias("v")).collect()] == ["Ssab", "Men'S Bi-Weekly Xl"]
