"""Approximate statistics for populations too large for exact answers.

`percentile_approx` keeps a bounded sketch per group whatever the data size, and
`approx_count_distinct` a HyperLogLog++ sketch; both merge partial results map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import normalize_text
from cartwheel.plans.features import QUARTILE_MEASURES

# Sketch accuracy: relative rank error about 1 / ACCURACY (0.1% here, inside a 1% bound).
ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch (1%, inside a 5% bound).
DISTINCT_RSD = 0.01


def approx_quartile_edges(rollup: DataFrame) -> DataFrame:
    """Per measure: n, exact min and max, and sketch-based q1..q3 (each an actual value)."""
    stacked = rollup.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in QUARTILE_MEASURES])).alias("m")).select("m.*")
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75], ACCURACY)
    agg = stacked.groupBy("measure").agg(
        F.count("value").alias("n"), F.min("value").alias("q0"), qs.alias("_q"),
        F.max("value").alias("q4"))
    return agg.select("measure", "n", "q0", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                      F.col("_q")[2].alias("q3"), "q4")


def approx_customer_count(clean_rows: DataFrame) -> DataFrame:
    """Estimated distinct customers and the exact number of clean rows."""
    return clean_rows.agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("customers"),
                          F.count(F.lit(1)).alias("rows"))


def approx_category_medians(clean: DataFrame) -> DataFrame:
    """Sketch-based median rating per normalised category with at least one rating."""
    cats = clean.select(normalize_text("category").alias("category"), "review_rating") \
        .where(F.col("review_rating").isNotNull())
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("rated_lines"),
        F.percentile_approx("review_rating", 0.5, ACCURACY).alias("median_rating"))
