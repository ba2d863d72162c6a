"""Post-load validation of a stored warehouse: counts, null audit, revenue, cardinalities,
segment distribution, declared key rules and orphan fact rows.

Stored tables come from a store without enforced constraints, so every rule is checked as a
count that a report (or a failing load) can act on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import checks

# Fact foreign keys and the dimension table each one points into.
FACT_KEYS: list[tuple[str, str]] = [
    ("customer_sk", "dim_customer"), ("product_sk", "dim_product"),
    ("location_sk", "dim_location"), ("season_sk", "dim_season"),
]
ROW_COUNT_ORDER = ["raw.transactions", "dim_customer", "dim_product", "dim_location", "dim_season",
                   "fact_transactions", "customer_features"]


def table_row_counts(raw: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, count) for the raw table and the six warehouse tables, as one labelled union."""
    parts = [raw.agg(F.count(F.lit(1)).alias("count")).select(F.lit("raw.transactions").alias("tbl"), "count")]
    for name in ROW_COUNT_ORDER[1:]:
        parts.append(warehouse[name].agg(F.count(F.lit(1)).alias("count"))
                     .select(F.lit(name).alias("tbl"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_sum(c: str) -> F.Column:
    """Rows where `c` is null, as a sum: null (not 0) over an empty table."""
    return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long")


def fact_null_audit(fact: DataFrame) -> DataFrame:
    """One row: total rows, null amounts and ratings, and null keys per dimension."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _null_sum("purchase_amount_usd").alias("null_amount"),
        _null_sum("review_rating").alias("null_rating"),
        _null_sum("customer_sk").alias("unmatched_customers"),
        _null_sum("product_sk").alias("unmatched_products"),
        _null_sum("location_sk").alias("unmatched_locations"),
        _null_sum("season_sk").alias("unmatched_seasons"))


def _with_orphan_flags(fact: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows with one boolean per key: true when the key is set and no dimension row has it."""
    out = fact
    for key, dim in FACT_KEYS:
        out = checks.flag_missing_references(out, key, warehouse[dim], key, f"_orphan_{key}")
    return out


def unresolved_keys(fact: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Four rows (key_column, null_keys, orphan_keys): fact rows with a null or dangling key.

    Orphans of all four keys are counted in one pass over the fact, reduced to one row per
    key value before the anti-join, never row by row.
    """
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k, _ in FACT_KEYS]).first()
    orphans = checks.missing_reference_counts(fact, [(k, warehouse[dim], k) for k, dim in FACT_KEYS])
    null_rows = fact.sparkSession.createDataFrame([(k, nulls[k]) for k, _ in FACT_KEYS],
                                                  "key_column string, null_keys bigint")
    return null_rows.join(orphans, "key_column").select(
        "key_column", "null_keys", F.col("n").alias("orphan_keys"))


def orphan_fact_rows(fact: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows holding at least one key that no dimension row carries, with a flag per key."""
    flagged = _with_orphan_flags(fact.select("transaction_sk", *[k for k, _ in FACT_KEYS]), warehouse)
    names = {"customer_sk": "customer_orphan", "product_sk": "product_orphan",
             "location_sk": "location_orphan", "season_sk": "season_orphan"}
    any_orphan = None
    for k, _ in FACT_KEYS:
        c = F.col(f"_orphan_{k}")
        any_orphan = c if any_orphan is None else any_orphan | c
    return flagged.where(any_orphan).select(
        "transaction_sk", *[F.col(f"_orphan_{k}").alias(names[k]) for k, _ in FACT_KEYS])


def revenue_summary(fact: DataFrame) -> DataFrame:
    """Total revenue, exact average order (half away from zero, two places), smallest and largest."""
    amount = F.col("purchase_amount_usd")
    agg = fact.agg(F.sum(amount).cast("long").alias("total_revenue"),
                   F.sum(amount.cast("decimal(20,0)")).alias("_sum"),
                   F.count(amount).alias("_n"),
                   F.min(amount).cast("int").alias("min_order"),
                   F.max(amount).cast("int").alias("max_order"))
    # Rounded once, in whole cents: a quotient of decimals would already be rounded.
    cents = F.when(F.col("_n") > 0, F.signum("_sum").cast("long") * F.expr("(200 * abs(_sum) + _n) div (2 * _n)"))
    return agg.select("total_revenue", (cents.cast("decimal(20,0)") / 100).cast("decimal(8,2)").alias("avg_order_value"),
                      "min_order", "max_order")


def products_per_category(dim_product: DataFrame) -> DataFrame:
    """Product rows per category, by category ascending with the null group last."""
    return (dim_product.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.asc_nulls_last("category")))


def states_per_region(dim_location: DataFrame) -> DataFrame:
    """Location rows per region, by region ascending with the null group last."""
    return (dim_location.groupBy("region").agg(F.count(F.lit(1)).alias("states"))
            .orderBy(F.asc_nulls_last("region")))


def segment_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per (engagement tier, churn tier, segment), largest group first."""
    keys = ["engagement_tier", "churn_risk_tier", "rfm_segment"]
    return (features.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_last(k) for k in keys]))


# Declared rules of the warehouse: (table, rule, columns, referenced table and column).
WAREHOUSE_RULES: list[tuple[str, str, list[str], tuple[str, str] | None]] = [
    ("dim_customer", "primary key", ["customer_sk"], None),
    ("dim_customer", "unique", ["customer_id"], None),
    ("dim_customer", "not null", ["customer_id"], None),
    ("dim_product", "primary key", ["product_sk"], None),
    ("dim_product", "unique", ["item_purchased", "category"], None),
    ("dim_product", "not null", ["item_purchased"], None),
    ("dim_product", "not null", ["category"], None),
    ("dim_location", "primary key", ["location_sk"], None),
    ("dim_location", "unique", ["state"], None),
    ("dim_location", "not null", ["state"], None),
    ("dim_season", "primary key", ["season_sk"], None),
    ("dim_season", "unique", ["season_name"], None),
    ("dim_season", "not null", ["season_name"], None),
    ("fact_transactions", "primary key", ["transaction_sk"], None),
    ("fact_transactions", "not null", ["purchase_amount_usd"], None),
    ("fact_transactions", "foreign key", ["customer_sk"], ("dim_customer", "customer_sk")),
    ("fact_transactions", "foreign key", ["product_sk"], ("dim_product", "product_sk")),
    ("fact_transactions", "foreign key", ["location_sk"], ("dim_location", "location_sk")),
    ("fact_transactions", "foreign key", ["season_sk"], ("dim_season", "season_sk")),
    ("customer_features", "primary key", ["customer_id"], None),
]


def constraint_violations(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, rule, cols, violations) for every declared key, unique, not-null and foreign-key rule."""
    return checks.rule_violations(warehouse, WAREHOUSE_RULES)


def validation_suite(raw: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """All post-load checks as one long report: (check, item, value).

    Row counts per table, the fact null audit, the revenue summary, product and location
    cardinalities and the segment distribution, each flattened to labelled values.
    """
    parts = [table_row_counts(raw, warehouse).select(
        F.lit("row_count").alias("check"), F.col("tbl").alias("item"), F.col("count").cast("string").alias("value"))]
    audit = fact_null_audit(warehouse["fact_transactions"])
    parts.append(_long(audit, "fact_null_audit"))
    parts.append(_long(revenue_summary(warehouse["fact_transactions"]), "revenue_summary"))
    parts.append(products_per_category(warehouse["dim_product"]).select(
        F.lit("products_per_category").alias("check"), F.col("category").alias("item"),
        F.col("products").cast("string").alias("value")))
    parts.append(states_per_region(warehouse["dim_location"]).select(
        F.lit("states_per_region").alias("check"), F.col("region").alias("item"),
        F.col("states").cast("string").alias("value")))
    parts.append(segment_distribution(warehouse["customer_features"]).select(
        F.lit("segment_distribution").alias("check"),
        F.concat_ws(" / ", F.coalesce("engagement_tier", F.lit("null")),
                    F.coalesce("churn_risk_tier", F.lit("null")),
                    F.coalesce("rfm_segment", F.lit("null"))).alias("item"),
        F.col("n").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long(one_row: DataFrame, check: str) -> DataFrame:
    cols = one_row.columns
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return one_row.selectExpr(f"'{check}' AS check", f"stack({len(cols)}, {stack}) AS (item, value)")
