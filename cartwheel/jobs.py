"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables, returns a DataFrame.

The folder holds `purchase_lines` and `delivered_files` (landed deliveries) and, for the
audit jobs, the stored warehouse tables `stored_dim_customer`, ..., `stored_customer_features`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.ordering import materialize
from cartwheel.plans import (affinity, appending, approx, cleaning, dashboard, features, loading, marts, repair, star, timeline,
                             validation)
from cartwheel.sources import warehouse
from cartwheel.sources import landing
from cartwheel.sources.tables import landing as landing_tables
from cartwheel.sources.tables import read_table, stored_warehouse


# Landing

def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of the accepted files; nothing is cached, so new deliveries always count."""
    lines, files = landing_tables(spark, base_dir)
    return landing.landed_purchases(lines, files)


def file_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    _, files = landing_tables(spark, base_dir)
    return landing.file_header_check(files)


def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = landing_tables(spark, base_dir)
    return landing.redelivery_audit(lines, files)


# Cleaning

def bad_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined lines to the catalog table raw.quarantine and read it back."""
    return warehouse.write_quarantine(cleaning.bad_row_quarantine(landed_lines(spark, base_dir)))


def input_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.input_violations(landed_lines(spark, base_dir))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    from cartwheel.schemas import TEXT_COLUMNS
    return cleaning.with_normalized_text(landed_lines(spark, base_dir)).select(
        "file_name", "line_no", *TEXT_COLUMNS)


def yes_no_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    from cartwheel.schemas import FLAG_COLUMNS
    return cleaning.with_flags(landed_lines(spark, base_dir)).select("file_name", "line_no", *FLAG_COLUMNS)


def category_rating_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.checked_medians(cleaning.clean_lines(landed_lines(spark, base_dir)))


def impute_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.impute_rating(cleaning.clean_lines(landed_lines(spark, base_dir)))


def rating_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.rating_null_profile(landed_lines(spark, base_dir), clean_transactions(spark, base_dir))


def age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.age_groups(landed_lines(spark, base_dir))


def state_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.state_regions(landed_lines(spark, base_dir))


def frequency_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.frequency_ordinals(landed_lines(spark, base_dir))


def frequency_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.frequency_buckets(landed_lines(spark, base_dir))


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_transactions(landed_lines(spark, base_dir))


def clean_unrated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows for reports that use no ratings: missing ones are not filled."""
    return cleaning.clean_unrated(landed_lines(spark, base_dir))


# Customer features

def _rollup(clean: DataFrame) -> DataFrame:
    return materialize(features.customer_rollup(clean))


def _features(clean: DataFrame) -> DataFrame:
    return features.customer_features(_rollup(clean))


def customer_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-customer rollup, written once to the checkpoint folder for reuse."""
    return _rollup(clean_transactions(spark, base_dir))


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.minmax_scale_report(customer_rollup(spark, base_dir))


def clv_proxy(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.clv_proxy(customer_rollup(spark, base_dir))


def engagement_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.engagement_scores(customer_rollup(spark, base_dir))


def loyalty_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.loyalty_scores(customer_rollup(spark, base_dir))


def promo_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.promo_sensitivity(customer_rollup(spark, base_dir))


def engagement_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.engagement_tiers(customer_rollup(spark, base_dir))


def churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.churn_risk(customer_rollup(spark, base_dir))


def quartile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.quartile_edges(customer_rollup(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.rfm_scores(customer_rollup(spark, base_dir)).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_sum")


def rfm_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.rfm_segments(customer_rollup(spark, base_dir))


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(clean_transactions(spark, base_dir))


def engagement_tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.engagement_tier_counts(customer_features(spark, base_dir))


def feature_segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_segment_distribution(customer_features(spark, base_dir))


# Star schema

def _stored_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows written once to the checkpoint folder, for jobs that read them several times."""
    return cleaning.stored_transactions(landed_lines(spark, base_dir))


def _star(spark: SparkSession, base_dir: str) -> star.Star:
    return star.build_star(_stored_clean(spark, base_dir))


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_customer(clean_unrated(spark, base_dir))


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_product(clean_unrated(spark, base_dir))


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_location(clean_unrated(spark, base_dir))


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).fact


def fact_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.fact_dropped_rows(clean_unrated(spark, base_dir))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _stored_clean(spark, base_dir)
    return star.load_reconciliation(clean, star.build_star(clean), _features(clean))


def file_load_status(spark: SparkSession, base_dir: str) -> DataFrame:
    _, files = landing_tables(spark, base_dir)
    landed = landed_lines(spark, base_dir)
    marked = materialize(landed.select("file_name", cleaning.quarantine_reason(landed).alias("reason")))
    return star.file_load_status(landing.file_header_check(files), marked, marked.where("reason is not null"), _star(spark, base_dir))


# Reports over the rows of the fact table

def revenue_by_category_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.revenue_by_category_season(clean_transactions(spark, base_dir))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.revenue_by_region(clean_unrated(spark, base_dir))


def sales_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.sales_by_age_group(clean_unrated(spark, base_dir))


def promo_usage_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.promo_usage_by_subscription(clean_unrated(spark, base_dir))


def top_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.top_items_per_category(clean_unrated(spark, base_dir))


def rating_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.rating_by_product(clean_transactions(spark, base_dir))


def shipping_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.shipping_payment_mix(clean_unrated(spark, base_dir))


def segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaning.stored_transactions(landed_lines(spark, base_dir), [*features.ROLLUP_COLUMNS, "category", "season"])
    return marts.segment_revenue(clean, _features(clean))


# Reports over business dates and customers' baskets

def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.daily_revenue_trend(clean_unrated(spark, base_dir))


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.customer_recency(clean_unrated(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.customer_cohorts(clean_unrated(spark, base_dir))


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.customer_history(clean_unrated(spark, base_dir))


def churn_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.churn_backtest(clean_unrated(spark, base_dir))


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return affinity.product_affinity(clean_unrated(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return affinity.product_recommendations(clean_unrated(spark, base_dir))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_cube(clean_unrated(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_migration(clean_unrated(spark, base_dir))


# Approximate statistics

def approx_quartile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_quartile_edges(customer_rollup(spark, base_dir))


def approx_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_customer_count(clean_unrated(spark, base_dir))


def approx_category_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_category_medians(cleaning.clean_lines(landed_lines(spark, base_dir)))


# Validation of the stored warehouse

def _stored(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return stored_warehouse(spark, base_dir)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.table_row_counts(read_table(spark, base_dir, "purchase_lines"), _stored(spark, base_dir))


def fact_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.fact_null_audit(_stored(spark, base_dir)["fact_transactions"])


def unresolved_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _stored(spark, base_dir)
    return validation.unresolved_keys(w["fact_transactions"], w)


def orphan_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _stored(spark, base_dir)
    return validation.orphan_fact_rows(w["fact_transactions"], w)


def revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.revenue_summary(_stored(spark, base_dir)["fact_transactions"])


def products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.products_per_category(_stored(spark, base_dir)["dim_product"])


def states_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.states_per_region(_stored(spark, base_dir)["dim_location"])


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.segment_distribution(_stored(spark, base_dir)["customer_features"])


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.constraint_violations(_stored(spark, base_dir))


def validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validation_suite(read_table(spark, base_dir, "purchase_lines"), _stored(spark, base_dir))


# Loads: raw snapshot, warehouse tables, full refresh

def raw_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the catalog table raw.transactions with the landed lines and read it back."""
    return warehouse.write_raw(landed_lines(spark, base_dir))


def analytics_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check and write the analytics tables to the catalog namespace `analytics`."""
    clean = _stored_clean(spark, base_dir)
    return loading.analytics_load(clean, _features(clean))


def warehouse_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the analytics tables to the catalog and return customer_features as read back."""
    analytics_load(spark, base_dir).collect()
    return spark.table(f"{warehouse.ANALYTICS_NAMESPACE}.customer_features")


def full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh into the folder `full_refresh` under the session's warehouse directory."""
    out = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "full_refresh")
    return loading.full_refresh(spark, base_dir, out)


def warehouse_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all clean purchases to the stored warehouse, in a new folder of the warehouse directory."""
    target = appending.AppendedWarehouse(_stored(spark, base_dir), _new_folder(spark, "appended"))
    return target.append(_stored_clean(spark, base_dir), "first").select(
        "file_name", "line_no", "transaction_sk", "customer_sk", "product_sk", "location_sk", "season_sk", "purchase_amount_usd")


def warehouse_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the stored warehouse into a new folder of the warehouse directory."""
    return repair.repair_warehouse(_stored(spark, base_dir), _new_folder(spark, "repaired"))


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"{name}-{uuid.uuid4().hex}")
