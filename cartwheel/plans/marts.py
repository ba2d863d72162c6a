"""BI reports: revenue by category and season, by region, by age band, promotion usage, top
items, product ratings, shipping and payment mix, segment revenue.

Every report counts the rows of the fact table and shows the attributes of its dimensions. As
dimension members are values of the clean rows, or values of a customer's first one, each report
is an aggregation of the clean rows themselves: it combines rows before they are shuffled, and
reads only the columns it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import to_decimal_like_database
from cartwheel.operators.ordering import first_in_order, materialize, number_rows
from cartwheel.plans.star import SOURCE_ORDER, season_known

TOP_ITEMS = 5


def _sold() -> F.Column:
    """Whether a clean row is in the fact table."""
    return F.coalesce(season_known(F.col("season")), F.lit(False))


def _stored_rating() -> F.Column:
    return to_decimal_like_database(F.col("review_rating"), 3, 1)


def _tenths() -> F.Column:
    """The stored rating as whole tenths, so sums are exact."""
    return (_stored_rating() * 10).cast("long")


def _mean_of_tenths(total: str, n: str) -> F.Column:
    """Exact mean of one-decimal values from their sum in tenths, rounded once to a double."""
    return F.col(total).cast("double") / (F.col(n).cast("double") * 10.0)


def _totals() -> tuple[F.Column, F.Column]:
    return F.count(F.lit(1)).alias("purchases"), F.sum("purchase_amount_usd").cast("long").alias("revenue")


def revenue_by_category_season(clean_rows: DataFrame) -> DataFrame:
    sold = clean_rows.where(_sold()).groupBy("category", F.col("season").alias("season_name")).agg(
        *_totals(), F.sum(_tenths()).alias("_tenths"), F.count("review_rating").alias("_rated"))
    return sold.select("category", "season_name", "purchases", "revenue",
                       _mean_of_tenths("_tenths", "_rated").alias("avg_rating"))


def revenue_by_region(clean_rows: DataFrame) -> DataFrame:
    by_customer = clean_rows.where(_sold()).groupBy("region", "customer_id").agg(*_totals())
    return by_customer.groupBy("region").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers"))


def _per_customer(clean_rows: DataFrame, attributes: list[str]) -> DataFrame:
    """Customers with fact rows: purchases, revenue and flag counts over these, and attributes
    of the customer's first clean row."""
    rows = clean_rows.withColumn("_sold", _sold())
    first = [first_in_order(SOURCE_ORDER, attributes, alias="_first")] if attributes else []
    return (rows.groupBy("customer_id").agg(
        F.count_if("_sold").alias("purchases"),
        F.sum(F.when(F.col("_sold"), F.col("purchase_amount_usd"))).cast("long").alias("revenue"),
        F.count_if(F.col("_sold") & F.col("discount_applied")).alias("discounts"),
        F.count_if(F.col("_sold") & F.col("promo_code_used")).alias("promos"), *first)
        .where("purchases > 0").withColumns({a: F.col(f"_first.{a}") for a in attributes}))


def sales_by_age_group(clean_rows: DataFrame) -> DataFrame:
    return _per_customer(clean_rows, ["age_group", "gender"]).groupBy("age_group", "gender").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers"))


def promo_usage_by_subscription(clean_rows: DataFrame) -> DataFrame:
    agg = _per_customer(clean_rows, ["subscription_status"]).groupBy("subscription_status").agg(
        F.sum("purchases").alias("purchases"), F.sum("discounts").alias("_d"), F.sum("promos").alias("_p"),
        F.sum("revenue").alias("revenue"))
    return agg.select("subscription_status", "purchases",
                      (F.col("_d") / F.col("purchases")).alias("discount_share"),
                      (F.col("_p") / F.col("purchases")).alias("promo_share"), "revenue")


def top_items_per_category(clean_rows: DataFrame, top: int = TOP_ITEMS) -> DataFrame:
    """Top products by revenue in each category (ties by item name), ranks 1..top."""
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("item_purchased"))
    products = clean_rows.where(_sold()).groupBy("category", "item_purchased").agg(*_totals())
    return products.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= top).select(
        "category", F.col("item_rank").cast("int").alias("item_rank"), "item_purchased",
        "revenue", "purchases")


def rating_by_product(clean_rows: DataFrame) -> DataFrame:
    """Purchases and stored ratings of each product under its key in the product dimension."""
    sold_rating = F.when(_sold(), _stored_rating())
    products = clean_rows.groupBy("item_purchased", "category").agg(
        F.min(F.struct(*SOURCE_ORDER)).alias("_first"), F.count_if(_sold()).alias("purchases"),
        F.sum(F.when(_sold(), _tenths())).alias("_tenths"), F.count(sold_rating).alias("_rated"),
        F.min(sold_rating).alias("min_rating"), F.max(sold_rating).alias("max_rating"))
    return number_rows(products, ["_first"], "product_sk").where("purchases > 0").select(
        F.col("product_sk").cast("int").alias("product_sk"), "item_purchased", "category", "purchases",
        _mean_of_tenths("_tenths", "_rated").alias("avg_rating"), "min_rating", "max_rating")


def shipping_payment_mix(clean_rows: DataFrame) -> DataFrame:
    """Purchases, revenue and share of all purchases per (shipping type, payment method)."""
    mix = materialize(clean_rows.where(_sold()).groupBy("shipping_type", "payment_method").agg(*_totals()))
    total = mix.agg(F.sum("purchases")).first()[0] or 0
    return mix.withColumn("share", F.col("purchases") / F.lit(float(total)))


def segment_revenue(clean_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Customers, purchases and revenue per RFM segment; customers without fact rows count too."""
    joined = features.select("customer_id", "rfm_segment").join(
        _per_customer(clean_rows, []).select("customer_id", "purchases", "revenue"), "customer_id", "left")
    return joined.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))
