"""Star schema: customer, product, location and season dimensions and the purchase fact.

Surrogate keys are dense 1..n numbers in order of first appearance in source order
(file_name, line_no), assigned with a distributed range sort rather than a global window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import age_group, state_region, to_decimal_like_database
from cartwheel.operators.joins import heavy_keys, hot_key_join
from cartwheel.operators.ordering import first_in_order, materialize, number_rows

# The season dimension is fixed: name, key and sort order.
SEASONS: list[tuple[int, str, int]] = [(1, "Winter", 1), (2, "Spring", 2), (3, "Summer", 3), (4, "Fall", 4)]
SEASON_NAMES = [name for _, name, _ in SEASONS]
SOURCE_ORDER = ["file_name", "line_no"]
FACT_VALUES = ["purchase_amount_usd", "review_rating", "size", "color", "discount_applied", "promo_code_used",
               "shipping_type", "payment_method"]


def dim_season(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEASONS, "season_sk int, season_name string, sort_order int")


def first_rows(rows: DataFrame, keys: list[str], values: list[str] | None = None) -> DataFrame:
    """One row per key with the source position of its first row (and that row's values)."""
    first = rows.groupBy(*keys).agg(first_in_order(SOURCE_ORDER, values or [], alias="_f"),
                                    F.count(F.lit(1)).alias("_rows"))
    return first.select(*keys, "_rows", F.col("_f.file_name").alias("_file"),
                        F.col("_f.line_no").alias("_line"),
                        *[F.col(f"_f.{v}").alias(v) for v in (values or [])])


def dim_customer_with_counts(clean_rows: DataFrame) -> DataFrame:
    """dim_customer plus `_rows`, each customer's number of clean rows (kept for skew handling)."""
    values = ["age", "gender", "subscription_status", "previous_purchases",
              "frequency_of_purchases", "freq_ordinal"]
    first = first_rows(clean_rows, ["customer_id"], values)
    keyed = number_rows(first, ["_file", "_line"], "_sk")
    return (keyed.select(
        F.col("_sk").cast("int").alias("customer_sk"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("age").cast("int").alias("age"),
        age_group(F.col("age")).alias("age_group"),
        "gender", "subscription_status",
        F.col("previous_purchases").cast("int").alias("previous_purchases"),
        "frequency_of_purchases",
        F.col("freq_ordinal").cast("int").alias("freq_ordinal"),
        "_rows"))


def dim_customer(clean_rows: DataFrame) -> DataFrame:
    """Each customer's whole first clean row with age band, frequency ordinal and customer_sk."""
    return dim_customer_with_counts(clean_rows).drop("_rows")


def dim_product(clean_rows: DataFrame) -> DataFrame:
    """Distinct (item, category) pairs numbered by first appearance."""
    first = first_rows(clean_rows, ["item_purchased", "category"])
    keyed = number_rows(first, ["_file", "_line"], "_sk")
    return keyed.select(F.col("_sk").cast("int").alias("product_sk"), "item_purchased", "category")


def dim_location(clean_rows: DataFrame) -> DataFrame:
    """Distinct normalised locations as states with their region, numbered by first appearance."""
    first = first_rows(clean_rows, ["location"])
    keyed = number_rows(first, ["_file", "_line"], "_sk")
    return keyed.select(F.col("_sk").cast("int").alias("location_sk"), F.col("location").alias("state"),
                        state_region(F.col("location")).alias("region"))


@dataclass
class Star:
    """The built warehouse: four dimensions and the fact (with its source positions)."""
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_season: DataFrame
    fact_with_source: DataFrame
    dropped: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.fact_with_source.drop("file_name", "line_no")


def season_known(season: F.Column) -> F.Column:
    return season.isin(*SEASON_NAMES)


def fact_dropped_rows(clean_rows: DataFrame) -> DataFrame:
    """Clean rows the fact leaves out: normalised season not one of the four, null included."""
    return (clean_rows.where(~F.coalesce(season_known(F.col("season")), F.lit(False)))
            .select("file_name", "line_no", "season", "customer_id", "purchase_amount_usd"))


def build_star(clean_rows: DataFrame) -> Star:
    """Dimensions and fact from clean rows.

    transaction_sk numbers fact rows in source order with a distributed range sort, so one very
    large file is no single task. The dimensions are written once, so Spark knows their size and broadcasts
    the small ones. The customer join deals the rows of hot customers (more than 1/1024 of all
    rows each) over many tasks, so a customer holding a third of the rows is never one task.
    """
    spark = clean_rows.sparkSession
    cust = materialize(dim_customer_with_counts(clean_rows))
    prod = materialize(dim_product(clean_rows))
    loc = materialize(dim_location(clean_rows))
    seasons = dim_season(spark)

    season_sk = F.create_map(*[x for sk, name, _ in SEASONS for x in (F.lit(name), F.lit(sk))])
    rows = clean_rows.where(season_known(F.col("season"))).withColumn("season_sk", F.element_at(season_sk, F.col("season")))
    rows = rows.join(prod, ["item_purchased", "category"], "left")
    rows = rows.join(loc.select(F.col("state").alias("location"), "location_sk"), "location", "left")
    # Numbering sorts and writes the rows, so they carry keys instead of names by then.
    rows = number_rows(rows.select(*SOURCE_ORDER, "customer_id", "product_sk", "location_sk", "season_sk", *FACT_VALUES),
                       SOURCE_ORDER, "transaction_sk").where("product_sk is not null and location_sk is not null")
    total = cust.agg(F.sum("_rows")).first()[0] or 0
    hot = heavy_keys(cust, ["customer_id"], "_rows", total)
    rows = hot_key_join(rows, cust.select("customer_id", "customer_sk"), ["customer_id"], hot,
                        spread_by=SOURCE_ORDER)

    fact = rows.select(
        "file_name", "line_no",
        F.col("transaction_sk").cast("long").alias("transaction_sk"),
        F.col("customer_sk").cast("int").alias("customer_sk"),
        F.col("product_sk").cast("int").alias("product_sk"),
        F.col("location_sk").cast("int").alias("location_sk"),
        F.col("season_sk").cast("int").alias("season_sk"),
        F.col("purchase_amount_usd").cast("int").alias("purchase_amount_usd"),
        to_decimal_like_database(F.col("review_rating"), 3, 1).alias("review_rating"),
        "size", "color", "discount_applied", "promo_code_used", "shipping_type", "payment_method")
    return Star(cust.drop("_rows"), prod, loc, seasons, fact, fact_dropped_rows(clean_rows))


def load_reconciliation(clean_rows: DataFrame, star: Star, features: DataFrame) -> DataFrame:
    """One row reconciling clean rows with fact and dropped rows, and customer value with revenue."""
    c = clean_rows.agg(F.count(F.lit(1)).alias("n")).first().n
    f = star.fact.agg(F.count(F.lit(1)).alias("n"),
                      F.sum("purchase_amount_usd").cast("long").alias("rev")).first()
    d = star.dropped.agg(F.count(F.lit(1)).alias("n"),
                         F.sum("purchase_amount_usd").cast("long").alias("rev")).first()
    v = features.agg(F.count(F.lit(1)).alias("n"), F.sum("clv_proxy").cast("long").alias("clv")).first()
    spark = clean_rows.sparkSession
    return spark.createDataFrame(
        [(c, f.n, d.n, v.clv or 0, f.rev or 0, d.rev or 0, v.n)],
        "clean_rows bigint, fact_rows bigint, dropped_rows bigint, clv_total bigint, "
        "fact_revenue bigint, dropped_revenue bigint, customers bigint")


def file_load_status(header_check: DataFrame, landed: DataFrame, quarantine: DataFrame,
                     star: Star) -> DataFrame:
    """Per delivered file: accepted, and its landed, quarantined, fact and dropped line counts."""
    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))

    out = header_check.select("file_name", "accepted")
    for df, name in [(landed, "landed_lines"), (quarantine, "bad_lines"),
                     (star.fact_with_source, "fact_lines"), (star.dropped, "dropped_lines")]:
        out = out.join(per_file(df, name), "file_name", "left")
    return out.select("file_name", "accepted",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["landed_lines", "bad_lines", "fact_lines", "dropped_lines"]])
