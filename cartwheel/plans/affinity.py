"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ordering import materialize, number_rows

PRODUCT = ["item_purchased", "category"]
# A customer's products are paired in blocks of this many, each pair of blocks on its own.
BLOCK = 500
RECOMMENDED = 5


def _purchases(clean_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products (product, item_purchased, category, customers), numbered in order of item and
    category, and who bought them (customer_id, product), each once."""
    pairs = materialize(clean_rows.groupBy("customer_id", *PRODUCT).agg(F.count(F.lit(1)).alias("rows")).drop("rows"))
    products = materialize(number_rows(pairs.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("customers")), PRODUCT, "product"))
    return products, materialize(pairs.join(products, PRODUCT).select("customer_id", "product"))


def _bought_together(bought: DataFrame) -> DataFrame:
    """(a, b, customers_both) for products a < b that a customer has both bought.

    A customer of very many products is dealt over tasks by pairs of blocks. Pairs are counted
    before they are shuffled.
    """
    blocks = bought.groupBy("customer_id", F.floor(F.col("product") / BLOCK).alias("block")).agg(F.collect_list("product").alias("products"))
    first = blocks.select("customer_id", F.col("block").alias("block_a"), F.col("products").alias("products_a"))
    second = blocks.select("customer_id", F.col("block").alias("block_b"), F.col("products").alias("products_b"))
    meetings = first.join(second, "customer_id").where("block_a <= block_b").repartition("customer_id", "block_a", "block_b")
    pairs = meetings.select("products_b", F.explode("products_a").alias("a")).select("a", F.explode("products_b").alias("b")).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers_both"))


def _named(products: DataFrame, side: str) -> DataFrame:
    return products.select(F.col("product").alias(side), F.col("item_purchased").alias(f"item_{side}"),
                           F.col("category").alias(f"category_{side}"), F.col("customers").alias(f"customers_{side}"))


def product_affinity(clean_rows: DataFrame) -> DataFrame:
    """Pairs of products with common customers, and how much more often than by chance they occur.

    `lift` is 1 if buying one product says nothing about the other. All customers count, and all
    pairs are returned, however rare.
    """
    products, bought = _purchases(clean_rows)
    customers = bought.select("customer_id").distinct().count()
    pairs = _bought_together(bought).join(_named(products, "a"), "a").join(_named(products, "b"), "b")
    lift = (F.col("customers_both") * customers).cast("double") / (F.col("customers_a") * F.col("customers_b")).cast("double")
    return pairs.select("item_a", "category_a", "item_b", "category_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


def product_recommendations(clean_rows: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """Up to `most` products per customer that they never bought, by their likeness to those they did.

    Two products are alike by their common customers over the root of the product of their own
    customers; a product's score is the sum over all products that the customer bought. Purchases
    are dealt by customer once; scores, which are many more, are summed and ranked where they arise.
    """
    products, bought = _purchases(clean_rows)
    pairs = _bought_together(bought).join(_named(products, "a"), "a").join(_named(products, "b"), "b")
    likeness = F.col("customers_both") / F.sqrt((F.col("customers_a") * F.col("customers_b")).cast("double"))
    alike = materialize(pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other")),
                                                       F.struct(F.col("b").alias("product"), F.col("a").alias("other")))).alias("pair"),
                                     likeness.alias("likeness")).select("pair.*", "likeness"))
    # A product meets itself as well, which marks those that a customer has.
    itself = products.select("product", F.col("product").alias("other"), F.lit(0.0).alias("likeness"))
    parts = int(clean_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = (bought.repartition(parts, "customer_id").join(alike.unionByName(itself), "product")
              .groupBy("customer_id", F.col("other").alias("product"))
              .agg(F.round(F.sum("likeness"), 6).alias("score"), F.bool_or(F.col("product") == F.col("other")).alias("has")))
    new = scores.where("score > 0 and not has")
    # Products are numbered in order of item and category, which settles ties.
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product"))
    return (new.withColumn("item_rank", rank).where(F.col("item_rank") <= most).join(products, "product")
            .select("customer_id", "item_rank", *PRODUCT, "score"))
