"""Repair of a stored star schema, so that its declared key rules hold and no revenue is lost."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import normalize_text
from cartwheel.operators.checks import raise_on_violations, rule_violations
from cartwheel.operators.joins import heavy_keys, hot_key_join
from cartwheel.operators.ordering import materialize
from cartwheel.plans.validation import WAREHOUSE_RULES

# Surrogate key and business key of every dimension; text is compared in normalised form.
DIMENSION_KEYS = {
    "dim_customer": ("customer_sk", ["customer_id"]),
    "dim_product": ("product_sk", ["item_purchased", "category"]),
    "dim_location": ("location_sk", ["state"]),
    "dim_season": ("season_sk", ["season_name"]),
}


def kept_members(dimension: DataFrame, key: str, business_key: list[str]) -> DataFrame:
    """Add `kept`: the surrogate key that the row's member keeps, null if its business key has a null.

    Of rows with equal business keys the one with the smallest surrogate key stays.
    """
    kinds = dict(dimension.dtypes)
    values = [normalize_text(c) if kinds[c] == "string" else F.col(c) for c in business_key]
    known = F.forall(F.array(*[F.col(c).isNotNull() for c in business_key]), lambda ok: ok)
    return dimension.withColumn("kept", F.when(known, F.min(key).over(Window.partitionBy(*values))))


def repaired_warehouse(stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The repaired dimensions and fact, with `quarantine` and `dimension_changes`.

    Dimension rows without a business key are removed and repeated members merged; both are
    listed in dimension_changes with the reason. Fact keys move to the member that stays, and
    are null if there is none. Fact rows without an amount go to quarantine. Repairing repaired
    tables changes nothing.
    """
    fact = stored["fact_transactions"]
    amount = F.col("purchase_amount_usd").isNotNull()
    out, changes, repaired = {"quarantine": fact.where(~amount)}, [], fact.where(amount)
    for name, (key, business_key) in DIMENSION_KEYS.items():
        members = materialize(kept_members(stored[name], key, business_key))
        out[name] = members.where(F.col(key) == F.col("kept")).drop("kept")
        reason = F.when(F.col("kept").isNull(), "no business key").otherwise("repeated member")
        changes.append(members.where(~F.col(key).eqNullSafe(F.col("kept"))).select(
            F.lit(name).alias("tbl"), F.col(key).cast("long").alias("sk"), F.col("kept").cast("long").alias("kept_sk"), reason.alias("reason")))
        counts = materialize(repaired.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
        hot = heavy_keys(counts, [key], "rows", counts.agg(F.sum("rows")).first()[0] or 0)
        repaired = (hot_key_join(repaired, members.select(key, "kept"), [key], hot, ["transaction_sk"], "left")
                    .drop(key).withColumnRenamed("kept", key))
    out["dimension_changes"] = changes[0].unionByName(changes[1]).unionByName(changes[2]).unionByName(changes[3])
    out["fact_transactions"] = materialize(repaired.select(*fact.columns))
    return out


def repair_warehouse(stored: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the repaired tables under `folder`, after their key and not-null rules are checked.

    Returns the repaired fact as read back.
    """
    tables = repaired_warehouse(stored)
    raise_on_violations(rule_violations(tables, [rule for rule in WAREHOUSE_RULES if rule[0] in tables]))
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return fact_columns(stored["fact_transactions"].sparkSession.read.parquet(f"{folder}/fact_transactions"))


def fact_columns(fact: DataFrame) -> DataFrame:
    return fact.select("transaction_sk", *[key for key, _ in DIMENSION_KEYS.values()], "purchase_amount_usd")
