"""Appending new purchases to a stored warehouse, which keeps its surrogate keys.

Customers, products and locations are looked up in the stored dimensions; only unseen ones get
a new row, with keys that continue the stored ones. Every load writes its rows under its own id
and records itself last. So a load that was stopped leaves nothing that counts, and running it
again replaces what it had written; purchases of earlier loads are never appended twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import age_group, normalize_text, state_region, to_decimal_like_database
from cartwheel.operators.joins import heavy_keys, hot_key_join
from cartwheel.operators.ordering import materialize, number_rows
from cartwheel.plans.star import SOURCE_ORDER, first_rows
from cartwheel.sources.warehouse import conform, folder_exists

DIMENSIONS = ["dim_customer", "dim_product", "dim_location"]
CUSTOMER_VALUES = ["age", "gender", "subscription_status", "previous_purchases", "frequency_of_purchases", "freq_ordinal"]


@dataclass
class Additions:
    """What new purchases add to a warehouse. The fact rows carry their file_name and line_no."""
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    fact_transactions: DataFrame
    left_out: DataFrame


def _largest(table: DataFrame, key: str) -> int:
    return table.agg(F.max(key)).first()[0] or 0


def _smallest_key(table: DataFrame, members: Mapping[str, Column], key: str) -> DataFrame:
    """The smallest surrogate key of each member; rows with a null in their business key match nothing."""
    named = table.select(F.col(key), *[c.alias(name) for name, c in members.items()]).dropna()
    return named.groupBy(*members).agg(F.min(key).cast("long").alias(key))


def _with_keys(first: DataFrame, stored: DataFrame, members: Mapping[str, Column], key: str) -> DataFrame:
    """The members of the new purchases with their keys; `added` marks unseen ones.

    These are numbered in order of first appearance, from the largest stored key on.
    """
    looked_up = materialize(first.join(_smallest_key(stored, members, key), list(members), "left").withColumn("added", F.col(key).isNull()))
    unseen = number_rows(looked_up.where("added").drop(key), ["_file", "_line"], key).withColumn(key, F.col(key) + _largest(stored, key))
    return materialize(looked_up.where("not added").unionByName(unseen))


def additions(clean_rows: DataFrame, warehouse: Mapping[str, DataFrame]) -> Additions:
    """The dimension rows and fact rows that clean purchase rows add to the stored tables.

    Stored text is normalised for the comparison, so case and surrounding white space make no
    new members. Seasons are never added: rows of an unknown season are left out of the fact.
    """
    customers = _with_keys(first_rows(clean_rows, ["customer_id"], CUSTOMER_VALUES), warehouse["dim_customer"],
                           {"customer_id": F.col("customer_id")}, "customer_sk")
    products = _with_keys(first_rows(clean_rows, ["item_purchased", "category"]), warehouse["dim_product"],
                          {c: normalize_text(c) for c in ("item_purchased", "category")}, "product_sk")
    locations = _with_keys(first_rows(clean_rows, ["location"]), warehouse["dim_location"], {"location": normalize_text("state")}, "location_sk")
    seasons = materialize(_smallest_key(warehouse["dim_season"], {"season": normalize_text("season_name")}, "season_sk"))

    rows = (clean_rows.join(seasons, "season").join(products.select("item_purchased", "category", "product_sk"), ["item_purchased", "category"])
            .join(locations.select("location", "location_sk"), "location"))
    total = customers.agg(F.sum("_rows")).first()[0] or 0
    rows = hot_key_join(rows, customers.select("customer_id", "customer_sk"), ["customer_id"],
                        heavy_keys(customers, ["customer_id"], "_rows", total), spread_by=SOURCE_ORDER)
    rows = rows.withColumn("review_rating", to_decimal_like_database(F.col("review_rating"), 3, 1))
    facts = warehouse["fact_transactions"]
    values = [c for c in facts.columns if c not in ("transaction_sk", *SOURCE_ORDER)]
    numbered = number_rows(rows.select(*SOURCE_ORDER, *values), SOURCE_ORDER, "transaction_sk")
    numbered = numbered.withColumn("transaction_sk", F.col("transaction_sk") + _largest(facts, "transaction_sk"))

    new = {
        "dim_customer": customers.withColumn("age_group", age_group(F.col("age"))),
        "dim_product": products,
        "dim_location": locations.withColumn("region", state_region(F.col("location"))).withColumnRenamed("location", "state"),
    }
    dims = [conform(new[name].where("added"), warehouse[name].schema) for name in DIMENSIONS]
    left_out = clean_rows.join(seasons, "season", "left_anti").select(*SOURCE_ORDER, "season", "customer_id", "purchase_amount_usd")
    return Additions(*dims, numbered.select(*SOURCE_ORDER, *facts.drop(*SOURCE_ORDER).columns), left_out)


class AppendedWarehouse:
    """A stored warehouse and the loads appended to it under `folder`.

    `folder`/<table>/load_id=<id> holds the rows of one load, and `folder`/loads/load_id=<id>
    its row counts, written last: a load counts only once it has them.
    """

    def __init__(self, stored: Mapping[str, DataFrame], folder: str):
        self.stored, self.folder = stored, folder
        self.spark = stored["dim_customer"].sparkSession

    def loads(self) -> list[str]:
        """Ids of the completed loads."""
        if not folder_exists(self.spark, f"{self.folder}/loads"):
            return []
        rows = self.spark.read.schema("tbl string, rows long, load_id string").parquet(f"{self.folder}/loads")
        return sorted(r.load_id for r in rows.select("load_id").distinct().collect())

    def appended(self, name: str, loads: list[str]) -> DataFrame:
        """The rows of table `name` that the given loads appended."""
        return self.spark.read.parquet(*[f"{self.folder}/{name}/load_id={load}" for load in loads])

    def table(self, name: str, loads: list[str] | None = None) -> DataFrame:
        """A table with all appended rows. Stored fact rows have no file_name and line_no."""
        loads = self.loads() if loads is None else loads
        stored = self.stored[name]
        return stored.unionByName(self.appended(name, loads), allowMissingColumns=True) if loads else stored

    def append(self, clean_rows: DataFrame, load_id: str) -> DataFrame:
        """Append the purchases that no earlier load has, and return the load's fact rows.

        Running a completed load again changes nothing. Rows left out for their season are
        written to left_out; a later load may bring them once the season exists.
        """
        loads = self.loads()
        if load_id not in loads:
            if loads:
                clean_rows = clean_rows.join(self.appended("fact_transactions", loads), SOURCE_ORDER, "left_anti")
            current = {name: self.table(name, loads) for name in [*DIMENSIONS, "fact_transactions"]}
            new = additions(materialize(clean_rows), current | {"dim_season": self.stored["dim_season"]})
            counts = []
            for name, rows in vars(new).items():
                path = f"{self.folder}/{name}/load_id={load_id}"
                rows.write.mode("overwrite").parquet(path)
                counts.append((name, self.spark.read.parquet(path).count()))
            self.spark.createDataFrame(counts, "tbl string, rows long").coalesce(1).write.mode("overwrite").parquet(
                f"{self.folder}/loads/load_id={load_id}")
        return self.appended("fact_transactions", [load_id])
