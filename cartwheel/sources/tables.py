"""Read the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two landing tables: purchase_lines and delivered_files."""
    return read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "delivered_files")


STORED_TABLES = ["dim_customer", "dim_product", "dim_location", "dim_season",
                 "fact_transactions", "customer_features"]


def stored_warehouse(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse tables by bare name (dim_customer, ..., customer_features)."""
    return {t: read_table(spark, base_dir, f"stored_{t}") for t in STORED_TABLES}
