"""Relational database connector: write tables in batches over JDBC and read them back.

A thin layer over Spark's JDBC source and sink: the connection URL and properties (user,
password, driver) are passed in by the caller; rows are inserted in batches of `batch_size`
by every writer task in parallel, and reads can be split on a numeric column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import LINE_SCHEMA, WAREHOUSE_SCHEMAS
from cartwheel.sources.warehouse import conform

DEFAULT_BATCH_SIZE = 500


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = DEFAULT_BATCH_SIZE,
               writers: int | None = None) -> None:
    """Insert `df` into `table`; overwrite truncates instead of dropping when allowed."""
    out = df.coalesce(writers) if writers else df
    (out.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "true")
     .options(**dict(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read `table`, split into `partitions` ranges of `partition_column` when given."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**dict(properties or {})))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def roundtrip_tables(tables: Mapping[str, DataFrame], url: str,
                     properties: Mapping[str, str] | None = None,
                     batch_size: int = DEFAULT_BATCH_SIZE) -> dict[str, DataFrame]:
    """Write the raw table (`raw_transactions`) and warehouse tables with declared types; read back."""
    out = {}
    for name, df in tables.items():
        schema = LINE_SCHEMA if name == "raw_transactions" else WAREHOUSE_SCHEMAS[name]
        write_jdbc(conform(df, schema), url, name, properties, batch_size=batch_size)
        out[name] = read_jdbc(df.sparkSession, url, name, properties)
    return out
