"""Order-dependent operators: first values in source order and dense row numbers.

Spark's `first` and `dropDuplicates` promise no order, and a window without a partition
sends every row to one task. These operators keep order explicit and stay distributed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def first_in_order(order: Sequence[str], values: Sequence[str], skip_null: str | None = None,
                   alias: str = "first") -> Column:
    """Aggregate giving a struct of `values` from the row that is first by `order`.

    The struct is compared field by field, so the order columns lead it. With `skip_null`
    only rows where that column is not null take part (first non-null value). Mergeable,
    so the aggregation is partial on the map side even for a very hot group.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    if skip_null is not None:
        packed = F.when(F.col(skip_null).isNotNull(), packed)
    return F.min(packed).alias(alias)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and continue from the files.

    Used for intermediates read by several actions: each is computed once, a lost executor
    cannot force recomputation from the raw lines, later steps read only the columns they need,
    and Spark knows the table's size when it plans a join. The files are deleted when the
    session's file system closes.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number",
                num_partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..n following `order`, which must be unique per row.

    The rows are range-partitioned by `order`, so each partition holds one contiguous key range;
    each row's partition and position are written with it (so recomputation after a lost
    executor cannot change them), then the row counts of all earlier partitions are added. Only
    one row per partition reaches the offset table, which is broadcast.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.col("_part").cast("long") * F.lit(1 << 33)))
    offsets = _exclusive_offsets(placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")),
                                 "_part", "_n")
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_part", "_pos", "_offset"))


def block_offsets(blocks: DataFrame, order: Sequence[str], size: str, name: str = "offset",
                  num_partitions: int | None = None) -> DataFrame:
    """Add `name` = the total `size` of all blocks before each block in `order`.

    Used to give dense numbers to rows grouped in ordered blocks (for example files): a row's
    number is its block's offset plus its position inside the block.
    """
    parts = num_partitions or int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(blocks.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum(size).over(within), F.lit(0)))
    part_offsets = _exclusive_offsets(placed.groupBy("_part").agg(F.sum(size).alias("_n")),
                                      "_part", "_n")
    return (local.join(F.broadcast(part_offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def _exclusive_offsets(sizes: DataFrame, part: str, n: str) -> DataFrame:
    """Exclusive running total of `n` over a table with one row per partition."""
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(part, F.coalesce(F.sum(n).over(w), F.lit(0)).cast("long").alias("_offset"))
