"""Scratch tables in the shared checkpoint folder, and sizes of a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor. The folder is deleted
    when the session's file system closes.
    """
    return _written(df)[0]


def _written(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """The table that `stored` returns, and what deletes its folder."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), lambda: files.delete(hadoop_path, True)


CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of a job of many steps, on disk only as long as a later step reads them."""

    def __init__(self) -> None:
        self._deletions: dict[DataFrame, Callable[[], None]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as `stored` does; the shuffle files behind it go once it is written."""
        conf = df.sparkSession.conf
        before = conf.get(CLEAN_SHUFFLES, "false")
        conf.set(CLEAN_SHUFFLES, "true")
        try:
            table, self._deletions[table] = _written(df)
        finally:
            conf.set(CLEAN_SHUFFLES, before)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that `store` returned; nothing may read them any more."""
        for table in tables:
            self._deletions.pop(table)()


def corpus(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, the text (null: empty) and `tie`, which orders different texts of one id.

    Only these columns are read, so other columns of any name do not matter. A null id counts
    as the smallest. Rows equal in id and text are one document and get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))


def blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """`texts` dealt into blocks of about `block_bytes` by a hash of id and text; total bytes.

    The column `block` depends only on a row's content, so a repeated task gives the same
    blocks. Frames made from the result share one shuffle of the texts.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    return texts.withColumn("block", block_of(count)).repartition("block"), total


def block_of(count: int) -> Column:
    return F.pmod(F.xxhash64("id", "tie"), F.lit(count)).cast("int")
