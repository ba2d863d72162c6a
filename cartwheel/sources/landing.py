"""Landed deliveries: header checks, de-duplication of lines and re-delivery audit.

Store systems deliver CSV files; every data line lands as a row of `purchase_lines` and every
delivery as a row of `delivered_files`. A file can be delivered again and a delivery can land
a line twice, so a line is identified by (file_name, line_no), never by its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.schemas import LINE_COLUMNS, REQUIRED_HEADERS

# Lines that one task sorts to find copies.
LINES_PER_TASK = 500_000
# Neighbouring lines of a file that stay together: they shuffle small, and a large file is many tasks.
BLOCK_LINES = 10_000


def file_header_check(delivered_files: DataFrame) -> DataFrame:
    """One row per file: deliveries, accepted, and the required headers its header lacks.

    The header of the file's earliest delivery (received_at, then delivery_id) is split on
    commas and compared exactly, so case and spaces matter; order is free and extra names
    are allowed.
    """
    firsts = delivered_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("received_at", "delivery_id", "header")).alias("_first"))
    names = F.split(F.col("_first.header"), ",")
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    missing = F.filter(required, lambda h: ~F.array_contains(names, h))
    return firsts.select(
        "file_name", "deliveries", (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing"))


def accepted_files(delivered_files: DataFrame) -> DataFrame:
    """Names of files whose header carries all required headers."""
    return file_header_check(delivered_files).where("accepted").select("file_name")


def _tasks_for(lines: DataFrame) -> int:
    """Tasks to find copies in, so that each holds a bounded number of lines."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)


def earliest_copies(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (file_name, line_no): the copy of the line's earliest delivery.

    Copies landed by one delivery are identical; a later re-delivery of the file may differ,
    and the earliest delivery (received_at, then delivery_id) wins, as it does for headers.
    A NaN rating becomes null. Only the columns that a caller uses are read and moved.
    The lines are dealt into `tasks` tasks first: copies are few, so looking for them where the
    lines are read would only sort every line once more, in tasks as large as the files' blocks.
    """
    lines = lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES)).repartition(tasks or _tasks_for(lines), "file_name", "_block")
    copies = Window.partitionBy("file_name", "_block", "line_no").orderBy("received_at", "delivery_id")
    first = lines.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    return first.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c) if c == "review_rating" else c
                          for c in LINE_COLUMNS])


def landed_purchases(purchase_lines: DataFrame, delivered_files: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) of an accepted file, values as landed.

    Re-deliveries and repeated landings collapse to one row (the earliest delivery's copy);
    identical purchases on other lines stay.
    """
    lines = purchase_lines.join(accepted_files(delivered_files), "file_name", "left_semi")
    return earliest_copies(lines, _tasks_for(purchase_lines))


def redelivery_audit(purchase_lines: DataFrame, delivered_files: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, landed rows, distinct lines, first and last arrival."""
    deliveries = (delivered_files.groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.min("received_at").alias("first_received"),
                       F.max("received_at").alias("last_received"))
                  .where(F.col("deliveries") > 1))
    per_line = (purchase_lines.join(deliveries.select("file_name"), "file_name", "left_semi")
                .groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies")))
    landed = per_line.groupBy("file_name").agg(
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_lines"))
    return (deliveries.join(landed, "file_name", "left")
            .select("file_name", "deliveries",
                    F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
                    F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
                    "first_received", "last_received"))
