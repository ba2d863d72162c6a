"""Distributed operators against brute-force answers on small shuffled inputs."""

import random
import statistics

import numpy as np
from cartwheel.operators.ordering import block_offsets, first_in_order, number_rows
from cartwheel.operators.scaling import minmax_scale


def test_number_rows_is_dense_and_ordered(spark):
    keys = [(f"f{random.Random(i).randint(0, 30):03d}", i) for i in range(500)]
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame(keys, "file string, line bigint").repartition(7)
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for partitions in (1, 5):
        numbered = number_rows(df, ["file", "line"], "n", num_partitions=partitions)
        assert {(r.file, r.line): r.n for r in numbered.collect()} == expected


def test_block_offsets(spark):
    blocks = [(f"b{i:02d}", random.Random(i).randint(0, 9)) for i in range(40)]
    df = spark.createDataFrame(blocks, "name string, size long").repartition(3)
    running, expected = 0, {}
    for name, size in sorted(blocks):
        expected[name] = running
        running += size
    for partitions in (1, 4):
        got = block_offsets(df, ["name"], "size", num_partitions=partitions)
        assert {r.name: r.offset for r in got.collect()} == expected


def test_first_in_order_keeps_nulls_or_skips_them(spark):
    rows = [(1, "b.csv", 2, None), (1, "a.csv", 9, None), (1, "a.csv", 10, "Weekly"), (2, "c.csv", 5, "Monthly")]
    df = spark.createDataFrame(rows, "c long, file_name string, line_no long, f string").repartition(3)
    got = df.groupBy("c").agg(first_in_order(["file_name", "line_no"], ["f"], alias="row"),
                              first_in_order(["file_name", "line_no"], ["f"], skip_null="f", alias="nn")).collect()
    by = {r.c: (r.row.f, r.nn.f) for r in got}
    assert by == {1: (None, "Weekly"), 2: ("Monthly", "Monthly")}


def test_minmax_scale_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 2.0), (2, 5.0, 4.0), (3, 5.0, 3.0)], "id long, c double, x double")
    rows = {r.id: (r.cs, r.xs) for r in minmax_scale(df, ["c", "x"], ["cs", "xs"]).collect()}
    assert rows == {1: (0.0, 0.0), 2: (0.0, 100.0), 3: (0.0, 50.0)}
