"""Column functions against Python and NumPy behaviour."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions import (age_group, bin_right_closed, freq_bucket, freq_ordinal, normalize_text, r2,
                                 state_region, to_decimal_like_database, yes_no)
from cartwheel.functions.text import WHITE_SPACE

# Letters whose Python title case is a separate titlecase form are left out.
_ALPHABET = st.sampled_from(list("abcxyzABCXYZéÉèÀöÖ -'1.\t") + [" ", " ", "　", "/"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=200, max_size=200))
def test_normalize_matches_python_strip_title(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.n for r in df.select(normalize_text("s").alias("n")).collect()]
    assert got == [v.strip().title() for v in values]


def test_normalize_examples_and_laws(spark):
    cases = ["bi-weekly", " men's belt\t", "XL", "PayPal", "écru", "2-day shipping", None, "  ", "a  b"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    once = df.select(normalize_text("s").alias("n"))
    got = [r.n for r in once.collect()]
    assert got == ["Bi-Weekly", "Men'S Belt", "Xl", "Paypal", "Écru", "2-Day Shipping", None, "", "A  B"]
    twice = [r.n for r in once.select(normalize_text("n").alias("n")).collect()]
    assert twice == got


def test_white_space_matches_python():
    assert all(ch.isspace() for ch in WHITE_SPACE)
    assert all(chr(c) in WHITE_SPACE for c in range(0x3001) if chr(c).isspace())


def test_yes_no(spark):
    cases = [" YES", "no ", "\tYes", "y", "true", "1", "", "n/a", None, "NO"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.b for r in df.select(yes_no("s").alias("b")).collect()]
    assert got == [True, False, True, None, None, None, None, None, None, False]


def test_r2_rounds_half_to_even_like_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.uniform(0, 100, 300), 3)) + [0.125, 0.375, 2.675, 1.005, 33.005, 66.015]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.y for r in df.select(r2(F.col("x")).alias("y")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_decimal_like_database(spark):
    df = spark.createDataFrame([(3.8499999999999996,), (4.75,), (2.45,), (None,)], "x double")
    got = [r.d for r in df.select(to_decimal_like_database(F.col("x"), 3, 1).alias("d")).collect()]
    assert [str(d) if d is not None else None for d in got] == ["3.9", "4.8", "2.5", None]


def test_lookups(spark):
    df = spark.createDataFrame([("New York",), ("District Of Columbia",), ("Guam",), (None,), ("West Virginia",)],
                               "s string")
    got = [r.r for r in df.select(state_region(F.col("s")).alias("r")).collect()]
    assert got == ["Northeast", "Other", "Other", "Other", "South"]
    freq = spark.createDataFrame([("Weekly",), ("Bi-Weekly",), ("Every 3 Months",), ("Daily",), (None,)], "f string")
    rows = freq.select(freq_ordinal(F.col("f")).alias("o"), freq_bucket(F.col("f")).alias("b")).collect()
    assert [(r.o, r.b) for r in rows] == [(4, "Weekly"), (3, "Frequent"), (1, "Infrequent"), (0, "Infrequent"),
                                          (0, "Infrequent")]


def test_age_bands_and_tier_edges(spark):
    ages = spark.createDataFrame([(17,), (25,), (26,), (35,), (50,), (51,), (None,)], "a bigint")
    got = [r.g for r in ages.select(age_group(F.col("a")).alias("g")).collect()]
    assert got == ["18-25", "18-25", "26-35", "26-35", "36-50", "51+", "51+"]
    scores = spark.createDataFrame([(0.0,), (33.0,), (33.01,), (66.0,), (66.01,), (100.0,), (101.0,)], "x double")
    tiers = [r.t for r in scores.select(
        bin_right_closed(F.col("x"), [-0.01, 33, 66, 100], ["Low", "Medium", "High"]).alias("t")).collect()]
    assert tiers == ["Low", "Low", "Medium", "Medium", "High", "High", None]
