"""Rounding, decimal conversion and fixed-edge binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    """Round a double to two places as NumPy does: scale by 100, round half to even, unscale."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def to_decimal_like_database(c: Column, precision: int, scale: int) -> Column:
    """Convert a double from 1 to 10 to decimal(precision, scale) the way a database insert does.

    The double is first brought to 15 significant digits and then rounded half away from zero,
    so the median 3.8499999999999996 is stored as 3.9, not 3.8. Null and NaN give null.
    """
    fifteen_digits = F.when(~F.isnan(c), c).cast("decimal(17,14)")
    return F.round(fifteen_digits, scale).cast(f"decimal({precision},{scale})")


def bin_right_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label intervals (edges[i], edges[i+1]], open on the left and closed on the right.

    A value outside every interval, or null, gives null.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
