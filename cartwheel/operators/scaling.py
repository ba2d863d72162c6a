"""Population-relative scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, columns: Sequence[str], names: Sequence[str],
                 top: float = 100.0) -> DataFrame:
    """Scale each column separately to 0..top over all rows, as a fitted min-max scaler does.

    s = top / (max - min), and the result is x * s - min * s in double arithmetic. A constant
    column (max = min) uses a range of 1, so every value becomes 0. The bounds are one
    aggregate row, read once and applied as literals.
    """
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                   *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]
                   ).first()
    out = []
    for i, (c, name) in enumerate(zip(columns, names)):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None:
            out.append(F.lit(None).cast("double").alias(name))
            continue
        s = top / (1.0 if hi == lo else hi - lo)
        out.append((F.col(c).cast("double") * F.lit(s) - F.lit(lo * s)).alias(name))
    return df.select(*[F.col(c) for c in df.columns], *out)
