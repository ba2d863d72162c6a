"""Yes/No flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.text import _col, strip_space


def yes_no(c: Column | str) -> Column:
    """`yes` is true and `no` is false after stripping and lower-casing; anything else is null.

    Not a boolean cast, which would also accept `y`, `true` and `1`.
    """
    token = F.lower(strip_space(c))
    # The usual spellings first: stripping and lower-casing take many times longer than comparing.
    return (F.when(_col(c) == "Yes", F.lit(True)).when(_col(c) == "No", F.lit(False))
            .when(token == "yes", F.lit(True)).when(token == "no", F.lit(False)))
