"""Text normalisation: strip surrounding white space, then title-case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip removes: ASCII white space, the four separator controls,
# next line, no-break space and the Unicode space separators.
WHITE_SPACE = "".join(chr(c) for c in (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Runs of letters and runs of everything else; a run of letters starts a word.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the value or follows a non-letter; lower the rest.

    `bi-weekly` gives `Bi-Weekly`, `men's belt` gives `Men'S Belt`, `XL` gives `Xl`.
    Inner white space is kept. Null stays null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    recased = F.transform(runs, F.initcap)
    return F.array_join(recased, "")


def normalize_text(c: Column | str) -> Column:
    """Strip, then title-case. Idempotent and independent of case and surrounding space."""
    return title_case(strip_space(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
