"""Column expressions. Every function takes and returns a Column and stays JVM-side."""

from cartwheel.functions.flags import yes_no
from cartwheel.functions.lookups import age_group, freq_bucket, freq_ordinal, state_region
from cartwheel.functions.numeric import bin_right_closed, r2, to_decimal_like_database
from cartwheel.functions.text import normalize_text, strip_space, title_case

__all__ = [
    "yes_no", "age_group", "freq_bucket", "freq_ordinal", "state_region", "bin_right_closed",
    "r2", "to_decimal_like_database", "normalize_text", "strip_space", "title_case",
]
