"""Lookups of the retail domain: regions, purchase-frequency labels and age bands."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# US Census Bureau regions of the 50 states, written as title-cased state names.
# The District of Columbia and territories are not states and fall to "Other".
CENSUS_REGIONS: dict[str, list[str]] = {
    "Northeast": [
        "Connecticut", "Maine", "Massachusetts", "New Hampshire", "New Jersey", "New York",
        "Pennsylvania", "Rhode Island", "Vermont",
    ],
    "Midwest": [
        "Illinois", "Indiana", "Iowa", "Kansas", "Michigan", "Minnesota", "Missouri",
        "Nebraska", "North Dakota", "Ohio", "South Dakota", "Wisconsin",
    ],
    "South": [
        "Alabama", "Arkansas", "Delaware", "Florida", "Georgia", "Kentucky", "Louisiana",
        "Maryland", "Mississippi", "North Carolina", "Oklahoma", "South Carolina", "Tennessee",
        "Texas", "Virginia", "West Virginia",
    ],
    "West": [
        "Alaska", "Arizona", "California", "Colorado", "Hawaii", "Idaho", "Montana", "Nevada",
        "New Mexico", "Oregon", "Utah", "Washington", "Wyoming",
    ],
}
STATE_REGION: dict[str, str] = {s: r for r, states in CENSUS_REGIONS.items() for s in states}
OTHER_REGION = "Other"

# Normalised purchase-frequency labels: their ordinal (0..4) and their bucket.
# Any other label, and null, is ordinal 0 and bucket "Infrequent".
FREQ_ORDINAL: dict[str, int] = {
    "Weekly": 4, "Bi-Weekly": 3, "Fortnightly": 3, "Monthly": 2,
    "Every 3 Months": 1, "Quarterly": 1, "Annually": 0,
}
FREQ_BUCKET: dict[str, str] = {
    "Weekly": "Weekly", "Bi-Weekly": "Frequent", "Fortnightly": "Frequent",
    "Monthly": "Occasional", "Every 3 Months": "Infrequent", "Quarterly": "Infrequent",
    "Annually": "Infrequent",
}
DEFAULT_BUCKET = "Infrequent"

# Age bands by inclusive upper bound; above the last bound, and null, is "51+".
AGE_BANDS: list[tuple[int, str]] = [(25, "18-25"), (35, "26-35"), (50, "36-50")]
OLDEST_BAND = "51+"


def _map_literal(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def _lookup(c: Column, d: dict, default) -> Column:
    """Map lookup with a default for unknown or null keys."""
    return F.coalesce(F.try_element_at(_map_literal(d), c), F.lit(default))


def state_region(location: Column) -> Column:
    """Region of a normalised state name; anything else, null included, is `Other`."""
    return _lookup(location, STATE_REGION, OTHER_REGION)


def freq_ordinal(label: Column) -> Column:
    """Ordinal 0..4 of a normalised frequency label; unknown and null give 0."""
    return _lookup(label, FREQ_ORDINAL, 0).cast("int")


def freq_bucket(label: Column) -> Column:
    """Bucket of a normalised frequency label; unknown and null give `Infrequent`."""
    return _lookup(label, FREQ_BUCKET, DEFAULT_BUCKET)


def age_group(age: Column) -> Column:
    """Age band; under-18s fall in the first band and a null age in the last."""
    expr = None
    for bound, label in AGE_BANDS:
        cond = age <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))
