"""Input rules, quarantine and cleaning of landed purchase lines.

Landed lines that break the input contract are set aside with the first rule they break;
the rest (clean lines) get boolean flags, normalised text, imputed ratings, an age band, a
region and a frequency ordinal. No clean line is added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import age_group, freq_bucket, freq_ordinal, normalize_text, state_region, yes_no
from cartwheel.operators.ordering import materialize
from cartwheel.schemas import FLAG_COLUMNS, INTEGER_COLUMNS, REQUIRED_TEXT_COLUMNS, TEXT_COLUMNS

# Columns whose input rule a line must meet, in the order the rules are checked.
RULE_COLUMNS = INTEGER_COLUMNS + FLAG_COLUMNS + REQUIRED_TEXT_COLUMNS

# Most categories that an error names.
NAMED_IN_ERRORS = 20


class ImputationError(ValueError):
    """A category has missing ratings but no rating to take a median from."""


def rule_broken(column: str) -> Column:
    """True when a landed line breaks the input rule of `column`."""
    if column in FLAG_COLUMNS:
        return yes_no(column).isNull()
    return F.col(column).isNull()


def quarantine_reason(lines: DataFrame) -> Column:
    """Name of the first rule the line breaks, or null for a clean line."""
    expr = None
    for c in RULE_COLUMNS:
        cond = rule_broken(c)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def bad_row_quarantine(landed: DataFrame) -> DataFrame:
    """Landed lines breaking at least one rule, with the first rule broken."""
    return (landed.select("file_name", "line_no", quarantine_reason(landed).alias("reason"))
            .where(F.col("reason").isNotNull()))


def clean_lines(landed: DataFrame) -> DataFrame:
    """Landed lines that break no rule, values as landed."""
    return landed.where(quarantine_reason(landed).isNull())


def input_violations(landed: DataFrame) -> DataFrame:
    """Nine rows (column_name, violations): lines breaking each rule, zero counts included."""
    counts = landed.agg(*[F.count_if(rule_broken(c)).alias(c) for c in RULE_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in RULE_COLUMNS)
    return counts.selectExpr(f"stack({len(RULE_COLUMNS)}, {pairs}) as (column_name, violations)")


def with_normalized_text(lines: DataFrame) -> DataFrame:
    """Replace the ten text attributes by their normalised form."""
    return lines.withColumns({c: normalize_text(c) for c in TEXT_COLUMNS})


def with_flags(lines: DataFrame) -> DataFrame:
    """Replace the three Yes/No columns by booleans (null for any other token)."""
    return lines.withColumns({c: yes_no(c) for c in FLAG_COLUMNS})


def category_rating_medians(clean: DataFrame, category: Column | None = None) -> DataFrame:
    """Per normalised category: exact median rating, rated lines and missing lines.

    One partial aggregation builds a (raw category, rating) histogram, missing ratings as
    their own bucket; categories are normalised on that small table and merged. The counts
    and the median (the mean of the two middle ratings for an even count) are read off it.
    `category` is the normalised category if not that of lines as landed.
    """
    category = normalize_text("category") if category is None else category
    raw = clean.groupBy("category", "review_rating").agg(F.count(F.lit(1)).alias("cnt"))
    hist = raw.withColumn("category", category)
    rated = F.col("review_rating").isNotNull()
    return hist.groupBy("category").agg(
        F.percentile("review_rating", 0.5, F.when(rated, F.col("cnt")).otherwise(0)).alias("median_rating"),
        F.sum(F.when(rated, F.col("cnt")).otherwise(0)).cast("long").alias("rated_lines"),
        F.sum(F.when(~rated, F.col("cnt")).otherwise(0)).cast("long").alias("missing_lines"))


def checked_medians(clean: DataFrame, category: Column | None = None) -> DataFrame:
    """The table of category_rating_medians, written once.

    Raises ImputationError if a category has missing ratings but no rating.
    """
    table = materialize(category_rating_medians(clean, category))
    bad = table.where("missing_lines > 0 and median_rating is null")
    count = bad.count()
    if count:
        names = ", ".join(repr(r.category) for r in bad.orderBy("category").limit(NAMED_IN_ERRORS).collect())
        more = f" and {count - NAMED_IN_ERRORS} more" if count > NAMED_IN_ERRORS else ""
        raise ImputationError(f"no rating to impute missing ratings of {count} categories: {names}{more}")
    return table


def fill_ratings(lines: DataFrame, medians_table: DataFrame) -> DataFrame:
    """Fill missing ratings by the line's normalised category; adds `imputed`."""
    medians_table = medians_table.select("category", F.col("median_rating").alias("_median"))
    return (lines.join(medians_table, "category", "left").withColumn("imputed", F.col("review_rating").isNull())
            .withColumn("review_rating", F.coalesce("review_rating", "_median")).drop("_median"))


def impute_rating(clean: DataFrame) -> DataFrame:
    """(file_name, line_no, category, review_rating, imputed) for every clean line."""
    norm = clean.select("file_name", "line_no", normalize_text("category").alias("category"),
                        "review_rating")
    return fill_ratings(norm, checked_medians(clean)).select(
        "file_name", "line_no", "category", "review_rating", "imputed")


CLEAN_COLUMNS = [
    "file_name", "line_no", "customer_id", "age", "gender", "item_purchased", "category",
    "purchase_amount_usd", "location", "size", "color", "season", "review_rating",
    "subscription_status", "shipping_type", "discount_applied", "promo_code_used",
    "previous_purchases", "payment_method", "frequency_of_purchases", "store_note",
    "age_group", "region", "freq_ordinal",
]


def clean_unrated(landed: DataFrame) -> DataFrame:
    """Clean rows as clean_transactions gives them, but with missing ratings left missing.

    For reports that use no ratings, which then need no medians.
    """
    rows = with_flags(with_normalized_text(clean_lines(landed))).withColumns({
        "age_group": age_group(F.col("age")),
        "region": state_region(F.col("location")),
        "freq_ordinal": freq_ordinal(F.col("frequency_of_purchases")),
    })
    return rows.select(*CLEAN_COLUMNS)


def clean_transactions(landed: DataFrame) -> DataFrame:
    """Clean rows: flags, normalised text, imputed ratings, age band, region, frequency ordinal.

    Fails before returning rows if a missing rating cannot be imputed.
    """
    return fill_ratings(clean_unrated(landed), checked_medians(clean_lines(landed))).select(*CLEAN_COLUMNS)


def stored_transactions(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of clean_transactions without note, age band and region, for jobs that read them several times.

    With `columns`, only these are read, moved and written; category and review_rating must be among them.

    The rows are written once, with missing ratings; medians are taken from what was written and
    filled in whenever the rows are read. So the landed lines are de-duplicated only once.
    """
    rows = clean_unrated(landed).drop("store_note", "age_group", "region")
    rows = materialize(rows.select(*columns) if columns else rows)
    return fill_ratings(rows, checked_medians(rows, F.col("category"))).select(*rows.columns)


def rating_null_profile(landed: DataFrame, clean_rows: DataFrame | None = None) -> DataFrame:
    """One row: clean lines, missing ratings before imputation, nulls left after it (must be 0)."""
    clean = clean_lines(landed)
    before = clean.agg(F.count(F.lit(1)).alias("clean_lines"),
                       F.count_if(F.col("review_rating").isNull()).alias("null_before")).first()
    rows = clean_transactions(landed) if clean_rows is None else clean_rows
    after = rows.agg(
        F.count_if(F.col("review_rating").isNull()).alias("n")).first().n
    if after:
        raise ImputationError(f"{after} ratings are still null after imputation")
    spark = landed.sparkSession
    return spark.createDataFrame([(before.clean_lines, before.null_before, after)],
                                 "clean_lines bigint, null_before bigint, null_after bigint")


# Distinct-value lookup reports: each attribute value found in the landed lines and its mapping.

def _normalized_values(landed: DataFrame, column: str) -> DataFrame:
    """The column's distinct normalised values; each value as landed is normalised once."""
    return landed.select(column).distinct().select(normalize_text(column).alias(column)).distinct()


def age_groups(landed: DataFrame) -> DataFrame:
    return landed.select("age").distinct().select("age", age_group(F.col("age")).alias("age_group"))


def state_regions(landed: DataFrame) -> DataFrame:
    locs = _normalized_values(landed, "location")
    return locs.select("location", state_region(F.col("location")).alias("region"))


def frequency_ordinals(landed: DataFrame) -> DataFrame:
    labels = _normalized_values(landed, "frequency_of_purchases")
    return labels.select("frequency_of_purchases",
                         freq_ordinal(F.col("frequency_of_purchases")).alias("freq_ordinal"))


def frequency_buckets(landed: DataFrame) -> DataFrame:
    labels = _normalized_values(landed, "frequency_of_purchases")
    return labels.select("frequency_of_purchases",
                         freq_bucket(F.col("frequency_of_purchases")).alias("frequency_bucket"))
