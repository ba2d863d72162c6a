"""Customer features: rollup, scaled scores, tiers, churn risk and RFM segments.

Scores are relative to the whole customer population (min-max scaling, quartiles, ranks),
so the feature table is always recomputed over all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import bin_right_closed, freq_bucket, freq_ordinal, r2
from cartwheel.operators.ordering import first_in_order, number_rows
from cartwheel.operators.quantiles import linear_quantiles, value_histogram
from cartwheel.operators.scaling import minmax_scale

# Tier edges: intervals open on the left, closed on the right.
TIER_LABELS = ["Low", "Medium", "High"]
ENGAGEMENT_EDGES = [-0.01, 33, 66, 100]
CHURN_EDGES = [-0.01, 33, 66, 125]

# Columns of clean rows that the rollup reads.
ROLLUP_COLUMNS = ["file_name", "line_no", "customer_id", "purchase_amount_usd", "review_rating", "promo_code_used",
                  "discount_applied", "previous_purchases", "subscription_status", "frequency_of_purchases"]

# Ratings are summed as whole millionths so the mean does not depend on summation order.
_MICRO = 1_000_000


class QuartileError(ValueError):
    """Quartile scores are undefined: equal edges or fewer than two customers."""


def customer_rollup(clean_rows: DataFrame) -> DataFrame:
    """One row per customer: spend, counts, mean rating and first-seen attributes.

    previous_purchases and subscription come from the customer's first row in source order
    (file_name, line_no); frequency_raw is the first non-null normalised frequency label.
    Every aggregate is mergeable, so a customer holding a large share of the rows is
    combined map-side rather than in one task.
    """
    order = ["file_name", "line_no"]
    agg = clean_rows.groupBy("customer_id").agg(
        F.sum("purchase_amount_usd").alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.round(F.col("review_rating") * _MICRO).cast("long")).alias("_rating_micro"),
        F.count_if("promo_code_used").alias("promo_used_count"),
        F.count_if("discount_applied").alias("discount_used_count"),
        first_in_order(order, ["previous_purchases", "subscription_status"], alias="_first"),
        first_in_order(order, ["frequency_of_purchases"], skip_null="frequency_of_purchases",
                       alias="_first_freq"),
    )
    return agg.select(
        "customer_id", "total_spend",
        (F.col("total_spend").cast("double") / F.col("transaction_count")).alias("avg_spend"),
        "transaction_count",
        (F.col("_rating_micro").cast("double") / (F.col("transaction_count") * F.lit(float(_MICRO))))
        .alias("avg_rating"),
        "promo_used_count", "discount_used_count",
        F.col("_first.previous_purchases").alias("previous_purchases"),
        F.col("_first_freq.frequency_of_purchases").alias("frequency_raw"),
        F.col("_first.subscription_status").alias("subscription"),
        freq_ordinal(F.col("_first_freq.frequency_of_purchases")).alias("freq_ordinal"),
    )


def scaled_components(rollup: DataFrame) -> DataFrame:
    """Rollup plus freq_norm, prev_norm, rate_norm (0..100 over all customers) and sub_val."""
    scaled = minmax_scale(rollup, ["freq_ordinal", "previous_purchases", "avg_rating"],
                          ["freq_norm", "prev_norm", "rate_norm"])
    return scaled.withColumn("sub_val", F.when(F.col("subscription"), 100).otherwise(0))


def minmax_scale_report(rollup: DataFrame) -> DataFrame:
    return scaled_components(rollup).select("customer_id", "freq_norm", "prev_norm", "rate_norm", "sub_val")


def engagement_expr() -> F.Column:
    """r2(0.4 freq_norm + 0.4 prev_norm + 0.2 sub_val), terms added left to right."""
    return r2(F.col("freq_norm") * 0.4 + F.col("prev_norm") * 0.4
              + F.col("sub_val").cast("double") * 0.2)


def loyalty_expr() -> F.Column:
    """r2(0.6 prev_norm + 0.2 sub_val + 0.2 rate_norm), terms added left to right."""
    return r2(F.col("prev_norm") * 0.6 + F.col("sub_val").cast("double") * 0.2
              + F.col("rate_norm") * 0.2)


def promo_expr() -> F.Column:
    """r2((promos + discounts) / (2 max(transactions, 1)) * 100): the mean of the two usage rates."""
    uses = (F.col("promo_used_count") + F.col("discount_used_count")).cast("double")
    per = (F.greatest(F.col("transaction_count"), F.lit(1)) * 2).cast("double")
    return r2(uses / per * 100.0)


def with_scores(scaled: DataFrame) -> DataFrame:
    """Add engagement, loyalty and promo (doubles rounded to two places)."""
    return scaled.withColumns({"engagement": engagement_expr(), "loyalty": loyalty_expr(),
                               "promo": promo_expr()})


def with_churn(scored: DataFrame) -> DataFrame:
    """Add churn_risk_score: inverse engagement, amplified by 1.25 (capped at 100) for
    non-subscribers whose frequency ordinal is at most 1."""
    base = r2(F.lit(100.0) - F.col("engagement"))
    rare = (~F.col("subscription")) & (F.col("freq_ordinal") <= 1)
    amplified = r2(F.least(base * 1.25, F.lit(100.0)))
    return scored.withColumn("churn_risk_score", F.when(rare, amplified).otherwise(base))


def _dec(c: str) -> F.Column:
    return F.col(c).cast("decimal(5,2)")


def engagement_scores(rollup: DataFrame) -> DataFrame:
    s = with_scores(scaled_components(rollup))
    return s.select("customer_id", _dec("engagement").alias("engagement_score"))


def loyalty_scores(rollup: DataFrame) -> DataFrame:
    s = with_scores(scaled_components(rollup))
    return s.select("customer_id", _dec("loyalty").alias("loyalty_score"))


def promo_sensitivity(rollup: DataFrame) -> DataFrame:
    return rollup.select("customer_id", promo_expr().cast("decimal(5,2)").alias("promo_sensitivity_score"))


def engagement_tiers(rollup: DataFrame) -> DataFrame:
    s = with_scores(scaled_components(rollup))
    return s.select("customer_id", _dec("engagement").alias("engagement_score"),
                    bin_right_closed(F.col("engagement"), ENGAGEMENT_EDGES, TIER_LABELS)
                    .alias("engagement_tier"))


def churn_risk(rollup: DataFrame) -> DataFrame:
    s = with_churn(with_scores(scaled_components(rollup)))
    return s.select("customer_id", "churn_risk_score",
                    bin_right_closed(F.col("churn_risk_score"), CHURN_EDGES, TIER_LABELS)
                    .alias("churn_risk_tier"))


QUARTILE_MEASURES = ["previous_purchases", "total_spend"]
QUARTILE_NAMES = ["q0", "q1", "q2", "q3", "q4"]


def quartile_edges(rollup: DataFrame) -> DataFrame:
    """Exact quartile edges (linear interpolation) of history and total spend over customers.

    The two measures are stacked into (measure, value) and reduced to a value histogram;
    only distinct values are ranked.
    """
    stacked = rollup.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value"))
        for m in QUARTILE_MEASURES])).alias("m")).select("m.*")
    hist = value_histogram(stacked, ["measure"], "value")
    return linear_quantiles(hist, ["measure"], "value", [0, 0.25, 0.5, 0.75, 1.0], QUARTILE_NAMES)


def checked_quartile_edges(rollup: DataFrame, customers: int | None = None) -> dict[str, list[float]]:
    """Quartile edges per measure, failing clearly on equal edges or fewer than two customers."""
    rows = {r.measure: r for r in quartile_edges(rollup).collect()}
    n = customers if customers is not None else (rows["total_spend"].n if rows else 0)
    if n < 2 or len(rows) < len(QUARTILE_MEASURES):
        raise QuartileError(f"quartile scores need at least two customers, found {n}")
    edges = {}
    for m in QUARTILE_MEASURES:
        qs = [rows[m][q] for q in QUARTILE_NAMES]
        if len(set(qs)) < len(qs):
            raise QuartileError(f"equal quartile edges for {m}: {qs}")
        edges[m] = qs
    return edges


def _value_score(col: str, qs: list[float]) -> F.Column:
    x = F.col(col).cast("double")
    return (F.lit(1) + (x > qs[1]).cast("int") + (x > qs[2]).cast("int")
            + (x > qs[3]).cast("int")).cast("int")


def rfm_scores(rollup: DataFrame) -> DataFrame:
    """The rollup's rows with r_score, f_score, m_score and their sum.

    R and M come from value quartiles, F from the rank by (freq_ordinal, customer_id): for rank
    r of n, f_score = 1 + #{k in 1..3 : 4(r - 1) > k(n - 1)}, so equal ordinals can get
    different scores. Ranks are numbered with a distributed range sort.
    """
    edges = checked_quartile_edges(rollup)
    n = rollup.count()
    r1 = F.col("_rank") - 1
    f_score = F.lit(1)
    for k in (1, 2, 3):
        f_score = f_score + (r1 * 4 > F.lit(k * (n - 1))).cast("int")
    scored = number_rows(rollup, ["freq_ordinal", "customer_id"], "_rank").withColumns({
        "r_score": _value_score("previous_purchases", edges["previous_purchases"]),
        "f_score": f_score.cast("int"),
        "m_score": _value_score("total_spend", edges["total_spend"])}).drop("_rank")
    return scored.withColumn("rfm_sum", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def rfm_label(rfm_sum: F.Column, subscriber: F.Column) -> F.Column:
    """Segment from the RFM sum (3..12) and subscription, first matching rule."""
    return (F.when(rfm_sum >= 10, "Champions")
            .when((rfm_sum >= 8) & subscriber, "Loyal Subscribers")
            .when(rfm_sum >= 8, "Loyal")
            .when(rfm_sum >= 6, "Potential Loyalists")
            .when((rfm_sum >= 4) & ~subscriber, "At Risk")
            .otherwise("Hibernating"))


def rfm_segments(rollup: DataFrame) -> DataFrame:
    s = rfm_scores(rollup)
    return s.select("customer_id", "rfm_sum", "subscription",
                    rfm_label(F.col("rfm_sum"), F.col("subscription")).alias("rfm_segment"))


def customer_features(rollup: DataFrame) -> DataFrame:
    """The nine-column feature table, one row per customer of the rollup."""
    return with_churn(with_scores(scaled_components(rfm_scores(rollup)))).select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("total_spend").cast("long").alias("clv_proxy"),
        _dec("engagement").alias("engagement_score"),
        _dec("loyalty").alias("loyalty_score"),
        _dec("promo").alias("promo_sensitivity_score"),
        bin_right_closed(F.col("engagement"), ENGAGEMENT_EDGES, TIER_LABELS).alias("engagement_tier"),
        bin_right_closed(F.col("churn_risk_score"), CHURN_EDGES, TIER_LABELS).alias("churn_risk_tier"),
        freq_bucket(F.col("frequency_raw")).alias("frequency_bucket"),
        rfm_label(F.col("rfm_sum"), F.col("subscription")).alias("rfm_segment"),
    )


def clv_proxy(rollup: DataFrame) -> DataFrame:
    return rollup.select("customer_id", F.col("total_spend").cast("long").alias("clv_proxy"))


def engagement_tier_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("engagement_tier").agg(F.count(F.lit(1)).alias("customers"))


def feature_segment_distribution(features: DataFrame) -> DataFrame:
    """Customers per (engagement tier, churn tier, segment), largest first, ties by labels."""
    keys = ["engagement_tier", "churn_risk_tier", "rfm_segment"]
    return (features.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_last(k) for k in keys]))
