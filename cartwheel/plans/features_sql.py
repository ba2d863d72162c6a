"""DuckDB statements of the customer feature results, used to test the Spark code."""

from cartwheel.plans.cleaning_sql import CLEAN_TRANSACTIONS, bucket, ordinal


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


CUSTOMER_ROLLUP = f"""
SELECT customer_id, total_spend, total_spend / transaction_count AS avg_spend, transaction_count,
       rating_micro / (transaction_count * 1000000.0) AS avg_rating,
       promo_used_count, discount_used_count, previous_purchases, frequency_raw, subscription,
       {ordinal('frequency_raw')} AS freq_ordinal
FROM (
  SELECT customer_id,
         CAST(sum(purchase_amount_usd) AS BIGINT) AS total_spend,
         CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(sum(CAST(round(review_rating * 1000000.0) AS BIGINT)) AS DOUBLE) AS rating_micro,
         CAST(count_if(promo_code_used) AS BIGINT) AS promo_used_count,
         CAST(count_if(discount_applied) AS BIGINT) AS discount_used_count,
         arg_min(previous_purchases, (file_name, line_no)) AS previous_purchases,
         arg_min(frequency_of_purchases, (file_name, line_no)) AS frequency_raw,
         arg_min(subscription_status, (file_name, line_no)) AS subscription
  FROM ({CLEAN_TRANSACTIONS}) GROUP BY customer_id)
"""

_SCALED = f"""
SELECT *,
  CASE WHEN subscription THEN 100 ELSE 0 END AS sub_val,
  freq_ordinal * (100.0 / CASE WHEN fmax = fmin THEN 1 ELSE fmax - fmin END)
    - fmin * (100.0 / CASE WHEN fmax = fmin THEN 1 ELSE fmax - fmin END) AS freq_norm,
  previous_purchases * (100.0 / CASE WHEN pmax = pmin THEN 1 ELSE pmax - pmin END)
    - pmin * (100.0 / CASE WHEN pmax = pmin THEN 1 ELSE pmax - pmin END) AS prev_norm,
  avg_rating * (100.0 / CASE WHEN rmax = rmin THEN 1 ELSE rmax - rmin END)
    - rmin * (100.0 / CASE WHEN rmax = rmin THEN 1 ELSE rmax - rmin END) AS rate_norm
FROM ({CUSTOMER_ROLLUP}),
  (SELECT CAST(min(freq_ordinal) AS DOUBLE) fmin, CAST(max(freq_ordinal) AS DOUBLE) fmax,
          CAST(min(previous_purchases) AS DOUBLE) pmin, CAST(max(previous_purchases) AS DOUBLE) pmax,
          min(avg_rating) rmin, max(avg_rating) rmax FROM ({CUSTOMER_ROLLUP}))
"""

MINMAX_SCALE = f"SELECT customer_id, freq_norm, prev_norm, rate_norm, sub_val FROM ({_SCALED})"

_SCORED = f"""
SELECT *, {r2('100.0 - engagement')} AS churn_base FROM (
  SELECT *,
    {r2('freq_norm * 0.4::DOUBLE + prev_norm * 0.4::DOUBLE + sub_val * 0.2::DOUBLE')} AS engagement,
    {r2('prev_norm * 0.6::DOUBLE + sub_val * 0.2::DOUBLE + rate_norm * 0.2::DOUBLE')} AS loyalty,
    {r2('(promo_used_count + discount_used_count)::DOUBLE / (2 * greatest(transaction_count, 1))::DOUBLE * 100.0')} AS promo
  FROM ({_SCALED}))
"""

_CHURN = f"""
SELECT *, CASE WHEN NOT subscription AND freq_ordinal <= 1
               THEN {r2('least(churn_base * 1.25::DOUBLE, 100.0)')} ELSE churn_base END AS churn_risk_score
FROM ({_SCORED})
"""


def _tier(x: str, top: int) -> str:
    return (f"(CASE WHEN {x} > -0.01 AND {x} <= 33 THEN 'Low' WHEN {x} > 33 AND {x} <= 66 THEN 'Medium' "
            f"WHEN {x} > 66 AND {x} <= {top} THEN 'High' END)")


ENGAGEMENT_SCORE = f"SELECT customer_id, CAST(engagement AS DECIMAL(5,2)) AS engagement_score FROM ({_SCORED})"
LOYALTY_SCORE = f"SELECT customer_id, CAST(loyalty AS DECIMAL(5,2)) AS loyalty_score FROM ({_SCORED})"
PROMO_SENSITIVITY = (f"SELECT customer_id, CAST(promo AS DECIMAL(5,2)) AS promo_sensitivity_score "
                     f"FROM ({_SCORED})")
ENGAGEMENT_TIER = (f"SELECT customer_id, CAST(engagement AS DECIMAL(5,2)) AS engagement_score, "
                   f"{_tier('engagement', 100)} AS engagement_tier FROM ({_SCORED})")
CHURN_RISK = (f"SELECT customer_id, churn_risk_score, {_tier('churn_risk_score', 125)} AS churn_risk_tier "
              f"FROM ({_CHURN})")
CLV_PROXY = f"SELECT customer_id, total_spend AS clv_proxy FROM ({CUSTOMER_ROLLUP})"

QUARTILE_EDGES = f"""
SELECT measure, CAST(count(*) AS BIGINT) AS n,
       quantile_cont(v, 0.0) AS q0, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
       quantile_cont(v, 0.75) AS q3, quantile_cont(v, 1.0) AS q4
FROM (SELECT 'previous_purchases' AS measure, CAST(previous_purchases AS DOUBLE) AS v FROM ({CUSTOMER_ROLLUP})
      UNION ALL SELECT 'total_spend', CAST(total_spend AS DOUBLE) FROM ({CUSTOMER_ROLLUP}))
GROUP BY measure
"""

RFM_SCORES = f"""
WITH r AS ({CUSTOMER_ROLLUP}),
e AS (SELECT * FROM ({QUARTILE_EDGES})),
p AS (SELECT * FROM e WHERE measure = 'previous_purchases'),
t AS (SELECT * FROM e WHERE measure = 'total_spend'),
ranked AS (SELECT *, row_number() OVER (ORDER BY freq_ordinal, customer_id) AS rk,
                  count(*) OVER () AS cnt FROM r)
SELECT customer_id, r_score, f_score, m_score, r_score + f_score + m_score AS rfm_sum
FROM (
  SELECT customer_id, subscription,
    CAST(1 + (previous_purchases > p.q1)::INT + (previous_purchases > p.q2)::INT
         + (previous_purchases > p.q3)::INT AS INTEGER) AS r_score,
    CAST(1 + (4 * (rk - 1) > 1 * (cnt - 1))::INT + (4 * (rk - 1) > 2 * (cnt - 1))::INT
         + (4 * (rk - 1) > 3 * (cnt - 1))::INT AS INTEGER) AS f_score,
    CAST(1 + (total_spend > t.q1)::INT + (total_spend > t.q2)::INT + (total_spend > t.q3)::INT AS INTEGER) AS m_score
  FROM ranked, p, t)
"""


def segment(s: str, sub: str) -> str:
    return (f"(CASE WHEN {s} >= 10 THEN 'Champions' WHEN {s} >= 8 AND {sub} THEN 'Loyal Subscribers' "
            f"WHEN {s} >= 8 THEN 'Loyal' WHEN {s} >= 6 THEN 'Potential Loyalists' "
            f"WHEN {s} >= 4 AND NOT {sub} THEN 'At Risk' ELSE 'Hibernating' END)")


RFM_SEGMENT = (f"SELECT s.customer_id, s.rfm_sum, r.subscription, {segment('s.rfm_sum', 'r.subscription')} AS rfm_segment "
               f"FROM ({RFM_SCORES}) s JOIN ({CUSTOMER_ROLLUP}) r ON s.customer_id = r.customer_id")

CUSTOMER_FEATURES = f"""
SELECT c.customer_id, CAST(c.total_spend AS BIGINT) AS clv_proxy,
       CAST(c.engagement AS DECIMAL(5,2)) AS engagement_score,
       CAST(c.loyalty AS DECIMAL(5,2)) AS loyalty_score,
       CAST(c.promo AS DECIMAL(5,2)) AS promo_sensitivity_score,
       {_tier('c.engagement', 100)} AS engagement_tier,
       {_tier('c.churn_risk_score', 125)} AS churn_risk_tier,
       {bucket('c.frequency_raw')} AS frequency_bucket,
       {segment('s.rfm_sum', 'c.subscription')} AS rfm_segment
FROM ({_CHURN}) c JOIN ({RFM_SCORES}) s ON c.customer_id = s.customer_id
"""

ENGAGEMENT_TIER_COUNTS = (f"SELECT engagement_tier, CAST(count(*) AS BIGINT) AS customers "
                          f"FROM ({CUSTOMER_FEATURES}) GROUP BY 1")

FEATURE_SEGMENT_DISTRIBUTION = (f"SELECT engagement_tier, churn_risk_tier, rfm_segment, "
                                f"CAST(count(*) AS BIGINT) AS n FROM ({CUSTOMER_FEATURES}) "
                                f"GROUP BY 1, 2, 3 ORDER BY n DESC, 1, 2, 3")
