"""DuckDB statements of the reports over business dates and of product affinity, used to test the Spark code."""

from cartwheel.plans.cleaning_sql import CLEAN_TRANSACTIONS, age_band
from cartwheel.plans.features_sql import CHURN_RISK

DATED = f"""
SELECT *, CAST(try_strptime(regexp_extract(file_name, '^purchases_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS business_date
FROM ({CLEAN_TRANSACTIONS})
"""

DAILY_REVENUE_TREND = f"""
WITH rows AS MATERIALIZED ({DATED}),
calendar AS (SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS business_date FROM rows)
SELECT c.business_date, count(r.file_name) AS purchases, CAST(coalesce(sum(r.purchase_amount_usd), 0) AS BIGINT) AS revenue,
       count(DISTINCT r.customer_id) AS customers,
       (SELECT CAST(coalesce(sum(purchase_amount_usd), 0) AS BIGINT) FROM rows w
        WHERE w.business_date BETWEEN c.business_date - 6 AND c.business_date) AS revenue_7d
FROM calendar c LEFT JOIN rows r USING (business_date) GROUP BY c.business_date
UNION ALL
SELECT NULL, count(*), CAST(sum(purchase_amount_usd) AS BIGINT), count(DISTINCT customer_id), NULL
FROM rows WHERE business_date IS NULL HAVING count(*) > 0
"""

CUSTOMER_RECENCY = f"""
WITH rows AS MATERIALIZED ({DATED})
SELECT customer_id, min(business_date) AS first_date, max(business_date) AS last_date,
       count(DISTINCT business_date) AS purchase_days, (SELECT max(business_date) FROM rows) - max(business_date) AS days_since_last,
       CASE WHEN count(DISTINCT business_date) > 1
            THEN (max(business_date) - min(business_date)) / (count(DISTINCT business_date) - 1) END AS avg_gap_days
FROM rows GROUP BY customer_id
"""

CUSTOMER_COHORTS = f"""
WITH rows AS MATERIALIZED (
  SELECT *, date_trunc('month', min(business_date) OVER (PARTITION BY customer_id)) AS cohort_month FROM ({DATED})),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM rows GROUP BY cohort_month)
SELECT CAST(r.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', r.cohort_month, date_trunc('month', r.business_date)) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers, count(*) AS purchases,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue
FROM rows r JOIN sizes s ON r.cohort_month IS NOT DISTINCT FROM s.cohort_month GROUP BY 1, 2
"""

# The rows before the last 90 days, and the churn tiers that they alone give.
_EARLIER = f"SELECT * FROM ({DATED}) WHERE business_date < (SELECT max(business_date) FROM ({DATED})) - 89"
_TIERS = CHURN_RISK.replace(CLEAN_TRANSACTIONS, _EARLIER)

CHURN_BACKTEST = f"""
WITH later AS (SELECT customer_id, sum(purchase_amount_usd) AS revenue FROM ({DATED})
               WHERE business_date >= (SELECT max(business_date) FROM ({DATED})) - 89 GROUP BY customer_id)
SELECT churn_risk_tier, count(*) AS customers, count(l.customer_id) AS returned, count(l.customer_id) / count(*) AS return_rate,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS later_revenue
FROM ({_TIERS}) t LEFT JOIN later l ON t.customer_id = l.customer_id GROUP BY churn_risk_tier
"""

_KNOWN = ("last_value({0} IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY file_name, line_no "
          "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {0}")

CUSTOMER_HISTORY = f"""
WITH known AS (
  SELECT customer_id, business_date, file_name, line_no, {_KNOWN.format('age')}, {_KNOWN.format('gender')},
         {_KNOWN.format('subscription_status')}, {_KNOWN.format('frequency_of_purchases')}
  FROM ({DATED}) WHERE business_date IS NOT NULL),
states AS (
  SELECT customer_id, business_date, CASE WHEN age IS NOT NULL THEN {age_band('age')} END AS age_group, gender,
         subscription_status, frequency_of_purchases
  FROM known QUALIFY row_number() OVER (PARTITION BY customer_id, business_date ORDER BY file_name DESC, line_no DESC) = 1),
changes AS (
  SELECT *, row(age_group, gender, subscription_status, frequency_of_purchases) AS state,
         lag(state) OVER (PARTITION BY customer_id ORDER BY business_date) AS previous,
         row_number() OVER (PARTITION BY customer_id ORDER BY business_date) AS nth FROM states)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, business_date AS valid_from,
       lead(business_date) OVER w - 1 AS valid_to, age_group, gender, subscription_status, frequency_of_purchases
FROM changes WHERE nth = 1 OR state IS DISTINCT FROM previous
WINDOW w AS (PARTITION BY customer_id ORDER BY business_date)
"""

PRODUCT_AFFINITY = f"""
WITH bought AS MATERIALIZED (SELECT DISTINCT customer_id, item_purchased AS item, category FROM ({CLEAN_TRANSACTIONS})),
sizes AS (SELECT item, category, count(*) AS customers FROM bought GROUP BY item, category)
SELECT a.item AS item_a, a.category AS category_a, b.item AS item_b, b.category AS category_b,
       any_value(x.customers) AS customers_a, any_value(y.customers) AS customers_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (any_value(x.customers) * any_value(y.customers)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND (a.item, a.category) < (b.item, b.category)
JOIN sizes x ON (x.item, x.category) = (a.item, a.category) JOIN sizes y ON (y.item, y.category) = (b.item, b.category)
GROUP BY a.item, a.category, b.item, b.category
"""

PRODUCT_RECOMMENDATIONS = f"""
WITH bought AS MATERIALIZED (SELECT DISTINCT customer_id, item_purchased AS item, category FROM ({CLEAN_TRANSACTIONS})),
pairs AS MATERIALIZED ({PRODUCT_AFFINITY}),
alike AS (
  SELECT item_a AS item, category_a AS category, item_b AS other, category_b AS other_category,
         customers_both / sqrt(customers_a * customers_b) AS likeness FROM pairs
  UNION ALL SELECT item_b, category_b, item_a, category_a, customers_both / sqrt(customers_a * customers_b) FROM pairs),
scores AS (SELECT customer_id, other, other_category, round(sum(likeness), 6) AS score
           FROM bought JOIN alike USING (item, category) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, other, other_category) AS INTEGER) AS item_rank,
       other AS item_purchased, other_category AS category, score
FROM scores s WHERE score > 0 AND NOT EXISTS (
  SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.item = s.other AND b.category = s.other_category)
QUALIFY item_rank <= 5
"""
