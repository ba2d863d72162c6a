"""DuckDB statements of the dashboard's figures, used to test the Spark code."""

from cartwheel.plans.cleaning_sql import ordinal
from cartwheel.plans.timeline_sql import DATED

_FILTERS = ["month", "region", "category", "age_group", "subscription_status"]
_NAMES = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _FILTERS)

DASHBOARD_CUBE = f"""
WITH rows AS MATERIALIZED ({DATED}),
first AS (SELECT customer_id, age_group, subscription_status FROM rows
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1),
sold AS (SELECT CAST(date_trunc('month', r.business_date) AS DATE) AS month, r.region, r.category, f.age_group, f.subscription_status,
                customer_id, r.purchase_amount_usd
         FROM rows r JOIN first f USING (customer_id) WHERE r.season IN ('Winter', 'Spring', 'Summer', 'Fall'))
SELECT concat_ws(',', {_NAMES}) AS grouped_by, {', '.join(_FILTERS)}, count(*) AS purchases,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
FROM sold GROUP BY CUBE ({', '.join(_FILTERS)})
"""

_EDGES = ", ".join(f"quantile_cont({m}, {p}) OVER (PARTITION BY month) AS {m}_{i}"
                   for m in ("history", "spend") for i, p in enumerate((0.25, 0.5, 0.75)))
_VALUE_SCORES = " + ".join(f"CAST({m} > {m}_{i} AS INTEGER)" for m in ("history", "spend") for i in range(3))
_RANK_SCORE = " + ".join(f"CAST(4 * (place - 1) > {k} * (n - 1) AS INTEGER)" for k in (1, 2, 3))

SEGMENT_MIGRATION = f"""
WITH rows AS MATERIALIZED (SELECT *, CAST(date_trunc('month', business_date) AS DATE) AS bought FROM ({DATED}) WHERE business_date IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 MONTH)) AS DATE) AS month FROM rows),
states AS (
  SELECT month, customer_id, sum(purchase_amount_usd) AS spend, arg_min(previous_purchases, (file_name, line_no)) AS history,
         arg_min(subscription_status, (file_name, line_no)) AS subscriber,
         arg_min(frequency_of_purchases, (file_name, line_no)) FILTER (frequency_of_purchases IS NOT NULL) AS frequency,
         coalesce(sum(purchase_amount_usd) FILTER (bought = month), 0) AS revenue
  FROM months JOIN rows ON bought <= month GROUP BY month, customer_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY {ordinal('frequency')}, customer_id) AS place,
         count(*) OVER (PARTITION BY month) AS n, {_EDGES} FROM states),
summed AS (SELECT *, 3 + {_VALUE_SCORES} + {_RANK_SCORE} AS score FROM ranked),
segments AS (
  SELECT *, CASE WHEN score >= 10 THEN 'Champions' WHEN score >= 8 AND subscriber THEN 'Loyal Subscribers' WHEN score >= 8 THEN 'Loyal'
                 WHEN score >= 6 THEN 'Potential Loyalists' WHEN score >= 4 AND NOT subscriber THEN 'At Risk' ELSE 'Hibernating' END AS segment
  FROM summed),
moves AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS from_segment FROM segments)
SELECT month, from_segment, segment AS to_segment, count(*) AS customers, CAST(sum(revenue) AS BIGINT) AS revenue
FROM moves GROUP BY month, from_segment, segment
"""
