"""DuckDB statements of the star schema and the reports over it, used to test the Spark code.

The fact's transaction_sk has no fixed order, so statements that need fact rows use the
clean rows with a known season and their dimension keys.
"""

from cartwheel.plans.cleaning_sql import (BAD_ROW_QUARANTINE, CLEAN_TRANSACTIONS, FILE_HEADER_CHECK, LANDED_PURCHASES,
                                          norm)
from cartwheel.plans.features_sql import CUSTOMER_FEATURES

_SEASONS = "('Winter', 'Spring', 'Summer', 'Fall')"
_SEASON_SK = "(CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 WHEN 'Fall' THEN 4 END)"

DIM_CUSTOMER = f"""
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS customer_sk,
       customer_id, CAST(age AS INTEGER) AS age, age_group, gender, subscription_status,
       CAST(previous_purchases AS INTEGER) AS previous_purchases, frequency_of_purchases, freq_ordinal
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) AS rn
      FROM ({CLEAN_TRANSACTIONS})) WHERE rn = 1
"""

DIM_PRODUCT = f"""
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS product_sk, item_purchased, category
FROM (SELECT *, row_number() OVER (PARTITION BY item_purchased, category ORDER BY file_name, line_no) AS rn
      FROM ({CLEAN_TRANSACTIONS})) WHERE rn = 1
"""

DIM_LOCATION = f"""
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS location_sk,
       location AS state, region
FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY file_name, line_no) AS rn
      FROM ({CLEAN_TRANSACTIONS})) WHERE rn = 1
"""

FACT_DROPPED_ROWS = f"""
SELECT file_name, line_no, season, customer_id, purchase_amount_usd
FROM ({CLEAN_TRANSACTIONS}) WHERE season IS NULL OR season NOT IN {_SEASONS}
"""

# Clean rows that reach the fact, with their dimension keys and the stored rating.
_FACT_ROWS = f"""
SELECT c.file_name, c.line_no, d.customer_sk, p.product_sk, l.location_sk, {_SEASON_SK} AS season_sk,
       c.season AS season_name, p.category, p.item_purchased, l.region, d.age_group, d.gender,
       d.subscription_status AS dim_subscription, c.purchase_amount_usd,
       round(CAST(c.review_rating AS DECIMAL(18,14)), 1) AS stored_rating,
       c.size, c.color, c.discount_applied, c.promo_code_used, c.shipping_type, c.payment_method
FROM ({CLEAN_TRANSACTIONS}) c
JOIN ({DIM_CUSTOMER}) d ON c.customer_id = d.customer_id
JOIN ({DIM_PRODUCT}) p ON c.item_purchased = p.item_purchased AND c.category = p.category
JOIN ({DIM_LOCATION}) l ON c.location = l.state
WHERE c.season IN {_SEASONS}
"""

LOAD_RECONCILIATION = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({CLEAN_TRANSACTIONS})) AS clean_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_FACT_ROWS})) AS fact_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({FACT_DROPPED_ROWS})) AS dropped_rows,
       (SELECT CAST(sum(clv_proxy) AS BIGINT) FROM ({CUSTOMER_FEATURES})) AS clv_total,
       (SELECT CAST(coalesce(sum(purchase_amount_usd), 0) AS BIGINT) FROM ({_FACT_ROWS})) AS fact_revenue,
       (SELECT CAST(coalesce(sum(purchase_amount_usd), 0) AS BIGINT) FROM ({FACT_DROPPED_ROWS})) AS dropped_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM ({CUSTOMER_FEATURES})) AS customers
"""

FILE_LOAD_STATUS = f"""
SELECT h.file_name, h.accepted,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_lines, CAST(coalesce(b.n, 0) AS BIGINT) AS bad_lines,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_lines, CAST(coalesce(d.n, 0) AS BIGINT) AS dropped_lines
FROM ({FILE_HEADER_CHECK}) h
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({LANDED_PURCHASES}) GROUP BY 1) l ON h.file_name = l.file_name
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({BAD_ROW_QUARANTINE}) GROUP BY 1) b ON h.file_name = b.file_name
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({_FACT_ROWS}) GROUP BY 1) f ON h.file_name = f.file_name
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({FACT_DROPPED_ROWS}) GROUP BY 1) d ON h.file_name = d.file_name
"""

REVENUE_BY_CATEGORY_SEASON = f"""
SELECT category, season_name, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue,
       CAST(sum(CAST(stored_rating * 10 AS BIGINT)) AS DOUBLE) / (count(stored_rating) * 10.0) AS avg_rating
FROM ({_FACT_ROWS}) GROUP BY 1, 2
"""

REVENUE_BY_REGION = f"""
SELECT region, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue,
       CAST(count(DISTINCT customer_sk) AS BIGINT) AS customers
FROM ({_FACT_ROWS}) GROUP BY 1
"""

SALES_BY_AGE_GROUP = f"""
SELECT age_group, gender, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue, CAST(count(DISTINCT customer_sk) AS BIGINT) AS customers
FROM ({_FACT_ROWS}) GROUP BY 1, 2
"""

PROMO_USAGE_BY_SUBSCRIPTION = f"""
SELECT dim_subscription AS subscription_status, CAST(count(*) AS BIGINT) AS purchases,
       count_if(discount_applied) / count(*) AS discount_share,
       count_if(promo_code_used) / count(*) AS promo_share,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue
FROM ({_FACT_ROWS}) GROUP BY 1
"""

RATING_BY_PRODUCT = f"""
SELECT product_sk, item_purchased, category, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(CAST(stored_rating * 10 AS BIGINT)) AS DOUBLE) / (count(stored_rating) * 10.0) AS avg_rating,
       CAST(min(stored_rating) AS DECIMAL(3,1)) AS min_rating, CAST(max(stored_rating) AS DECIMAL(3,1)) AS max_rating
FROM ({_FACT_ROWS}) GROUP BY 1, 2, 3
"""

TOP_ITEMS_PER_CATEGORY = f"""
SELECT category, CAST(item_rank AS INTEGER) AS item_rank, item_purchased, revenue, purchases FROM (
  SELECT category, item_purchased, revenue, purchases,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, item_purchased) AS item_rank
  FROM (SELECT category, item_purchased, CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue,
               CAST(count(*) AS BIGINT) AS purchases
        FROM ({_FACT_ROWS}) GROUP BY product_sk, category, item_purchased))
WHERE item_rank <= 5
"""

SHIPPING_PAYMENT_MIX = f"""
SELECT shipping_type, payment_method, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(purchase_amount_usd) AS BIGINT) AS revenue,
       count(*) / (SELECT count(*) FROM ({_FACT_ROWS})) AS share
FROM ({_FACT_ROWS}) GROUP BY 1, 2
"""

SEGMENT_REVENUE = f"""
SELECT f.rfm_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(sum(p.purchases), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(p.revenue), 0) AS BIGINT) AS revenue
FROM ({CUSTOMER_FEATURES}) f
LEFT JOIN ({DIM_CUSTOMER}) d ON f.customer_id = d.customer_id
LEFT JOIN (SELECT customer_sk, count(*) AS purchases, sum(purchase_amount_usd) AS revenue
           FROM ({_FACT_ROWS}) GROUP BY 1) p ON d.customer_sk = p.customer_sk
GROUP BY 1
"""


def _matched(dimension: str, key: str, members: dict[str, str]) -> str:
    """The smallest stored key of each member of a dimension."""
    values = ", ".join(f"{value} AS {name}" for name, value in members.items())
    known = " AND ".join(f"{value} IS NOT NULL" for value in members.values())
    return f"SELECT {values}, min({key}) AS known FROM stored_{dimension} WHERE {known} GROUP BY {', '.join(map(str, range(1, len(members) + 1)))}"


def _keys(dimension: str, key: str, members: dict[str, str]) -> str:
    """Members of the clean rows: their stored key, or a new one by first appearance."""
    names = ", ".join(members)
    return f"""
SELECT {names}, coalesce(known, (SELECT max({key}) FROM stored_{dimension})
       + row_number() OVER (PARTITION BY known IS NULL ORDER BY place)) AS {key}
FROM (SELECT {names}, min((file_name, line_no)) AS place FROM clean GROUP BY {names}) LEFT JOIN ({_matched(dimension, key, members)}) USING ({names})
"""


# Fact rows that the clean rows add to the stored warehouse, without transaction_sk, which has no fixed order.
WAREHOUSE_APPEND = f"""
WITH clean AS MATERIALIZED ({CLEAN_TRANSACTIONS})
SELECT file_name, line_no, customer_sk, product_sk, location_sk, s.known AS season_sk, purchase_amount_usd
FROM clean JOIN ({_matched('dim_season', 'season_sk', {'season': norm('season_name')})}) s USING (season)
JOIN ({_keys('dim_customer', 'customer_sk', {'customer_id': 'customer_id'})}) USING (customer_id)
JOIN ({_keys('dim_product', 'product_sk', {'item_purchased': norm('item_purchased'), 'category': norm('category')})}) USING (item_purchased, category)
JOIN ({_keys('dim_location', 'location_sk', {'location': norm('state')})}) USING (location)
"""
