"""DuckDB statements of the landing and cleaning results, over the landed tables as views.

They state the same results as the Spark code in an independent form and are used to test
it. Each constant is one complete query.
"""

from cartwheel.functions.lookups import FREQ_BUCKET, FREQ_ORDINAL, STATE_REGION
from cartwheel.schemas import REQUIRED_HEADERS

# White space that Python's str.strip removes, as an RE2 class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def norm(x: str) -> str:
    """Strip and title-case `x` in DuckDB."""
    stripped = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({stripped}, '(\\pL+|\\PL+)'), "
            f"lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') END")


def flag(x: str) -> str:
    t = f"lower(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return f"(CASE WHEN {t} = 'yes' THEN true WHEN {t} = 'no' THEN false END)"


def _case_map(x: str, d: dict, default: str) -> str:
    whens = " ".join(f"WHEN {x} = '{k}' THEN {v!r}" for k, v in d.items())
    return f"(CASE {whens} ELSE {default} END)"


def region(x: str) -> str:
    return _case_map(x, STATE_REGION, "'Other'")


def ordinal(x: str) -> str:
    return f"CAST({_case_map(x, FREQ_ORDINAL, '0')} AS INTEGER)"


def bucket(x: str) -> str:
    return _case_map(x, FREQ_BUCKET, "'Infrequent'")


def age_band(x: str) -> str:
    return (f"(CASE WHEN {x} <= 25 THEN '18-25' WHEN {x} <= 35 THEN '26-35' "
            f"WHEN {x} <= 50 THEN '36-50' ELSE '51+' END)")


_REQUIRED = "[" + ", ".join(f"'{h}'" for h in REQUIRED_HEADERS) + "]"

FILE_HEADER_CHECK = f"""
SELECT file_name, CAST(deliveries AS BIGINT) AS deliveries, len(missing) = 0 AS accepted, missing
FROM (
  SELECT file_name, deliveries,
         list_filter({_REQUIRED}, lambda h: NOT list_contains(string_split(header, ','), h)) AS missing
  FROM (
    SELECT file_name, header,
           count(*) OVER (PARTITION BY file_name) AS deliveries,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS rn
    FROM delivered_files) WHERE rn = 1)
"""

_LINE_COLS = ("file_name, line_no, customer_id, age, gender, item_purchased, category, "
              "purchase_amount_usd, location, size, color, season, "
              "CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating, "
              "subscription_status, shipping_type, discount_applied, promo_code_used, "
              "previous_purchases, payment_method, frequency_of_purchases, store_note")

LANDED_PURCHASES = f"""
SELECT {_LINE_COLS} FROM (
  SELECT DISTINCT ON (file_name, line_no) *
  FROM purchase_lines
  WHERE file_name IN (SELECT file_name FROM ({FILE_HEADER_CHECK}) WHERE accepted)
  ORDER BY file_name, line_no, received_at, delivery_id)
"""

_RULES = [("customer_id", "customer_id IS NULL"),
          ("purchase_amount_usd", "purchase_amount_usd IS NULL"),
          ("previous_purchases", "previous_purchases IS NULL"),
          ("subscription_status", f"{flag('subscription_status')} IS NULL"),
          ("discount_applied", f"{flag('discount_applied')} IS NULL"),
          ("promo_code_used", f"{flag('promo_code_used')} IS NULL"),
          ("item_purchased", "item_purchased IS NULL"),
          ("category", "category IS NULL"),
          ("location", "location IS NULL")]
_REASON = "CASE " + " ".join(f"WHEN {cond} THEN '{c}'" for c, cond in _RULES) + " END"

BAD_ROW_QUARANTINE = f"""
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no, {_REASON} AS reason FROM ({LANDED_PURCHASES})) WHERE reason IS NOT NULL
"""

INPUT_VIOLATIONS = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS violations FROM ({LANDED_PURCHASES})"
    for c, cond in _RULES) + ")"

CLEAN_LINES = f"SELECT * FROM ({LANDED_PURCHASES}) WHERE ({_REASON}) IS NULL"

CATEGORY_RATING_MEDIANS = f"""
SELECT {norm('category')} AS category,
       median(review_rating) AS median_rating,
       CAST(count(review_rating) AS BIGINT) AS rated_lines,
       CAST(count_if(review_rating IS NULL) AS BIGINT) AS missing_lines
FROM ({CLEAN_LINES}) GROUP BY 1
"""

_TEXT = ["gender", "item_purchased", "category", "location", "size", "color", "season",
         "shipping_type", "payment_method", "frequency_of_purchases"]

NORMALIZE_TEXT = ("SELECT file_name, line_no, " + ", ".join(f"{norm(c)} AS {c}" for c in _TEXT)
                  + f" FROM ({LANDED_PURCHASES})")

YES_NO_FLAGS = (f"SELECT file_name, line_no, {flag('subscription_status')} AS subscription_status, "
                f"{flag('discount_applied')} AS discount_applied, "
                f"{flag('promo_code_used')} AS promo_code_used FROM ({LANDED_PURCHASES})")

CLEAN_TRANSACTIONS = f"""
SELECT file_name, line_no, customer_id, age, {norm('gender')} AS gender,
       {norm('item_purchased')} AS item_purchased, c.category, purchase_amount_usd,
       {norm('location')} AS location, {norm('size')} AS size, {norm('color')} AS color,
       {norm('season')} AS season, coalesce(review_rating, m.median_rating) AS review_rating,
       {flag('subscription_status')} AS subscription_status, {norm('shipping_type')} AS shipping_type,
       {flag('discount_applied')} AS discount_applied, {flag('promo_code_used')} AS promo_code_used,
       previous_purchases, {norm('payment_method')} AS payment_method,
       {norm('frequency_of_purchases')} AS frequency_of_purchases, store_note,
       {age_band('age')} AS age_group, {region(norm('location'))} AS region,
       {ordinal(norm('frequency_of_purchases'))} AS freq_ordinal
FROM (SELECT * EXCLUDE (category), {norm('category')} AS category FROM ({CLEAN_LINES})) c
LEFT JOIN ({CATEGORY_RATING_MEDIANS}) m ON c.category = m.category
"""

IMPUTE_RATING = f"""
SELECT file_name, line_no, c.category, coalesce(review_rating, m.median_rating) AS review_rating,
       review_rating IS NULL AS imputed
FROM (SELECT file_name, line_no, review_rating, {norm('category')} AS category FROM ({CLEAN_LINES})) c
LEFT JOIN ({CATEGORY_RATING_MEDIANS}) m ON c.category = m.category
"""

RATING_NULL_PROFILE = f"""
SELECT CAST(count(*) AS BIGINT) AS clean_lines,
       CAST(count_if(review_rating IS NULL) AS BIGINT) AS null_before,
       (SELECT CAST(count_if(review_rating IS NULL) AS BIGINT) FROM ({CLEAN_TRANSACTIONS})) AS null_after
FROM ({CLEAN_LINES})
"""

AGE_GROUP = f"SELECT DISTINCT age, {age_band('age')} AS age_group FROM ({LANDED_PURCHASES})"

STATE_REGION_SQL = (f"SELECT DISTINCT {norm('location')} AS location, {region(norm('location'))} AS region "
                    f"FROM ({LANDED_PURCHASES})")

FREQUENCY_ORDINAL = (f"SELECT DISTINCT {norm('frequency_of_purchases')} AS frequency_of_purchases, "
                     f"{ordinal(norm('frequency_of_purchases'))} AS freq_ordinal FROM ({LANDED_PURCHASES})")

FREQUENCY_BUCKET = (f"SELECT DISTINCT {norm('frequency_of_purchases')} AS frequency_of_purchases, "
                    f"{bucket(norm('frequency_of_purchases'))} AS frequency_bucket FROM ({LANDED_PURCHASES})")

REDELIVERY_AUDIT = """
SELECT d.file_name, CAST(d.deliveries AS BIGINT) AS deliveries,
       CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       d.first_received, d.last_received
FROM (SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received,
             max(received_at) AS last_received
      FROM delivered_files GROUP BY file_name HAVING count(*) > 1) d
LEFT JOIN (SELECT file_name, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines
           FROM purchase_lines GROUP BY file_name) l ON d.file_name = l.file_name
"""
