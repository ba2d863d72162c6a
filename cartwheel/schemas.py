"""Declared table schemas and the CSV header mapping."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 18 required CSV headers and the snake-case column each one becomes, in file order.
HEADER_COLUMNS: list[tuple[str, str]] = [
    ("Customer ID", "customer_id"),
    ("Age", "age"),
    ("Gender", "gender"),
    ("Item Purchased", "item_purchased"),
    ("Category", "category"),
    ("Purchase Amount (USD)", "purchase_amount_usd"),
    ("Location", "location"),
    ("Size", "size"),
    ("Color", "color"),
    ("Season", "season"),
    ("Review Rating", "review_rating"),
    ("Subscription Status", "subscription_status"),
    ("Shipping Type", "shipping_type"),
    ("Discount Applied", "discount_applied"),
    ("Promo Code Used", "promo_code_used"),
    ("Previous Purchases", "previous_purchases"),
    ("Payment Method", "payment_method"),
    ("Frequency of Purchases", "frequency_of_purchases"),
]
REQUIRED_HEADERS: list[str] = [h for h, _ in HEADER_COLUMNS]
EXTRA_HEADERS: list[tuple[str, str]] = [("Store Note", "store_note")]

# Columns that must hold whole numbers in every input line.
INTEGER_COLUMNS = ["customer_id", "purchase_amount_usd", "previous_purchases"]
# Raw Yes/No columns that become booleans.
FLAG_COLUMNS = ["subscription_status", "discount_applied", "promo_code_used"]
# Free-text attributes that are stripped and title-cased.
TEXT_COLUMNS = [
    "gender", "item_purchased", "category", "location", "size", "color", "season",
    "shipping_type", "payment_method", "frequency_of_purchases",
]
# Columns that must be present for a line to load.
REQUIRED_TEXT_COLUMNS = ["item_purchased", "category", "location"]

_LINE_TYPES = {
    "customer_id": T.LongType(), "age": T.LongType(), "purchase_amount_usd": T.LongType(),
    "previous_purchases": T.LongType(), "review_rating": T.DoubleType(),
}

# One landed purchase line: its file position, the 18 fields with working types, the extra note.
LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _LINE_TYPES.get(c, T.StringType())) for _, c in HEADER_COLUMNS]
    + [T.StructField("store_note", T.StringType())]
)
LINE_COLUMNS = LINE_SCHEMA.fieldNames()


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """Flat schema from "name type, ..." with simple types and decimal(p,s)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, typ = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        dtype = T.DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


DIM_CUSTOMER = _schema(
    "customer_sk int, customer_id bigint, age int, age_group string, gender string, "
    "subscription_status boolean, previous_purchases int, frequency_of_purchases string, "
    "freq_ordinal int"
)
DIM_PRODUCT = _schema("product_sk int, item_purchased string, category string")
DIM_LOCATION = _schema("location_sk int, state string, region string")
DIM_SEASON = _schema("season_sk int, season_name string, sort_order int")
FACT_TRANSACTIONS = _schema(
    "transaction_sk bigint, customer_sk int, product_sk int, location_sk int, season_sk int, "
    "purchase_amount_usd int, review_rating decimal(3,1), size string, color string, "
    "discount_applied boolean, promo_code_used boolean, shipping_type string, "
    "payment_method string"
)
CUSTOMER_FEATURES = _schema(
    "customer_id bigint, clv_proxy bigint, engagement_score decimal(5,2), "
    "loyalty_score decimal(5,2), promo_sensitivity_score decimal(5,2), engagement_tier string, "
    "churn_risk_tier string, frequency_bucket string, rfm_segment string"
)
QUARANTINE = _schema("file_name string, line_no bigint, reason string")

# Declared schema of every warehouse table, by table name.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "dim_season": DIM_SEASON,
    "fact_transactions": FACT_TRANSACTIONS,
    "customer_features": CUSTOMER_FEATURES,
}
