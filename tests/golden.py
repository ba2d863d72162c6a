"""Twelve purchases by ten customers, written to reach every segment and edge case.

Made up for the tests: mixed case and spacing, a missing age and frequency, missing ratings
(imputed from category medians), an unknown season (Autumn) and a place outside the states.
"""

from __future__ import annotations

from datetime import datetime

from cartwheel.schemas import REQUIRED_HEADERS

HEADER = ",".join(REQUIRED_HEADERS)

# customer_id, age, gender, item, category, amount, location, size, color, season, rating,
# subscription, shipping, discount, promo, previous purchases, payment, frequency
PURCHASES = [
    (3, 35, "Female", "Boots", "Footwear", 60, "Texas", "M", "Black", "Fall", 3.8, "No", "Standard", "No", "No", 21, "Cash", "Fortnightly"),
    (1, 25, "male", "t-shirt", "clothing", 100, "new york", "XL", "Red", "winter", 5.0, "YES", "2-day shipping", "Yes", "Yes", 51, "PayPal", "weekly"),
    (2, 26, "Female", "Boots", "Footwear", 70, "Ohio", "S", "Blue", "Spring", 3.9, "Yes", "Express", "Yes", "No", 31, "Venmo", "bi-weekly"),
    (9, None, "Male", "Scarf", "Accessories", 10, "Utah", "M", "Gray", "Summer", 3.0, "No", "Standard", "No", "No", 11, "Cash", None),
    (4, 36, "Male", "Sandals", "Footwear", 50, "Guam", "L", "Tan", "Summer", None, "No", "Standard", "No", "No", 26, "Cash", "Monthly"),
    (5, 50, "Female", "Coat", "Outerwear", 30, "Maine", "M", "Green", "Winter", 2.5, "No", "Express", "No", "Yes", 16, "Cash", "Quarterly"),
    (6, 51, "Male", "Scarf", "Accessories", 20, "Texas", "S", "Red", "Fall", 4.0, "No", "Standard", "No", "No", 1, "Cash", "Annually"),
    (7, 17, "Female", "Scarf", "Clothing", 40, "Ohio", "M", "Pink", "Spring", 4.5, "Yes", "Standard", "Yes", "Yes", 6, "Venmo", "Daily"),
    (8, 70, "Male", "Coat", "Outerwear", 90, "Utah", "L", "Black", "Autumn", 3.5, "No", "Express", "No", "No", 41, "Cash", "every 3 months"),
    (10, 44, "Female", "T-Shirt", "Clothing", 95, "Oregon", "S", "White", "Summer", None, "No", "Standard", "Yes", "Yes", 46, "Cash", "Weekly"),
    (1, 26, "Male", "Coat", "Outerwear", 80, "Texas", "XL", "Red", "Fall", 4.0, "No", "Express", "Yes", "No", 2, "PayPal", "Monthly"),
    (9, 30, "Male", "Scarf", "Accessories", 15, "Utah", "M", "Gray", "Winter", 3.4, "No", "Standard", "No", "No", 12, "Cash", "Monthly"),
]

# customer: clv, engagement, loyalty, promo, engagement tier, churn tier, bucket, segment
EXPECTED_FEATURES = {
    1: (180, "100.00", "97.78", "75.00", "High", "Low", "Weekly", "Champions"),
    2: (70, "74.00", "68.44", "50.00", "High", "Low", "Frequent", "Loyal Subscribers"),
    3: (60, "46.00", "35.56", "0.00", "Medium", "Medium", "Frequent", "Loyal"),
    4: (50, "40.00", "42.00", "0.00", "Medium", "Medium", "Occasional", "Potential Loyalists"),
    5: (30, "22.00", "18.00", "50.00", "Low", "High", "Infrequent", "At Risk"),
    6: (20, "0.00", "13.33", "0.00", "Low", "High", "Infrequent", "Hibernating"),
    7: (40, "24.00", "43.78", "100.00", "Low", "High", "Infrequent", "Hibernating"),
    8: (90, "42.00", "56.89", "0.00", "Medium", "High", "Infrequent", "Champions"),
    9: (25, "28.00", "18.22", "0.00", "Low", "High", "Occasional", "At Risk"),
    10: (95, "76.00", "74.00", "100.00", "High", "Low", "Weekly", "Champions"),
}
EXPECTED_CHURN = {1: 0.0, 2: 26.0, 3: 54.0, 4: 60.0, 5: 97.5, 6: 100.0, 7: 76.0, 8: 72.5, 9: 72.0, 10: 24.0}
EXPECTED_RFM = {1: (4, 4, 4), 2: (3, 3, 3), 3: (2, 4, 3), 4: (3, 2, 2), 5: (2, 1, 1), 6: (1, 1, 1),
                7: (1, 1, 2), 8: (4, 2, 4), 9: (1, 3, 1), 10: (4, 4, 4)}

LINE_DDL = (
    "delivery_id bigint, file_name string, line_no bigint, received_at timestamp, customer_id bigint, "
    "age bigint, gender string, item_purchased string, category string, purchase_amount_usd bigint, "
    "location string, size string, color string, season string, review_rating double, "
    "subscription_status string, shipping_type string, discount_applied string, promo_code_used string, "
    "previous_purchases bigint, payment_method string, frequency_of_purchases string, store_note string")
FILES_DDL = "delivery_id bigint, file_name string, received_at timestamp, sender string, header string"
FILE = "purchases_golden.csv"
WHEN = datetime(2025, 3, 1, 12, 0, 0)


def landing_frames(spark, purchases=PURCHASES, header=HEADER, file_name=FILE):
    """(purchase_lines, delivered_files) holding the purchases as one delivered file."""
    lines = [(1, file_name, i + 2, WHEN, *p, None) for i, p in enumerate(purchases)]
    files = [(1, file_name, WHEN, "pos-test", header)]
    return spark.createDataFrame(lines, LINE_DDL), spark.createDataFrame(files, FILES_DDL)
