"""DuckDB reference queries that the tests use to verify the deterministic parts of the model outputs."""

from guildhall.analytics.sql import RFM_PROFILES

PRODUCTS_TO_PREDICT = """
SELECT product_id, product_type FROM d_product WHERE product_type IS NULL OR product_id % 5 = 0
"""

CUSTOMERS_TO_SEGMENT = (
    f"SELECT customer_id, count_order, spend, recency_days FROM ({RFM_PROFILES})"
)
