"""DuckDB reference queries that give the expected final result of each stream, for use in tests.

Where a job may assign arbitrary new ids, the queries return null instead.
"""

from guildhall.marts.sql import SALES
from guildhall.schemas import CUSTOMER
from guildhall.sources.sql import UNIFY_SOURCES
from guildhall.warehouse.sql import build_dimension_merge_sql, build_fact_merge_sql

STREAM_SOURCE_STAGING = UNIFY_SOURCES

STREAMED_CUSTOMERS = f"""
WITH staged AS (
    FROM src2_orders_customers WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY customer_name, customer_email ORDER BY order_created_date DESC NULLS LAST
    )
)
{build_dimension_merge_sql(CUSTOMER)}
"""

STREAMED_FACTS = f"""
WITH staged AS (FROM src1_orders_wide WHERE order_created_date IS NOT NULL)
{build_fact_merge_sql()}
"""

STREAM_DAILY_SALES = f"""
SELECT order_created_date, product_type, count(*) AS count_order, {SALES} AS sales,
       max(product_price) AS max_price
FROM (SELECT DISTINCT order_id, order_created_date, product_type, product_price FROM src3_orders)
WHERE order_created_date IS NOT NULL GROUP BY ALL
"""

STREAM_OPEN_ORDER_TRACKER = """
SELECT *, coalesce(age_days > 30, false) AS overdue
FROM (
    SELECT order_id,
           CASE WHEN bool_or(order_status = 'delivery') THEN 'delivery'
                WHEN bool_or(order_status = 'in progress') THEN 'in progress'
                WHEN bool_or(order_status = 'created') THEN 'created' END AS stage,
           min(v.order_created_date) AS order_created_date,
           ((SELECT max(order_created_date) FROM src2_orders_customers)
            - min(v.order_created_date))::INTEGER AS age_days
    FROM src2_orders_customers v GROUP BY order_id
)
WHERE stage IS NOT NULL AND order_id NOT IN (
    SELECT order_id FROM src2_orders_customers
    WHERE order_status IN ('done', 'cancelled') OR order_completion_date IS NOT NULL
)
"""

UNMATCHED_ORDERS = """
FROM src1_orders_wide
EXCEPT
FROM src1_orders_wide
SEMI JOIN d_customer USING (customer_name, customer_email)
SEMI JOIN d_craftsman USING (craftsman_name, craftsman_email)
SEMI JOIN d_product USING (product_name, product_description, product_price)
WHERE order_created_date IS NOT NULL
"""
