"""DuckDB reference queries that the tests use to verify this package's results."""

from guildhall.marts.sql import SALES
from guildhall.warehouse.sql import DATED_ORDERS, ORDERS

_MONTHLY_SPEND = f"""
SELECT customer_id, report_period, min(order_created_date) AS some_day, {SALES} AS spend
FROM ({DATED_ORDERS}) GROUP BY ALL
"""

CUSTOMER_SPEND_TREND = f"""
WITH monthly AS ({_MONTHLY_SPEND})
SELECT customer_id, report_period, spend,
       coalesce(sum(past_spend) FILTER (back = 1), 0)::DECIMAL(22, 2) AS previous_month_spend,
       (sum(past_spend) FILTER (back <= 2))::DECIMAL(22, 2) AS spend_3m,
       sum(past_spend)::DECIMAL(22, 2) AS spend_to_date,
       (min(back) FILTER (back > 0))::INTEGER AS months_since_last
FROM (
    SELECT now.*, past.spend AS past_spend, date_diff('month', past.some_day, now.some_day) AS back
    FROM monthly now JOIN monthly past USING (customer_id)
)
WHERE back >= 0 GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS ({DATED_ORDERS}),
joined AS (
    SELECT customer_id, min(report_period) AS cohort, min(order_created_date) AS first_day,
           count(*) OVER (PARTITION BY min(report_period)) AS cohort_size
    FROM dated GROUP BY customer_id
)
SELECT cohort, date_diff('month', first_day, order_created_date)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, {SALES} AS sales
FROM dated JOIN joined USING (customer_id) GROUP BY 1, 2, 3
"""

RFM_PROFILES = f"""
SELECT customer_id,
       (max(max(order_created_date)) OVER () - max(order_created_date))::INTEGER AS recency_days,
       count(*) AS count_order, {SALES} AS spend
FROM ({DATED_ORDERS}) GROUP BY customer_id
"""

_SCORE = "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INTEGER".format

CUSTOMER_VALUE_SCORES = f"""
SELECT *, {_SCORE("recency_days DESC")} AS recency_score, {_SCORE("count_order")} AS frequency_score,
       {_SCORE("spend")} AS spend_score
FROM ({RFM_PROFILES})
"""

SALES_BY_AGE_GROUP = f"""
SELECT year(order_created_date)::INTEGER AS order_year, product_type,
       CASE WHEN customer_birthday IS NULL OR customer_birthday = DATE '1900-01-01'
              OR customer_birthday > order_created_date THEN 'unknown'
            WHEN years >= 65 THEN '65+' WHEN years >= 55 THEN '55-64' WHEN years >= 45 THEN '45-54'
            WHEN years >= 35 THEN '35-44' WHEN years >= 25 THEN '25-34' ELSE '0-24' END AS age_group,
       count(*) AS count_order, count(DISTINCT customer_id) AS customers, {SALES} AS sales
FROM (
    SELECT *, (strftime(order_created_date, '%Y%m%d')::INTEGER
               - strftime(customer_birthday, '%Y%m%d')::INTEGER) // 10000 AS years
    FROM ({DATED_ORDERS})
)
GROUP BY ALL
"""

TOP_CRAFTSMEN_BY_CATEGORY = f"""
SELECT report_period, product_type,
       (row_number() OVER (rivals ORDER BY sales DESC, craftsman_id))::INTEGER AS place,
       craftsman_id, craftsman_name, sales, count_order,
       sales::DOUBLE / nullif(sum(sales) OVER rivals, 0) AS share
FROM (
    SELECT report_period, product_type, craftsman_id, craftsman_name, {SALES} AS sales,
           count(*) AS count_order
    FROM ({DATED_ORDERS}) GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY report_period, product_type)
QUALIFY place <= 3
"""

PRODUCT_SALES_CONCENTRATION = f"""
SELECT *, CASE WHEN 100 * (running_sales - sales) < 80 * sum(sales) OVER () THEN 'A'
               WHEN 100 * (running_sales - sales) < 95 * sum(sales) OVER () THEN 'B'
               ELSE 'C' END AS tier
FROM (
    SELECT *, row_number() OVER best AS place, (sum(sales) OVER best)::DECIMAL(22, 2) AS running_sales
    FROM (SELECT product_id, {SALES} AS sales FROM ({ORDERS}) GROUP BY product_id)
    WINDOW best AS (ORDER BY sales DESC, product_id)
)
"""

PRODUCT_PRICE_HISTORY = """
SELECT product_id, product_name, product_price, (row_number() OVER article)::INTEGER AS version_no,
       first_order_date, last_order_date, count_order,
       lag(product_price) OVER article AS previous_price
FROM (
    SELECT product_name, product_description, product_price, min(product_id) AS product_id,
           min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
           count(order_created_date) AS count_order
    FROM d_product LEFT JOIN f_order USING (product_id)
    WHERE COLUMNS('product_(name|description|price)') IS NOT NULL
    GROUP BY ALL HAVING count_order > 0
)
WINDOW article AS (
    PARTITION BY product_name, product_description ORDER BY first_order_date, product_price
)
"""

OPEN_ORDER_BACKLOG_DAILY = """
WITH kept AS (
    SELECT product_type, order_created_date AS opens,
           if(order_status = 'done', order_completion_date, NULL) AS closes, count(*) AS n
    FROM f_order JOIN d_product USING (product_id)
    WHERE opens IS NOT NULL
      AND (order_status IN ('created', 'in progress', 'delivery') OR closes >= opens)
    GROUP BY ALL
), calendar AS (
    SELECT product_type, unnest(generate_series(
        (SELECT min(opens) FROM kept), (SELECT max(opens) FROM kept), INTERVAL 1 DAY
    ))::DATE AS calendar_day
    FROM (SELECT DISTINCT product_type FROM kept)
)
SELECT c.product_type, calendar_day, sum(if(opens = calendar_day, n, 0))::BIGINT AS opened,
       sum(if(closes = calendar_day, n, 0))::BIGINT AS closed,
       sum(if(opens <= calendar_day AND (closes IS NULL OR closes > calendar_day), n, 0))::BIGINT
       AS open_orders
FROM calendar c JOIN kept k ON c.product_type IS NOT DISTINCT FROM k.product_type
GROUP BY ALL
"""

CRAFTSMAN_COMPLETION_TIMES = f"""
SELECT craftsman_id, count(*) AS completed_orders, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, count(*) FILTER (days > usual) AS slow_orders
FROM (
    SELECT *, quantile_cont(days, 0.5) OVER (PARTITION BY product_type) AS usual
    FROM ({ORDERS}) WHERE days >= 0
)
GROUP BY craftsman_id
"""

EXACT_ACTIVE_CUSTOMERS = """
WITH active AS (
    SELECT product_type, date_trunc('month', order_created_date) AS month, customer_id, count(*) AS n
    FROM f_order JOIN d_product USING (product_id) WHERE order_created_date IS NOT NULL GROUP BY ALL
)
SELECT m.product_type, strftime(m.month, '%Y-%m') AS report_period,
       (sum(n) FILTER (a.month = m.month))::BIGINT AS count_order,
       count(*) FILTER (a.month = m.month) AS customers, count(DISTINCT customer_id) AS customers_12m
FROM (SELECT DISTINCT product_type, month FROM active) m
JOIN active a ON a.product_type IS NOT DISTINCT FROM m.product_type
             AND date_diff('month', a.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
"""

PRICES_AND_DAYS = """
SELECT product_type, product_price, order_completion_date - order_created_date
FROM f_order JOIN d_product USING (product_id)
"""

FACT_FOREIGN_KEYS = "SELECT customer_id, craftsman_id, product_id FROM f_order"
