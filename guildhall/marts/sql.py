"""DuckDB reference queries that tests compare with this package's results."""

from guildhall.warehouse.sql import DATED_ORDERS, ORDERS

WATERMARK = "TIMESTAMP '2024-12-01 00:00:00'"
SALES = "coalesce(sum(product_price), 0)::DECIMAL(22, 2)"
NET_SALES = "round(sum(product_price) * 0.9, 2)::DECIMAL(15, 2)"
FEE = "round(sum(product_price) * 0.1)::BIGINT"

# Mean product price, computed in integer cents because DuckDB divides decimals as doubles.
PLATFORM_FEE = """(
    sign(sum(product_price))
    * ((2 * abs(sum(product_price) * 100)::BIGINT + count(product_price))
       // nullif(2 * count(product_price), 0))
    * 0.01
)::DECIMAL(10, 2)"""

_STATUS_COUNTS = """
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(order_status) - count(*) FILTER (order_status = 'done') AS count_order_not_done
"""


def monthly_report_sql(orders: str, owner: str = "customer") -> str:
    """Return SQL for all cells of a monthly report over ``orders``, including invalid ones."""
    cell_key = f"{owner}_id, report_period"
    return f"""
    SELECT {owner}_id, {owner}_name, {owner}_address, {owner}_birthday, {owner}_email,
           {NET_SALES} AS {owner}_money, {FEE} AS platform_money, count(*) AS count_order,
           {PLATFORM_FEE} AS avg_price_order,
           quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed,
           any_value(product_type ORDER BY same_type DESC, product_type) AS top_product_category,
           first(coalesce(craftsman_name, '') ORDER BY same_master DESC, craftsman_id) AS top_master,
           {_STATUS_COUNTS}, report_period, max(dimension_stamp) AS load_dttm
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {cell_key}, product_type) AS same_type,
               count(*) OVER (PARTITION BY {cell_key}, craftsman_id) AS same_master
        FROM ({orders})
    )
    GROUP BY ALL
    """


def customer_mart_of(orders: str) -> str:
    """Return SQL for the customer mart rows over ``orders``, without surrogate ids."""
    return f"""
    SELECT * FROM ({monthly_report_sql(orders)})
    WHERE COLUMNS(* EXCLUDE (median_time_order_completed)) IS NOT NULL
    """


def craftsman_mart_of(orders: str) -> str:
    """Return SQL for the craftsman mart rows over ``orders``, without surrogate ids."""
    return f"SELECT * EXCLUDE (top_master) FROM ({monthly_report_sql(orders, 'craftsman')}) WHERE report_period IS NOT NULL"


ORDERS_AT_WATERMARK = f"SELECT * FROM ({ORDERS}) WHERE fact_stamp <= {WATERMARK}"
CUSTOMER_MART = customer_mart_of(ORDERS)

REPORT_QUARANTINE = f"""
SELECT customer_id, report_period,
       concat_ws(',',
           if(count(customer_address) = 0, 'customer_address', NULL),
           if(count(customer_birthday) = 0, 'customer_birthday', NULL),
           if(count(customer_email) = 0, 'customer_email', NULL),
           if(count(product_price) = 0, 'customer_money', NULL),
           if(count(customer_name) = 0, 'customer_name', NULL),
           if(count(report_period) = 0, 'report_period', NULL),
           if(count(product_type) = 0, 'top_product_category', NULL)) AS null_columns,
       count(*) AS count_order, {SALES} AS sales
FROM ({ORDERS}) GROUP BY customer_id, report_period HAVING null_columns != ''
"""

_FLAGGED_ORDERS = f"""
SELECT *, any_stamp > {WATERMARK} AS changed,
       report_period IS NOT NULL
       AND min(fact_stamp) OVER (PARTITION BY customer_id, report_period) <= {WATERMARK}
       AS cell_exists
FROM ({ORDERS})
"""

REPORT_DELTA = f"""
SELECT order_id, customer_id, craftsman_id, product_id, report_period,
       fact_stamp > {WATERMARK} AS fact_changed, customer_stamp > {WATERMARK} AS customer_changed,
       craftsman_stamp > {WATERMARK} AS craftsman_changed,
       product_stamp > {WATERMARK} AS product_changed, cell_exists
FROM ({_FLAGGED_ORDERS}) WHERE changed
"""

REPORT_AFFECTED_CUSTOMERS = f"""
SELECT customer_id, count(*) FILTER (changed AND stale) AS changed_orders,
       count(DISTINCT report_period) FILTER (stale) AS changed_cells,
       count(*) FILTER (stale) AS orders_in_changed_cells, count(*) AS all_orders,
       min(report_period) FILTER (stale) AS first_period
FROM (
    SELECT *, bool_or(changed AND cell_exists) OVER (PARTITION BY customer_id, report_period) AS stale
    FROM ({_FLAGGED_ORDERS}) WHERE report_period IS NOT NULL
)
GROUP BY customer_id HAVING changed_orders > 0
"""

SALES_SUMMARY_BY_MONTH = f"""
SELECT report_period, count(*) AS count_order,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done,
       count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen,
       {SALES} AS sales, coalesce({FEE}, 0) AS platform_money, avg(days) AS avg_days_to_complete
FROM ({DATED_ORDERS}) GROUP BY report_period
"""

_SUBTOTAL = f"count(*) AS count_order, count(DISTINCT customer_id) AS customers, {SALES} AS sales"

SALES_SUMMARY_BY_CATEGORY = f"""
WITH dated AS ({DATED_ORDERS}),
by_type AS (SELECT report_period, product_type, {_SUBTOTAL} FROM dated GROUP BY ALL),
by_month AS (SELECT report_period, {_SUBTOTAL} FROM dated GROUP BY ALL),
overall AS (SELECT {_SUBTOTAL} FROM dated)
SELECT 'type' AS level, t.*, t.sales::DOUBLE / nullif(m.sales, 0) AS share
FROM by_type t JOIN by_month m USING (report_period)
UNION ALL BY NAME
SELECT 'month' AS level, *, sales::DOUBLE / (SELECT nullif(sales, 0) FROM overall) AS share
FROM by_month
UNION ALL BY NAME
SELECT 'total' AS level, *, sales::DOUBLE / nullif(sales, 0) AS share FROM overall
"""

CUSTOMER_TOP_CATEGORIES_TIED = f"""
SELECT customer_id, product_type, count_product,
       count(*) OVER (PARTITION BY customer_id) AS tied_categories, count_order
FROM (
    SELECT customer_id, product_type, count(*) AS count_product,
           (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS count_order
    FROM ({ORDERS}) GROUP BY customer_id, product_type
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY count(*) DESC) = 1
)
"""

CUSTOMER_TOP_MASTER = f"""
SELECT customer_id, report_period, craftsman_id, coalesce(craftsman_name, '') AS top_master,
       n AS master_orders, coalesce(lead(n) OVER best, 0) AS runner_up_orders,
       count(*) OVER (PARTITION BY customer_id, report_period) AS craftsmen
FROM (
    SELECT customer_id, report_period, craftsman_id, craftsman_name, count(*) AS n
    FROM ({DATED_ORDERS}) GROUP BY ALL
)
WINDOW best AS (PARTITION BY customer_id, report_period ORDER BY n DESC, craftsman_id)
QUALIFY row_number() OVER best = 1
"""

_WITH_DELTA_CATEGORIES = f"""
WITH marked AS (SELECT * FROM ({_FLAGGED_ORDERS}) WHERE report_period IS NOT NULL),
categories AS (
    SELECT customer_id, product_type AS category FROM marked WHERE changed
    GROUP BY customer_id, product_type
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
)
"""

LEGACY_REPORT_INSERT_ROWS = f"""
{_WITH_DELTA_CATEGORIES}
SELECT customer_id, report_period, category AS top_product_category, count_order, customer_money,
       platform_money, top_master
FROM ({monthly_report_sql("SELECT * FROM marked WHERE NOT cell_exists")}) JOIN categories USING (customer_id)
"""

LEGACY_REPORT_UPDATE_ROWS = f"""
{_WITH_DELTA_CATEGORIES}
SELECT customer_id, report_period, category AS top_product_category, factor,
       count(*) AS true_count_order, factor * count(*) AS count_order,
       round(sum(product_price) * factor * 0.9, 2)::DECIMAL(30, 2) AS customer_money,
       {PLATFORM_FEE} AS avg_price_order
FROM marked
JOIN (
    SELECT customer_id, count(*) AS factor FROM marked WHERE changed AND cell_exists GROUP BY ALL
) USING (customer_id)
JOIN categories USING (customer_id)
GROUP BY customer_id, report_period, category, factor
"""
