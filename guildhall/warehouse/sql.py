"""DuckDB reference queries that produce the expected results for this package's tests.

Where a job may assign arbitrary new ids, the queries return null instead.
"""

from guildhall.schemas import CRAFTSMAN, CUSTOMER, PRODUCT, Entity
from guildhall.sources.sql import STAGED_COLUMNS, UNIFY_SOURCES

LOAD_TIMESTAMP = "TIMESTAMP '2025-01-01 03:00:00'"
FACT_KEY = "product_id, craftsman_id, customer_id, order_created_date"
LATEST_VERSION_FIRST = (
    "order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST"
)


def build_orders_sql(fact_table: str = "f_order", prefix: str = "d") -> str:
    """Build a query that joins facts to the dimension tables (``<prefix>_customer``, etc.)."""
    return f"""
    SELECT {STAGED_COLUMNS}, strftime(order_created_date, '%Y-%m') AS report_period,
           (order_completion_date - order_created_date)::INTEGER AS days,
           f.load_dttm AS fact_stamp, c.load_dttm AS customer_stamp,
           m.load_dttm AS craftsman_stamp, p.load_dttm AS product_stamp,
           greatest(c.load_dttm, m.load_dttm, p.load_dttm) AS dimension_stamp,
           greatest(fact_stamp, dimension_stamp) AS any_stamp
    FROM {fact_table} f
    JOIN {prefix}_customer c USING (customer_id)
    JOIN {prefix}_craftsman m USING (craftsman_id)
    JOIN {prefix}_product p USING (product_id)
    """


ORDERS = build_orders_sql()
DATED_ORDERS = f"SELECT * FROM ({ORDERS}) WHERE order_created_date IS NOT NULL"


def build_deduplicated_members_sql(dimension: Entity) -> str:
    """Build a query that deduplicates the dimension rows in ``staged`` for a merge."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in dimension.key)
    order_by = ", ".join(f"{name} NULLS LAST" for name in dimension.attributes)
    return f"""
    SELECT *, true AS delivered FROM (SELECT DISTINCT {", ".join(dimension.columns)} FROM staged)
    QUALIFY {has_null_key}
         OR row_number() OVER (PARTITION BY {", ".join(dimension.key)} ORDER BY {order_by}) = 1
    """


def build_dimension_merge_sql(dimension: Entity) -> str:
    """Build a query that returns a dimension with ``staged`` merged into it."""
    select_exprs = (
        f"if(delivered, w.{name}, d.{name}) AS {name}"
        for name in dimension.schema.names[1:-1]
    )
    return f"""
    SELECT {dimension.id}, {", ".join(select_exprs)}, if(delivered, {LOAD_TIMESTAMP}, load_dttm) AS load_dttm,
           if({dimension.id} IS NULL, 'insert', if(delivered, 'update', 'keep')) AS action
    FROM {dimension.table} d FULL JOIN ({build_deduplicated_members_sql(dimension)}) w
      ON {" AND ".join(f"d.{name} = w.{name}" for name in dimension.key)}
    """


def build_resolved_orders_sql(prefix: str = "d") -> str:
    """Build a query that looks up surrogate keys for ``staged`` in the dimensions (``<prefix>_customer``, etc.)."""
    return f"""
    SELECT s.order_id AS source_order_id, min(p.product_id) AS product_id,
           min(m.craftsman_id) AS craftsman_id, min(c.customer_id) AS customer_id,
           order_created_date, order_completion_date, order_status, count(*) AS combinations
    FROM (SELECT *, row_number() OVER () AS staged_row FROM staged) s
    JOIN {prefix}_product p USING (product_name, product_description, product_price)
    JOIN {prefix}_craftsman m USING (craftsman_name, craftsman_email)
    JOIN {prefix}_customer c USING (customer_name, customer_email)
    GROUP BY staged_row, s.order_id, order_created_date, order_completion_date, order_status
    """


def build_latest_versions_sql(prefix: str = "d") -> str:
    """Build a query that selects the latest version of each resolved order for a merge."""
    return f"""
    SELECT *, true AS delivered FROM ({build_resolved_orders_sql(prefix)})
    QUALIFY order_created_date IS NULL
         OR row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY {LATEST_VERSION_FIRST}) = 1
    """


def build_fact_merge_sql(prefix: str = "d") -> str:
    """Build a query that returns the fact table with ``staged`` merged into it."""
    return f"""
    SELECT order_id, {FACT_KEY},
           if(delivered, w.order_completion_date, f.order_completion_date) AS order_completion_date,
           if(delivered, w.order_status, f.order_status) AS order_status,
           if(delivered, {LOAD_TIMESTAMP}, load_dttm) AS load_dttm,
           if(order_id IS NULL, 'insert', if(delivered, 'update', 'keep')) AS action
    FROM f_order f FULL JOIN ({build_latest_versions_sql(prefix)}) w USING ({FACT_KEY})
    """


WITH_STAGED = f"WITH staged AS ({UNIFY_SOURCES})"

MERGED_CRAFTSMEN = WITH_STAGED + build_dimension_merge_sql(CRAFTSMAN)
MERGED_PRODUCTS = WITH_STAGED + build_dimension_merge_sql(PRODUCT)
MERGED_CUSTOMERS = WITH_STAGED + build_dimension_merge_sql(CUSTOMER)
MERGED_FACTS = WITH_STAGED + build_fact_merge_sql()
FACT_KEY_LOOKUP = WITH_STAGED + build_resolved_orders_sql()

CHANGED_CUSTOMERS = f"""
{WITH_STAGED}, winners AS ({build_deduplicated_members_sql(CUSTOMER)})
SELECT customer_id, customer_name, w.customer_address, w.customer_birthday, customer_email,
       {LOAD_TIMESTAMP} AS load_dttm, 'update' AS action
FROM d_customer d JOIN winners w USING (customer_name, customer_email)
WHERE d.customer_address IS DISTINCT FROM w.customer_address
   OR d.customer_birthday IS DISTINCT FROM w.customer_birthday
UNION ALL
SELECT NULL, *, {LOAD_TIMESTAMP}, 'insert'
FROM (
    SELECT customer_name, customer_address, customer_birthday, customer_email
    FROM winners ANTI JOIN d_customer USING (customer_name, customer_email)
    EXCEPT
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM d_customer
)
"""

CUSTOMER_VERSIONS = f"""
WITH changed AS (
    SELECT * EXCLUDE (action) FROM ({MERGED_CUSTOMERS}) m
    WHERE NOT EXISTS (
        FROM d_customer d WHERE d.customer_id = m.customer_id
        AND (d.customer_address, d.customer_birthday) IS NOT DISTINCT FROM (m.customer_address, m.customer_birthday)
    )
)
SELECT * EXCLUDE (load_dttm), 1 AS version, load_dttm AS valid_from,
       (SELECT c.load_dttm FROM changed c WHERE c.customer_id = d.customer_id) AS valid_to
FROM d_customer d
UNION ALL
SELECT * EXCLUDE (load_dttm), if(customer_id IS NULL, 1, 2), load_dttm, NULL FROM changed
"""

NEW_PRODUCT_KEY_ASSIGNMENT = f"""
{WITH_STAGED}, used AS (SELECT product_id FROM d_product UNION SELECT product_id FROM f_order)
SELECT (SELECT coalesce(max(product_id), 0) FROM used)
       + row_number() OVER (ORDER BY product_name, product_description, product_price) AS product_id,
       *
FROM (
    SELECT product_name, product_description, product_price FROM staged
    EXCEPT SELECT product_name, product_description, product_price FROM d_product
)
WHERE COLUMNS(*) IS NOT NULL
"""

ORDER_STAR_TABLE = f"""
SELECT {STAGED_COLUMNS}, report_period, days AS diff_order_date, any_stamp AS last_load_dttm
FROM ({ORDERS})
"""

DUPLICATE_FACT_CLEANUP = f"""
SELECT * REPLACE (if(count(*) OVER copies > 1, {LOAD_TIMESTAMP}, load_dttm) AS load_dttm),
       count(*) OVER copies AS copies
FROM f_order WHERE order_created_date IS NOT NULL
WINDOW copies AS (PARTITION BY {FACT_KEY})
QUALIFY row_number() OVER (copies ORDER BY {LATEST_VERSION_FIRST}, order_id) = 1
UNION ALL
SELECT *, 1 FROM f_order WHERE order_created_date IS NULL
"""


def _build_deduplication_sql(dimension: Entity) -> str:
    keys_match = " AND ".join(f"t.{name} = d.{name}" for name in dimension.key)
    return f"""
    WITH twins AS (
        SELECT *, coalesce(
            (SELECT min({dimension.id}) FROM {dimension.table} t WHERE {keys_match}), {dimension.id}
        ) AS kept_id
        FROM {dimension.table} d
    ), taken_in AS (
        SELECT kept_id, count(DISTINCT {dimension.id}) AS merged_rows, count(order_id) AS facts,
               count(order_id) FILTER ({dimension.id} != kept_id) AS facts_moved
        FROM twins LEFT JOIN f_order USING ({dimension.id}) GROUP BY kept_id
    )
    SELECT kept_id AS {dimension.id}, {", ".join(dimension.schema.names[1:-1])},
           if(merged_rows > 1, {LOAD_TIMESTAMP}, t.load_dttm) AS load_dttm, merged_rows, facts, facts_moved
    FROM twins t JOIN taken_in USING (kept_id)
    QUALIFY row_number() OVER (
        PARTITION BY kept_id ORDER BY t.load_dttm DESC, t.{dimension.id} DESC
    ) = 1
    """


CUSTOMER_DEDUPLICATION = _build_deduplication_sql(CUSTOMER)
CRAFTSMAN_DEDUPLICATION = _build_deduplication_sql(CRAFTSMAN)
PRODUCT_DEDUPLICATION = _build_deduplication_sql(PRODUCT)
