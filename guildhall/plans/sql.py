"""Reference DuckDB SQL that computes this package's expected results for the tests.

Surrogate keys generated by a job are null or omitted here.
"""

from guildhall.marts.sql import (
    CUSTOMER_MART,
    ORDERS_AT_WATERMARK,
    SALES,
    WATERMARK,
    craftsman_mart_of,
    customer_mart_of,
)
from guildhall.schemas import DIMENSION_KEYS, DIMENSIONS, ENTITIES, Entity
from guildhall.sources.sql import JOINED_ORDERS, STAGED_COLUMNS, UNIFY_SOURCES
from guildhall.warehouse.sql import (
    FACT_KEY,
    LATEST_VERSION_FIRST,
    LOAD_TIMESTAMP,
    ORDERS,
    WITH_STAGED,
    build_dimension_merge_sql,
    build_fact_merge_sql,
    build_orders_sql,
    build_deduplicated_members_sql,
)

# Placeholder ids for new dimension rows start at this offset, far above any existing id.
_NEW_ID_OFFSET = 1 << 60
_KEYS = ", ".join(DIMENSION_KEYS)


def _post_load_ctes(staged_sql: str = UNIFY_SOURCES) -> str:
    """Build a WITH clause for the four post-load tables: ``new_customer``, ``new_order`` and so on."""
    dimension_ctes = (f"""new_{d.name} AS MATERIALIZED (
            SELECT * REPLACE (coalesce({d.id}, {_NEW_ID_OFFSET} + row_number() OVER ()) AS {d.id})
            FROM ({build_dimension_merge_sql(d)})
        )""" for d in DIMENSIONS)
    return f"WITH staged AS ({staged_sql}), {', '.join(dimension_ctes)}, new_order AS ({build_fact_merge_sql('new')})"


LOADED_FACTS = f"""
{_post_load_ctes()}
SELECT order_id, customer_name, customer_email, craftsman_name, craftsman_email, product_name,
       product_description, product_price, order_created_date, order_completion_date, order_status,
       f.load_dttm
FROM new_order f
LEFT JOIN new_customer USING (customer_id)
LEFT JOIN new_craftsman USING (craftsman_id)
LEFT JOIN new_product USING (product_id)
"""

FIRST_LOADED_ORDERS = f"""
{WITH_STAGED}
SELECT {STAGED_COLUMNS}, {LOAD_TIMESTAMP} AS load_dttm
FROM (
    SELECT {", ".join(f"NULL::BIGINT AS {entity.id}" for entity in ENTITIES)}, {_KEYS},
           order_created_date, order_completion_date, order_status
    FROM staged
    QUALIFY order_created_date IS NULL OR 1 = row_number() OVER (
        PARTITION BY {_KEYS}, order_created_date ORDER BY {LATEST_VERSION_FIRST}
    )
)
{" ".join(f"JOIN ({build_deduplicated_members_sql(d)}) USING ({', '.join(d.key)})" for d in DIMENSIONS)}
"""

EXTERNAL_SOURCE_LOAD = f"""
{_post_load_ctes(f"SELECT DISTINCT * EXCLUDE (source) FROM ({JOINED_ORDERS}) WHERE source = 'ext'")},
arrived AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS rows_staged,
           count(*) FILTER ({" OR ".join(f"{k} IS NULL" for k in DIMENSION_KEYS)}) AS rows_rejected
    FROM staged GROUP BY ALL
)
SELECT report_period, rows_staged, rows_rejected,
       count(*) FILTER (f.action = 'update') AS facts_updated,
       count(*) FILTER (f.action = 'insert') AS facts_inserted,
       count(*) FILTER (f.action = 'insert' AND c.action = 'insert') AS new_customer_facts,
       coalesce(sum(product_price) FILTER (f.action = 'insert'), 0)::DECIMAL(22, 2) AS amount_added
FROM arrived
LEFT JOIN new_order f ON strftime(order_created_date, '%Y-%m') IS NOT DISTINCT FROM report_period
LEFT JOIN new_customer c USING (customer_id)
LEFT JOIN new_product USING (product_id)
GROUP BY ALL
"""

WAREHOUSE_LOAD_RESTART = _post_load_ctes() + " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name, (SELECT count(*) FROM {entity.table}) AS rows_before,
           count(*) FILTER (action = 'update') AS rows_updated,
           count(*) FILTER (action = 'insert') AS rows_inserted, count(*) AS rows_after
    FROM new_{entity.name}
    """ for entity in ENTITIES)


def _merge_actions_sql(current_sql: str, previous_sql: str, entity_name: str) -> str:
    key_match = (
        f"t.{entity_name}_id = r.{entity_name}_id AND t.report_period = r.report_period"
    )
    return f"""
    SELECT *, CASE
        WHEN NOT EXISTS (FROM ({previous_sql}) t WHERE {key_match}) THEN 'insert'
        WHEN EXISTS (FROM ({ORDERS}) t WHERE {key_match} AND any_stamp > {WATERMARK}) THEN 'update'
        ELSE 'keep' END AS action
    FROM ({current_sql}) r
    """


REFRESHED_CUSTOMER_MART = _merge_actions_sql(
    CUSTOMER_MART, customer_mart_of(ORDERS_AT_WATERMARK), "customer"
)

CRAFTSMAN_REPORT_REFRESH = _merge_actions_sql(
    f"SELECT * EXCLUDE (load_dttm) FROM ({craftsman_mart_of(ORDERS)})",
    ORDERS_AT_WATERMARK,
    "craftsman",
)


def _refresh_status_sql(entity_name: str, refreshed_sql: str) -> str:
    select_keys = f"SELECT DISTINCT {entity_name}_id, report_period"
    changed_orders = f"({ORDERS}) WHERE any_stamp > {WATERMARK}"
    changed_keys = f"{select_keys} FROM {changed_orders} AND report_period IS NOT NULL"
    return f"""
    SELECT *, (SELECT count(*) FROM ({select_keys} FROM {changed_orders})) - rows_inserted - rows_updated
              AS rows_quarantined
    FROM (
        SELECT '{entity_name}_report' AS report, DATE '2025-01-01' AS run_date,
               DATE '2024-12-01' AS watermark_used,
               coalesce(max(dimension_stamp)::DATE, DATE '2025-01-01') AS watermark_logged,
               count(*) AS delta_orders,
               (SELECT count(*) FROM ({changed_keys} EXCEPT {select_keys} FROM ({ORDERS_AT_WATERMARK}))) AS cells_new,
               (SELECT count(*) FROM ({changed_keys} INTERSECT {select_keys} FROM ({ORDERS_AT_WATERMARK})))
                   AS cells_again,
               (SELECT count(*) FROM ({refreshed_sql}) WHERE action = 'insert') AS rows_inserted,
               (SELECT count(*) FROM ({refreshed_sql}) WHERE action = 'update') AS rows_updated
        FROM {changed_orders}
    )
    """


REPORT_REFRESH_STATUS = f"""
{_refresh_status_sql("customer", REFRESHED_CUSTOMER_MART)}
UNION ALL
{_refresh_status_sql("craftsman", CRAFTSMAN_REPORT_REFRESH)}
"""

_KEY_METRICS = "report_period, count_order, count_order_done, customer_money"

CUSTOMER_KEY_METRICS = f"SELECT customer_id, {_KEY_METRICS} FROM ({CUSTOMER_MART})"

NIGHTLY_REPORT = f"""
{_post_load_ctes()}
SELECT if(customer_id < {_NEW_ID_OFFSET}, customer_id, NULL) AS customer_id, customer_name,
       customer_address, customer_birthday, customer_email, {_KEY_METRICS}
FROM ({customer_mart_of(build_orders_sql("new_order", "new"))})
"""

REPORT_PERIOD_RESTATE = f"""
SELECT customer_id, {_KEY_METRICS}, true AS restated
FROM ({CUSTOMER_MART}) WHERE report_period BETWEEN '2023-10' AND '2024-03'
UNION ALL
SELECT customer_id, {_KEY_METRICS}, false
FROM ({customer_mart_of(f"FROM ({ORDERS}) WHERE fact_stamp <= TIMESTAMP '2024-01-01 00:00:00'")})
WHERE report_period NOT BETWEEN '2023-10' AND '2024-03'
"""

_RUN_DATES = ("2024-07-01", "2024-12-01", "2025-01-01", "2025-01-02")


def _load_log_ctes(n: int, run_date: str) -> str:
    """Build the CTEs for run n, including the load log (``log<n>``) and report keys so far (``seen<n>``)."""
    watermark = (
        f"(SELECT coalesce(max(watermark_logged), DATE '1900-01-01') FROM log{n - 1})"
    )
    delta_keys = f"SELECT customer_id, report_period FROM delta{n} WHERE report_period IS NOT NULL"
    return f"""
    delta{n} AS MATERIALIZED (FROM all_orders WHERE any_stamp < DATE '{run_date}' AND any_stamp > {watermark}),
    seen{n} AS MATERIALIZED ({delta_keys} UNION FROM seen{n - 1}),
    log{n} AS MATERIALIZED (
        SELECT DATE '{run_date}' AS run_date, {watermark} AS watermark_used, count(*) AS delta_orders,
               (SELECT count(*) FROM ({delta_keys} EXCEPT FROM seen{n - 1})) AS cells_new,
               (SELECT count(*) FROM ({delta_keys} INTERSECT FROM seen{n - 1})) AS cells_again,
               coalesce(max(dimension_stamp)::DATE, DATE '{run_date}') AS watermark_logged
        FROM delta{n}
        UNION ALL BY NAME FROM log{n - 1}
    )"""


REPORT_LOAD_LOG_HISTORY = f"""
WITH all_orders AS ({ORDERS}),
seen0 AS (SELECT customer_id, report_period FROM all_orders WHERE false),
log0 AS (SELECT NULL::DATE AS watermark_logged WHERE false),
{", ".join(_load_log_ctes(n, run_date) for n, run_date in enumerate(_RUN_DATES, start=1))}
FROM log{len(_RUN_DATES)}
"""


_MART_SQL_BUILDERS = {"customer": customer_mart_of, "craftsman": craftsman_mart_of}
_MART_TOTALS = " UNION ALL ".join(f"""
    SELECT '{entity_name}', report_period, count(*), sum(count_order)::BIGINT, sum(count_order_done)::BIGINT,
           coalesce(sum({entity_name}_money), 0)::DECIMAL(22, 2)
    FROM ({build_mart_sql("FROM dated")}) GROUP BY report_period
    """ for entity_name, build_mart_sql in _MART_SQL_BUILDERS.items())

NIGHTLY_TOTALS = f"""
{_post_load_ctes()},
dated AS MATERIALIZED (FROM ({build_orders_sql("new_order", "new")}) WHERE report_period IS NOT NULL)
SELECT 'month' AS report, report_period, 1::BIGINT AS row_count, count(*) AS count_order,
       count(*) FILTER (order_status = 'done') AS count_order_done, {SALES} AS money
FROM dated GROUP BY report_period
UNION ALL
SELECT 'category', report_period, count(DISTINCT [product_type]), count(*), NULL, {SALES}
FROM dated GROUP BY report_period
UNION ALL {_MART_TOTALS}
"""


def _dedup_dimension_ctes(d: Entity) -> str:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in d.key)
    return f"""
    map_{d.name} AS (
        SELECT *, if({has_null_key}, {d.id}, min({d.id}) OVER (PARTITION BY {", ".join(d.key)})) AS kept_id
        FROM {d.table}
    ), clean_{d.name} AS (
        SELECT DISTINCT ON (kept_id) * EXCLUDE (kept_id) REPLACE (kept_id AS {d.id})
        FROM map_{d.name} m ORDER BY load_dttm DESC, m.{d.id} DESC
    )"""


MARTS_AFTER_CLEANUP = f"""
WITH {", ".join(map(_dedup_dimension_ctes, DIMENSIONS))}, repointed AS (
    SELECT f.* REPLACE ({", ".join(f"map_{d.name}.kept_id AS {d.id}" for d in DIMENSIONS)})
    FROM f_order f {" ".join(f"JOIN map_{d.name} ON f.{d.id} = map_{d.name}.{d.id}" for d in DIMENSIONS)}
), clean_order AS (
    FROM repointed
    QUALIFY order_created_date IS NULL
         OR row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY {LATEST_VERSION_FIRST}) = 1
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{entity_name}' AS mart, {entity_name}_id AS person_id, report_period, {entity_name}_address AS person_address,
           count_order, count_order_done, {entity_name}_money AS money, top_product_category
    FROM ({build_mart_sql(build_orders_sql("clean_order", "clean"))})
    """ for entity_name, build_mart_sql in _MART_SQL_BUILDERS.items()
)

_WITH_PLACEHOLDERS = ", ".join(f"""full_{d.name} AS (
        FROM {d.table} UNION ALL BY NAME
        SELECT DISTINCT {d.id}, {LOAD_TIMESTAMP} AS load_dttm FROM f_order ANTI JOIN {d.table} USING ({d.id})
    )""" for d in DIMENSIONS)

MARTS_WITH_PLACEHOLDERS = (
    f"WITH {_WITH_PLACEHOLDERS}, orders AS ({build_orders_sql(prefix='full')})"
    + " UNION ALL ".join(f"""
    SELECT '{entity_name}' AS mart, {entity_name}_id AS person_id, report_period, count_order, recovered_orders,
           {entity_name}_money AS money
    FROM ({build_mart_sql("FROM orders")}) JOIN (
        SELECT {entity_name}_id, report_period,
               count(*) FILTER (order_id NOT IN (SELECT order_id FROM ({ORDERS}))) AS recovered_orders
        FROM orders GROUP BY ALL
    ) USING ({entity_name}_id, report_period)
    """ for entity_name, build_mart_sql in _MART_SQL_BUILDERS.items())
)


def _erased_column_sql(
    column: str, replacement: str = "'erased-' || customer_id"
) -> str:
    return f"if(erased AND {column} IS NOT NULL, {replacement}, {column}) AS {column}"


ERASED_CUSTOMER_ROWS = f"""
SELECT table_name, customer_id, report_period, {_erased_column_sql("customer_name")}, {_erased_column_sql("customer_address")},
       {_erased_column_sql("customer_birthday", "DATE '1900-01-01'")}, {_erased_column_sql("customer_email")}, count_order, erased
FROM (
    SELECT 'd_customer' AS table_name, * FROM d_customer
    UNION ALL BY NAME SELECT 'customer_report_datamart' AS table_name, * FROM ({CUSTOMER_MART})
) JOIN (
    SELECT customer_id, coalesce(max(order_created_date), c.load_dttm::DATE) < DATE '2023-01-01' AS erased
    FROM d_customer c LEFT JOIN f_order USING (customer_id) GROUP BY customer_id, c.load_dttm
) USING (customer_id)
"""


def _published_count_queries(publication_number: int, facts_sql: str) -> list[str]:
    dated_orders = (
        f"FROM ({build_orders_sql(f'({facts_sql})')}) WHERE report_period IS NOT NULL"
    )
    warehouse_queries = {"f_order": facts_sql} | {
        d.table: f"FROM {d.table}" for d in DIMENSIONS
    }
    report_queries = {
        f"{entity_name}_report_datamart": build_mart_sql(dated_orders)
        for entity_name, build_mart_sql in _MART_SQL_BUILDERS.items()
    } | {
        "sales_summary_by_month": f"SELECT count(*) AS count_order {dated_orders} GROUP BY report_period",
        "sales_summary_by_category": f"SELECT count(*) AS count_order {dated_orders} GROUP BY report_period, product_type",
    }
    return [f"""
        SELECT {publication_number} AS publication, '{name}' AS table_name, count(*) AS row_count,
               {"NULL" if name in warehouse_queries else "coalesce(sum(count_order), 0)"}::BIGINT AS count_order
        FROM ({query})
        """ for name, query in (warehouse_queries | report_queries).items()]


PUBLISHED_COUNTS = " UNION ALL ".join(
    _published_count_queries(1, f"FROM f_order WHERE load_dttm <= {WATERMARK}")
    + _published_count_queries(2, "FROM f_order")
)
