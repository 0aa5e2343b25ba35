"""DuckDB reference queries that give the expected results for this package's tests."""

from pyspark.sql.types import StructField

from guildhall.marts.reports import CRAFTSMAN_REPORT
from guildhall.marts.sql import (
    CUSTOMER_MART,
    ORDERS_AT_WATERMARK,
    craftsman_mart_of,
    customer_mart_of,
)
from guildhall.schemas import (
    DATE,
    DIMENSION_KEYS,
    DIMENSIONS,
    ENTITIES,
    FACT,
    TEXT,
    Entity,
)
from guildhall.sources.delivery import SOURCE_SCHEMAS
from guildhall.sources.sql import JOINED_ORDERS, STAGED_COLUMNS
from guildhall.warehouse.sql import (
    FACT_KEY,
    ORDERS,
    WITH_STAGED,
    build_deduplicated_members_sql,
    build_latest_versions_sql,
)


def _any_null(columns: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


_SOURCES = {
    "src1": ("src1_orders_wide", {}),
    "src2": (
        "src2_orders_customers",
        {"no_listing": "JOIN src2_masters_products USING (product_id, craftsman_id)"},
    ),
    "src3": (
        "src3_orders",
        {
            "no_craftsman": "JOIN src3_craftsmen USING (craftsman_id)",
            "no_customer": "JOIN src3_customers USING (customer_id)",
        },
    ),
    "ext": (
        "ext_products_orders",
        {"no_customer": "JOIN ext_customers USING (customer_id)"},
    ),
}

REJECTED_SOURCE_ORDERS = " UNION ALL ".join(
    [
        f"""
        SELECT '{source}' AS source, order_id, '{reason}' AS reason, count(*) AS order_rows
        FROM {orders} ANTI {join} GROUP BY order_id
        """
        for source, (orders, joins) in _SOURCES.items()
        for reason, join in joins.items()
    ]
    + [f"""
        SELECT '{source}', order_id, 'null_{dimension.name}_key', count(DISTINCT raw_row)
        FROM (SELECT *, row_number() OVER () AS raw_row FROM {orders}) {" ".join(joins.values())}
        WHERE {_any_null(dimension.key)} GROUP BY order_id
        """ for source, (orders, joins) in _SOURCES.items() for dimension in DIMENSIONS]
)


def _reconciliation_sql(source_index: int, source: str) -> str:
    orders, joins = _SOURCES[source]
    source_sql = f"SELECT {STAGED_COLUMNS} FROM joined WHERE source = '{source}'"
    prior_sources_sql = f"SELECT {STAGED_COLUMNS} FROM joined WHERE source IN {list(_SOURCES)[:source_index]}"
    semi_joins = " ".join(f"SEMI {join}" for join in joins.values())
    has_null_key = _any_null(DIMENSION_KEYS)
    return f"""
    SELECT '{source}' AS source, (SELECT count(*) FROM {orders}) AS raw_rows,
           (SELECT count(*) FROM {orders}) - (SELECT count(*) FROM {orders} {semi_joins}) AS orphan_rows,
           (SELECT count(*) FROM ({source_sql})) AS joined_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ({source_sql}))) AS distinct_rows,
           (SELECT count(*) FROM ({source_sql} INTERSECT {prior_sources_sql})) AS shared_rows,
           count(*) FILTER ({has_null_key}) AS null_key_rows,
           count(*) FILTER (NOT {has_null_key}) AS loadable_rows,
           coalesce(sum(product_price) FILTER (NOT {has_null_key}), 0)::DECIMAL(22, 2) AS loadable_amount
    FROM ({source_sql} EXCEPT {prior_sources_sql})
    """


LOAD_RECONCILIATION = f"WITH joined AS ({JOINED_ORDERS})" + " UNION ALL ".join(
    _reconciliation_sql(source_index, source)
    for source_index, source in enumerate(_SOURCES)
)


def _column_profile_sql(table: str, field: StructField) -> str:
    name, is_text = field.name, field.dataType == TEXT
    text_expr = name if is_text else "NULL::VARCHAR"
    date_expr = name if field.dataType == DATE else "NULL::DATE"
    is_blank = f"regexp_full_match({text_expr}, ' *')"
    is_padded = f"NOT {is_blank} AND ({text_expr} LIKE ' %' OR {text_expr} LIKE '% ')"
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           if({is_text}, count(*) FILTER ({is_blank}), NULL) AS blank_count,
           if({is_text}, count(*) FILTER ({is_padded}), NULL) AS padded_count,
           max(length({text_expr}))::INTEGER AS max_length, min({date_expr}) AS min_date, max({date_expr}) AS max_date
    FROM {table}
    """


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field)
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema
)

MERGE_KEY_CONFLICTS = WITH_STAGED + " UNION ALL ".join(f"""
    SELECT '{d.table}' AS table_name, {d.key[0]} AS key_name, {d.key[1]} AS key_detail,
           {(*d.key, "NULL")[2]}::DECIMAL(12, 2) AS key_price, variants,
           count({d.id}) AS stored_rows,
           if(count({d.id}) > 0, 'merge_error', 'duplicate_insert') AS effect
    FROM (
        SELECT {", ".join(d.key)}, count(*) AS variants
        FROM (SELECT DISTINCT {", ".join(d.columns)} FROM staged WHERE NOT {_any_null(d.key)})
        GROUP BY ALL HAVING variants > 1
    ) LEFT JOIN {d.table} USING ({", ".join(d.key)})
    GROUP BY {", ".join(d.key)}, variants
    """ for d in DIMENSIONS)

_ORDER_NATURAL_KEY = """
customer_name, customer_email, craftsman_name, craftsman_email, product_name, product_description,
product_price, order_created_date
"""

FACT_KEY_CONFLICTS = f"""
{WITH_STAGED}, repeated AS (
    SELECT {_ORDER_NATURAL_KEY}, count(*) AS staged_rows, count(DISTINCT order_id) AS source_order_ids,
           count(DISTINCT (order_completion_date, order_status)) AS versions
    FROM staged WHERE NOT {_any_null((*DIMENSION_KEYS, "order_created_date"))}
    GROUP BY ALL HAVING staged_rows > 1
)
SELECT repeated.*, count(order_id) AS stored_facts,
       if(count(order_id) > 0, 'merge_error', 'duplicate_insert') AS effect
FROM repeated LEFT JOIN ({ORDERS}) USING ({_ORDER_NATURAL_KEY}) GROUP BY ALL
"""

DIMENSION_CHANGE_LOG = WITH_STAGED + " UNION ALL ".join(f"""
    SELECT '{d.table}' AS table_name, {d.id} AS row_id, '{name}' AS column_name,
           d.{name}::VARCHAR AS old_value, w.{name}::VARCHAR AS new_value
    FROM {d.table} d JOIN ({build_deduplicated_members_sql(d)}) w USING ({", ".join(d.key)})
    WHERE d.{name} IS DISTINCT FROM w.{name}
    """ for d in DIMENSIONS for name in d.attributes)

SOURCE_OVERLAP = f"WITH joined AS ({JOINED_ORDERS})" + " UNION ALL ".join(f"""
    SELECT '{d.name}' AS entity,
           {", ".join(f"'{source}' IN places AS in_{source}" for source in (*_SOURCES, "warehouse"))},
           count(*) AS key_count
    FROM (
        SELECT list(source) AS places
        FROM (
            SELECT source, {", ".join(d.key)} FROM joined
            UNION SELECT 'warehouse', {", ".join(d.key)} FROM {d.table}
        )
        WHERE NOT {_any_null(d.key)} GROUP BY {", ".join(d.key)}
    )
    GROUP BY ALL
    """ for d in DIMENSIONS)

_STAGES = "['created', 'in progress', 'delivery', 'done']"

ORDER_STATUS_TRANSITIONS = f"""
{WITH_STAGED}
SELECT f.order_status AS old_status, w.order_status AS new_status, count(*) AS facts,
       count(*) FILTER (f.order_completion_date IS DISTINCT FROM w.order_completion_date)
       AS completion_changed,
       coalesce(
           list_position({_STAGES}, w.order_status) < list_position({_STAGES}, f.order_status), false
       ) AS backwards
FROM f_order f JOIN ({build_latest_versions_sql()}) w USING ({FACT_KEY})
GROUP BY f.order_status, w.order_status
"""

ORDERS_MISSING_FROM_SOURCES = f"""
{WITH_STAGED}
SELECT order_id, customer_id, order_created_date, order_status, product_price
FROM ({ORDERS}) ANTI JOIN staged USING ({", ".join(DIMENSION_KEYS)}, order_created_date)
WHERE order_created_date >= DATE '2024-09-01' AND NOT {_any_null(DIMENSION_KEYS)}
"""


def _violation_clauses(entity: Entity) -> dict[str, str]:
    """Map each rule to the SQL clause that follows ``FROM <table>`` to select violating rows."""
    duplicates_clause = "QUALIFY row_number() OVER (PARTITION BY {}) > 1".format
    rules = {
        "duplicate_id": duplicates_clause(entity.id),
        "null_key": f"WHERE {_any_null(entity.key)}",
        "duplicate_key": f"WHERE NOT {_any_null(entity.key)} {duplicates_clause(', '.join(entity.key))}",
    }
    if entity is FACT:
        return rules | {
            f"missing_{d.name}": f"ANTI JOIN {d.table} USING ({d.id})"
            for d in DIMENSIONS
        }
    return rules | {
        "null_attribute": f"WHERE {_any_null(entity.attributes)}",
        "unused": f"ANTI JOIN f_order USING ({entity.id})",
    }


WAREHOUSE_CONSTRAINT_AUDIT = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name, '{rule}' AS rule,
           (SELECT count(*) FROM {entity.table}) AS rows_checked, count(*) AS violations
    FROM (SELECT * FROM {entity.table} {clause})
    """ for entity in ENTITIES for rule, clause in _violation_clauses(entity).items())

ORDER_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT order_id, '{rule}' AS rule, order_status, order_created_date, order_completion_date
    FROM f_order WHERE {condition}
    """
    for rule, condition in {
        "no_created_date": "order_created_date IS NULL",
        "unknown_status": f"coalesce(order_status, '') NOT IN {_STAGES}",
        "done_without_completion": "order_completion_date IS NULL AND order_status = 'done'",
        "completion_without_done": (
            "order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done'"
        ),
        "completed_before_created": "order_created_date > order_completion_date",
    }.items()
)

LATE_FACT_LOADS = """
SELECT report_period, months_late, count(*) AS facts, count(DISTINCT customer_id) AS customers,
       max(load_dttm::DATE - order_created_date)::INTEGER AS max_days_late,
       max(settled) AS settled_share
FROM (
    SELECT *, strftime(order_created_date, '%Y-%m') AS report_period,
           date_diff('month', order_created_date, load_dttm::DATE)::INTEGER AS months_late,
           cume_dist() OVER (PARTITION BY report_period ORDER BY months_late) AS settled
    FROM f_order WHERE order_created_date IS NOT NULL
)
GROUP BY ALL
"""

REPORT_RECONCILIATION = f"""
WITH mart AS ({CUSTOMER_MART}),
counted AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period, count(*) AS facts,
           count(*) - count(o.order_id) AS orphaned_facts,
           count(o.order_id) - count(mart.customer_id) AS quarantined_facts,
           count(mart.customer_id) AS reported_facts, count(DISTINCT mart.customer_id) AS mart_rows,
           coalesce(sum(product_price) FILTER (mart.customer_id IS NOT NULL), 0)::DECIMAL(22, 2)
           AS sales
    FROM f_order f
    LEFT JOIN ({ORDERS}) o ON o.order_id = f.order_id
    LEFT JOIN mart ON mart.customer_id = o.customer_id AND mart.report_period = o.report_period
    GROUP BY 1
)
SELECT *, (sales - (
    SELECT coalesce(sum(customer_money) + sum(platform_money)::BIGINT, 0)
    FROM mart WHERE mart.report_period = counted.report_period
))::DECIMAL(22, 2) AS rounding_gap
FROM counted
"""

REPORT_DRIFT_AUDIT = f"""
SELECT customer_id, report_period, if(s.count_order IS NULL, 'missing', 'outdated') AS drift,
       s.count_order AS stored_count_order, f.count_order AS fresh_count_order,
       s.count_order_done AS stored_count_order_done, f.count_order_done AS fresh_count_order_done,
       s.customer_money AS stored_customer_money, f.customer_money AS fresh_customer_money
FROM ({CUSTOMER_MART}) f
LEFT JOIN ({customer_mart_of(ORDERS_AT_WATERMARK)}) s USING (customer_id, report_period)
WHERE (s.count_order, s.count_order_done, s.customer_money)
      IS DISTINCT FROM (f.count_order, f.count_order_done, f.customer_money)
"""

_CHANGED_MEASURES = ", ".join(
    f"if(s.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)"
    for name in sorted(CRAFTSMAN_REPORT.measures)
)

CRAFTSMAN_REPORT_DRIFT = f"""
SELECT craftsman_id, report_period, if(s.count_order IS NULL, 'missing', 'outdated') AS drift,
       if(drift = 'outdated', concat_ws(',', {_CHANGED_MEASURES}), NULL) AS changed_columns,
       s.count_order AS stored_count_order, f.count_order AS fresh_count_order,
       s.craftsman_money AS stored_craftsman_money, f.craftsman_money AS fresh_craftsman_money
FROM ({craftsman_mart_of(ORDERS)}) f
LEFT JOIN ({craftsman_mart_of(ORDERS_AT_WATERMARK)}) s USING (craftsman_id, report_period)
WHERE changed_columns IS DISTINCT FROM ''
"""

ORPHANED_FACTS = f"""
SELECT order_id, {FACT_KEY}, order_status, product_price,
       concat_ws(',',
           if(craftsman_id IN (SELECT craftsman_id FROM d_craftsman), NULL, 'craftsman'),
           if(customer_id IN (SELECT customer_id FROM d_customer), NULL, 'customer'),
           if(product_id IN (SELECT product_id FROM d_product), NULL, 'product')) AS missing
FROM f_order LEFT JOIN d_product USING (product_id)
WHERE order_id NOT IN (SELECT order_id FROM ({ORDERS}))
"""
