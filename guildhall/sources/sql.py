"""DuckDB reference queries that give the expected results for this package's tests."""

from guildhall.schemas import STAGED_ORDER_SCHEMA
from guildhall.sources.delivery import SOURCE_SCHEMAS

STAGED_COLUMNS = ", ".join(STAGED_ORDER_SCHEMA.names)

JOINED_ORDERS = f"""
SELECT 'src1' AS source, {STAGED_COLUMNS} FROM src1_orders_wide
UNION ALL
SELECT 'src2', {STAGED_COLUMNS}
FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
UNION ALL
SELECT 'src3', {STAGED_COLUMNS}
FROM src3_orders JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
UNION ALL
SELECT 'ext', {STAGED_COLUMNS} FROM ext_products_orders JOIN ext_customers USING (customer_id)
"""

UNIFY_SOURCES = f"SELECT DISTINCT * EXCLUDE (source) FROM ({JOINED_ORDERS})"

SOURCE_SNAPSHOT_LANDING = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, DATE '2024-12-31' AS snapshot_date,
           {len(schema)} AS column_count, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null
    FROM {table}
    """ for table, schema in SOURCE_SCHEMAS.items())
