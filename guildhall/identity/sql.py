"""DuckDB reference queries that the tests compare this package's results against."""

from guildhall.sources.sql import JOINED_ORDERS
from guildhall.warehouse.sql import FACT_KEY

_ACCOUNT = "customer_id, customer_name, customer_email, customer_birthday"

_SOURCE_ACCOUNTS = f"""
SELECT * FROM (
    SELECT 'src1' AS source, {_ACCOUNT} FROM src1_orders_wide
    UNION SELECT 'src2', {_ACCOUNT} FROM src2_orders_customers
    UNION SELECT 'src3', {_ACCOUNT} FROM src3_customers
    UNION SELECT 'ext', {_ACCOUNT} FROM ext_customers
) WHERE customer_id IS NOT NULL
"""

SOURCE_CUSTOMER_CROSSWALK = f"""
SELECT source, source_customer_id, customer_name, customer_email,
       min(customer_id) AS warehouse_customer_id,
       CASE WHEN customer_name IS NULL OR customer_email IS NULL THEN 'null_key'
            ELSE ['new', 'matched', 'ambiguous'][least(count(customer_id), 2) + 1] END AS outcome
FROM (
    SELECT DISTINCT source, customer_id AS source_customer_id, customer_name, customer_email
    FROM ({_SOURCE_ACCOUNTS})
) LEFT JOIN d_customer USING (customer_name, customer_email)
GROUP BY source, source_customer_id, customer_name, customer_email
"""

SOURCE_ORDER_CROSSWALK = f"""
WITH resolved AS (
    SELECT DISTINCT source, s.order_id AS source_order_id, min(p.product_id) AS product_id,
           min(m.craftsman_id) AS craftsman_id, min(c.customer_id) AS customer_id, order_created_date
    FROM (SELECT *, row_number() OVER () AS joined_row FROM (SELECT DISTINCT * FROM ({JOINED_ORDERS}))) s
    JOIN d_product p USING (product_name, product_description, product_price)
    JOIN d_craftsman m USING (craftsman_name, craftsman_email)
    JOIN d_customer c USING (customer_name, customer_email)
    GROUP BY joined_row, source, s.order_id, order_created_date
)
SELECT source, source_order_id, min(order_id) AS warehouse_order_id, count(*) AS stored_copies
FROM resolved JOIN f_order USING ({FACT_KEY})
GROUP BY source, source_order_id, {FACT_KEY}
"""

CUSTOMER_ADDRESS_HISTORY = """
WITH order_days AS (
    SELECT customer_name, customer_email, order_created_date AS order_day,
           min(customer_address) AS customer_address
    FROM (FROM src1_orders_wide UNION ALL BY NAME FROM src2_orders_customers)
    WHERE COLUMNS('customer_(name|email|address)|order_created_date') IS NOT NULL
    GROUP BY ALL
), stays AS (
    SELECT customer_name, customer_email, customer_address, min(order_day) AS valid_from,
           count(*) AS order_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY order_day)
                - row_number() OVER (
                      PARTITION BY customer_name, customer_email, customer_address ORDER BY order_day
                  ) AS stay
        FROM order_days
    )
    GROUP BY customer_name, customer_email, customer_address, stay
)
SELECT customer_name, customer_email, (row_number() OVER moves)::INTEGER AS version_no,
       customer_address, valid_from, lead(valid_from) OVER moves AS valid_to, order_days
FROM stays WINDOW moves AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
"""

# DuckDB's levenshtein counts bytes, so each pair of names is first mapped to single-byte characters.
EXTERNAL_CUSTOMER_FUZZY_MATCH = """
WITH pairs AS (
    SELECT e.customer_id AS ext_customer_id, d.customer_id AS candidate,
           regexp_extract_all(lower(trim(e.customer_name, ' ')), '(?s).') AS a,
           regexp_extract_all(lower(trim(d.customer_name, ' ')), '(?s).') AS b
    FROM (FROM ext_customers ANTI JOIN d_customer USING (customer_name, customer_email)) e
    JOIN d_customer d USING (customer_birthday)
    WHERE customer_birthday <> DATE '1900-01-01' AND a IS NOT NULL AND b IS NOT NULL
), measured AS (
    SELECT ext_customer_id, candidate, levenshtein(
        coalesce(array_to_string([chr(list_position(a || b, letter)) FOR letter IN a], ''), ''),
        coalesce(array_to_string([chr(list_position(a || b, letter)) FOR letter IN b], ''), '')
    )::INTEGER AS edits
    FROM pairs
)
SELECT ext_customer_id, first(candidate ORDER BY edits, candidate) AS warehouse_customer_id,
       min(edits) AS distance, count(DISTINCT candidate) AS candidates
FROM measured WHERE edits <= 2 GROUP BY ext_customer_id
"""

CUSTOMER_IDENTITY_RESOLUTION = f"""
WITH RECURSIVE profiles AS (
    SELECT {{'source': source, 'id': customer_id}} AS account,
           nullif(lower(trim(customer_name, ' ')), '') AS name,
           nullif(lower(trim(customer_email, ' ')), '') AS email,
           nullif(customer_birthday, DATE '1900-01-01') AS birthday
    FROM ({_SOURCE_ACCOUNTS} UNION SELECT 'dwh', {_ACCOUNT} FROM d_customer)
), links AS (
    SELECT a.account AS one, b.account AS other FROM profiles a JOIN profiles b USING (email)
    UNION SELECT a.account, b.account FROM profiles a JOIN profiles b USING (name, birthday)
), reach(account, reached) AS (
    SELECT account, account FROM profiles
    UNION SELECT account, other FROM reach JOIN links ON reached = one
)
SELECT account.source AS source, account.id AS customer_id, min(reached).source AS person_source,
       min(reached).id AS person_customer_id, count(*) AS accounts
FROM reach GROUP BY account
"""
