"""DuckDB reference queries for each streaming job's result after all input is processed."""

from tallywash.functions.duckdb_sql import finite, iso_date, clean_label, total
from tallywash.plans.dashboard.duckdb_sql import DASH_ROLLUP_ALL
from tallywash.plans.employees.duckdb_sql import COLUMNS as EMPLOYEE_COLUMNS
from tallywash.plans.employees.duckdb_sql import STAGES, VALID
from tallywash.plans.sales.duckdb_sql import COLUMNS as ORDER_COLUMNS
from tallywash.plans.sales.duckdb_sql import REVENUE

_FEED = """
WITH messages AS (
    SELECT *, count(*) AS deliveries, price::BIGINT * quantity AS amount,
           epoch_us(received_at) - epoch_us(event_time) > 86400000000 AS is_late
    FROM order_feed GROUP BY ALL),
winners AS (
    SELECT * FROM messages WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1)
"""

EMPLOYEE_CHANGES_MERGE = f"""
WITH winners AS (
    SELECT * FROM employee_changes WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT {EMPLOYEE_COLUMNS}, change_id FROM winners WHERE kind <> 'delete'
UNION ALL
SELECT DISTINCT *, NULL FROM employees
WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM winners)
"""

ORDER_FEED_MERGE = f"""{_FEED},
merged AS (
    SELECT {ORDER_COLUMNS}, message_id FROM winners WHERE kind <> 'cancel'
    UNION ALL
    SELECT DISTINCT *, NULL FROM sales_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM winners))
SELECT * EXCLUDE (message_id) REPLACE ({iso_date("order_date")} AS order_date),
       price::BIGINT * quantity AS revenue, message_id
FROM merged
"""

EMPLOYEE_HISTORY = f"""
WITH counted AS (
    SELECT emp_id, changed_at, CASE WHEN kind <> 'delete'
        THEN {{'salary': {finite("salary")}, 'department': department}} END AS state
    FROM employee_changes WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY emp_id ORDER BY changed_at))
SELECT emp_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY emp_id ORDER BY changed_at) AS valid_to,
       state.salary, state.department, valid_to IS NULL AS is_current
FROM turns QUALIFY state IS NOT NULL
"""

SALES_MONTHLY_INCREMENTAL = f"""{_FEED},
counted AS (
    SELECT order_date, category, price::BIGINT * quantity AS amount, true AS was,
           order_id IS NULL OR order_id NOT IN (SELECT order_id FROM winners) AS stays
    FROM sales_orders
    UNION ALL SELECT order_date, category, amount, false, true FROM winners WHERE kind <> 'cancel')
SELECT date_trunc('month', {iso_date("order_date")})::DATE AS month_start, category,
       count(*) FILTER (was) AS orders_before, count(*) FILTER (stays) AS orders_after,
       {total("CASE WHEN was THEN amount END")} AS revenue_before,
       {total("CASE WHEN stays THEN amount END")} AS revenue_after
FROM counted GROUP BY ALL
"""

STREAM_LIVE_DASHBOARD = DASH_ROLLUP_ALL

STREAM_HOURLY_REVENUE = f"""{_FEED}
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, region, count(*) AS orders,
       {REVENUE} AS revenue
FROM messages WHERE kind = 'create' AND NOT is_late GROUP BY ALL
"""

STREAM_HIGH_VALUE_ALERTS = f"""{_FEED}
SELECT message_id, event_time, kind, order_id, category, product, price, quantity, amount AS revenue
FROM messages WHERE kind IN ('create', 'amend') AND amount > 50000
"""

STREAM_TOP_PRODUCTS = f"""{_FEED},
products AS (
    SELECT category, product, count(*) AS orders, {REVENUE} AS revenue
    FROM winners WHERE kind <> 'cancel' GROUP BY ALL)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product NULLS LAST))::INT
           AS position,
       product, orders, revenue
FROM products QUALIFY position <= 5
"""

STREAM_QUICK_CANCELLATIONS = f"""{_FEED}
SELECT a.message_id AS create_message_id, b.message_id AS cancel_message_id, order_id,
       a.event_time AS created_at, b.event_time AS cancelled_at, a.product, a.amount AS lost_revenue
FROM messages a JOIN messages b USING (order_id)
WHERE a.kind = 'create' AND b.kind = 'cancel' AND NOT a.is_late AND NOT b.is_late
    AND epoch_us(b.event_time) - epoch_us(a.event_time) BETWEEN 0 AND 3600000000
"""

STREAM_EMPLOYEE_CLEANING = f"""{STAGES},
upserts AS (
    SELECT * REPLACE (
        coalesce(age, (SELECT age_fill FROM means)) AS age,
        coalesce({finite("salary")}, (SELECT salary_fill FROM means)) AS salary,
        coalesce(department, 'Unknown') AS department)
    FROM employee_changes WHERE kind = 'upsert')
SELECT change_id, emp_id, trim(name, ' ') AS name, age::INT AS age,
       coalesce(gender, 'Unknown') AS gender, try_cast(salary AS FLOAT) AS salary,
       {clean_label("department")} AS department, {iso_date("join_date")} AS join_date
FROM upserts WHERE {VALID}
"""

STREAM_FEED_QUALITY = f"""{_FEED}
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (is_late) AS late, count(*) FILTER (event_time IS NULL) AS missing_time,
       count(*) FILTER (order_id IS NULL) AS missing_id,
       count(*) FILTER (kind <> 'cancel' AND amount IS NULL) AS missing_amount,
       count(*) FILTER (kind <> 'cancel' AND {iso_date("order_date")} IS NULL) AS bad_date
FROM messages GROUP BY hour_start
"""
