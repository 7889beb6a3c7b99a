"""DuckDB SQL equivalents of the sales queries."""

from tallywash.functions.duckdb_sql import (
    normalize_text,
    iso_date,
    layout,
    lenient_date,
    magnitude_bucket,
    percent,
    rounded_ratio,
    total,
)
from tallywash.operators.duckdb_sql import column_drift
from tallywash.sources.tables import ORDER_FIELDS

COLUMNS = ", ".join(ORDER_FIELDS)
AVERAGE = rounded_ratio("sum(amount)", "count(amount)", 2)
REVENUE = total("amount")

SALES = f"""
WITH sales AS (
    SELECT *, price::BIGINT * quantity AS amount, {iso_date("order_date")} AS day,
           year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month
    FROM sales_orders),
folded AS (
    SELECT * REPLACE ({normalize_text("category")} AS category, {normalize_text("product")} AS product,
                      {normalize_text("region")} AS region)
    FROM sales)
"""

SALES_HIGH_VALUE = f"""{SALES}
SELECT order_id, category, product, price, quantity, amount AS revenue
FROM sales WHERE amount > 50000
"""

SALES_BY_CHANNEL = f"""{SALES}
SELECT channel, count(order_id) AS total_orders, sum(amount)::BIGINT AS total_revenue,
       {AVERAGE} AS avg_revenue
FROM sales GROUP BY channel
"""

SALES_BY_CATEGORY = f"""{SALES}
SELECT category, count(order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       sum(amount)::BIGINT AS total_revenue, {AVERAGE} AS avg_order_value,
       max(amount) AS max_single_order
FROM sales GROUP BY category
"""

SALES_BY_REGION = f"""{SALES}
SELECT region, count(order_id) AS orders, sum(amount)::BIGINT AS total_revenue,
       {AVERAGE} AS avg_revenue
FROM sales GROUP BY region
"""

SALES_BY_MONTH = f"""{SALES}
SELECT month, count(order_id) AS orders, sum(amount)::BIGINT AS monthly_revenue
FROM sales GROUP BY month
"""

SALES_BY_YEAR_MONTH = f"""{SALES}
SELECT year, month, count(order_id) AS orders, sum(amount)::BIGINT AS monthly_revenue
FROM sales GROUP BY year, month
"""

SALES_TOP_PRODUCTS = f"""{SALES}
SELECT product, category, sum(quantity)::BIGINT AS total_units, sum(amount)::BIGINT AS total_revenue
FROM sales GROUP BY product, category
ORDER BY total_revenue DESC NULLS LAST, product NULLS LAST, category NULLS LAST LIMIT 5
"""

SALES_CATEGORY_REGION_SQL = f"""{SALES}
SELECT category, region, count(order_id) AS orders, sum(amount)::BIGINT AS total_revenue,
       {AVERAGE} AS avg_revenue
FROM sales GROUP BY category, region
"""

SALES_RANK1_IN_CATEGORY = f"""{SALES}
SELECT category, product, amount AS revenue,
       (rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST))::INT AS rank
FROM sales QUALIFY rank = 1
"""

SALES_SUMMARY = f"""{SALES}
SELECT count(*) AS total_orders, sum(amount)::BIGINT AS total_revenue,
       {AVERAGE} AS avg_order_value, max(amount) AS max_order_revenue
FROM sales
"""

SALES_PRODUCT_RANK_IN_CATEGORY = f"""{SALES},
products AS (SELECT category, product, {REVENUE} AS revenue FROM sales GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY category ORDER BY revenue DESC))::INT AS rank,
       max(revenue) OVER (PARTITION BY category) - revenue AS gap_to_leader
FROM products
"""

SALES_ABC_CLASSES = f"""{SALES},
products AS (
    SELECT product, {REVENUE} AS revenue FROM folded WHERE product IS NOT NULL
    GROUP BY product HAVING revenue > 0),
running AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS whole
    FROM products WINDOW best AS (ORDER BY revenue DESC, product))
SELECT product, revenue, position, so_far::DOUBLE / whole AS cumulative_share, CASE
    WHEN 100 * (so_far - revenue) < 80 * whole THEN 'A'
    WHEN 100 * (so_far - revenue) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM running
"""

SALES_PRODUCT_SHEET = f"""{SALES}
SELECT product, count(DISTINCT order_id) AS orders, min(price) FILTER (price > 0) AS min_price,
       max(price) FILTER (price > 0) AS max_price, min(day) AS first_sold, max(day) AS last_sold,
       coalesce(string_agg(DISTINCT region, '|' ORDER BY region), '') AS regions
FROM folded WHERE product IS NOT NULL GROUP BY product
"""

SALES_YEAR_OVER_YEAR = f"""{SALES},
monthly AS (
    SELECT category, year, month, {REVENUE} AS revenue
    FROM folded WHERE day IS NOT NULL GROUP BY ALL)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY m.category, m.year ORDER BY m.month))::BIGINT
           AS year_to_date,
       p.revenue AS prior_revenue,
       100 * (m.revenue::DOUBLE - p.revenue) / nullif(p.revenue, 0) AS growth_pct
FROM monthly m LEFT JOIN monthly p
    ON m.category IS NOT DISTINCT FROM p.category AND m.year = p.year + 1 AND m.month = p.month
"""

SALES_ROLLING_REVENUE = f"""{SALES},
daily AS (
    SELECT product, day, {REVENUE} AS revenue
    FROM folded WHERE product IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT d.product, d.day AS order_date, d.revenue,
       (sum(e.revenue) FILTER (e.day >= d.day - 6))::BIGINT AS revenue_7d,
       sum(e.revenue)::BIGINT AS revenue_28d
FROM daily d JOIN daily e ON d.product = e.product AND e.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
"""

SALES_RANK_MOVERS = f"""{SALES},
ranked AS (
    SELECT year, quarter, category, product, {REVENUE} AS revenue,
           (rank() OVER (PARTITION BY year, quarter, category ORDER BY revenue DESC))::INT AS rank
    FROM folded WHERE category IS NOT NULL AND product IS NOT NULL AND day IS NOT NULL
    GROUP BY year, quarter, category, product)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON r.category = p.category AND r.product = p.product
    AND 4 * r.year + r.quarter = 4 * p.year + p.quarter + 1
WHERE r.rank <= 5
"""

_PERCENTILES = ", ".join(
    f"sorted[({p} * orders + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99)
)
SALES_ORDER_VALUE_PERCENTILES = f"""{SALES}
SELECT category, orders, {_PERCENTILES} FROM (
    SELECT category, count(*) AS orders, list(amount ORDER BY amount) AS sorted
    FROM sales WHERE amount IS NOT NULL GROUP BY category)
"""

_CLASSES = ("duplicate", "invalid", "kept")
_CLASS_ROWS = ", ".join(
    f"count(*) FILTER (class = '{name}') AS {name}_rows" for name in _CLASSES
)
_CLASS_REVENUE = ", ".join(
    total(f"CASE WHEN class = '{name}' THEN amount END") + f" AS {name}_revenue"
    for name in _CLASSES
)
SALES_CLEANING_IMPACT = f"""{SALES},
classed AS (
    SELECT {normalize_text("category")} AS label, amount, CASE
        WHEN row_number() OVER (PARTITION BY {COLUMNS}) > 1 THEN 'duplicate'
        WHEN order_id IS NOT NULL AND price >= 0 AND quantity <> 0 AND day IS NOT NULL THEN 'kept'
        ELSE 'invalid' END AS class
    FROM sales)
SELECT label AS category, count(*) AS raw_rows, {_CLASS_ROWS},
       {REVENUE} AS raw_revenue, {_CLASS_REVENUE}
FROM classed GROUP BY label
"""

SALES_FILL_LAST_PRICE = f"""{SALES},
donors AS (
    SELECT product, day, max(price) AS price FROM folded
    WHERE price > 0 AND product IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT g.order_id, g.product, g.day AS order_date, g.quantity, d.day AS price_date,
       d.price AS filled_price, d.price::BIGINT * g.quantity AS revenue
FROM (SELECT * FROM folded WHERE price IS NULL) g
ASOF LEFT JOIN donors d ON g.product = d.product AND g.day >= d.day
"""

SALES_RETURNS_BY_CATEGORY = f"""{SALES},
split AS (
    SELECT category, count(*) FILTER (quantity < 0) AS "returns",
           {total("greatest(amount, 0)")} AS gross_revenue,
           {total("greatest(-amount, 0)")} AS returned_revenue
    FROM folded WHERE price > 0 GROUP BY category)
SELECT *, {percent("returned_revenue", "gross_revenue")} AS returned_pct FROM split
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in ORDER_FIELDS
)

SALES_CONFLICTING_ORDERS = f"""{SALES}
SELECT order_id, count(*) AS versions, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing,
       min(amount) AS min_revenue, max(amount) AS max_revenue
FROM (SELECT DISTINCT * FROM sales) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING versions > 1
"""

SALES_CATEGORY_MISMATCHES = f"""{SALES}
SELECT product, category, count(*) AS orders, {REVENUE} AS revenue,
       first(category) OVER (
           PARTITION BY product ORDER BY category IS NULL, count(*) DESC, category
       ) AS usual_category
FROM folded WHERE product IS NOT NULL GROUP BY product, category
QUALIFY category IS NULL OR category != usual_category
"""

SALES_REPAIR_DATES = f"""{SALES},
parsed AS (
    SELECT amount, {lenient_date("order_date")} AS found, day IS NOT NULL AS dated,
           found IS NULL AS lost, NOT dated AND NOT lost AS repaired
    FROM sales)
SELECT date_trunc('month', found)::DATE AS month_start,
       count(*) FILTER (dated) AS dated_orders, {total("if(dated, amount, 0)")} AS dated_revenue,
       count(*) FILTER (repaired) AS repaired_orders,
       {total("if(repaired, amount, 0)")} AS repaired_revenue,
       count(*) FILTER (lost) AS lost_orders, {total("if(lost, amount, 0)")} AS lost_revenue
FROM parsed GROUP BY month_start
"""

ORDER_FEED_ORPHANS = """
SELECT order_id, count(DISTINCT message_id) FILTER (kind = 'amend') AS amendments,
       count(DISTINCT message_id) FILTER (kind = 'cancel') AS cancellations,
       min(received_at) AS first_received_at
FROM order_feed ANTI JOIN sales_orders USING (order_id) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING bool_and(kind <> 'create') AND amendments + cancellations > 0
"""

ORDER_FEED_DELAYS = """
WITH sorted AS (
    SELECT kind, count(*) AS n, list_sort(list(date_diff('second', event_time, received_at))) AS d
    FROM (SELECT DISTINCT * FROM order_feed) WHERE event_time IS NOT NULL GROUP BY kind)
SELECT kind, n AS messages, d[1] AS min_delay, d[(50 * n + 99) // 100] AS p50,
       d[(90 * n + 99) // 100] AS p90, d[(99 * n + 99) // 100] AS p99, d[n] AS max_delay
FROM sorted
"""

ORDER_FEED_DRIFT = column_drift(
    "sales_orders",
    "(SELECT DISTINCT * FROM order_feed WHERE kind = 'create')",
    {
        name: normalize_text(name)
        for name in ("category", "product", "region", "channel")
    }
    | {name: magnitude_bucket(name) for name in ("price", "quantity")}
    | {"order_date": layout("order_date")},
)

SALES_PRICE_SCALE_ERRORS = f"""{SALES},
usual AS (
    SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price,
           count(*) AS group_rows
    FROM folded WHERE price > 0 GROUP BY product),
slips(slip, factor) AS (VALUES ('tenfold', 10), ('hundredfold', 100))
SELECT order_id, product, price, quantity, usual_price, group_rows, slip,
       round(price / factor)::INT AS repaired_price,
       (price - repaired_price)::BIGINT * quantity AS excess_revenue
FROM folded JOIN usual USING (product)
JOIN slips ON price / factor BETWEEN usual_price / 2 AND usual_price::DOUBLE * 2
"""

SALES_REVENUE_BRIDGE = f"""{SALES},
bought AS (
    SELECT [category] AS label, [if(price > 0 AND quantity > 0, product, NULL)] AS item,
           4 * year + quarter - 1 AS number, {REVENUE} AS revenue, sum(quantity) AS units
    FROM folded WHERE day IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT label, number, a.revenue AS was, b.revenue AS now, item[1] IS NULL AS other,
           if(other, NULL, round((b.units - a.units) * (a.revenue / a.units)))::BIGINT AS volume
    FROM (SELECT * REPLACE (number + 1 AS number) FROM bought) a
    FULL JOIN bought b USING (label, item, number))
SELECT label[1] AS category, number // 4 AS year, number % 4 + 1 AS quarter,
       {total("was")} AS previous_revenue, {total("volume")} AS volume_effect,
       {total("now - was - volume")} AS price_effect,
       {total("if(was IS NULL AND NOT other, now, 0)")} AS new_revenue,
       {total("if(now IS NULL AND NOT other, was, 0)")} AS lost_revenue,
       {total("if(other, now, 0)")} - {total("if(other, was, 0)")} AS other_change,
       {total("now")} AS revenue
FROM paired
WHERE number > (SELECT min(number) FROM bought) AND number <= (SELECT max(number) FROM bought)
GROUP BY label, number
"""
