"""DuckDB SQL queries for the dashboard datasets."""

from tallywash.functions.duckdb_sql import percent, total
from tallywash.plans.sales.duckdb_sql import AVERAGE, REVENUE, SALES

_TOP_CATEGORY = f"""
SELECT year, category AS top_category, {REVENUE} AS top_category_revenue
FROM sales GROUP BY year, category
QUALIFY row_number() OVER (
    PARTITION BY year ORDER BY top_category_revenue DESC, category NULLS LAST) = 1
"""

DASH_TOP_CATEGORY = SALES + _TOP_CATEGORY

DASH_KPIS = f"""{SALES},
years AS (
    SELECT year, {REVENUE} AS total_revenue, count(*) AS total_orders,
           {AVERAGE} AS avg_order_value, count(DISTINCT region) AS regions
    FROM sales GROUP BY year)
SELECT y.*, top_category, top_category_revenue
FROM years y JOIN ({_TOP_CATEGORY}) t ON y.year IS NOT DISTINCT FROM t.year
"""

DASH_QUARTER_GROWTH = f"""{SALES},
quarterly AS (
    SELECT year, quarter, {REVENUE} AS revenue FROM sales WHERE day IS NOT NULL GROUP BY ALL)
SELECT q.*, p.revenue AS previous_revenue,
       {percent("q.revenue - p.revenue", "p.revenue")} AS growth_pct
FROM quarterly q LEFT JOIN quarterly p ON 4 * q.year + q.quarter = 4 * p.year + p.quarter + 1
"""

DASH_MONTH_SERIES = f"""{SALES},
calendar AS (
    SELECT year, unnest(generate_series(1, 12))::INT AS month
    FROM (SELECT DISTINCT year FROM sales WHERE day IS NOT NULL))
SELECT year, month, strftime(make_date(2000, month, 1), '%b') AS label, count(day) AS orders,
       {REVENUE} AS revenue
FROM calendar LEFT JOIN sales USING (year, month) GROUP BY year, month
"""

DASH_CATEGORY_SHARE = f"""{SALES},
categories AS (SELECT year, category, {REVENUE} AS revenue FROM sales GROUP BY ALL)
SELECT *, {percent("revenue", "sum(revenue) OVER (PARTITION BY year)")} AS share_pct
FROM categories
"""

DASH_CHANNEL_MIX = f"""{SALES},
channels AS (SELECT year, channel, count(*) AS orders FROM sales GROUP BY ALL)
SELECT *, {percent("orders", "sum(orders) OVER (PARTITION BY year)")} AS share_pct FROM channels
"""

DASH_PRODUCT_SHARE = f"""{SALES},
products AS (
    SELECT year, product, category, {total("quantity")} AS units_sold, {REVENUE} AS revenue
    FROM sales GROUP BY ALL)
SELECT year,
       (row_number() OVER (PARTITION BY year
            ORDER BY revenue DESC, product NULLS LAST, category NULLS LAST))::INT AS position,
       product, category, units_sold, revenue,
       {percent("revenue", "sum(revenue) OVER (PARTITION BY year)")} AS share_pct
FROM products QUALIFY position <= 6
"""

DASH_FILTER_CUBE = f"""{SALES}
SELECT grouping(year, category, region, channel)::INT AS level, year, category, region, channel,
       count(*) AS orders, {REVENUE} AS revenue, count(DISTINCT product) AS products
FROM sales GROUP BY CUBE (year, category, region, channel) HAVING count(*) > 0
"""

DASH_ROLLUP_ALL = f"""{SALES},
labelled AS (
    SELECT unnest(['category', 'region', 'channel', 'month', 'total']) AS dimension,
           unnest([category, region, channel, strftime(day, '%Y-%m'), 'all']) AS label, amount
    FROM sales)
SELECT dimension, label, count(*) AS orders, {REVENUE} AS revenue, avg(amount) AS avg_order_value
FROM labelled GROUP BY ALL
"""
