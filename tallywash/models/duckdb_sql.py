"""DuckDB SQL implementations of the closed-form models."""

from tallywash.plans.sales.duckdb_sql import SALES

LEARNED_PRICE_ELASTICITY = f"""{SALES},
centred AS (
    SELECT category, product, ln(price) - avg(ln(price)) OVER own AS x,
           ln(quantity) - avg(ln(quantity)) OVER own AS y, price > min(price) OVER own AS varies
    FROM folded WHERE category IS NOT NULL AND product IS NOT NULL AND price > 0 AND quantity > 0
    WINDOW own AS (PARTITION BY category, product))
SELECT category, count(*) AS orders, count(DISTINCT product) AS products,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
"""
