"""DuckDB SQL reference queries for the batch job outputs."""

from tallywash.functions.duckdb_sql import (
    finite,
    normalize_text,
    iso_date,
    percent,
    total,
)
from tallywash.plans.employees.duckdb_sql import STAGES
from tallywash.plans.sales.duckdb_sql import AVERAGE, REVENUE, SALES
from tallywash.sources.tables import TYPED_EMPLOYEE_FIELDS, TYPED_ORDER_FIELDS

EMPLOYEE_CLEANING_JOB = f"""{STAGES}
SELECT emp_id, name, age::INT AS age, gender, try_cast(salary AS FLOAT) AS salary, department,
       {iso_date("join_date")} AS join_date
FROM kept
"""

CLEAN_REJECTED_ROWS = f"""{STAGES}
SELECT *, concat_ws(',',
    CASE WHEN (coalesce(salary, (SELECT salary_fill FROM means)) >= 0) IS NOT TRUE
        THEN 'bad_salary' END,
    CASE WHEN (coalesce(age, (SELECT age_fill FROM means)) BETWEEN 18 AND 80) IS NOT TRUE
        THEN 'bad_age' END,
    CASE WHEN emp_id IS NULL THEN 'missing_id' END) AS reasons
FROM records WHERE reasons <> ''
"""

EMPLOYEE_CSV_EXPORT = "SELECT * FROM employees"


def _parse_csv_value(text: str, data_type: str) -> str:
    if data_type in ("string", "date"):
        return iso_date(text) if data_type == "date" else text
    pattern = r"-?\d+(\.\d+)?" if data_type == "float" else r"-?\d+"
    value = finite(f"try_cast({text} AS {data_type})")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def _parse_json_value(name: str, data_type: str) -> str:
    text = f"(given['{name}'] ->> '$')"
    if data_type in ("string", "date"):
        return f"CASE WHEN types['{name}'] = 'VARCHAR' THEN {_parse_csv_value(text, data_type)} END"
    return f"CASE WHEN types['{name}'] LIKE '%BIGINT' THEN try_cast({text} AS {data_type}) END"


def _with_status(field_exprs: dict[str, str]) -> str:
    """Build a query that selects typed values and a parse status from the `split` relation.

    `split` must flag well-formed lines in `whole` and provide the raw field values in `given`.
    """
    projection = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    parsed_count = " + ".join(f"({name} IS NOT NULL)::INT" for name in field_exprs)
    return f"""
    SELECT line_id, file_name, CASE WHEN NOT whole THEN 'malformed'
        WHEN {parsed_count} < given_count THEN 'bad_value' ELSE 'ok' END AS status, {", ".join(field_exprs)}
    FROM (SELECT *, {projection} FROM split)"""


_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
EMPLOYEE_CSV_INGEST = f"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},){{7}}') AS whole,
           CASE WHEN whole THEN [
               nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS given,
           list_count(given) AS given_count
    FROM employee_csv_lines WHERE line_text NOT IN ('', '{",".join(TYPED_EMPLOYEE_FIELDS)}'))
""" + _with_status(
    {
        name: _parse_csv_value(f"given[{pos}]", data_type)
        for pos, (name, data_type) in enumerate(TYPED_EMPLOYEE_FIELDS.items(), start=1)
    }
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, and uses the first duplicate key.
_JSON_LINES = rf"""
WITH checked AS (
    SELECT *, json_valid(line_text) AND regexp_matches(line_text, '^\s*\{{')
           AND NOT regexp_matches(
               regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
           AS whole
    FROM order_json_lines),
members AS (
    SELECT line_id, key, arg_max_null(value, id) AS value, arg_max(type, id) AS type
    FROM checked, json_each(CASE WHEN whole THEN line_text END)
    WHERE key IN {tuple(TYPED_ORDER_FIELDS)} GROUP BY ALL),
split AS (
    SELECT * FROM checked LEFT JOIN (
        SELECT line_id, map(list(key), list(value)) AS given, map(list(key), list(type)) AS types,
               count(*) AS given_count
        FROM members WHERE type <> 'NULL' GROUP BY line_id) USING (line_id)
    WHERE line_text <> '')
"""

ORDER_JSON_INGEST = _JSON_LINES + _with_status(
    {
        name: _parse_json_value(name, data_type)
        for name, data_type in TYPED_ORDER_FIELDS.items()
    }
)

ORDER_FILE_GATE = f"""{_JSON_LINES}
SELECT l.file_name, count(whole) AS lines, count(*) FILTER (NOT whole) AS malformed,
       count(*) FILTER (whole AND types['order_id'] IS NULL) AS missing_id,
       (malformed + missing_id) / nullif(lines, 0) AS bad_share,
       coalesce(bad_share <= 0.05, false) AS accepted
FROM order_json_lines l LEFT JOIN split USING (line_id) GROUP BY l.file_name
"""

ORDER_DELIVERY_JOB = f"""
WITH loaded AS (
    SELECT * FROM ({ORDER_JSON_INGEST}) ANTI JOIN sales_orders USING (order_id)
    WHERE file_name IN (SELECT file_name FROM ({ORDER_FILE_GATE}) WHERE accepted)
        AND order_id IS NOT NULL AND price >= 0 AND quantity <> 0 AND order_date IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)),
orders AS (
    SELECT order_date AS day, category, price::BIGINT * quantity AS amount, true AS is_new
    FROM loaded
    UNION ALL
    SELECT {iso_date("order_date")}, category, price::BIGINT * quantity, false FROM sales_orders)
SELECT date_trunc('month', day)::DATE AS month_start, {normalize_text("category")} AS category,
       count(*) AS orders, {REVENUE} AS revenue, count(*) FILTER (is_new) AS loaded_orders,
       {total("if(is_new, amount, 0)")} AS loaded_revenue
FROM orders GROUP BY 1, 2
"""

SALES_BASE = f"""{SALES}
SELECT order_id, category, product, price, quantity, region, day AS order_date, channel,
       amount AS revenue, year, month
FROM sales
"""

SALES_CLEANING_JOB = f"""
WITH tidy AS (
    SELECT order_id, coalesce({normalize_text("category")}, 'Unknown') AS category,
           {normalize_text("product")} AS product, price, quantity,
           coalesce({normalize_text("region")}, 'Unknown') AS region, {iso_date("order_date")} AS order_date,
           coalesce({normalize_text("channel")}, 'Unknown') AS channel
    FROM (SELECT DISTINCT * FROM sales_orders)),
filled AS (
    SELECT * REPLACE (coalesce(price, round_even(
               avg(price) FILTER (price > 0) OVER (PARTITION BY product), 0)::INT) AS price),
           tidy.price IS NULL AS price_filled
    FROM tidy)
SELECT * EXCLUDE (price_filled), price::BIGINT * quantity AS revenue, price_filled
FROM filled
WHERE order_id IS NOT NULL AND product IS NOT NULL AND price >= 0 AND quantity <> 0
    AND order_date IS NOT NULL
"""


def _build_analysis_query(
    name: str, *dimensions: str, counted: str = "order_id"
) -> str:
    return f"""
    SELECT {", ".join([f"'{name}' AS analysis", *dimensions])}, count({counted}) AS orders,
           sum(quantity)::BIGINT AS units, sum(amount)::BIGINT AS revenue,
           {AVERAGE} AS avg_revenue, max(amount) AS max_revenue
    FROM sales GROUP BY ({", ".join(dimensions)})"""


_ORDER_LISTING_SQL = "order_id, category, product, quantity::BIGINT AS units, amount AS revenue FROM sales"
SALES_ANALYSIS_JOB = f"""{SALES}
SELECT analysis, order_id, category, product, region, channel, month, orders, units, revenue,
       avg_revenue, max_revenue
FROM (
    {_build_analysis_query("channel", "channel")}
    UNION ALL BY NAME {_build_analysis_query("category", "category")}
    UNION ALL BY NAME {_build_analysis_query("region", "region")}
    UNION ALL BY NAME {_build_analysis_query("month", "month")}
    UNION ALL BY NAME {_build_analysis_query("category_region", "category", "region")}
    UNION ALL BY NAME {_build_analysis_query("summary", counted="*")}
    UNION ALL BY NAME ({_build_analysis_query("top_products", "product", "category")}
        ORDER BY revenue DESC NULLS LAST, product NULLS LAST, category NULLS LAST LIMIT 5)
    UNION ALL BY NAME SELECT 'high_value' AS analysis, {_ORDER_LISTING_SQL} WHERE amount > 50000
    UNION ALL BY NAME SELECT 'category_best' AS analysis, {_ORDER_LISTING_SQL}
        QUALIFY rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST) = 1)
"""

_THIRD, _FOURTH = (
    total(f"CASE WHEN quarter = {quarter} THEN amount END") for quarter in (3, 4)
)
_REVENUE_SHARE = percent(REVENUE, "(SELECT sum(amount) FROM shown)")
DASHBOARD_REFRESH_JOB = f"""{SALES},
shown AS (SELECT * FROM sales WHERE year = 2024),
widgets(widget, label, category, value, units, share_pct) AS (
    SELECT 'kpi', unnest(['total_revenue', 'total_orders', 'avg_order_value', 'regions',
                          'quarter_growth_pct']), NULL,
           unnest([{REVENUE}, count(*), {AVERAGE}, count(DISTINCT region),
                   {percent(f"{_FOURTH} - {_THIRD}", _THIRD)}]), NULL, NULL
    FROM shown
    UNION ALL (SELECT 'top_category', category, NULL, {REVENUE} AS value, NULL, NULL
        FROM shown GROUP BY category ORDER BY value DESC, category NULLS LAST LIMIT 1)
    UNION ALL SELECT 'month', printf('%02d', number), NULL, {REVENUE}, NULL, NULL
        FROM generate_series(1, 12) calendar(number) LEFT JOIN shown ON month = number
        GROUP BY number
    UNION ALL SELECT 'category', category, NULL, {REVENUE}, NULL, {_REVENUE_SHARE}
        FROM shown GROUP BY category
    UNION ALL SELECT 'region', region, NULL, {REVENUE}, NULL, NULL FROM shown GROUP BY region
    UNION ALL SELECT 'channel', channel, NULL, count(*), NULL,
        {percent("count(*)", "(SELECT count(*) FROM shown)")} FROM shown GROUP BY channel
    UNION ALL (SELECT 'product', product, category, {REVENUE} AS value, {total("quantity")},
        {_REVENUE_SHARE} FROM shown GROUP BY product, category
        ORDER BY value DESC, product NULLS LAST, category NULLS LAST LIMIT 6))
SELECT * FROM widgets
"""
