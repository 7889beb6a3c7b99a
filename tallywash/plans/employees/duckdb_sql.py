"""DuckDB reference SQL for the employee queries."""

from tallywash.functions.duckdb_sql import (
    finite,
    normalize_text,
    iso_date,
    layout,
    lenient_date,
    clean_label,
)
from tallywash.sources.tables import EMPLOYEE_FIELDS, EMPLOYEES, SALES_ORDERS

COLUMNS = ", ".join(EMPLOYEE_FIELDS)
NOT_EMPTY = " OR ".join(f"{name} IS NOT NULL" for name in EMPLOYEE_FIELDS)
VALID = "emp_id IS NOT NULL AND salary >= 0 AND age BETWEEN 18 AND 80"

STAGES = f"""
WITH RECURSIVE
staff AS (SELECT * REPLACE ({finite("salary")} AS salary) FROM employees),
records AS (SELECT DISTINCT * FROM staff WHERE {NOT_EMPTY}),
means AS (
    SELECT round_even(avg(salary), 2) AS salary_fill, round_even(avg(age), 0)::BIGINT AS age_fill
    FROM records),
filled AS (
    SELECT * REPLACE (
               coalesce(age, (SELECT age_fill FROM means)) AS age,
               coalesce(gender, 'Unknown') AS gender,
               coalesce(salary, (SELECT salary_fill FROM means)) AS salary,
               coalesce(department, 'Unknown') AS department),
           salary IS NULL AND (SELECT salary_fill FROM means) IS NOT NULL AS salary_filled,
           age IS NULL AND (SELECT age_fill FROM means) IS NOT NULL AS age_filled
    FROM records),
kept AS (
    SELECT * REPLACE (trim(name, ' ') AS name, {clean_label("department")} AS department)
    FROM filled WHERE {VALID}),
salaries AS (
    SELECT emp_id, {normalize_text("department")} AS department, salary FROM records WHERE salary >= 0),
signatures AS (
    SELECT DISTINCT * FROM (
        SELECT emp_id, {normalize_text("name")} AS name, {iso_date("join_date")} AS joined FROM employees)
    WHERE emp_id IS NOT NULL AND name IS NOT NULL AND joined IS NOT NULL)
"""

_RULE_COUNTS = f"""
    count(*) FILTER ((salary >= 0) IS NOT TRUE) AS bad_salary,
    count(*) FILTER ((age BETWEEN 18 AND 80) IS NOT TRUE) AS bad_age,
    count(*) FILTER (emp_id IS NULL) AS missing_id,
    count(*) FILTER (({VALID}) IS NOT TRUE) AS invalid_removed,
    count(*) FILTER ({VALID}) AS final_rows
"""

CLEAN_NULL_PROFILE = """
SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)),
       count(*) FILTER (isnan(employees.salary)) AS salary_nan
FROM employees
"""


def _column_profile_sql(table: str, name: str, dtype: str) -> str:
    value = f"if(isnan({name}), NULL, {name})" if dtype == "double" else name
    by_frequency = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name}"
    string_stats = f"""
        count(*) FILTER (trim({name}, ' ') = '') AS blank,
        count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded,
        max(length({name}))::INT AS max_length,
        (SELECT {name} {by_frequency} LIMIT 1) AS top_value, (SELECT count(*) {by_frequency} LIMIT 1) AS top_count"""
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({value}) AS missing, count(DISTINCT {value}) AS distinct_values,
        {string_stats if dtype == "string" else ""}
    FROM {table}"""


CLEAN_COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    _column_profile_sql(table.name, name, dtype)
    for table in (EMPLOYEES, SALES_ORDERS)
    for name, dtype in table.fields.items()
)

CLEAN_REPORT = f"""{STAGES},
sizes AS (
    SELECT (SELECT count(*) FROM staff) AS raw, (SELECT count(*) FROM records) AS remaining,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS different)
SELECT (SELECT raw FROM sizes) AS original_rows,
       (SELECT raw - different FROM sizes) AS duplicates_removed,
       (SELECT different - remaining FROM sizes) AS all_null_removed,
       (SELECT salary_fill FROM means) AS salary_fill, (SELECT age_fill FROM means) AS age_fill,
       {_RULE_COUNTS},
       count(join_date) FILTER ({VALID} AND {iso_date("join_date")} IS NULL) AS bad_dates
FROM filled
"""

CLEAN_CHANGE_AUDIT = f"""{STAGES},
cells(column_name, old_value, new_value, action) AS (
    SELECT 'gender', gender, 'Unknown', 'filled' FROM records WHERE gender IS NULL
    UNION ALL SELECT 'department', NULL, 'Unknown', 'filled' FROM records WHERE department IS NULL
    UNION ALL SELECT 'name', name, trim(name, ' '), 'rewritten' FROM records
    UNION ALL SELECT 'department', department, {clean_label("department")}, 'rewritten'
        FROM records WHERE department IS NOT NULL
    UNION ALL SELECT 'join_date', join_date, NULL, 'lost'
        FROM records WHERE {iso_date("join_date")} IS NULL)
SELECT *, count(*) AS records FROM cells WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL
"""

CLEAN_DEDUP_ROWS = f"""{STAGES}
SELECT *, count(*) AS copies FROM staff WHERE {NOT_EMPTY} GROUP BY ALL
"""

_NORMALIZED_COLUMNS = ", ".join(
    normalize_text(rf"regexp_replace({name}, '[\s\v\xA0]+', ' ', 'g')") + f" AS {name}"
    for name in ("name", "gender", "department", "join_date")
)
CLEAN_DEDUP_NORMALIZED = f"""{STAGES},
evened AS (
    SELECT * REPLACE ({_NORMALIZED_COLUMNS}), [s.name, s.gender, s.department, s.join_date] AS spelling
    FROM staff s)
SELECT {COLUMNS}, count(*) AS copies, count(DISTINCT spelling) AS spellings
FROM evened WHERE {NOT_EMPTY} GROUP BY ALL
"""

CLEAN_DROP_ALL_NULL = f"SELECT * FROM employees WHERE {NOT_EMPTY}"

CLEAN_FILL_DEFAULT = """
SELECT * REPLACE (
    coalesce(gender, 'Unknown') AS gender, coalesce(department, 'Unknown') AS department)
FROM employees
"""

CLEAN_NORMALIZE_TEXT = f"""
SELECT emp_id, e.name AS raw_name, e.department AS raw_department, trim(e.name, ' ') AS name,
       CASE WHEN e.department IS NOT NULL THEN {clean_label("e.department")} END AS department
FROM employees e
"""

# DuckDB's edit distance is byte-based, so check for a single code point edit explicitly.
_WITHIN_ONE_EDIT = """(abs(length({0}) - length({1})) <= 1 AND len([
    i FOR i IN generate_series(1, greatest(length({0}), length({1})))
    IF {0}[:i - 1] = {1}[:i - 1]
        AND ({0}[i + 1:] IN ({1}[i + 1:], {1}[i:]) OR {0}[i:] = {1}[i + 1:])]) > 0)"""

CLEAN_DEPARTMENT_TYPOS = f"""
WITH spellings AS (
    SELECT {normalize_text("department")} AS spelling, count(*) AS records,
           200 * count(*) >= sum(count(*)) OVER () AS common
    FROM employees WHERE spelling IS NOT NULL GROUP BY spelling),
matched AS (
    SELECT s.*, (SELECT c.spelling FROM spellings c
                 WHERE c.common AND NOT s.common AND {_WITHIN_ONE_EDIT.format("s.spelling", "c.spelling")}
                 ORDER BY c.records DESC, c.spelling LIMIT 1) AS meant
    FROM spellings s)
SELECT spelling, records, coalesce(meant, spelling) AS department,
       CASE WHEN common THEN 'common' WHEN meant IS NULL THEN 'unmatched' ELSE 'corrected' END
           AS status
FROM matched
"""

CLEAN_VALID_ROWS = f"{STAGES} SELECT * FROM staff WHERE {VALID}"

CLEAN_REJECT_COUNTS = f"""{STAGES}
SELECT records, bad_salary, bad_age, missing_id, invalid_removed AS invalid_as_delivered,
       records - (SELECT count(*) FROM kept) AS invalid_after_filling,
       (SELECT count(*) FROM kept) - final_rows AS rescued
FROM (SELECT count(*) AS records, {_RULE_COUNTS} FROM records)
"""

CLEAN_CAST_TYPES = f"""{STAGES}
SELECT * REPLACE (
           try_cast(age AS INT) AS age, try_cast(salary AS FLOAT) AS salary,
           {iso_date("join_date")} AS join_date),
       concat_ws(',',
           CASE WHEN s.age IS NOT NULL AND try_cast(s.age AS INT) IS NULL THEN 'age' END,
           CASE WHEN s.salary IS NOT NULL AND try_cast(s.salary AS FLOAT) IS NULL THEN 'salary' END,
           CASE WHEN s.join_date IS NOT NULL AND {iso_date("s.join_date")} IS NULL
               THEN 'join_date' END) AS lost
FROM staff s
"""

CLEAN_PARSE_DATES = f"""
SELECT emp_id, e.join_date AS raw_date, {iso_date("e.join_date")} AS join_date FROM employees e
"""

CLEAN_REPAIR_DATES = f"""
WITH parsed AS (
    SELECT emp_id, join_date AS raw_date, {lenient_date("join_date")} AS found FROM employees)
SELECT emp_id, raw_date, found AS join_date, CASE
    WHEN coalesce(trim(raw_date, ' '), '') = '' THEN 'missing'
    WHEN {iso_date("raw_date")} IS NOT NULL THEN 'ok'
    WHEN found IS NOT NULL THEN 'repaired'
    ELSE 'invalid' END AS status
FROM parsed
"""

CLEAN_IMPUTE_MEAN = f"{STAGES} SELECT * FROM filled"

CLEAN_IMPUTE_MEDIAN = f"""{STAGES}
SELECT * REPLACE (
           coalesce(age, round_even(median(age) OVER (), 0)::BIGINT) AS age,
           coalesce(salary, median(salary) OVER ()) AS salary),
       salary IS NULL AND count(salary) OVER () > 0 AS salary_filled,
       age IS NULL AND count(age) OVER () > 0 AS age_filled
FROM records
"""

CLEAN_IMPUTE_BY_DEPARTMENT = f"""{STAGES},
usable AS (
    SELECT emp_id, {normalize_text("department")} AS team, age, salary,
           CASE WHEN age BETWEEN 18 AND 80 THEN age END AS a,
           CASE WHEN salary >= 0 THEN salary END AS s
    FROM records),
offered AS (
    SELECT *, avg(a) OVER () AS all_age, avg(s) OVER () AS all_salary,
           avg(a) FILTER (team IS NOT NULL) OVER (PARTITION BY team) AS team_age,
           avg(s) FILTER (team IS NOT NULL) OVER (PARTITION BY team) AS team_salary
    FROM usable)
SELECT emp_id, team AS department,
       coalesce(o.age, round_even(coalesce(team_age, all_age), 0)::BIGINT) AS age,
       coalesce(o.salary, team_salary, all_salary) AS salary,
       CASE WHEN o.age IS NOT NULL THEN 'given' WHEN team_age IS NOT NULL THEN 'department'
            WHEN all_age IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source,
       CASE WHEN o.salary IS NOT NULL THEN 'given' WHEN team_salary IS NOT NULL THEN 'department'
            WHEN all_salary IS NOT NULL THEN 'overall' ELSE 'none' END AS salary_source
FROM offered o
"""

CLEAN_SALARY_OUTLIERS = f"""{STAGES},
quartiles AS (
    SELECT department AS team, list(salary ORDER BY salary)[(count(*) + 3) // 4] AS q1,
           list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS q3
    FROM salaries GROUP BY department)
SELECT emp_id, department, salary, q1, q3, CASE
    WHEN salary < q1 - 1.5 * (q3 - q1) THEN 'low'
    WHEN salary > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM salaries JOIN quartiles ON department IS NOT DISTINCT FROM team
WHERE side IS NOT NULL
"""

CLEAN_SALARY_CLIPPED_MEAN = f"""{STAGES},
remaining(department, salary, step) AS (
    SELECT department, salary, 0 FROM salaries
    UNION ALL
    SELECT department, salary, step + 1 FROM (
        SELECT *, min(salary) OVER team < max(salary) OVER team
                  AND abs(salary - avg(salary) OVER team) > 3 * stddev_pop(salary) OVER team AS far
        FROM remaining WINDOW team AS (PARTITION BY department))
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY department)),
steps AS (SELECT department, step, count(*) AS n, avg(salary) AS mean FROM remaining GROUP BY ALL)
SELECT department, min(n) AS kept, max(n) - min(n) AS removed, max(step) AS rounds,
       arg_max(mean, step) AS clipped_mean
FROM steps GROUP BY department
"""

_VOTED_COLUMNS = [name for name in EMPLOYEE_FIELDS if name != "emp_id"]
_MAJORITY_VALUES = ", ".join(
    f"""(SELECT {name} FROM offers v WHERE v.emp_id = o.emp_id AND v.{name} IS NOT NULL
         GROUP BY {name} ORDER BY count(*) DESC, {name} DESC LIMIT 1) AS {name}"""
    for name in _VOTED_COLUMNS
)
_CONFLICTS = " + ".join(
    f"(count(DISTINCT o.{name}) > 1)::INT" for name in _VOTED_COLUMNS
)
CLEAN_GOLDEN_RECORD = f"""{STAGES},
offers AS (
    SELECT emp_id, {normalize_text("name")} AS name, {normalize_text("gender")} AS gender,
           {normalize_text("department")} AS department, {iso_date("join_date")} AS join_date,
           (CASE WHEN age BETWEEN 18 AND 80 THEN age END)::INT AS age,
           CASE WHEN salary >= 0 THEN salary END AS salary
    FROM records WHERE emp_id IS NOT NULL)
SELECT emp_id, {_MAJORITY_VALUES}, count(*) AS versions, {_CONFLICTS} AS conflicts
FROM offers o GROUP BY emp_id
"""

EMPLOYEE_NEAR_DUPLICATES = f"""{STAGES}
SELECT a.emp_id AS emp_id_a, b.emp_id AS emp_id_b, min((a.name <> b.name)::INT) AS distance
FROM signatures a JOIN signatures b ON a.joined = b.joined AND a.emp_id < b.emp_id
WHERE CASE WHEN abs(length(a.name) - length(b.name)) > 1 THEN false
           WHEN levenshtein(a.name, b.name) > 4 THEN false
           ELSE {_WITHIN_ONE_EDIT.format("a.name", "b.name")} END
GROUP BY ALL
"""

EMPLOYEE_IDENTITY_CLUSTERS = f"""{STAGES},
links AS (
    SELECT DISTINCT a.emp_id AS a, b.emp_id AS b
    FROM signatures a JOIN signatures b USING (name, joined)),
reached(emp_id, other) AS (
    SELECT DISTINCT emp_id, emp_id FROM employees WHERE emp_id IS NOT NULL
    UNION SELECT emp_id, b FROM reached JOIN links ON other = a)
SELECT emp_id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY emp_id
"""

WORKFORCE_BY_DEPARTMENT = f"""{STAGES}
SELECT department, count(*) AS records, count(DISTINCT emp_id) AS headcount,
       count(*) FILTER (salary_filled) AS filled_salaries, sum(salary) AS total_salary,
       avg(salary) AS avg_salary, median(salary) AS median_salary, avg(age) AS avg_age
FROM kept GROUP BY department
"""

WORKFORCE_PAY_GAP = f"""{STAGES},
paid AS (
    SELECT {normalize_text("department")} AS department, {normalize_text("gender")} AS gender, salary
    FROM records WHERE salary >= 0)
SELECT department, median(salary) FILTER (gender = 'female') AS median_female,
       median(salary) FILTER (gender = 'male') AS median_male,
       100 * (median_male - median_female) / nullif(median_male, 0) AS gap_pct
FROM paid WHERE gender IN ('female', 'male') GROUP BY department
"""

WORKFORCE_HIRING_TREND = f"""
WITH firsts AS (
    SELECT {normalize_text("department")} AS team, {iso_date("join_date")} AS joined
    FROM employees WHERE emp_id IS NOT NULL AND joined IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY joined, team NULLS LAST) = 1)
SELECT team AS department, year(joined)::INT AS join_year, count(*) AS hires,
       (sum(count(*)) OVER (PARTITION BY team ORDER BY join_year))::BIGINT AS hires_to_date
FROM firsts GROUP BY team, join_year
"""

WORKFORCE_TURNOVER = f"""
WITH log AS (
    SELECT emp_id, changed_at AT TIME ZONE 'UTC' AS changed_at, change_id, kind,
           {normalize_text("department")} AS department
    FROM employee_changes WHERE emp_id IS NOT NULL
    UNION ALL
    SELECT emp_id, TIMESTAMP '-infinity', 0, 'upsert', min({normalize_text("department")})
    FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id),
months AS (
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start, unnest([0, 1]) AS edge
    FROM log WHERE isfinite(changed_at)),
rosters AS (
    SELECT month_start, edge, emp_id, department
    FROM months JOIN log ON changed_at < month_start + to_months(edge)
    QUALIFY kind <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY month_start, edge, emp_id ORDER BY changed_at DESC, change_id DESC)),
compared AS (
    SELECT *, count(*) OVER (PARTITION BY month_start, emp_id) = 2 AS stays,
           count(*) OVER (PARTITION BY month_start, emp_id, department) = 1 AND stays AS moves
    FROM rosters)
SELECT department, month_start, count(*) FILTER (edge = 1 AND NOT stays) AS joined,
       count(*) FILTER (edge = 1 AND moves) AS moved_in,
       count(*) FILTER (edge = 0 AND moves) AS moved_out,
       count(*) FILTER (edge = 0 AND NOT stays) AS departed, count(*) FILTER (edge = 1) AS headcount
FROM compared GROUP BY ALL HAVING joined + moved_in + moved_out + departed > 0
"""

CLEAN_SALARY_SCALE_ERRORS = f"""{STAGES},
usual AS (
    SELECT department, list(salary ORDER BY salary)[(count(*) + 1) // 2] AS usual_salary,
           count(*) AS group_rows
    FROM salaries WHERE salary > 0 GROUP BY department),
slips(slip, factor) AS (VALUES ('monthly', 1 / 12), ('tenfold', 10), ('hundredfold', 100))
SELECT emp_id, department, salary, usual_salary, group_rows, slip,
       salary / factor AS repaired_salary
FROM salaries JOIN usual USING (department)
JOIN slips ON salary / factor BETWEEN usual_salary / 2 AND usual_salary * 2
"""

CLEAN_DATE_FORMATS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {layout(column)} AS layout, count(*) AS total_rows,
           count(strict) AS ok, count(lenient) - ok AS repairable,
           total_rows - count(lenient) AS lost,
           min({column}) FILTER (lenient IS NULL) AS lost_example
    FROM (SELECT *, {iso_date(column)} AS strict, {lenient_date(column)} AS lenient FROM {table})
    WHERE {column} IS NOT NULL GROUP BY layout"""
    for table, column in (("employees", "join_date"), ("sales_orders", "order_date"))
)
