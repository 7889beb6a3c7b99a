"""DuckDB SQL equivalents of this package's operators, used as reference queries in tests."""


def column_drift(old_table: str, new_table: str, expressions: dict[str, str]) -> str:
    """Build a query that compares the distribution of each named expression in two tables."""

    def distribution_sql(table: str, expression: str) -> str:
        fraction = f"count(*) / (SELECT count(*) FROM {table})"
        return f"(SELECT {expression} AS value, {fraction} AS share FROM {table} GROUP BY value)"

    def sum_sql(table: str, fraction: str) -> str:
        return f"if(EXISTS (FROM {table}), coalesce(sum({fraction}), 0), NULL)"

    half_abs_diff = "abs(coalesce(a.share, 0) - coalesce(b.share, 0)) / 2"
    return " UNION ALL ".join(f"""SELECT '{name}' AS column_name,
            {sum_sql(old_table, "if(a.value IS NULL, a.share, 0)")} AS old_missing,
            {sum_sql(new_table, "if(b.value IS NULL, b.share, 0)")} AS new_missing,
            {sum_sql(new_table, "if(b.value IS NOT NULL AND a.share IS NULL, b.share, 0)")} AS unseen,
            if(EXISTS (FROM {old_table}), {sum_sql(new_table, half_abs_diff)}, NULL) AS shift
        FROM {distribution_sql(old_table, expression)} a
        FULL JOIN {distribution_sql(new_table, expression)} b ON a.value IS NOT DISTINCT FROM b.value
        HAVING count(*) > 0""" for name, expression in expressions.items())
