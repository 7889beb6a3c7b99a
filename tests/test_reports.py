"""Test that report commands publish the same results as their underlying queries."""

import json

import pytest

from tallywash import cli
from tallywash.jobs.distinct_counts import approx_distinct_counts
from tallywash.models import duckdb_sql as models_sql
from tallywash.plans.dashboard import duckdb_sql as dashboard_sql
from tallywash.plans.employees import duckdb_sql as employees_sql
from tallywash.plans.sales import duckdb_sql as sales_sql
from tallywash.sources.store import Store
from tallywash.sources.tables import (
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ORDER_FEED,
    SALES_ORDERS,
)
from tests.building import write_next_file, make_message, order, values
from tests.comparing import assert_matches_sql

# Maps each command to its input tables and the reference SQL for its outputs, where available.
REPORTS = {
    "audit-employees": (
        [EMPLOYEES],
        {
            "changes": employees_sql.CLEAN_CHANGE_AUDIT,
            "departments": employees_sql.CLEAN_DEPARTMENT_TYPOS,
            "salary_outliers": employees_sql.CLEAN_SALARY_OUTLIERS,
            "salary_slips": employees_sql.CLEAN_SALARY_SCALE_ERRORS,
            "clipped_means": employees_sql.CLEAN_SALARY_CLIPPED_MEAN,
        },
    ),
    "resolve-identities": (
        [EMPLOYEES],
        {
            "golden_records": employees_sql.CLEAN_GOLDEN_RECORD,
            "people": employees_sql.EMPLOYEE_IDENTITY_CLUSTERS,
            "near_duplicates": employees_sql.EMPLOYEE_NEAR_DUPLICATES,
        },
    ),
    "report-workforce": (
        [EMPLOYEES],
        {
            "departments": employees_sql.WORKFORCE_BY_DEPARTMENT,
            "pay_gap": employees_sql.WORKFORCE_PAY_GAP,
            "hiring": employees_sql.WORKFORCE_HIRING_TREND,
        },
    ),
    "report-turnover": (
        [EMPLOYEES, EMPLOYEE_CHANGES],
        {"turnover": employees_sql.WORKFORCE_TURNOVER},
    ),
    "audit-orders": (
        [SALES_ORDERS],
        {
            "cleaning_impact": sales_sql.SALES_CLEANING_IMPACT,
            "missing_prices": sales_sql.SALES_FILL_LAST_PRICE,
            "price_slips": sales_sql.SALES_PRICE_SCALE_ERRORS,
            "repaired_dates": sales_sql.SALES_REPAIR_DATES,
            "conflicting_ids": sales_sql.SALES_CONFLICTING_ORDERS,
            "category_mismatches": sales_sql.SALES_CATEGORY_MISMATCHES,
        },
    ),
    "audit-feed": (
        [SALES_ORDERS, ORDER_FEED],
        {
            "delays": sales_sql.ORDER_FEED_DELAYS,
            "orphans": sales_sql.ORDER_FEED_ORPHANS,
            "drift": sales_sql.ORDER_FEED_DRIFT,
        },
    ),
    "analyse-products": (
        [SALES_ORDERS],
        {
            "ranks": sales_sql.SALES_PRODUCT_RANK_IN_CATEGORY,
            "abc_classes": sales_sql.SALES_ABC_CLASSES,
            "sheets": sales_sql.SALES_PRODUCT_SHEET,
            "elasticity": models_sql.LEARNED_PRICE_ELASTICITY,
            "order_values": sales_sql.SALES_ORDER_VALUE_PERCENTILES,
            "returns": sales_sql.SALES_RETURNS_BY_CATEGORY,
        },
    ),
    "analyse-trends": (
        [SALES_ORDERS],
        {
            "year_over_year": sales_sql.SALES_YEAR_OVER_YEAR,
            "rank_movers": sales_sql.SALES_RANK_MOVERS,
            "revenue_bridge": sales_sql.SALES_REVENUE_BRIDGE,
            "rolling_revenue": sales_sql.SALES_ROLLING_REVENUE,
        },
    ),
    "build-cube": ([SALES_ORDERS], {"cube": dashboard_sql.DASH_FILTER_CUBE}),
}


@pytest.mark.parametrize("command", REPORTS)
def test_reports_match_reference_sql_on_edge_cases(
    spark, odd_dir, output, capsys, command
):
    inputs, expected = REPORTS[command]
    cli.main([command, *(table.path(odd_dir) for table in inputs), output])
    store = Store(spark, output)
    assert json.loads(capsys.readouterr().out) == {"tables": store.tables}
    for table, sql in expected.items():
        assert_matches_sql(store.read(table), sql, odd_dir)


@pytest.mark.parametrize(
    "command", ["analyse-products", "analyse-trends", "build-cube"]
)
def test_reports_match_reference_sql_on_stored_orders(
    spark, small_dir, tmp_path, output, command
):
    cli.main(["store-orders", SALES_ORDERS.path(small_dir), str(tmp_path)])
    cli.main([command, f"{tmp_path}/orders", output])
    for table, sql in REPORTS[command][1].items():
        assert_matches_sql(Store(spark, output).read(table), sql, small_dir)


def test_order_estimates_are_exact_for_small_inputs(spark, tmp_path, output):
    source = write_next_file(
        tmp_path / "orders", SALES_ORDERS, [order(price=price) for price in (1, 2, 9)]
    )
    cli.main(["estimate-orders", source, output])
    store = Store(spark, output)
    assert values(store.read("order_values"), "orders", "p50", "p99") == [(3, 2, 9)]
    assert values(store.read("frequent_products")) == [("Kite", 3, 3)]


def test_approx_distinct_count_never_exceeds_row_count(spark, tmp_path):
    rows = [order(i, order_date=f"2024-{i % 12 + 1:02d}-01") for i in range(60_000)]
    write_next_file(SALES_ORDERS.path(str(tmp_path)), SALES_ORDERS, rows)
    counts = values(
        approx_distinct_counts(spark, str(tmp_path)), "distinct_orders", "total_rows"
    )
    assert all(0.95 * total <= distinct <= total for distinct, total in counts)


def test_drift_report_detects_prices_in_cents_and_renamed_region(
    spark, tmp_path, output
):
    orders_path = write_next_file(
        tmp_path / "orders", SALES_ORDERS, [order(price=12), order(category=" TOYS")]
    )
    rows = [
        *[make_message(1, 0, price=1200, region="Shore")] * 3,
        make_message(2, 0, price=None),
    ]
    cli.main(
        [
            "audit-feed",
            orders_path,
            write_next_file(tmp_path / "feed", ORDER_FEED, rows),
            output,
        ]
    )
    assert values(Store(spark, output).read("drift").filter("shift > 0")) == [
        ("price", 0.0, 0.5, 0.5, 1.0),
        ("region", 0.0, 0.0, 0.5, 0.5),
    ]


def test_forecast_and_sample_respect_cli_options(spark, tmp_path, output):
    source = write_next_file(
        tmp_path / "orders", SALES_ORDERS, [order(order_date="2022-12-05")] * 6
    )
    cli.main(["forecast-orders", source, output, "2023", "1", "--months", "2"])
    cli.main(["sample-orders", source, output, "--one-in", "3"])
    store = Store(spark, output)
    assert values(store.read("forecast"), "forecast_orders") == [6.0, 6.0]
    assert values(store.read("orders"), "weight") == [3.0, 3.0]
