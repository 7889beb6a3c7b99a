"""Tests for invariants that must hold across results for any input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywash.operators.duplicates import count_row_occurrences
from tallywash.plans.dashboard import widgets
from tallywash.plans.employees import cleaning, identity, workforce
from tallywash.plans.sales import analyses, audits, products, trends
from tallywash.plans.sales.cleaning import clean_orders
from tallywash.plans.sales.orders import to_sales, load_sales
from tallywash.sources.tables import EMPLOYEE_CHANGES, EMPLOYEES, SALES_ORDERS
from tests.building import change, employee, make_df, order, values


def valid_orders(orders):
    return clean_orders(orders).valid


@pytest.mark.parametrize(
    ("table", "step"),
    [
        (EMPLOYEES, cleaning.clean),
        (EMPLOYEES, identity.golden_records),
        (EMPLOYEES, identity.identity_clusters),
        (EMPLOYEES, identity.near_duplicates),
        (EMPLOYEES, workforce.hiring_trend),
        (EMPLOYEES, workforce.pay_gap),
        (SALES_ORDERS, valid_orders),
        (SALES_ORDERS, audits.conflicting_orders),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_invariant_to_duplicates_and_repartitioning(
    spark, odd_dir, table, step
):
    df = table.load(spark, odd_dir)
    assert values(step(df.union(df).repartition(5))) == values(step(df))


def test_duplicating_input_only_doubles_occurrence_counts(spark, odd_dir):
    df = SALES_ORDERS.load(spark, odd_dir)
    expected_df = count_row_occurrences(df).withColumn("copies", F.col("copies") * 2)
    assert values(count_row_occurrences(df.union(df))) == values(expected_df)


def test_final_and_removed_employee_counts_sum_to_input_count(spark, odd_dir):
    employees_df = EMPLOYEES.load(spark, odd_dir)
    report = cleaning.clean_report(spark, odd_dir).first()
    removed_count = (
        report.duplicates_removed + report.all_null_removed + report.invalid_removed
    )
    assert report.final_rows == cleaning.clean(employees_df).count()
    assert report.final_rows + removed_count == employees_df.count()


@pytest.mark.parametrize(
    ("query", "revenue"),
    [
        (analyses.sales_by_channel, "total_revenue"),
        (analyses.sales_by_month, "monthly_revenue"),
        (analyses.sales_category_region_sql, "total_revenue"),
        (products.sales_product_rank_in_category, "revenue"),
        (widgets.dash_kpis, "total_revenue"),
        (widgets.dash_category_share, "revenue"),
        (audits.sales_repair_dates, "dated_revenue + repaired_revenue + lost_revenue"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_revenue_breakdown_sums_to_total(spark, odd_dir, query, revenue):
    total_revenue = analyses.sales_summary(spark, odd_dir).first().total_revenue
    assert query(spark, odd_dir).agg(F.sum(F.expr(revenue))).first()[0] == total_revenue


def test_every_cube_level_sums_to_grand_total(spark, odd_dir):
    sales_df = load_sales(spark, odd_dir)
    totals = analyses.summary(sales_df).first()
    levels_df = widgets.filter_cube(sales_df).groupBy("level").sum("orders", "revenue")
    assert values(levels_df) == [
        (n, totals.total_orders, totals.total_revenue) for n in range(16)
    ]


def test_revenue_bridge_reconciles_consecutive_quarters(spark):
    previous = [order(price=10, quantity=5), order(product="Harp", price=7)]
    current = [
        order(price=12, quantity=8),
        order(product="Lamp", price=3),
        order(quantity=-1),
    ]
    rows = [row | {"order_date": "2023-12-31"} for row in previous] + current
    (bridge,) = trends.revenue_bridge(
        to_sales(make_df(spark, SALES_ORDERS, rows))
    ).collect()
    assert (bridge.year, bridge.quarter, bridge.previous_revenue, bridge.revenue) == (
        2024,
        1,
        57,
        89,
    )
    assert (bridge.volume_effect, bridge.price_effect) == (3 * 10, 8 * 2)
    assert (bridge.new_revenue, bridge.lost_revenue, bridge.other_change) == (3, 7, -10)


def test_headcounts_reflect_changes_between_utc_month_ends(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Lima"})
    feb_start_minute = 31 * 24 * 60
    changes = [
        change(1, 0, emp_id=1, department="Legal"),
        change(2, 0, emp_id=2, department=" FLEET"),
        change(3, 0, emp_id=3),
        change(4, feb_start_minute - 1, "delete", emp_id=3),
        change(5, feb_start_minute, "delete", emp_id=2),
        change(6, feb_start_minute, emp_id=4),
    ]
    employees_df = make_df(
        spark, EMPLOYEES, [employee(1), employee(2), employee(2), employee(None)]
    )
    assert values(
        workforce.turnover(employees_df, make_df(spark, EMPLOYEE_CHANGES, changes))
    ) == [
        ("fleet", date(2025, 1, 1), 0, 0, 1, 0, 1),
        ("fleet", date(2025, 2, 1), 1, 0, 0, 1, 1),
        ("legal", date(2025, 1, 1), 0, 1, 0, 0, 1),
    ]
