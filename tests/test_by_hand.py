"""Test queries on small inputs against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywash.plans.dashboard import widgets
from tallywash.plans.employees import profiling, salaries, steps, workforce
from tallywash.plans.sales import analyses, audits, distributions, trends
from tallywash.sources.json_schema import discover_schema
from tallywash.sources.tables import (
    EMPLOYEES,
    ORDER_FEED,
    ORDER_FIELDS,
    ORDER_JSON_LINES,
    SALES_ORDERS,
)
from tests.building import (
    at,
    write_next_file,
    employee,
    make_df,
    make_message,
    make_line_rows,
    order,
    values,
)


@pytest.fixture
def given(spark, tmp_path_factory):
    """Provide a factory that writes input tables and returns `(spark, data_dir)` for a query."""

    def make_query_args(orders=(), employees=(), feed=()):
        data_dir = str(tmp_path_factory.mktemp("inputs"))
        for table, rows in (
            (SALES_ORDERS, orders),
            (EMPLOYEES, employees),
            (ORDER_FEED, feed),
        ):
            write_next_file(table.path(data_dir), table, list(rows))
        return spark, data_dir

    return make_query_args


def test_product_with_no_known_category_is_a_mismatch(given):
    kite_orders = [order(category=name) for name in ("Toys", " toys", "Garden", None)]
    result_df = audits.sales_category_mismatches(
        *given([*kite_orders, order(product="Oar", category="")])
    )
    assert values(result_df) == [
        ("kite", None, 1, 10, "toys"),
        ("kite", "garden", 1, 10, "toys"),
        ("oar", None, 1, 10, None),
    ]


def test_revenue_bridge_handles_missing_quarter_and_returns(given):
    rows = [
        order(order_date="2024-01-05", quantity=3),
        order(order_date="2024-07-05", quantity=2),
        order(order_date="2024-10-05", quantity=5, price=12),
        order(order_date="2024-10-06", quantity=-1),
        order(order_date="2024-10-07", product=None, price=3),
    ]
    assert values(trends.sales_revenue_bridge(*given(rows))) == [
        ("toys", 2024, 2, 30, 0, 0, 0, 30, 0, 0),
        ("toys", 2024, 3, 0, 0, 0, 20, 0, 0, 20),
        ("toys", 2024, 4, 20, 30, 10, 0, 0, -7, 53),
    ]


def test_revenue_bridge_reconciles_with_quarter_growth_widget(spark, medium_dir):
    net_change = F.expr(
        "volume_effect + price_effect + new_revenue - lost_revenue + other_change"
    )
    bridge_by_quarter = trends.sales_revenue_bridge(spark, medium_dir).groupBy(
        "year", "quarter"
    )
    widget_df = widgets.dash_quarter_growth(spark, medium_dir).dropna(
        subset="previous_revenue"
    )
    growth_df = widget_df.selectExpr("year", "quarter", "revenue - previous_revenue")
    assert values(bridge_by_quarter.agg(F.sum(net_change))) == values(growth_df)


def test_individual_cleaning_steps_preserve_nan_salary(given):
    query_args = given(employees=[{"salary": math.nan}, {}])
    (salary,) = values(steps.clean_drop_all_null(*query_args), "salary")
    assert math.isnan(salary)
    filled_df = steps.clean_fill_default(*query_args).select(
        F.isnan("salary"), "gender", "department"
    )
    assert values(filled_df) == [
        (False, "Unknown", "Unknown"),
        (True, "Unknown", "Unknown"),
    ]


def test_reject_counts_exclude_duplicates_and_all_null_rows(given):
    imputable_rows = [employee(2, age=None)] * 3 + [employee(3, salary=math.nan)]
    unrecoverable_rows = [employee(None, age=None), employee(4, age=7), {}]
    query_args = given(employees=[employee(1), *imputable_rows, *unrecoverable_rows])
    assert steps.clean_reject_counts(*query_args).first().asDict() == {
        "records": 5,
        "bad_salary": 1,
        "bad_age": 3,
        "missing_id": 1,
        "invalid_as_delivered": 4,
        "invalid_after_filling": 2,
        "rescued": 2,
    }
    assert values(steps.clean_valid_rows(*query_args), "emp_id") == [1]


def test_failed_casts_are_reported_by_column(given):
    query_args = given(
        employees=[employee(1), employee(2, age=2**40, join_date="2020-02-30")]
    )
    typed_df = steps.clean_cast_types(*query_args)
    assert values(typed_df, "age", "lost") == [(None, "age,join_date"), (30, "")]
    assert values(steps.clean_parse_dates(*query_args), "join_date") == [
        None,
        date(2020, 5, 4),
    ]


def test_detects_price_and_salary_scale_errors_in_small_groups(given):
    query_args = given(
        orders=[
            order(n, price=price, quantity=2)
            for n, price in enumerate([10, 10, 10, 1000])
        ],
        employees=[
            employee(n, salary=salary)
            for n, salary in enumerate([1200.0, 1200.0, 100.0])
        ],
    )
    assert values(audits.sales_price_slips(*query_args)) == [
        (3, "kite", 1000, 2, 10, 4, "hundredfold", 10, 1980)
    ]
    assert values(salaries.clean_salary_slips(*query_args)) == [
        (2, "fleet", 100.0, 1200.0, 3, "monthly", pytest.approx(1200))
    ]


def test_orphan_and_delay_audits_deduplicate_messages(given):
    matched = [
        make_message(1, 0, "amend"),
        make_message(2, 0, order_id=2),
        make_message(3, 0, "cancel", order_id=2),
    ]
    unmatched = [make_message(4, 0, "amend", order_id=9, received_at=at(2))] * 2
    query_args = given(
        [order(1)],
        feed=[*matched, *unmatched, make_message(5, 3, "cancel", order_id=9)],
    )
    orphans = audits.order_feed_orphans(*query_args).toArrow().to_pylist()
    assert [tuple(row.values()) for row in orphans] == [(9, 1, 1, at(2))]
    assert values(
        audits.order_feed_delays(*query_args), "kind", "messages", "p50", "max_delay"
    ) == [
        ("amend", 2, 0, 120),
        ("cancel", 2, 0, 0),
        ("create", 1, 0, 0),
    ]


def test_totals_group_by_year_and_report_returns(given):
    rows = [
        order(quantity=4),
        order(quantity=-1),
        order(category="Yard", order_date="2023-03-01"),
    ]
    query_args = given(rows)
    assert values(analyses.sales_by_year_month(*query_args)) == [
        (2023, 3, 1, 10),
        (2024, 3, 2, 30),
    ]
    assert [row[:2] for row in values(widgets.dash_top_category(*query_args))] == [
        (2023, "Yard"),
        (2024, "Toys"),
    ]
    assert values(analyses.sales_returns_by_category(*query_args)) == [
        ("toys", 1, 40, 10, 25.0),
        ("yard", 0, 10, 0, 0.0),
    ]


def test_conflicting_orders_are_reported_and_included_in_rollup(given):
    query_args = given([order(1), order(1), order(1, price=40, region=None)])
    assert values(audits.sales_conflicting_orders(*query_args)) == [
        (1, 2, "price,region", 10, 40)
    ]
    assert values(widgets.dash_rollup_all(*query_args)) == [
        ("category", "Toys", 3, 60, 20.0),
        ("channel", "Web", 3, 60, 20.0),
        ("month", "2024-03", 3, 60, 20.0),
        ("region", None, 1, 40, 40.0),
        ("region", "Coast", 2, 20, 10.0),
        ("total", "all", 3, 60, 20.0),
    ]


def test_pay_gap_compares_medians_of_valid_salaries(given):
    women = [
        employee(n, salary=salary)
        for n, salary in enumerate([10.0, 90.0, 500.0, None, -1.0])
    ]
    query_args = given(employees=[*women, employee(9, gender=" Male", salary=120.0)])
    assert values(workforce.workforce_pay_gap(*query_args)) == [
        ("fleet", 90.0, 120.0, 25.0)
    ]


def test_reports_date_formats_and_date_repair_impact(given):
    order_dates = ["2024-03-05", "2024-02-30", "2024/03/06"]
    query_args = given([order(order_date=order_date) for order_date in order_dates])
    assert values(audits.sales_repair_dates(*query_args)) == [
        (None, 0, 0, 0, 0, 1, 10),
        (date(2024, 3, 1), 1, 10, 1, 10, 0, 0),
    ]
    assert values(profiling.clean_date_layouts(*query_args)) == [
        ("order_date", "9999-99-99", 2, 1, 0, 1, "2024-02-30"),
        ("order_date", "9999/99/99", 1, 0, 1, 0, None),
    ]


def test_preview_sample_is_independent_of_row_order_and_file_layout(given):
    rows = [order(n % 700, category=f"c{n % 2}") for n in range(1000)]
    spark, split_dir = given(rows[:300][::-1])
    write_next_file(SALES_ORDERS.path(split_dir), SALES_ORDERS, rows[300:][::-1])
    sample = values(distributions.sales_preview_sample(*given(rows)))
    assert (
        len(sample) == 10
        and values(distributions.sales_preview_sample(spark, split_dir)) == sample
    )


def test_dependency_discovery_counts_distinct_rows_with_both_columns_non_null(given):
    long_title = "a kite with a very long title"
    rows = [order(n, product=long_title, category=name) for n, name in enumerate("aab")]
    rows += [order(3, category=""), order(3, category=""), order(4, category=None)]
    actual = {
        row[:3]: row[3:]
        for row in values(profiling.clean_dependency_discovery(*given(rows)))
    }
    assert len(actual) == 98 and actual["employees", "age", "name"] == (
        0,
        0,
        0,
        0,
        None,
    )
    assert actual["sales_orders", "product", "category"] == (4, 2, 1, 1, 0.75)
    assert actual["sales_orders", "category", "product"] == (4, 3, 0, 0, 1.0)


def test_schema_discovery_reports_every_json_path_and_type(spark):
    # The lines are synthetic; none of the last five is a single valid JSON object.
    texts = [
        '{"price": "x", "pr\\u0069ce": 1, "gift": {"note": null}}',
        '{"price": [1.0, 2e3, [true]], "gift.note": null}',
        *("", "[1]", "{}{}", '{"price": NaN}', '{"price": 1,}'),
    ]
    lines = make_line_rows(texts) + make_line_rows(
        [f'{{"price": {"9" * 5000}}}'], "b", 10
    )
    assert values(
        discover_schema(make_df(spark, ORDER_JSON_LINES, lines), ORDER_FIELDS)
    ) == [
        ("$.gift", "object", 1, 1, 0, False),
        ("$.gift.note", "null", 2, 1, 0, False),
        ("$.price", "array", 1, 1, 1, False),
        ("$.price", "integer", 2, 2, 0, True),
        ("$.price[]", "array", 1, 1, 1, False),
        ("$.price[]", "number", 1, 1, 1, False),
        ("$.price[][]", "boolean", 1, 1, 1, False),
    ]
