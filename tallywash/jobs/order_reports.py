"""Reports on orders beyond the standard analyses, each published as a set of tables."""

import datetime

from pyspark.sql import SparkSession

from tallywash.jobs.publishing import Report, publish_tables
from tallywash.models.anomalies import ANOMALY_THRESHOLD, score_orders
from tallywash.models.demand import NUM_SEGMENTS, price_elasticity, product_segments
from tallywash.models.forecast import forecast_orders
from tallywash.operators.dependencies import dependencies
from tallywash.operators.duplicates import drop_duplicate_rows
from tallywash.operators.profile import (
    profile_columns,
    date_layouts,
    profile_partitions,
)
from tallywash.operators.sampling import stratified_sample
from tallywash.plans.dashboard.widgets import filter_cube
from tallywash.plans.sales import (
    analyses,
    audits,
    cleaning,
    distributions,
    products,
    trends,
)
from tallywash.plans.sales.orders import to_sales, read_orders, revenue_by
from tallywash.sources.json_schema import discover_schema
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import (
    ORDER_FEED,
    ORDER_FIELDS,
    ORDER_JSON_LINES,
    SALES_ORDERS,
)


def audit(
    spark: SparkSession,
    source: str,
    output: str,
    surprise_limit: float = ANOMALY_THRESHOLD,
) -> Report:
    """Report data quality issues in raw orders and the revenue affected by each."""
    orders = SALES_ORDERS.read(spark, source)
    sales = to_sales(orders)
    tables = {
        "columns": profile_columns(orders),
        "date_layouts": date_layouts(orders, "order_date"),
        "dependencies": dependencies(drop_duplicate_rows(orders)),
        "partitions": profile_partitions(orders),
        "cleaning_impact": cleaning.cleaning_impact(orders),
        "missing_prices": cleaning.fill_last_price(sales),
        "price_slips": audits.price_slips(orders),
        "repaired_dates": audits.summarize_date_repairs(orders),
        "conflicting_ids": audits.conflicting_orders(orders),
        "category_mismatches": audits.category_mismatches(sales),
        "anomalies": score_orders(orders, surprise_limit).filter("is_anomaly"),
    }
    return publish_tables(spark, output, tables)


def audit_feed(spark: SparkSession, orders: str, feed: str, output: str) -> Report:
    """Report a feed's message delays, orphan messages and drift from the existing orders."""
    existing_orders = SALES_ORDERS.read(spark, orders)
    messages = ORDER_FEED.read(spark, feed)
    tables = {
        "delays": audits.summarize_message_delays(messages),
        "orphans": audits.find_orphan_messages(existing_orders, messages),
        "drift": audits.compute_feed_drift(existing_orders, messages),
    }
    return publish_tables(spark, output, tables)


def audit_deliveries(spark: SparkSession, source: str, output: str) -> Report:
    """Infer the schema of delivered order lines, highlighting fields lost during ingestion."""
    schema = discover_schema(ORDER_JSON_LINES.read(spark, source), ORDER_FIELDS)
    return publish_tables(spark, output, {"schema": schema})


def analyse_products(
    spark: SparkSession, source: str, output: str, segments: int = NUM_SEGMENTS
) -> Report:
    """Rank, classify and segment all products; report order values and returns per category."""
    orders = read_orders(spark, source)
    sales = to_sales(orders)
    product_revenue = checkpoint(revenue_by(sales, "category", "product"))
    tables = {
        "ranks": products.rank_in_category(product_revenue),
        "abc_classes": products.abc_classes(product_revenue),
        "sheets": products.summarize_products(sales),
        "segments": product_segments(orders, segments),
        "elasticity": price_elasticity(orders),
        "order_values": distributions.order_value_percentiles(sales),
        "returns": analyses.returns_by_category(sales),
    }
    return publish_tables(spark, output, tables)


def analyse_trends(spark: SparkSession, source: str, output: str) -> Report:
    """Report daily, quarterly and yearly trends for categories and products."""
    sales = to_sales(read_orders(spark, source))
    monthly_revenue = checkpoint(
        revenue_by(sales, "year", "month", "category", "product")
    )
    tables = {
        "year_over_year": trends.year_over_year(monthly_revenue),
        "rank_movers": trends.rank_movers(monthly_revenue),
        "revenue_bridge": trends.revenue_bridge(sales),
        "rolling_revenue": trends.rolling_revenue(sales),
    }
    return publish_tables(spark, output, tables)


def forecast(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    month: int,
    months: int = 3,
) -> Report:
    """Forecast orders per category from the given month, training only on earlier months."""
    sales = to_sales(read_orders(spark, source))
    predictions = forecast_orders(sales, datetime.date(year, month, 1), months)
    return publish_tables(spark, output, {"forecast": predictions})


def build_cube(spark: SparkSession, source: str, output: str) -> Report:
    """Precompute and publish the dashboard metrics for every filter combination."""
    cube = filter_cube(to_sales(read_orders(spark, source)))
    return publish_tables(spark, output, {"cube": cube})


def estimate(spark: SparkSession, source: str, output: str) -> Report:
    """Estimate order value percentiles per month and region, and find the most ordered products."""
    sales = to_sales(read_orders(spark, source))
    tables = {
        "order_values": distributions.estimate_percentiles(sales),
        "frequent_products": distributions.frequent_products(sales),
    }
    return publish_tables(spark, output, tables)


def sample(
    spark: SparkSession,
    source: str,
    output: str,
    one_in: int = distributions.PREVIEW_ONE_IN,
    seed: int = distributions.PREVIEW_SEED,
) -> Report:
    """Draw a weighted sample stratified by category, deterministic regardless of file layout."""
    sampled = stratified_sample(
        SALES_ORDERS.read(spark, source), "category", one_in, seed
    )
    return publish_tables(spark, output, {"orders": sampled})
