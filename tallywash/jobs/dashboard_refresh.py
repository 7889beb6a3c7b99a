"""Publish one year of data for every dashboard card, chart and table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.dates import quarter_of_month
from tallywash.functions.numbers import zero_if_null, percent, rounded_ratio
from tallywash.jobs.publishing import Report, publish_tables, union_published_tables
from tallywash.plans.dashboard.widgets import (
    category_share,
    channel_mix,
    product_share,
    top_category,
)
from tallywash.plans.sales.orders import (
    to_sales,
    filter_by_period,
    read_orders,
    revenue_by,
    totals_at_grains,
)
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Store
from tallywash.sources.tables import SALES_ORDERS

STACKED_FIELDS = {
    "label": "string",
    "category": "string",
    "value": "double",
    "units": "bigint",
    "share_pct": "double",
}


def run(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    file_format: str = "parquet",
) -> Report:
    """Replace all widget tables atomically, so readers never see a mix of old and new data.

    With a `file_format` of 'json' or 'csv', a web page can load them without Spark.
    """
    tables = build_widget_datasets(read_orders(spark, source), year)
    return publish_tables(spark, output, tables, file_format, year=year)


def build_widget_datasets(orders: DataFrame, year: int) -> dict[str, DataFrame]:
    """Build a `label`/`value` dataset for each widget from a single scan of the year's orders."""
    sales = to_sales(filter_by_period(orders, year))
    segment_totals, product_totals = totals_at_grains(
        sales.drop("orders", "max_revenue"),
        ["year", "month", "category", "region", "channel"],
        ["year", "product", "category"],
    )
    monthly_revenue = {
        f"{month:02d}": _revenue_where(F.col("month") == month)
        for month in range(1, 13)
    }
    product_shares = product_share(product_totals).withColumnRenamed(
        "units_sold", "units"
    )
    return {
        "kpi": _aggregate_metrics(segment_totals, _kpi_aggregates()),
        "top_category": _to_chart_data(
            top_category(segment_totals), "top_category", "top_category_revenue"
        ),
        "month": _aggregate_metrics(segment_totals, monthly_revenue),
        "category": _to_chart_data(
            category_share(segment_totals), "category", "revenue"
        ),
        "region": _to_chart_data(
            revenue_by(segment_totals, "region"), "region", "revenue"
        ),
        "channel": _to_chart_data(channel_mix(segment_totals), "channel", "orders"),
        "product": _to_chart_data(product_shares, "product", "revenue"),
    }


def stacked(store: Store) -> DataFrame:
    """Union all published widget tables, with a `widget` column identifying the source."""
    return union_published_tables(store, "widget", STACKED_FIELDS)


def _kpi_aggregates() -> dict[str, Column]:
    q3_revenue, q4_revenue = (
        _revenue_where(quarter_of_month("month") == quarter) for quarter in (3, 4)
    )
    return {
        "total_revenue": zero_if_null(F.sum("revenue")),
        "total_orders": zero_if_null(F.sum("rows")),
        "avg_order_value": rounded_ratio(
            F.sum("revenue"), F.sum("rows_with_revenue"), places=2
        ),
        "regions": F.count_distinct("region"),
        "quarter_growth_pct": percent(q4_revenue - q3_revenue, q3_revenue),
    }


def _revenue_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("revenue"))))


def _aggregate_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return one row per metric, even for a year with no orders."""
    metrics_df = df.agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "label", "value")


def _to_chart_data(rows: DataFrame, label: str, value: str) -> DataFrame:
    return rows.drop("year").withColumnsRenamed({label: "label", value: "value"})


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for 2024 and return the union of all widget tables."""
    output = new_scratch_path(spark, "refresh-dashboard")
    run(spark, SALES_ORDERS.path(data_dir), output, year=2024)
    return stacked(Store(spark, output))
