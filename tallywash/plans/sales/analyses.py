"""Standard sales analyses over all rows, without deduplication or label normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null, percent
from tallywash.functions.text import fold
from tallywash.operators.ordering import max_rows_per_key
from tallywash.operators.profile import profile_partitions
from tallywash.plans.sales.orders import (
    average_order_value,
    revenue_sort_order,
    load_sales,
    totals,
    to_typed_orders,
)
from tallywash.sources.tables import SALES_ORDERS

HIGH_VALUE_THRESHOLD = 50_000
TOP_PRODUCT_COUNT = 5
SALES_VIEW = "sales"

CATEGORY_BY_REGION_SQL = """
    WITH pairs AS (
        SELECT category, region, count(order_id) AS orders, sum(revenue) AS total_revenue,
               count(revenue) AS rows_with_revenue
        FROM IDENTIFIER(:view)
        GROUP BY ALL
    )
    SELECT * EXCEPT (rows_with_revenue),
           round(try_divide(total_revenue::decimal(19, 0), rows_with_revenue), 2)::double
               AS avg_revenue
    FROM pairs
    ORDER BY category NULLS FIRST, total_revenue DESC NULLS LAST, region
"""


def high_value_orders(
    sales: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return orders with revenue above the threshold, sorted by revenue descending."""
    return (
        sales.filter(F.col("revenue") > threshold)
        .withColumn("origin", F.spark_partition_id())
        # Equal sort keys go to one task, so break ties by partition id to limit duplicate-row skew.
        .orderBy(F.desc("revenue"), "order_id", "origin")
        .select("order_id", "category", "product", "price", "quantity", "revenue")
    )


def summarize_by_channel(sales: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and average order value per channel, highest revenue first."""
    return _totals_sorted_by_revenue(sales, "channel").select(
        "channel",
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        average_order_value().alias("avg_revenue"),
    )


def summarize_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate totals and average and maximum order value per category, highest revenue first."""
    return _totals_sorted_by_revenue(sales, "category").select(
        "category",
        F.col("orders").alias("total_orders"),
        F.col("units").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        average_order_value().alias("avg_order_value"),
        F.col("max_revenue").alias("max_single_order"),
    )


def summarize_by_region(sales: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and average order value per region, highest revenue first."""
    return _totals_sorted_by_revenue(sales, "region").select(
        "region",
        "orders",
        F.col("revenue").alias("total_revenue"),
        average_order_value().alias("avg_revenue"),
    )


def summarize_by_month(sales: DataFrame, keep_years_apart: bool = False) -> DataFrame:
    """Aggregate orders and revenue per month in calendar order, with null dates first."""
    period_columns = ["year", "month"] if keep_years_apart else ["month"]
    monthly_totals = totals(sales, *period_columns).orderBy(*period_columns)
    return monthly_totals.select(
        *period_columns, "orders", F.col("revenue").alias("monthly_revenue")
    )


def top_products_by_revenue(
    sales: DataFrame, limit: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return totals for the top `limit` (product, category) pairs by revenue."""
    return _totals_sorted_by_revenue(sales, "product", "category").limit(limit)


def largest_orders(sales: DataFrame) -> DataFrame:
    """Return the highest-revenue order in each category, including ties."""
    return max_rows_per_key(sales, ["category"], "revenue")


def summary(sales: DataFrame) -> DataFrame:
    """Return one row with the row count, total revenue, and average and maximum order value."""
    return totals(sales).select(
        zero_if_null("rows").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        average_order_value().alias("avg_order_value"),
        F.col("max_revenue").alias("max_order_revenue"),
    )


def returns_by_category(sales: DataFrame) -> DataFrame:
    """Split net revenue into gross and returned revenue per normalized category.

    A return is an order with a negative quantity. Orders without a positive price are excluded.
    """
    revenue = F.col("revenue")
    return (
        sales.filter(F.col("price") > 0)
        .groupBy(fold("category").alias("category"))
        .agg(
            F.count_if(revenue < 0).alias("returns"),
            zero_if_null(F.sum(F.when(revenue > 0, revenue))).alias("gross_revenue"),
            zero_if_null(F.sum(F.when(revenue < 0, -revenue))).alias(
                "returned_revenue"
            ),
        )
        .withColumn("returned_pct", percent("returned_revenue", "gross_revenue"))
    )


def register_sales_view(orders: DataFrame, view: str = SALES_VIEW) -> None:
    """Register the typed orders, with revenue, year and month columns, as a temporary view."""
    to_typed_orders(orders).createOrReplaceTempView(view)


def _totals_sorted_by_revenue(sales: DataFrame, *dimensions: str) -> DataFrame:
    return totals(sales, *dimensions).orderBy(*revenue_sort_order(*dimensions))


def sales_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with revenue above 50,000."""
    return high_value_orders(load_sales(spark, data_dir))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by channel."""
    return summarize_by_channel(load_sales(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by product category."""
    return summarize_by_category(load_sales(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by region."""
    return summarize_by_region(load_sales(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by calendar month across all years to show seasonality."""
    return summarize_by_month(load_sales(spark, data_dir))


def sales_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by year and month to show the trend."""
    return summarize_by_month(load_sales(spark, data_dir), keep_years_apart=True)


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return top_products_by_revenue(load_sales(spark, data_dir)).select(
        "product",
        "category",
        F.col("units").alias("total_units"),
        F.col("revenue").alias("total_revenue"),
    )


def sales_category_region_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by category and region using Spark SQL on the analyst-facing view."""
    register_sales_view(SALES_ORDERS.load(spark, data_dir))
    return spark.sql(CATEGORY_BY_REGION_SQL, args={"view": SALES_VIEW})


def sales_rank1_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue order in each category, including ties."""
    top_orders = largest_orders(load_sales(spark, data_dir))
    return top_orders.select("category", "product", "revenue", F.lit(1).alias("rank"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grand totals for the orders table."""
    return summary(load_sales(spark, data_dir))


def sales_returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned revenue and its share of gross revenue per category."""
    return returns_by_category(load_sales(spark, data_dir))


def sales_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input partition count and skew of the orders table."""
    return profile_partitions(SALES_ORDERS.load(spark, data_dir))
