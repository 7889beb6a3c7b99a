"""Publish all standard sales analyses and the summary as one consistent set of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.jobs.publishing import Report, publish, union_published_tables
from tallywash.operators.joins import null_safe_join, measure
from tallywash.plans.sales.analyses import (
    HIGH_VALUE_THRESHOLD,
    TOP_PRODUCT_COUNT,
    top_products_by_revenue,
    register_sales_view,
)
from tallywash.plans.sales.orders import (
    to_sales,
    average_order_value,
    read_orders,
    totals,
    totals_at_grains,
)
from tallywash.sources.scratch import checkpoint, new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import SALES_ORDERS

# Maps each aggregate analysis to its group-by dimensions.
GROUPED = {
    "channel": ["channel"],
    "category": ["category"],
    "region": ["region"],
    "month": ["month"],
    "category_region": ["category", "region"],
}
STACKED_FIELDS = {
    "order_id": "bigint",
    "category": "string",
    "product": "string",
    "region": "string",
    "channel": "string",
    "month": "int",
    "orders": "bigint",
    "units": "bigint",
    "revenue": "bigint",
    "avg_revenue": "double",
    "max_revenue": "bigint",
}


def run(
    spark: SparkSession,
    source: str,
    output: str,
    high_value: int = HIGH_VALUE_THRESHOLD,
    top: int = TOP_PRODUCT_COUNT,
    file_format: str = "parquet",
) -> Report:
    """Publish each sales analysis as its own table and register the orders as the `sales` view.

    One scan computes all aggregates and the report; a second builds the order-level listings.
    """
    orders = read_orders(spark, source)
    register_sales_view(orders)
    sales = to_sales(orders).withColumn("is_high_value", F.col("revenue") > high_value)
    base_totals, product_totals = totals_at_grains(
        sales,
        ["category", "region", "channel", "month", "is_high_value"],
        ["product", "category"],
    )
    analyses = {
        **{
            name: _select_metrics(totals(base_totals, *dims), dims)
            for name, dims in GROUPED.items()
        },
        "top_products": _select_metrics(
            top_products_by_revenue(product_totals, top), ["product", "category"]
        ),
        "summary": _select_metrics(
            totals(base_totals).withColumn("orders", zero_if_null("rows")), []
        ),
        **_build_order_listings(sales, base_totals),
    }
    counts = base_totals.agg(
        zero_if_null(F.sum("rows")).alias("input_rows"),
        zero_if_null(F.sum(F.when(F.col("is_high_value"), F.col("rows")))).alias(
            "high_value_orders"
        ),
    )
    report = counts.first().asDict() | {
        "input_partitions": orders.rdd.getNumPartitions()
    }
    writes = {
        name: Replace(df, file_format=file_format) for name, df in analyses.items()
    }
    return publish(Store(spark, output), writes, report)


def stacked(store: Store) -> DataFrame:
    """Union all published analyses, identifying each by the `analysis` column."""
    return union_published_tables(store, "analysis", STACKED_FIELDS)


def _select_metrics(aggregated: DataFrame, dimensions: list[str]) -> DataFrame:
    avg_revenue = average_order_value().alias("avg_revenue")
    return aggregated.select(
        *dimensions, "orders", "units", "revenue", avg_revenue, "max_revenue"
    )


def _build_order_listings(
    sales: DataFrame, base_totals: DataFrame
) -> dict[str, DataFrame]:
    """Return the high-value orders and each category's highest-revenue orders, including ties."""
    columns = ["order_id", "category", "product", "price", "units", "revenue"]
    category_max = totals(base_totals, "category").select(
        "category", F.col("max_revenue").alias("revenue"), F.lit(True).alias("is_best")
    )
    maxima = measure(
        category_max, least=F.min("revenue"), unpriced=F.bool_or(F.isnull("revenue"))
    )
    lowest_max, has_null_max = (
        F.lit(maxima.facts[name]) for name in ("least", "unpriced")
    )
    is_candidate = (F.col("revenue") >= lowest_max) | (
        F.isnull("revenue") & has_null_max
    )
    candidates = sales.filter(F.col("is_high_value") | is_candidate).select(
        *columns, "is_high_value"
    )
    flagged = null_safe_join(candidates, maxima.lookup, ["category", "revenue"])
    selected = checkpoint(flagged.filter("is_high_value OR is_best"))
    return {
        "high_value": selected.filter("is_high_value").select(*columns),
        "category_best": selected.filter("is_best").select(*columns),
    }


def sales_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job and return the union of its eight analyses and the summary."""
    output = new_scratch_path(spark, "analyse-sales")
    run(spark, SALES_ORDERS.path(data_dir), output)
    return stacked(Store(spark, output))
