"""Exact, sketch-based and sampled distributions of order values and products."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.operators.partitions import partial_merge_key
from tallywash.operators.quantiles import compute_percentiles
from tallywash.operators.sampling import stratified_sample
from tallywash.plans.sales.orders import dated, load_sales
from tallywash.sources.tables import SALES_ORDERS

PREVIEW_ONE_IN = 100
PREVIEW_SEED = 1

# For a frequent-items sketch of size m over n rows, the count error is at most this factor * n / m.
_SKETCH_ERROR_FACTOR = 3.5


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the count and exact percentiles (`p25` to `p99`) of non-null revenue per category."""
    percentiles = {f"p{percent}": percent for percent in (25, 50, 75, 90, 99)}
    return compute_percentiles(
        sales, ["category"], "revenue", percentiles
    ).withColumnRenamed("count", "orders")


def estimate_percentiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate `p50`, `p90` and `p99` revenue per month and region, within a relative rank error."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "revenue", [percent / 100 for percent in percentiles], math.ceil(1 / rank_error)
    )
    return (
        dated(sales)
        .filter(F.col("revenue").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"), "region")
        .agg(
            F.count("*").alias("orders"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def frequent_products(
    sales: DataFrame, share: float = 0.005, error: float = 0.0004
) -> DataFrame:
    """Find products in at least `share` of the non-null product rows, using a fixed-size sketch.

    The count error is at most `error * total_rows`. There are no false negatives, and products
    with a true share below `share - 2 * error` are never reported.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be above 0 and below half the share")
    sketch_size = F.lit(math.ceil(_SKETCH_ERROR_FACTOR / error))
    max_items = math.ceil(1 / (share - 2 * error))
    sketches = (
        sales.filter(F.col("product").isNotNull())
        .groupBy(partial_merge_key())
        .agg(
            F.call_function("approx_top_k_accumulate", "product", sketch_size).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged = sketches.agg(
        F.call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.least(F.lit(max_items), sketch_size)
    )
    return merged.select(
        F.inline(top_items).alias("product", "estimated_orders"), "total_rows"
    ).filter(F.col("estimated_orders") >= (share - error) * F.col("total_rows"))


def sales_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact order value percentiles per category, which are robust to outliers."""
    return order_value_percentiles(load_sales(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and upper-percentile order values per month and region."""
    return estimate_percentiles(load_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that account for approximately 0.5% or more of orders."""
    return frequent_products(load_sales(spark, data_dir))


def sales_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% stratified sample of raw orders from every category."""
    orders = SALES_ORDERS.load(spark, data_dir)
    return stratified_sample(orders, "category", PREVIEW_ONE_IN, PREVIEW_SEED)
