"""Analyses of the full product catalog, whose cardinality grows with the business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.text import normalize_text_columns
from tallywash.operators.joins import join_lookup
from tallywash.operators.ordering import with_running_totals, with_rank
from tallywash.plans.sales.orders import (
    revenue_sort_order,
    load_sales,
    revenue_by,
    with_normalized_labels,
)
from tallywash.sources.scratch import checkpoint


def rank_in_category(sales: DataFrame) -> DataFrame:
    """Rank products by revenue within each category and compute the gap to the top product."""
    products = checkpoint(revenue_by(sales, "category", "product"))
    leaders = products.groupBy("category").agg(F.max("revenue").alias("leader"))
    ranked = join_lookup(
        with_rank(products, ["category"], "revenue"), leaders, ["category"]
    )
    return ranked.withColumn("gap_to_leader", F.col("leader") - F.col("revenue")).drop(
        "leader"
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify positive-revenue products by the cumulative revenue share of higher-ranked ones."""
    products = revenue_by(with_normalized_labels(sales, "product"), "product").filter(
        F.col("revenue") > 0
    )
    measures = {"products": F.lit(1), "revenue": F.col("revenue")}
    # Cast to decimal because multiplying a bigint sum by a percentage can overflow.
    preceding, total = (
        F.col(f"revenue_{suffix}").cast("decimal(19,0)")
        for suffix in ("before", "total")
    )
    abc_class = (
        F.when(preceding * 100 < total * a_percent, "A")
        .when(preceding * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    cumulative_share = (F.col("revenue_before") + F.col("revenue")) / F.col(
        "revenue_total"
    )
    return with_running_totals(
        products, [], revenue_sort_order("product"), measures
    ).select(
        "product",
        "revenue",
        (F.col("products_before") + 1).alias("position"),
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def summarize_products(sales: DataFrame) -> DataFrame:
    """Summarize each product's distinct order count, price range, sale date range and regions.

    The distinct count is computed separately. A single aggregation would shuffle the other
    measures and a set of regions for every order ID.
    """
    normalized = with_normalized_labels(sales, "product").withColumns(
        normalize_text_columns("region")
    )
    positive_price = F.when(F.col("price") > 0, F.col("price"))
    agg_specs = {
        "min_price": (F.min, positive_price),
        "max_price": (F.max, positive_price),
        "first_sold": (F.min, F.col("order_date")),
        "last_sold": (F.max, F.col("order_date")),
    }
    product_stats = (
        normalized.groupBy("product", "region")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in agg_specs.items()
            )
        )
        .groupBy("product")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
            F.array_join(F.array_sort(F.collect_list("region")), "|").alias("regions"),
        )
    )
    order_counts = normalized.groupBy("product").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return order_counts.join(product_stats, "product")


def sales_product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by total revenue within their category."""
    return rank_in_category(load_sales(spark, data_dir))


def sales_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as high (A), medium (B) or low (C) revenue contributors."""
    return abc_classes(load_sales(spark, data_dir))


def sales_product_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for each product."""
    return summarize_products(load_sales(spark, data_dir))
