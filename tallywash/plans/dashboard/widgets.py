"""Dashboard datasets for all years. Undated orders are grouped under a null year so totals reconcile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.dates import quarter_index, quarter_of_month
from tallywash.functions.numbers import zero_if_null, percent
from tallywash.operators.joins import null_safe_join
from tallywash.operators.ordering import top_n_per_key
from tallywash.operators.partitions import compute_task_count
from tallywash.plans.sales.orders import (
    average_order_value,
    revenue_sort_order,
    dated,
    load_sales,
    revenue_by,
    totals,
)
from tallywash.sources.scratch import checkpoint, materialize_with_metrics

TABLE_PRODUCTS = 6
FILTERS = ("year", "category", "region", "channel")
BREAKDOWNS = ("category", "region", "channel")

# Target number of pre-aggregated rows per cube task. Each row expands to up to 16 groups.
CUBE_TOTALS_PER_TASK = 50_000


def yearly_kpis(sales_df: DataFrame) -> DataFrame:
    """Return revenue, row count, average order value and distinct region count per year."""
    return (
        totals(sales_df, "year", "region")
        .groupBy("year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("revenue", "rows", "rows_with_revenue")
            ),
            F.count("region").alias("regions"),
        )
        .select(
            "year",
            zero_if_null("revenue").alias("total_revenue"),
            F.col("rows").alias("total_orders"),
            average_order_value().alias("avg_order_value"),
            "regions",
        )
    )


def top_category(sales_df: DataFrame) -> DataFrame:
    """Return the category with the highest revenue in each year."""
    categories_df = revenue_by(sales_df, "year", "category")
    return top_n_per_key(
        categories_df, ["year"], revenue_sort_order("category"), 1
    ).select(
        "year",
        F.col("category").alias("top_category"),
        F.col("revenue").alias("top_category_revenue"),
    )


def kpi_cards(sales_df: DataFrame) -> DataFrame:
    """Compute the KPIs and top category per year in a single scan."""
    pruned_df = sales_df.drop("orders", "units", "max_revenue")
    totals_df = checkpoint(totals(pruned_df, "year", "category", "region"))
    return null_safe_join(yearly_kpis(totals_df), top_category(totals_df), ["year"])


def quarter_growth(sales_df: DataFrame) -> DataFrame:
    """Return quarterly revenue and its growth over the previous calendar quarter."""
    quarters_df = revenue_by(
        dated(sales_df), "year", quarter_of_month("month").alias("quarter")
    )
    quarters_df = quarters_df.withColumn("number", quarter_index("year", "quarter"))
    previous_df = quarters_df.select(
        (F.col("number") + 1).alias("number"),
        F.col("revenue").alias("previous_revenue"),
    )
    growth = percent(F.col("revenue") - F.col("previous_revenue"), "previous_revenue")
    return (
        null_safe_join(quarters_df, previous_df, ["number"])
        .drop("number")
        .withColumn("growth_pct", growth)
    )


def month_series(sales_df: DataFrame) -> DataFrame:
    """Return monthly row counts and revenue for each year with orders, zero-filling empty months."""
    is_sale_month = F.col("month") == F.col("sold_in")
    label = F.monthname(F.make_date("year", "month", F.lit(1)))
    return (
        totals(dated(sales_df), "year", F.col("month").alias("sold_in"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy("year", "month", label.alias("label"))
        .agg(
            zero_if_null(F.sum(F.when(is_sale_month, F.col("rows")))).alias("orders"),
            zero_if_null(F.sum(F.when(is_sale_month, F.col("revenue")))).alias(
                "revenue"
            ),
        )
    )


def category_share(sales_df: DataFrame) -> DataFrame:
    """Return each category's revenue and its share of the yearly total."""
    categories_df = revenue_by(sales_df, "year", "category")
    return _with_yearly_share(categories_df, categories_df, "revenue")


def channel_mix(sales_df: DataFrame) -> DataFrame:
    """Return each channel's order count and its share of the yearly total."""
    channels_df = sales_df.groupBy("year", "channel").agg(F.sum("rows").alias("orders"))
    return _with_yearly_share(channels_df, channels_df, "orders")


def product_share(sales_df: DataFrame, top_n: int = TABLE_PRODUCTS) -> DataFrame:
    """Return each year's top products with units sold, revenue and share of total yearly revenue."""
    products_df = checkpoint(
        totals(sales_df, "year", "product", "category").select(
            "year",
            "product",
            "category",
            zero_if_null("units").alias("units_sold"),
            zero_if_null("revenue").alias("revenue"),
        )
    )
    top_products_df = top_n_per_key(
        products_df, ["year"], revenue_sort_order("product", "category"), top_n
    )
    return _with_yearly_share(top_products_df, products_df, "revenue").select(
        "year", "position", "product", "category", "units_sold", "revenue", "share_pct"
    )


def filter_cube(sales_df: DataFrame) -> DataFrame:
    """Return row count, revenue and distinct product count for every dashboard filter combination.

    `level` is a bitmask of the rolled-up dimensions: year = 8, category = 4, region = 2, channel = 1.

    A distinct count under `cube` would shuffle every product once per level. Instead, the totals
    are repartitioned by product first, so all 16 levels are expanded within each partition.
    The totals are counted up front so that larger inputs increase task count rather than task size.
    """
    dimension_bits = {
        name: 1 << position for position, name in enumerate(reversed(FILTERS))
    }
    masked_dimensions = {
        name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    base_totals_df, metrics = materialize_with_metrics(
        totals(
            sales_df.select(*FILTERS, "product", "rows", "revenue"), *FILTERS, "product"
        ),
        F.count("*").alias("size"),
    )
    num_partitions = compute_task_count(
        sales_df.sparkSession, metrics["size"], CUBE_TOTALS_PER_TASK
    )
    levels_df = (
        base_totals_df.repartition(num_partitions, "product")
        .withColumn(
            "level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(masked_dimensions)
    )
    return (
        totals(levels_df, "level", *FILTERS, "product")
        .groupBy("level", *FILTERS)
        .agg(
            F.sum("rows").alias("orders"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            F.count("product").alias("products"),
        )
    )


def dimension_rollups(sales_df: DataFrame) -> DataFrame:
    """Return row count, revenue and average order value by category, region, channel, month and overall.

    Uses a single aggregation, so it needs only one scan and also supports streaming DataFrames.
    """
    labels = {name: F.col(name) for name in BREAKDOWNS} | {
        "month": F.left(F.col("month").cast("string"), F.lit(len("yyyy-MM")))
    }
    dimension, label = F.lit("total"), F.lit("all")
    for name, value in labels.items():
        dimension = F.when(F.grouping(name) == 0, name).otherwise(dimension)
        label = F.when(F.grouping(name) == 0, value).otherwise(label)
    return (
        sales_df.withColumn("month", F.trunc("order_date", "month"))
        .groupingSets([*([name] for name in labels), []], *labels)
        .agg(
            dimension.alias("dimension"),
            label.alias("label"),
            F.sum("rows").alias("orders"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            F.try_divide(F.sum("revenue"), F.sum("rows_with_revenue")).alias(
                "avg_order_value"
            ),
        )
        .drop(*labels)
    )


def _with_yearly_share(df: DataFrame, full_df: DataFrame, metric_col: str) -> DataFrame:
    totals_df = full_df.groupBy("year").agg(F.sum(metric_col).alias("whole"))
    shares_df = null_safe_join(df, totals_df, ["year"]).withColumn(
        "share_pct", percent(metric_col, "whole")
    )
    return shares_df.drop("whole")


def dash_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI card data: revenue, orders, average order value, regions and top category."""
    return kpi_cards(load_sales(spark, data_dir))


def dash_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the standalone top category card."""
    return top_category(load_sales(spark, data_dir))


def dash_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter growth shown under the revenue card, for every quarter."""
    return quarter_growth(load_sales(spark, data_dir))


def dash_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the monthly revenue line chart."""
    return month_series(load_sales(spark, data_dir))


def dash_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the category chart."""
    return category_share(load_sales(spark, data_dir))


def dash_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the channel chart, which shows order counts rather than revenue."""
    return channel_mix(load_sales(spark, data_dir))


def dash_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the table of the top six products."""
    return product_share(load_sales(spark, data_dir))


def dash_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single cube that serves every chart under any filter combination."""
    return filter_cube(load_sales(spark, data_dir))


def dash_rollup_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for all charts across all years in a single scan."""
    return dimension_rollups(load_sales(spark, data_dir))
