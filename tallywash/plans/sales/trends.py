"""Time series analyses of sales.

Orders are aggregated by period before window functions are applied, so a window partition has one
row per day, month or quarter, regardless of the product's or category's order count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, as_scalar_columns
from tallywash.functions.dates import month_index, quarter_index, quarter_of_month
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import fold, normalize_text_columns
from tallywash.operators.ordering import with_rank
from tallywash.plans.sales.orders import (
    dated,
    is_purchase,
    load_sales,
    revenue_by,
    totals,
    with_normalized_labels,
)
from tallywash.sources.scratch import checkpoint


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per category."""
    monthly = revenue_by(
        dated(sales).withColumns(normalize_text_columns("category")),
        "category",
        "year",
        "month",
    )
    month_window = Window.partitionBy("category").orderBy(month_index("year", "month"))
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    revenue = F.col("revenue").cast("double")
    prior_revenue = F.col("prior_revenue")
    return monthly.withColumn(
        "prior_revenue", F.max("revenue").over(month_window.rangeBetween(-12, -12))
    ).select(
        *monthly.columns,
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        prior_revenue,
        F.try_divide(100 * (revenue - prior_revenue), prior_revenue).alias(
            "growth_pct"
        ),
    )


def rolling_revenue(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily revenue per product, with rolling `revenue_<n>d` sums over n calendar days."""
    daily = revenue_by(
        dated(with_normalized_labels(sales, "product")), "product", "order_date"
    )
    day_window = Window.partitionBy("product").orderBy(F.unix_date("order_date"))
    return daily.withColumns(
        {
            f"revenue_{n}d": F.sum("revenue").over(day_window.rangeBetween(1 - n, 0))
            for n in window_sizes
        }
    )


def rank_movers(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products per category and quarter, with their previous-quarter rank."""
    quarterly = revenue_by(
        dated(with_normalized_labels(sales, "category", "product")),
        "year",
        quarter_of_month("month").alias("quarter"),
        "category",
        "product",
    )
    return (
        with_rank(checkpoint(quarterly), ["year", "quarter", "category"], "revenue")
        .withColumn(
            "previous_rank", _previous_quarter_value("rank", "category", "product")
        )
        .filter(F.col("rank") <= top_n)
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank"))
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's revenue change from the previous calendar quarter.

    revenue = previous_revenue + volume_effect + price_effect + new_revenue - lost_revenue
    + other_change. The changes across categories sum to the quarter's total growth.

    For products purchased in both quarters, `volume_effect` is the change in units at the prior
    mean price, rounded to whole currency units, and `price_effect` is the remainder. Products
    purchased in only one quarter are new or lost. `other_change` covers returns and orders without
    a product or a positive price. From the second quarter in the data through the last, a category
    has a row if it had sales in that quarter or the previous one.
    """
    product = F.when(is_purchase(), fold("product"))
    quarter_key = quarter_index("year", "quarter")
    products = checkpoint(
        totals(
            dated(sales).withColumn("quarter", quarter_of_month("month")),
            fold("category").alias("category"),
            product.alias("product"),
            quarter_key.alias("number"),
        ).select("category", "product", "number", "revenue", "units")
    )
    quarter_bounds = as_scalar_columns(
        products.agg(F.min("number").alias("first"), F.max("number").alias("last"))
    )
    quarter_pairs = (
        products.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "category", "product", (F.col("number") + F.col("age")).alias("number")
        )
        .agg(
            *(
                F.sum(F.when(F.col("age") == lag, F.col(name))).alias(
                    f"{prefix}_{name}"
                )
                for lag, prefix in enumerate(["now", "old"])
                for name in ("revenue", "units")
            )
        )
        .filter(
            (F.col("number") > quarter_bounds["first"])
            & (F.col("number") <= quarter_bounds["last"])
        )
    )
    revenue = F.col("now_revenue")
    prior_revenue = F.col("old_revenue")
    prior_units = F.col("old_units")
    volume_effect = F.round(
        (F.col("now_units") - prior_units) * F.try_divide(prior_revenue, prior_units)
    )
    volume_effect = F.when(F.col("product").isNotNull(), volume_effect).cast("bigint")

    def sum_for_purchases(amount: Column) -> Column:
        return zero_if_null(F.sum(F.when(F.col("product").isNotNull(), amount)))

    return quarter_pairs.groupBy(
        "category",
        F.floor(F.col("number") / 4).cast("int").alias("year"),
        (F.col("number") % 4 + 1).alias("quarter"),
    ).agg(
        zero_if_null(F.sum(prior_revenue)).alias("previous_revenue"),
        sum_for_purchases(volume_effect).alias("volume_effect"),
        sum_for_purchases(revenue - prior_revenue - volume_effect).alias(
            "price_effect"
        ),
        sum_for_purchases(F.when(prior_revenue.isNull(), revenue)).alias("new_revenue"),
        sum_for_purchases(F.when(revenue.isNull(), prior_revenue)).alias(
            "lost_revenue"
        ),
        zero_if_null(
            F.sum(
                F.when(
                    F.isnull("product"),
                    zero_if_null(revenue) - zero_if_null(prior_revenue),
                )
            )
        ).alias("other_change"),
        zero_if_null(F.sum(revenue)).alias("revenue"),
    )


def _previous_quarter_value(column: ColumnOrName, *keys: str) -> Column:
    """Return each key's value in the previous calendar quarter, or null if it has no such row."""
    quarter_window = Window.partitionBy(*keys).orderBy(quarter_index("year", "quarter"))
    return F.max(column).over(quarter_window.rangeBetween(-1, -1))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    return year_over_year(load_sales(spark, data_dir))


def sales_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily revenue with its trailing 7-day and 28-day totals."""
    return rolling_revenue(load_sales(spark, data_dir))


def sales_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products per category and quarter, with their change in rank."""
    return rank_movers(load_sales(spark, data_dir))


def sales_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's quarterly growth into volume, price, assortment and returns."""
    return revenue_bridge(load_sales(spark, data_dir))
