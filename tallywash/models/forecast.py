"""Forecast each category's monthly orders from its growth trend and seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.functions.dates import month_index
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import fold
from tallywash.plans.sales.orders import dated, load_sales, totals
from tallywash.sources.scratch import checkpoint

# Pseudo-count of orders that shrinks a category's growth toward the overall growth.
GROWTH_SHRINKAGE = 500
# A month is an outlier if it exceeds both its seasonal median and its neighbours by this factor.
SPIKE_FACTOR = 3
# Below this many orders a month, random noise alone produces such spikes.
_NOISE_ORDERS = 10


def forecast_orders(
    sales: DataFrame, cutoff: datetime.date, horizon: int = 3
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` for `horizon` months from the `cutoff` month.

    Only earlier months are used for training. Growth is measured year over year, which cancels out
    seasonality. Each forecast is the level of the same calendar month in earlier years, adjusted
    for growth. A category with no history for that calendar month uses all its months instead.
    """
    cutoff_period = cutoff.year * 12 + cutoff.month - 1
    period = month_index("year", "month").alias("period")
    monthly = checkpoint(
        totals(dated(sales), fold("category").alias("category"), period)
        .filter(F.col("category").isNotNull())
        .select("category", "period", "rows")
    )
    training = _collapse_long_gaps(monthly.filter(F.col("period") < cutoff_period))
    history = _with_growth(
        _replace_outlier_months(_fill_missing_months(training, cutoff_period))
    )

    target = F.col("target")
    trend = F.pow("growth", (F.col("period") - target) / 12)

    def estimate_level(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("rows"))), F.sum(F.when(condition, trend))
        )

    same_season = (target - F.col("period")) % 12 == 0
    forecasts = (
        history.withColumn(
            "target",
            F.explode(F.lit(list(range(cutoff_period, cutoff_period + horizon)))),
        )
        .groupBy("category", "target")
        .agg(
            F.coalesce(estimate_level(same_season), estimate_level(F.lit(True))).alias(
                "forecast_orders"
            )
        )
    )
    actuals = monthly.toDF("category", "target", "actual_orders")
    return forecasts.join(actuals, ["category", "target"], "left").select(
        "category",
        F.add_months(F.lit(cutoff.replace(day=1)), target - cutoff_period).alias(
            "month_start"
        ),
        zero_if_null("actual_orders").alias("actual_orders"),
        "forecast_orders",
    )


def _collapse_long_gaps(monthly: DataFrame) -> DataFrame:
    """Collapse gaps of a year or more by shifting earlier periods forward by whole years.

    Otherwise one mistyped or placeholder date would add decades of zero sales. `is_stray` flags a
    month with no other month within a year, and `pauses` flags the last month before a long gap.
    """
    window = Window.partitionBy("category").orderBy("period")
    period = F.col("period")
    gap_before = period - F.lag(period).over(window)
    gap_after = F.lead(period).over(window) - period
    flagged = monthly.withColumns(
        {
            "idle_years": zero_if_null(F.floor((gap_after - 1) / 12)),
            "is_stray": F.coalesce(F.least(gap_before, gap_after) > 12, F.lit(False)),
        }
    )
    shift_years = F.sum("idle_years").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    return flagged.withColumns(
        {"period": period + 12 * shift_years, "pauses": F.col("idle_years") > 0}
    )


def _fill_missing_months(monthly: DataFrame, end: int) -> DataFrame:
    """Zero-fill missing months up to `end` (exclusive), except within collapsed gaps."""
    next_period = F.lead("period", default=end).over(
        Window.partitionBy("category").orderBy("period")
    )
    fill_until = F.when(F.col("pauses"), F.col("period")).otherwise(next_period - 1)
    return (
        monthly.withColumn("until", fill_until)
        .select(
            "category", "rows", "is_stray", F.posexplode(F.sequence("period", "until"))
        )
        .select(
            "category",
            (F.col("is_stray") & (F.col("pos") == 0)).alias("is_stray"),
            F.col("col").alias("period"),
            F.when(F.col("pos") == 0, F.col("rows")).otherwise(0).alias("rows"),
        )
    )


def _replace_outlier_months(history: DataFrame) -> DataFrame:
    """Replace isolated months and spikes (e.g. from duplicates) with the calendar-month median."""
    order_count = F.col("rows")
    period_window = Window.partitionBy("category").orderBy("period")
    season_window = Window.partitionBy("category", F.col("period") % 12)
    median = F.percentile_approx(F.when(~F.col("is_stray"), order_count), 0.5)
    baseline = F.coalesce(
        median.over(season_window),
        median.over(Window.partitionBy("category")),
        order_count,
    )
    neighbours = (
        F.lag(order_count).over(period_window),
        F.lead(order_count).over(period_window),
    )
    is_spike = order_count > SPIKE_FACTOR * F.greatest(
        baseline, *neighbours, F.lit(_NOISE_ORDERS)
    )
    return history.withColumn(
        "rows", F.when(is_spike | F.col("is_stray"), baseline).otherwise(order_count)
    )


def _with_growth(history: DataFrame) -> DataFrame:
    """Add `growth`, the year-over-year growth factor of the category's orders."""
    category_window = Window.partitionBy("category")
    prior_year_window = category_window.orderBy("period").rangeBetween(-12, -12)
    yoy_df = history.withColumn("then", F.max("rows").over(prior_year_window))
    current_total = F.sum(F.when(F.col("then").isNotNull(), F.col("rows")))
    prior_total = F.sum("then")
    overall_growth = yoy_df.agg(
        (zero_if_null(current_total) + 1) / (zero_if_null(prior_total) + 1)
    ).scalar()
    return yoy_df.withColumn(
        "growth",
        (
            zero_if_null(current_total.over(category_window))
            + GROWTH_SHRINKAGE * overall_growth
        )
        / (zero_if_null(prior_total.over(category_window)) + GROWTH_SHRINKAGE),
    )


def learned_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on Q4 2024, returning forecast and actual orders."""
    return forecast_orders(
        load_sales(spark, data_dir), cutoff=datetime.date(2024, 10, 1)
    )
