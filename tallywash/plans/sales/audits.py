"""Data quality audits for issues that pass validation or that cleaning silently drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import magnitude_bucket, zero_if_null
from tallywash.functions.text import fold, layout
from tallywash.operators.drift import column_drift
from tallywash.operators.duplicates import find_conflicting_keys
from tallywash.operators.quantiles import compute_percentiles
from tallywash.operators.slips import find_scale_errors
from tallywash.operators.voting import commonest
from tallywash.plans.sales.orders import (
    load_sales,
    order_revenue,
    with_normalized_labels,
)
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import ORDER_FEED, SALES_ORDERS

# Common price scale errors, mapped to the factor by which they inflate the true price.
PRICE_SCALE_FACTORS = {"tenfold": 10.0, "hundredfold": 100.0}


def conflicting_orders(orders: DataFrame) -> DataFrame:
    """Find order IDs with conflicting records, along with their min and max revenue."""
    return find_conflicting_keys(
        orders,
        "order_id",
        F.min(order_revenue()).alias("min_revenue"),
        F.max(order_revenue()).alias("max_revenue"),
    )


def category_mismatches(sales: DataFrame) -> DataFrame:
    """Sum orders and revenue where the category is null or not the product's most frequent one."""
    category_totals = checkpoint(
        with_normalized_labels(sales, "product")
        .groupBy("product", fold("category").alias("category"))
        .agg(
            F.sum("rows").alias("orders"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
    category_modes = category_totals.groupBy("product").agg(
        commonest("category", "orders").alias("usual_category")
    )
    return category_totals.join(category_modes, "product").filter(
        "category IS NULL OR category != usual_category"
    )


def price_slips(orders: DataFrame) -> DataFrame:
    """Find orders priced at roughly 10x or 100x their product's typical price.

    `excess_revenue` is the order's reported revenue minus its revenue at the repaired price.
    """
    order_prices = orders.select(
        "order_id", fold("product").alias("product"), "price", "quantity"
    )
    excess_revenue = (F.col("price") - F.col("repaired_price")).cast("bigint") * F.col(
        "quantity"
    )
    return (
        find_scale_errors(order_prices, "product", "price", PRICE_SCALE_FACTORS)
        .withColumn("repaired_price", F.round("repaired_price").cast("int"))
        .withColumn("excess_revenue", excess_revenue)
    )


def summarize_date_repairs(orders: DataFrame) -> DataFrame:
    """Summarize monthly orders and revenue, split by whether the date was valid or repaired.

    Orders with unparseable dates are reported as `lost` under a null month. Orders are
    pre-aggregated so that each distinct date string is parsed only once.
    """
    daily_totals = orders.groupBy("order_date").agg(
        F.count("*").alias("orders"), F.sum(order_revenue()).alias("revenue")
    )
    status = (
        F.when(F.isnull("month_start"), "lost")
        .when(iso_date("order_date").isNull(), "repaired")
        .otherwise("dated")
    )

    def sum_for_status(measure: str, status_name: str) -> Column:
        matching_value = F.when(F.col("status") == status_name, F.col(measure))
        return zero_if_null(F.sum(matching_value)).alias(f"{status_name}_{measure}")

    statuses = ("dated", "repaired", "lost")
    measures = ("orders", "revenue")
    return (
        daily_totals.withColumn(
            "month_start", F.trunc(lenient_date("order_date"), "month")
        )
        .withColumn("status", status)
        .groupBy("month_start")
        .agg(
            *(
                sum_for_status(measure, name)
                for name in statuses
                for measure in measures
            )
        )
    )


def find_orphan_messages(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Find amended or cancelled order IDs that have no create message and no stored order."""
    kind = F.col("kind")
    missing_creates = (
        feed.select("order_id", "message_id", "kind", "received_at")
        .dropna(subset=["order_id"])
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count_if(kind == "amend").alias("amendments"),
            F.count_if(kind == "cancel").alias("cancellations"),
            F.min("received_at").alias("first_received_at"),
            F.bool_or(kind == "create").alias("is_created"),
        )
        .filter(
            ~F.col("is_created") & (F.col("amendments") + F.col("cancellations") > 0)
        )
        .drop("is_created")
    )
    return missing_creates.join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )


def summarize_message_delays(feed: DataFrame) -> DataFrame:
    """Count timestamped messages per kind and compute ingestion delay percentiles in seconds.

    A negative delay indicates clock skew: the sender's clock is ahead.
    """
    delay = (F.unix_seconds("received_at") - F.unix_seconds("event_time")).alias(
        "delay"
    )
    messages = feed.select("message_id", "kind", delay).distinct()
    percentiles = {"min_delay": 0, "p50": 50, "p90": 90, "p99": 99, "max_delay": 100}
    return compute_percentiles(
        messages, ["kind"], "delay", percentiles
    ).withColumnRenamed("count", "messages")


def compute_feed_drift(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure drift between stored orders and the feed's deduplicated create messages.

    Labels are compared ignoring case and padding, amounts by order of magnitude and dates by
    format. This detects changes such as a renamed region or prices sent in cents, without
    flagging ordinary price changes or newer dates.
    """
    features = [
        *(
            fold(name).alias(name)
            for name in ("category", "product", "region", "channel")
        ),
        *(magnitude_bucket(name).alias(name) for name in ("price", "quantity")),
        layout("order_date").alias("order_date"),
    ]
    create_messages = (
        feed.filter("kind = 'create'").select("message_id", *features).distinct()
    )
    return column_drift(orders.select(*features), create_messages.drop("message_id"))


def sales_conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order IDs that still have multiple rows after exact duplicates are removed."""
    return conflicting_orders(SALES_ORDERS.load(spark, data_dir))


def sales_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that is likely attributed to the wrong category."""
    return category_mismatches(load_sales(spark, data_dir))


def sales_price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices with a misplaced decimal point and the resulting excess revenue."""
    return price_slips(SALES_ORDERS.load(spark, data_dir))


def sales_repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders and revenue recoverable by accepting other common date formats."""
    return summarize_date_repairs(SALES_ORDERS.load(spark, data_dir))


def order_feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to unknown orders, which suggest lost messages."""
    return find_orphan_messages(
        SALES_ORDERS.load(spark, data_dir), ORDER_FEED.load(spark, data_dir)
    )


def order_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency, to help determine when live hourly totals are complete."""
    return summarize_message_delays(ORDER_FEED.load(spark, data_dir))


def order_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between new and stored orders, which row-level validation cannot detect."""
    return compute_feed_drift(
        SALES_ORDERS.load(spark, data_dir), ORDER_FEED.load(spark, data_dir)
    )
