"""Aggregate revenue from new orders by event-time hour and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.functions.numbers import zero_if_null
from tallywash.plans.sales.orders import order_revenue
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Store
from tallywash.sources.tables import ORDER_FEED
from tallywash.streaming.messages import is_late, deduplicate_messages
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    append_to_files,
    upsert_batches,
    await_queries,
)


def start(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `hourly_revenue` table from create messages.

    Creates that are late or have no event time are appended to `set_aside` without deduplication.
    """
    creates = ORDER_FEED.stream(spark, source, pace.files_per_batch).filter(
        "kind = 'create'"
    )
    reason = F.when(F.isnull("event_time"), "missing_time").when(is_late(), "too_late")
    rejected = creates.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    hourly_totals = hourly_revenue(creates.filter(~is_late()))
    store = Store(spark, output)
    return [
        upsert_batches(
            hourly_totals, store, "hourly_revenue", ["hour_start", "region"], pace
        ),
        append_to_files(rejected, output, "set_aside", pace),
    ]


def hourly_revenue(creates: DataFrame) -> DataFrame:
    """Deduplicate messages and total orders and revenue by UTC hour of `event_time` and region."""
    amounts = creates.select(
        "message_id", "event_time", "region", order_revenue().alias("revenue")
    )
    return (
        deduplicate_messages(amounts)
        .groupBy(F.window("event_time", "1 hour"), "region")
        .agg(
            F.count("*").alias("orders"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
        .select(
            F.col("window.start").alias("hour_start"), "region", "orders", "revenue"
        )
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed and return the hourly revenue per region."""
    output = new_scratch_path(spark, "hourly-revenue")
    await_queries(start(spark, ORDER_FEED.path(data_dir), output))
    return Store(spark, output).read("hourly_revenue")
