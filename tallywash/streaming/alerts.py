"""Emit one alert for each create or amend message with a high order value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.sales.analyses import HIGH_VALUE_THRESHOLD
from tallywash.plans.sales.orders import order_revenue
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.tables import ORDER_FEED
from tallywash.streaming.messages import deduplicate_messages
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    append_to_files,
    read_appended,
    await_queries,
)


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
    high_value: int = HIGH_VALUE_THRESHOLD,
) -> list[StreamingQuery]:
    """Start a query that appends high-value orders to `alerts` as they arrive."""
    feed = ORDER_FEED.stream(spark, source, pace.files_per_batch)
    return [
        append_to_files(high_value_alerts(feed, high_value), output, "alerts", pace)
    ]


def high_value_alerts(
    feed: DataFrame, high_value: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return deduplicated create and amend messages with revenue above `high_value`.

    The filter runs before deduplication, so only matching messages are kept in state.
    """
    alerts = (
        feed.withColumn("revenue", order_revenue())
        .filter(F.col("kind").isin("create", "amend") & (F.col("revenue") > high_value))
        .drop("received_at", "region", "order_date", "channel")
    )
    return deduplicate_messages(alerts)


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed and return all alerts for orders above 50,000."""
    output = new_scratch_path(spark, "alerts")
    await_queries(start(spark, ORDER_FEED.path(data_dir), output))
    return read_appended(spark, output, "alerts")
