"""Hourly order feed quality metrics: redeliveries, late messages, nulls and invalid dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.functions.dates import iso_date
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Store
from tallywash.sources.tables import ORDER_FEED
from tallywash.streaming.messages import is_late, deduplicate_messages
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    upsert_batches,
    await_queries,
)


def start(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = CATCH_UP
) -> list[StreamingQuery]:
    """Start a query that upserts hourly quality metrics into `feed_quality`."""
    metrics = feed_quality(ORDER_FEED.stream(spark, source, pace.files_per_batch))
    return [
        upsert_batches(
            metrics, Store(spark, output), "feed_quality", ["hour_start"], pace
        )
    ]


def feed_quality(feed: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and messages per issue by UTC hour of `received_at`."""
    expects_payload = F.col("kind") != "cancel"
    issue_flags = {
        "late": is_late(),
        "missing_time": F.isnull("event_time"),
        "missing_id": F.isnull("order_id"),
        "missing_amount": expects_payload & (F.isnull("price") | F.isnull("quantity")),
        "bad_date": expects_payload & iso_date("order_date").isNull(),
    }
    flagged = feed.withColumns(issue_flags).select(
        "message_id", "received_at", *issue_flags
    )
    messages = deduplicate_messages(flagged)
    # Union raw deliveries with a null message id so that one aggregation counts both.
    deliveries = feed.select("received_at")
    return (
        messages.unionByName(deliveries, allowMissingColumns=True)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count_if(F.isnull("message_id")).alias("deliveries"),
            F.count("message_id").alias("messages"),
            *(F.count_if(name).alias(name) for name in issue_flags),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "deliveries",
            "messages",
            *issue_flags,
        )
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed and return its hourly quality metrics."""
    output = new_scratch_path(spark, "feed-quality")
    await_queries(start(spark, ORDER_FEED.path(data_dir), output))
    return Store(spark, output).read("feed_quality")
