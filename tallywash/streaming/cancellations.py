"""Detect orders cancelled soon after creation and report the lost revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.sales.orders import order_revenue
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.tables import ORDER_FEED
from tallywash.streaming.messages import (
    is_late,
    deduplicate_messages,
    drop_nearby_duplicates,
)
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    append_to_files,
    read_appended,
    await_queries,
)

CANCELLATION_WINDOW_SECONDS = 3600
# The salt is part of the join's state key, so this must not change for an existing checkpoint.
SALT_BUCKETS = 8


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
    within_seconds: int = CANCELLATION_WINDOW_SECONDS,
) -> list[StreamingQuery]:
    """Start a query that appends to `quick_cancellations` once both messages of a pair arrive."""
    feed = ORDER_FEED.stream(spark, source, pace.files_per_batch)
    pairs = quick_cancellations(feed, within_seconds)
    return [append_to_files(pairs, output, "quick_cancellations", pace)]


def quick_cancellations(
    feed: DataFrame, within_seconds: int = CANCELLATION_WINDOW_SECONDS
) -> DataFrame:
    """Join each create to its order's cancels in the next `within_seconds`, dropping late messages.

    Event time is bucketed by that duration and the bucket is part of the join key, so a message is
    compared only with those close in time. Creates are salted by message ID and cancels replicated
    for every salt, which spreads even a single order's time bucket across several tasks.
    Redelivered creates are deduplicated on the much smaller join output, to avoid keeping every
    create in state twice.
    """
    valid_messages = feed.filter(F.col("order_id").isNotNull() & ~is_late())
    creates = valid_messages.filter("kind = 'create'").select(
        "message_id",
        "order_id",
        F.col("event_time").alias("created_at"),
        "product",
        order_revenue().alias("lost_revenue"),
    )
    cancels = valid_messages.filter("kind = 'cancel'").select(
        "message_id", "order_id", F.col("event_time").alias("cancelled_at")
    )

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / within_seconds)

    creates = (
        drop_nearby_duplicates(creates)
        .withColumnRenamed("message_id", "create_message_id")
        .withColumn("slot", time_bucket("created_at"))
        .withColumn("salt", F.pmod(F.hash("create_message_id"), F.lit(SALT_BUCKETS)))
    )
    cancels = (
        deduplicate_messages(cancels)
        .withColumnRenamed("message_id", "cancel_message_id")
        .withColumn(
            "slot",
            F.explode(
                F.array(time_bucket("cancelled_at") - 1, time_bucket("cancelled_at"))
            ),
        )
        .withColumn("salt", F.explode(F.lit(list(range(SALT_BUCKETS)))))
    )
    deadline = F.col("created_at") + F.expr(f"INTERVAL {within_seconds:d} SECONDS")
    return (
        creates.join(cancels, ["order_id", "slot", "salt"])
        .filter(
            (F.col("cancelled_at") >= F.col("created_at"))
            & (F.col("cancelled_at") <= deadline)
        )
        .select(
            "create_message_id",
            "cancel_message_id",
            "order_id",
            "created_at",
            "cancelled_at",
            "product",
            "lost_revenue",
        )
        .dropDuplicates(["create_message_id", "cancel_message_id"])
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed and return the orders cancelled within an hour."""
    output = new_scratch_path(spark, "quick-cancellations")
    await_queries(start(spark, ORDER_FEED.path(data_dir), output))
    return read_appended(spark, output, "quick_cancellations")
