"""Merge new, amended and cancelled orders into the stored order table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.logs import ORDER_LOG
from tallywash.plans.sales.orders import MONTH_PARTITION_COLUMNS, to_typed_orders
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import REMOVED_COLUMN, Store
from tallywash.sources.tables import ORDER_FEED, ORDER_FIELDS, SALES_ORDERS
from tallywash.streaming.merging import MergedTable
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    commit_batches,
    await_queries,
)


def _to_partitioned_orders(records: DataFrame) -> DataFrame:
    typed = to_typed_orders(records)
    return typed.select(
        *ORDER_FIELDS, "revenue", "message_id", *MONTH_PARTITION_COLUMNS, REMOVED_COLUMN
    )


TABLE = MergedTable(
    "orders", ORDER_LOG, MONTH_PARTITION_COLUMNS, _to_partitioned_orders
)


def start(
    spark: SparkSession,
    orders: str,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> list[StreamingQuery]:
    """Initialize the month-partitioned order table on the first run, then merge each micro-batch.

    Orders are matched by id across all partitions, so an order whose month changes is removed from
    its old partition.
    """
    store = Store(spark, output)
    TABLE.create(store, SALES_ORDERS.read(spark, orders))
    feed = ORDER_FEED.stream(spark, source, pace.files_per_batch)
    return [commit_batches(feed, store, partial(TABLE.merge, store), pace)]


def read_current_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the merged orders, each with its last applied `message_id` (null if unchanged)."""
    return Store(spark, output).read(TABLE.name)


def order_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into the order table and return the result."""
    output = new_scratch_path(spark, "merge-orders")
    await_queries(
        start(spark, SALES_ORDERS.path(data_dir), ORDER_FEED.path(data_dir), output)
    )
    return read_current_orders(spark, output).drop(*MONTH_PARTITION_COLUMNS)
