"""Update the dashboard totals incrementally as order files arrive.

The state is one row per label and month, so no watermark is needed and no late order is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.dashboard.widgets import dimension_rollups
from tallywash.plans.sales.orders import to_sales
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Store
from tallywash.sources.tables import SALES_ORDERS
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    upsert_batches,
    await_queries,
)


def start(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = CATCH_UP
) -> list[StreamingQuery]:
    """Start a query that upserts category, region, channel and month rollups into `totals`."""
    totals = dimension_rollups(
        to_sales(SALES_ORDERS.stream(spark, source, pace.files_per_batch))
    )
    return [
        upsert_batches(
            totals, Store(spark, output), "totals", ["dimension", "label"], pace
        )
    ]


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders and return the dashboard's totals."""
    output = new_scratch_path(spark, "live-dashboard")
    await_queries(start(spark, SALES_ORDERS.path(data_dir), output))
    return Store(spark, output).read("totals")
