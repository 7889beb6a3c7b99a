"""Publish the typed order table, partitioned by year and month, as a base table for analysts."""

from pyspark.sql import DataFrame, SparkSession

from tallywash.jobs.publishing import Report, publish
from tallywash.operators.partitions import rebalance_for_write
from tallywash.plans.sales.orders import (
    MONTH_PARTITION_COLUMNS,
    filter_by_period,
    read_orders,
    to_typed_orders,
)
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import SALES_ORDERS


def run(spark: SparkSession, source: str, output: str) -> Report:
    """Overwrite `orders` with all typed orders. Orders without a date get their own partition."""
    orders = to_typed_orders(read_orders(spark, source))
    writes = {
        "orders": Replace(
            rebalance_for_write(orders, MONTH_PARTITION_COLUMNS),
            MONTH_PARTITION_COLUMNS,
        )
    }
    return publish(Store(spark, output), writes, {"loaded": "all"})


def reload_month(
    spark: SparkSession, source: str, output: str, year: int, month: int
) -> Report:
    """Overwrite only the given month's partition of `orders`, even if the new data is empty."""
    orders = rebalance_for_write(
        filter_by_period(read_orders(spark, source), year, month),
        MONTH_PARTITION_COLUMNS,
    )
    writes = {"orders": Replace(orders, MONTH_PARTITION_COLUMNS, only=[(year, month)])}
    return publish(Store(spark, output), writes, {"loaded": f"{year:04d}-{month:02d}"})


def sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the typed order table, including revenue, year and month."""
    output = new_scratch_path(spark, "order-table")
    run(spark, SALES_ORDERS.path(data_dir), output)
    return Store(spark, output).read("orders")
