"""Estimate distinct orders and products for any range of months without rescanning the orders.

Distinct counts are not additive, so one mergeable HyperLogLog sketch is stored per month and metric.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.jobs.publishing import Report, publish
from tallywash.operators.partitions import partial_merge_key
from tallywash.plans.sales.orders import (
    dated,
    filter_by_period,
    read_orders,
    to_typed_orders,
)
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import SALES_ORDERS

TABLE = "monthly_sketches"

# 2^14 buckets give a standard error of 0.8% with at most 16 KB per sketch.
SKETCH_BITS = 14


def run(spark: SparkSession, source: str, output: str) -> Report:
    """Write `monthly_sketches` with each month's row count and order and product sketches."""
    sketches = monthly_sketches(read_orders(spark, source))
    return publish(
        Store(spark, output), {TABLE: Replace(sketches)}, {"sketched": "all"}
    )


def refresh_month(
    spark: SparkSession, source: str, output: str, year: int, month: int
) -> Report:
    """Upsert the sketches for one month, using only that month's orders."""
    store = Store(spark, output)
    sketches = monthly_sketches(
        filter_by_period(read_orders(spark, source), year, month)
    )
    period = f"{year:04d}-{month:02d}"
    if TABLE in store:
        sketches = (
            store.read(TABLE).filter(_month_label() != period).unionByName(sketches)
        )
    return publish(store, {TABLE: Replace(sketches)}, {"sketched": period})


def count_span(spark: SparkSession, output: str, first: str, last: str) -> Report:
    """Estimate distinct orders and products over an inclusive range of stored months ('yyyy-MM')."""
    if date.fromisoformat(f"{first}-01") > date.fromisoformat(f"{last}-01"):
        raise ValueError(f"{first} comes after {last}")
    sketches = (
        Store(spark, output).read(TABLE).filter(_month_label().between(first, last))
    )
    return _estimate_counts(sketches).first().asDict()


def monthly_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate orders with a valid date into monthly row counts and HyperLogLog sketches."""
    # Sketches ignore empty strings, so hash the values first. A separate projection lets the
    # hashes use codegen instead of being interpreted inside the aggregate.
    hashed_df = dated(to_typed_orders(orders)).select(
        "year",
        "month",
        partial_merge_key().alias("tasks"),
        _hash("order_id").alias("orders"),
        _hash("product").alias("products"),
    )
    partial_sketches = hashed_df.groupBy("year", "month", "tasks").agg(
        F.count("*").alias("total_rows"),
        F.hll_sketch_agg("orders", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("products", SKETCH_BITS).alias("products"),
    )
    return _merge_sketches(partial_sketches, "year", "month")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per `period`: each month ('yyyy-MM'), each year ('yyyy') and 'all'."""
    periods = F.array(_month_label(), F.format_string("%04d", "year"), F.lit("all"))
    return _estimate_counts(sketches.withColumn("period", F.explode(periods)), "period")


def _estimate_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge the sketches and estimate distinct counts, capped at the exact row count."""
    row_count = zero_if_null("total_rows")
    return _merge_sketches(sketches, *keys).select(
        *keys,
        row_count.alias("total_rows"),
        F.least(F.hll_sketch_estimate("orders"), row_count).alias("distinct_orders"),
        F.least(F.hll_sketch_estimate("products"), row_count).alias(
            "distinct_products"
        ),
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("total_rows").alias("total_rows"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("products").alias("products"),
    )


def _hash(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def _month_label() -> Column:
    return F.format_string("%04d-%02d", "year", "month")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly sketches and roll them up into monthly, yearly and overall estimates."""
    output = new_scratch_path(spark, "sketch-orders")
    run(spark, SALES_ORDERS.path(data_dir), output)
    return roll_up_sketches(Store(spark, output).read(TABLE))
