"""Update monthly category totals incrementally for late, amended and cancelled orders."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.functions.dates import iso_date
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store, Write
from tallywash.sources.tables import ORDER_FEED, SALES_ORDERS
from tallywash.streaming.ledger import (
    KEY_COLUMNS,
    sum_by_keys,
    build_ledger_updates,
    to_ledger_entries,
)
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    commit_batches,
    await_queries,
)


def start(
    spark: SparkSession,
    orders: str,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> list[StreamingQuery]:
    """Initialize `totals` from the orders on the first run, then update it after each micro-batch.

    The initial totals are stored alongside the current ones to show what was restated.
    """
    store = Store(spark, output)
    if "totals" not in store:
        store.commit(_initial_writes(SALES_ORDERS.read(spark, orders)))
    feed = ORDER_FEED.stream(spark, source, pace.files_per_batch)
    messages = feed.drop("received_at", "product", "region", "channel")
    return [commit_batches(messages, store, partial(_update_totals, store), pace)]


def _dimensions() -> dict[str, Column]:
    return {
        "month_start": F.trunc(iso_date("order_date"), "month"),
        "category": F.col("category"),
    }


def _initial_writes(orders: DataFrame) -> dict[str, Write]:
    entries = to_ledger_entries(orders, _dimensions())
    totals = sum_by_keys(entries.drop("order_id"), *_dimensions()).select(
        *_dimensions(),
        *(
            F.col(metric).alias(f"{metric}_{suffix}")
            for metric in ("orders", "revenue")
            for suffix in ("before", "after")
        ),
    )
    ledger = sum_by_keys(
        entries.dropna(subset=KEY_COLUMNS), *KEY_COLUMNS, *_dimensions()
    )
    return {"ledger": Replace(ledger, key=KEY_COLUMNS), "totals": Replace(totals)}


def _update_totals(store: Store, messages: DataFrame) -> dict[str, Write]:
    entries, writes = build_ledger_updates(store, messages, _dimensions())
    deltas = entries.withColumnsRenamed(
        {"orders": "orders_after", "revenue": "revenue_after"}
    )
    combined = store.read("totals").unionByName(deltas, allowMissingColumns=True)
    totals = sum_by_keys(combined, *_dimensions()).filter(
        "orders_before > 0 OR orders_after > 0"
    )
    return writes | {"totals": Replace(totals)}


def sales_monthly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole feed to the monthly totals and return them as before and after."""
    output = new_scratch_path(spark, "monthly-totals")
    await_queries(
        start(spark, SALES_ORDERS.path(data_dir), ORDER_FEED.path(data_dir), output)
    )
    return Store(spark, output).read("totals")
