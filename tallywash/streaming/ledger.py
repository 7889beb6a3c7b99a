"""An append-only ledger for incremental aggregation with retractions.

Correcting a total when an order changes requires the order's previous contribution. The ledger
stores it as signed entries per order: a change appends a reversal of the order's previous entries
along with its new ones. Totals are then updated from these deltas alone.
The ledger is clustered by order id range, so a batch reads only the ranges that it affects.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.operators.joins import filter_by_keys
from tallywash.plans.logs import ORDER_LOG
from tallywash.plans.sales.orders import order_revenue
from tallywash.sources.scratch import checkpoint
from tallywash.sources.store import Append, Store, Write

KEY_COLUMNS = ["order_id"]


def to_ledger_entries(orders: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Convert raw orders to ledger entries: `order_id`, dimensions, `orders` and `revenue`."""
    return orders.select(
        "order_id",
        *(column.alias(name) for name, column in dimensions.items()),
        F.lit(1).cast("bigint").alias("orders"),
        zero_if_null(order_revenue()).alias("revenue"),
    )


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    metrics = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in metrics)
    )


def build_ledger_updates(
    store: Store, messages: DataFrame, dimensions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Write]]:
    """Return the ledger deltas for a batch of messages and the writes that persist them."""
    latest = ORDER_LOG.winners(messages, store.get("applied"))
    deltas = to_ledger_entries(latest.rows.filter(~ORDER_LOG.removes), dimensions)
    if "ledger" in store:
        previous = filter_by_keys(store.read("ledger"), latest, KEY_COLUMNS)
        retractions = previous.withColumns(
            {name: -F.col(name) for name in ("orders", "revenue")}
        )
        net_deltas = sum_by_keys(
            retractions.unionByName(deltas), "order_id", *dimensions
        )
        deltas = checkpoint(net_deltas.filter("orders != 0 OR revenue != 0"))
    applied = Append(ORDER_LOG.versions(latest.rows))
    return deltas.drop("order_id"), {
        "ledger": Append(deltas, key=KEY_COLUMNS),
        "applied": applied,
    }
