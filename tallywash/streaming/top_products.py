"""Maintain a top-N product ranking, retracting revenue when orders are amended or cancelled."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.operators.joins import (
    MeasuredTable,
    null_safe_join,
    key_bounds,
    filter_by_keys,
    measure,
)
from tallywash.operators.ordering import top_n_per_key
from tallywash.plans.sales.analyses import TOP_PRODUCT_COUNT
from tallywash.plans.sales.orders import revenue_sort_order
from tallywash.sources.scratch import checkpoint, new_scratch_path
from tallywash.sources.store import REMOVED_COLUMN, Replace, Store, Upsert, Write
from tallywash.sources.tables import ORDER_FEED
from tallywash.streaming.ledger import sum_by_keys, build_ledger_updates
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    commit_batches,
    await_queries,
)

_PRODUCT_COLUMNS = ["category", "product"]
# Totals are sorted by a product hash (`slot`), so a batch can skip data for unaffected products.
_KEY_COLUMNS = ["slot", *_PRODUCT_COLUMNS]


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
    top: int = TOP_PRODUCT_COUNT,
) -> list[StreamingQuery]:
    """Update the top products per category in `ranking` after each micro-batch."""
    store = Store(spark, output)
    if store.notes.get("top") != top:
        writes = (
            {"ranking": _rank_top_products(store.read("totals"), top)}
            if "totals" in store
            else {}
        )
        store.commit(writes, notes={"top": top})
    feed = ORDER_FEED.stream(spark, source, pace.files_per_batch)
    messages = feed.drop("received_at", "region", "order_date", "channel")
    return [
        commit_batches(
            messages, store, partial(_build_ranking_writes, store, top), pace
        )
    ]


def _build_ranking_writes(
    store: Store, top: int, messages: DataFrame
) -> dict[str, Write]:
    """Return the writes that update the ledger, product totals and ranking for one batch.

    Totals are kept for all products, as any may enter the top N when a ranked one loses revenue.
    """
    entries, writes = build_ledger_updates(
        store, messages, {name: F.col(name) for name in _PRODUCT_COLUMNS}
    )
    hashed = sum_by_keys(entries, *_PRODUCT_COLUMNS).select(
        F.xxhash64(*_PRODUCT_COLUMNS).alias("slot"), "*"
    )
    deltas = measure(hashed, **key_bounds("slot"))
    if "totals" not in store:
        totals = deltas.rows
        return writes | {
            "totals": Replace(totals, key=_KEY_COLUMNS),
            "ranking": _rank_top_products(totals, top),
        }

    previous = filter_by_keys(store.read("totals"), deltas, _KEY_COLUMNS)
    updated = checkpoint(sum_by_keys(previous.union(deltas.rows), *_KEY_COLUMNS))
    unchanged = null_safe_join(
        _read_ranking_candidates(store, deltas),
        deltas.lookup,
        _PRODUCT_COLUMNS,
        "left_anti",
    )
    return writes | {
        "totals": Upsert(
            updated.withColumn(REMOVED_COLUMN, F.col("orders") == 0), key=_KEY_COLUMNS
        ),
        "ranking": _rank_top_products(
            unchanged.unionByName(updated.filter("orders > 0").drop("slot")), top
        ),
    }


def _read_ranking_candidates(store: Store, deltas: MeasuredTable) -> DataFrame:
    """Read the stored totals that could appear in the next ranking even if unchanged.

    These are the current top products, plus all products in categories where a top product's
    revenue or order count decreased.
    """
    top_products = store.read("ranking").drop("position")
    decreases = null_safe_join(
        deltas.rows.filter("revenue < 0 OR orders < 0"),
        top_products,
        _PRODUCT_COLUMNS,
        "left_semi",
    )
    affected_categories = measure(decreases.select("category").distinct())
    if not affected_categories.count:
        return top_products
    candidates = filter_by_keys(
        store.read("totals").drop("slot"), affected_categories, ["category"]
    )
    return null_safe_join(
        top_products, affected_categories.lookup, ["category"], "left_anti"
    ).unionByName(candidates)


def _rank_top_products(totals: DataFrame, top: int) -> Replace:
    ranked = top_n_per_key(totals, ["category"], revenue_sort_order("product"), top)
    return Replace(
        ranked.select("category", "position", "product", "orders", "revenue")
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed and return the top five products per category."""
    output = new_scratch_path(spark, "top-products")
    await_queries(start(spark, ORDER_FEED.path(data_dir), output))
    return Store(spark, output).read("ranking")
