"""Validate delivered order files, load the new orders and refresh the monthly metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date
from tallywash.functions.numbers import format_currency, zero_if_null
from tallywash.functions.text import fold
from tallywash.jobs.arrivals import filter_new_lines
from tallywash.jobs.file_gate import AFTER_VERDICT, MAX_INVALID_RATIO, validate_files
from tallywash.jobs.publishing import Report, publish
from tallywash.operators.joins import join_lookup, key_bounds, filter_by_keys, measure
from tallywash.operators.rules import reasons
from tallywash.plans.sales.cleaning import order_validation_rules
from tallywash.plans.sales.orders import order_revenue
from tallywash.sources.lines import MALFORMED, parse_json
from tallywash.sources.scratch import (
    checkpoint,
    new_scratch_path,
    release_materialized,
    materialize,
)
from tallywash.sources.store import Append, Replace, Store
from tallywash.sources.tables import (
    LINE_FIELDS,
    ORDER_FIELDS,
    ORDER_JSON_LINES,
    SALES_ORDERS,
    TYPED_ORDER_FIELDS,
)

_MONTHLY_KEYS = ["month_start", "category"]
_PUBLISHED_METRICS = ["orders", "revenue", "loaded_orders", "loaded_revenue"]


def run(
    spark: SparkSession,
    deliveries: str,
    orders: str,
    output: str,
    max_bad_share: float = MAX_INVALID_RATIO,
    currency_sign: str = "₹",
) -> Report:
    """Append new orders from delivered JSON lines to `orders` and overwrite `monthly`.

    The first run copies the order table. Each run then handles only unprocessed lines: file-level
    results go to `verdicts`, and each non-empty line goes to `loaded` or, with a rejection reason,
    to `set_aside`. Metrics are updated incrementally, so existing orders are not re-aggregated.
    """
    store = Store(spark, output)
    if "orders" not in store:
        initial_orders = SALES_ORDERS.read(spark, orders)
        store.commit(
            {
                "orders": Replace(initial_orders),
                "totals": Replace(
                    _aggregate_monthly_metrics(
                        _compute_order_metrics(initial_orders, False)
                    )
                ),
            }
        )

    lines = filter_new_lines(
        ORDER_JSON_LINES.read(spark, deliveries), _read_processed_lines(store)
    )
    validated, new_verdicts = validate_files(
        lines, store.get("verdicts"), max_bad_share
    )
    parsed = materialize(
        parse_json(validated, TYPED_ORDER_FIELDS).withColumn(
            "reason", _validation_error()
        )
    )
    flagged = _flag_duplicate_orders(parsed, store.read("orders"))
    valid_lines = flagged.filter(F.isnull("reason"))
    new_orders = valid_lines.select(
        *(F.col(name).cast(dtype) for name, dtype in ORDER_FIELDS.items())
    )
    totals = checkpoint(
        _aggregate_monthly_metrics(
            store.read("totals").union(_compute_order_metrics(new_orders, True))
        )
    )

    writes = {
        "verdicts": Append(new_verdicts.rows),
        "loaded": Append(valid_lines.select("line_id", "file_name", "order_id")),
        "set_aside": Append(
            flagged.dropna(subset="reason").select(*LINE_FIELDS, "reason")
        ),
        "orders": Append(new_orders),
        "totals": Replace(totals),
        "monthly": Replace(totals.select(*_MONTHLY_KEYS, *_PUBLISHED_METRICS)),
    }
    report = publish(store, writes, _build_summary(totals, currency_sign))
    release_materialized(parsed)
    return report


def _read_processed_lines(store: Store) -> DataFrame | None:
    if "loaded" not in store:
        return None
    return store.read("loaded").unionByName(
        store.read("set_aside"), allowMissingColumns=True
    )


def _validation_error() -> Column:
    """Return a parsed line's rejection reason, or null. Duplicates are checked separately."""
    return (
        F.when(F.col("fault") == AFTER_VERDICT, AFTER_VERDICT)
        .when(~F.col("accepted"), "refused_file")
        .when(F.col("status") == MALFORMED, MALFORMED)
        .otherwise(F.nullif(reasons(order_validation_rules()), F.lit("")))
    )


def _flag_duplicate_orders(parsed: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Set `reason` on valid lines that duplicate an existing order or an earlier valid line."""
    first_line = F.min("line_id").alias("first_line")
    incoming_ids = measure(
        parsed.filter(F.isnull("reason")).groupBy("order_id").agg(first_line),
        **key_bounds("order_id")
    )
    existing_ids = (
        filter_by_keys(existing_orders, incoming_ids, ["order_id"])
        .select("order_id")
        .distinct()
    )
    id_lookup = incoming_ids.rows.join(
        existing_ids.withColumn("stored", F.lit("already_stored")), "order_id", "left"
    )
    duplicate_reason = F.when(F.col("line_id") > F.col("first_line"), "repeated_order")
    return join_lookup(parsed, id_lookup, ["order_id"]).withColumn(
        "reason", F.coalesce("reason", "stored", duplicate_reason)
    )


def _compute_order_metrics(orders: DataFrame, from_delivery: bool) -> DataFrame:
    """Compute each raw order's contribution to the monthly totals."""
    revenue = order_revenue()
    return orders.select(
        F.trunc(iso_date("order_date"), "month").alias("month_start"),
        fold("category").alias("category"),
        F.lit(1).alias("orders"),
        revenue.alias("revenue"),
        F.lit(int(from_delivery)).alias("loaded_orders"),
        (revenue * int(from_delivery)).alias("loaded_revenue"),
        revenue.isNotNull().cast("int").alias("priced"),
        revenue.alias("largest"),
    )


def _aggregate_monthly_metrics(metrics: DataFrame) -> DataFrame:
    sums = (
        zero_if_null(F.sum(name)).alias(name)
        for name in (*_PUBLISHED_METRICS, "priced")
    )
    return metrics.groupBy(_MONTHLY_KEYS).agg(*sums, F.max("largest").alias("largest"))


def _build_summary(totals: DataFrame, currency_sign: str) -> Report:
    summary = totals.agg(
        zero_if_null(F.sum("orders")).alias("total_orders"),
        zero_if_null(F.sum("loaded_orders")).alias("loaded_orders"),
        format_currency(zero_if_null(F.sum("revenue")), currency_sign).alias(
            "total_revenue"
        ),
        format_currency(
            F.try_divide(F.sum("revenue"), F.sum("priced")), currency_sign
        ).alias("average_order"),
        format_currency(F.max("largest"), currency_sign).alias("largest_order"),
    )
    return summary.first().asDict()


def order_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered order files into the order table and return the monthly metrics."""
    output = new_scratch_path(spark, "deliver-orders")
    run(spark, ORDER_JSON_LINES.path(data_dir), SALES_ORDERS.path(data_dir), output)
    return Store(spark, output).read("monthly")
