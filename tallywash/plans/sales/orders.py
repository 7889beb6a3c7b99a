"""Shared transformations from raw orders to the measures used by all sales analyses.

A "sales" DataFrame has dimension columns and the measures below. Each row can be a single order
or an aggregate of orders. An analysis therefore accepts either order-level rows or pre-aggregated
rows at any finer grain, so a job that runs many analyses only needs to scan the orders once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, all_of
from tallywash.functions.dates import iso_date
from tallywash.functions.numbers import zero_if_null, rounded_ratio
from tallywash.functions.text import normalize_text_columns
from tallywash.operators.grouping import aggregate_at_grains
from tallywash.sources.tables import ORDER_FIELDS, SALES_ORDERS, read_published_table

# Sales measures, mapped to the aggregate function used to roll them up.
MEASURES = {
    "rows": F.sum,
    "orders": F.sum,
    "units": F.sum,
    "revenue": F.sum,
    "rows_with_revenue": F.sum,
    "max_revenue": F.max,
}
MONTH_PARTITION_COLUMNS = ("year", "month")
TYPED_COLUMNS = (*ORDER_FIELDS, "revenue", *MONTH_PARTITION_COLUMNS)


def order_revenue() -> Column:
    """Compute price times quantity as a bigint to avoid integer overflow."""
    return F.col("price").cast("bigint") * F.col("quantity")


def to_typed_orders(orders: DataFrame) -> DataFrame:
    """Parse `order_date` (null if unparseable) and add `revenue`, `year` and `month`.

    Orders that are already typed are returned unchanged.
    """
    if _is_typed(orders):
        return orders
    return orders.withColumn("order_date", iso_date("order_date")).withColumns(
        {
            "revenue": order_revenue(),
            "year": F.year("order_date"),
            "month": F.month("order_date"),
        }
    )


def to_sales(orders: DataFrame) -> DataFrame:
    """Add measures to raw or typed orders. `rows` counts all rows; `orders` excludes null IDs."""
    return to_typed_orders(orders).withColumns(
        {
            "rows": F.lit(1),
            "orders": F.col("order_id").isNotNull().cast("int"),
            "units": F.col("quantity"),
            "rows_with_revenue": F.col("revenue").isNotNull().cast("int"),
            "max_revenue": F.col("revenue"),
        }
    )


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read typed orders if `source` is a table partitioned by month, otherwise raw orders.

    The table's `year` and `month` columns are preserved so that filters on them prune partitions.
    """
    published = read_published_table(spark, source)
    if published is not None and _is_typed(published):
        return published.select(*TYPED_COLUMNS)
    return SALES_ORDERS.read(spark, source)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders from the input directory and add the sales measures."""
    return to_sales(SALES_ORDERS.load(spark, data_dir))


def dated(sales: DataFrame) -> DataFrame:
    """Filter to sales with a successfully parsed order date."""
    return sales.filter(F.col("year").isNotNull())


def filter_by_period(
    orders: DataFrame, year: int, month: int | None = None
) -> DataFrame:
    """Return typed orders for a year or month, using filters that push down to the scan."""
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    if _is_typed(orders):
        year_orders = orders.filter(F.col("year") == year)
        return (
            year_orders
            if month is None
            else year_orders.filter(F.col("month") == month)
        )
    date_prefix = f"{year:04d}-" if month is None else f"{year:04d}-{month:02d}-"
    return dated(
        to_typed_orders(orders.filter(F.col("order_date").startswith(date_prefix)))
    )


def with_normalized_labels(sales: DataFrame, *labels: str) -> DataFrame:
    """Drop rows where any given label is null or blank, then normalize label case and padding."""
    return sales.filter(all_of(F.trim(name) != "" for name in labels)).withColumns(
        normalize_text_columns(*labels)
    )


def is_purchase() -> Column:
    """Check whether an order has a positive price and quantity."""
    return (F.col("price") > 0) & (F.col("quantity") > 0)


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-blank product and a positive price and quantity."""
    return with_normalized_labels(orders, "product").filter(is_purchase())


def totals(sales: DataFrame, *dimensions: ColumnOrName) -> DataFrame:
    """Aggregate the sales measures by the given dimensions.

    Spark prunes measures that are unused downstream. Column pruning does not cross a checkpoint,
    so drop unused measures from `sales` before materializing the result.
    """
    aggregates = (
        aggregate.alias(name) for name, aggregate in _measure_aggregates(sales).items()
    )
    return sales.groupBy(*dimensions).agg(*aggregates)


def revenue_by(sales: DataFrame, *dimensions: ColumnOrName) -> DataFrame:
    """Sum `revenue` by the given dimensions, returning 0 for groups with only null revenue."""
    return sales.groupBy(*dimensions).agg(
        zero_if_null(F.sum("revenue")).alias("revenue")
    )


def totals_at_grains(sales: DataFrame, *grains: Sequence[str]) -> list[DataFrame]:
    """Compute `totals` at each grain in a single scan and materialize the results for reuse."""
    return aggregate_at_grains(sales, grains, _measure_aggregates(sales))


def average_order_value() -> Column:
    """Compute mean non-null order revenue from aggregated sales, rounded to two decimal places."""
    return rounded_ratio("revenue", "rows_with_revenue", places=2)


def revenue_sort_order(*tiebreakers: str) -> list[Column]:
    """Build a deterministic sort order: revenue descending, tiebreakers ascending, nulls last."""
    return [
        F.desc_nulls_last("revenue"),
        *(F.asc_nulls_last(name) for name in tiebreakers),
    ]


def _is_typed(orders: DataFrame) -> bool:
    types = dict(orders.dtypes)
    return types.get("order_date") == "date" and types.keys() >= set(TYPED_COLUMNS)


def _measure_aggregates(sales: DataFrame) -> dict[str, Column]:
    return {
        name: agg_func(name)
        for name, agg_func in MEASURES.items()
        if name in sales.columns
    }
