"""The order cleaning pipeline and reports on its revenue impact."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.functions.columns import all_null, all_of
from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import fold, normalize_text_columns
from tallywash.operators.duplicates import count_row_occurrences
from tallywash.operators.impute import fill_nulls
from tallywash.operators.joins import join_lookup
from tallywash.operators.rules import (
    Rules,
    is_violated,
    filter_valid,
    rejected,
    rules_from_sql,
)
from tallywash.plans.sales.orders import load_sales, order_revenue
from tallywash.sources.scratch import checkpoint_with_metrics, materialize_with_metrics
from tallywash.sources.tables import ORDER_FIELDS, SALES_ORDERS

DEFAULT_LABEL = "Unknown"


@dataclass(frozen=True)
class CleanedOrders:
    """Valid orders, rejected orders with their raw values, and row counts for reconciliation."""

    valid: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def order_validation_rules() -> Rules:
    """Build validation rules for orders with parsed dates. Negative quantities are returns."""
    return {
        "missing_id": F.col("order_id").isNotNull(),
        "bad_price": F.col("price") >= 0,
        "bad_quantity": F.col("quantity") != 0,
        "bad_date": F.col("order_date").isNotNull(),
    }


def normalize_orders(
    orders: DataFrame, default_label: str = DEFAULT_LABEL, repair_dates: bool = False
) -> DataFrame:
    """Normalize labels, fill null labels other than `product`, and parse the order date."""
    parse_date = lenient_date if repair_dates else iso_date
    return (
        orders.withColumns(
            normalize_text_columns("category", "product", "region", "channel")
        )
        .fillna(default_label, ["category", "region", "channel"])
        .withColumn("order_date", parse_date("order_date"))
    )


def mean_product_prices(normalized_orders: DataFrame) -> DataFrame:
    """Compute each product's mean positive price, rounded half-even, as `usual_price`."""
    return (
        normalized_orders.filter((F.col("price") > 0) & F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.bround(F.sum("price") / F.count("*")).cast("int").alias("usual_price"))
    )


def clean_orders(
    orders: DataFrame,
    default_label: str = DEFAULT_LABEL,
    repair_dates: bool = False,
    require: str | None = None,
) -> CleanedOrders:
    """Deduplicate, normalize, impute missing prices with the product mean, and validate.

    Most orders are already valid. Only invalid rows are joined with the mean prices, which
    avoids shuffling the full table.
    """
    has_product = F.col("product").isNotNull()
    rules = {
        "missing_product": has_product,
        **order_validation_rules(),
        **rules_from_sql(require),
    }
    is_invalid = is_violated(all_of(rules.values()))
    deduplicated = count_row_occurrences(orders).withColumns(
        {"delivered": F.struct(*ORDER_FIELDS), "is_empty": all_null(ORDER_FIELDS)}
    )
    raw_if_invalid = F.when(is_invalid, F.col("delivered"))
    normalized, counts = materialize_with_metrics(
        normalize_orders(deduplicated, default_label, repair_dates).withColumn(
            "delivered", raw_if_invalid
        ),
        zero_if_null(F.sum("copies")).alias("original_rows"),
        zero_if_null(F.sum(F.col("copies") - 1)).alias("duplicates_removed"),
        F.count_if("is_empty").alias("all_null_removed"),
    )

    invalid = join_lookup(
        normalized.filter(is_invalid & ~F.col("is_empty")),
        mean_product_prices(normalized),
        ["product"],
    )
    imputed, invalid_counts = checkpoint_with_metrics(
        fill_nulls(invalid, {"price": F.col("usual_price")}).drop("usual_price"),
        F.count_if(is_invalid).alias("invalid_removed"),
    )
    counts |= invalid_counts
    removed_count = (
        counts["duplicates_removed"]
        + counts["all_null_removed"]
        + counts["invalid_removed"]
    )
    counts["final_rows"] = counts["original_rows"] - removed_count

    already_valid = filter_valid(normalized, rules).withColumn(
        "price_filled", F.lit(False)
    )
    valid = already_valid.unionByName(filter_valid(imputed, rules))
    return CleanedOrders(
        valid=valid.select(
            *ORDER_FIELDS, order_revenue().alias("revenue"), "price_filled"
        ),
        rejected=rejected(imputed, rules).select("delivered.*", "reasons"),
        counts=counts,
    )


def cleaning_impact(orders: DataFrame) -> DataFrame:
    """Break down each category's raw row count and revenue into duplicate, invalid and kept."""
    invalid_flag = is_violated(all_of(order_validation_rules().values())).cast("int")
    # Number of input rows that each deduplicated row contributes to each class.
    row_weights = {
        "raw": F.col("copies"),
        "duplicate": F.col("copies") - 1,
        "invalid": invalid_flag,
        "kept": 1 - invalid_flag,
    }
    return (
        count_row_occurrences(orders)
        .withColumn("order_date", iso_date("order_date"))
        .groupBy(fold("category").alias("category"))
        .agg(
            *(
                F.sum(weight).alias(f"{name}_rows")
                for name, weight in row_weights.items()
            ),
            *(
                zero_if_null(F.sum(weight * order_revenue())).alias(f"{name}_revenue")
                for name, weight in row_weights.items()
            ),
        )
    )


def fill_last_price(sales: DataFrame) -> DataFrame:
    """Return null-price orders, forward-filled with the product's last positive daily max price.

    Orders are aggregated to one row per product and day before the forward fill. Only days with
    missing prices are joined back.
    """
    orders = sales.withColumns(normalize_text_columns("product"))
    daily_prices = (
        orders.dropna(subset=["product", "order_date"])
        .groupBy("product", "order_date")
        .agg(
            F.max("price").alias("top_price"),
            F.bool_or(F.isnull("price")).alias("has_gap"),
        )
    )
    product_window = Window.partitionBy("product").orderBy("order_date")
    forward_fill_columns = (
        F.last(F.when(F.col("top_price") > 0, F.col(source)), ignorenulls=True)
        .over(product_window)
        .alias(name)
        for name, source in {
            "price_date": "order_date",
            "filled_price": "top_price",
        }.items()
    )
    price_lookup = daily_prices.select(
        "product", "order_date", "has_gap", *forward_fill_columns
    ).filter("has_gap")
    unpriced_orders = orders.filter(F.isnull("price")).select(
        "order_id", "product", "order_date", "quantity"
    )
    return join_lookup(
        unpriced_orders, price_lookup.drop("has_gap"), ["product", "order_date"]
    ).withColumn("revenue", F.col("filled_price").cast("bigint") * F.col("quantity"))


def sales_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each category's revenue before and after cleaning."""
    return cleaning_impact(SALES_ORDERS.load(spark, data_dir))


def sales_fill_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for orders with a missing price, using the last known price."""
    return fill_last_price(load_sales(spark, data_dir))
