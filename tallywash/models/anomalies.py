"""Score orders by how anomalous they are for their product, to catch what fixed rules miss.

Price, quantity, region and channel each get a surprisal score: roughly, the negative natural log
of the value's likelihood relative to a typical value. Missing values score zero, since the cleaning
rules handle them. Estimates for products with few orders are shrunk toward the global statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.functions.columns import row_fingerprint
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import fold
from tallywash.operators.grouping import aggregate_at_grains
from tallywash.operators.joins import join_lookup, join_skewed_lookup, null_safe_join
from tallywash.sources.scratch import checkpoint_with_metrics
from tallywash.sources.tables import SALES_ORDERS

NUMERIC_COLUMNS = ("price", "quantity")
CATEGORICAL_COLUMNS = ("region", "channel")
# An order is an anomaly if any field's surprisal exceeds this (about 1 in 3,000).
ANOMALY_THRESHOLD = 8.0

# Weight of the global prior, as a pseudo-count of orders per product.
_PRIOR_ORDERS = 10
# Lower bound on the log-scale spread, so that a product's first small discount is not flagged.
_MIN_SPREAD = 0.05
# Numeric columns are modelled with a heavy-tailed t distribution with these degrees of freedom.
_DEGREES_OF_FREEDOM = 4
# Distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE = 2.563
# Bin width for log values, which limits each product to 2,200 distinct values.
_LOG_STEP = 0.01


def score_orders(orders: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add `<field>_surprise`, their sum `score`, `is_anomaly` and `reason` (the field to check).

    Scans `orders` twice: once to compute baseline statistics and once to score.
    """
    keys = {f"_{name}": _label_key(name) for name in ("product", *CATEGORICAL_COLUMNS)}
    log_bins = {
        f"_{name}": F.rint(_log_magnitude(name) / _LOG_STEP) * _LOG_STEP
        for name in NUMERIC_COLUMNS
    }
    keyed = orders.withColumns(keys)
    label_counts, bin_counts = aggregate_at_grains(
        keyed.withColumns(log_bins),
        [list(keys), ["_product", *log_bins]],
        {"_orders": F.count("*")},
    )
    baselines = null_safe_join(
        _compute_label_surprisal(label_counts),
        _compute_robust_stats(bin_counts),
        ["_product"],
    )
    # A single join key instead of three makes the lookup smaller and the join cheaper.
    join_key = row_fingerprint(keys)
    lookup_df, orders_df = (
        df.withColumn("_cell", join_key).drop(*keys) for df in (baselines, keyed)
    )

    numeric_surprisals = {}
    for name in NUMERIC_COLUMNS:
        z_score = (_log_magnitude(name) - F.col(f"_{name}_middle")) / F.col(
            f"_{name}_spread"
        )
        surprisal = (
            (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_score**2 / _DEGREES_OF_FREEDOM)
        )
        numeric_surprisals[f"{name}_surprise"] = zero_if_null(surprisal)

    surprisals = {
        name: F.col(f"{name}_surprise")
        for name in (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    }
    max_surprisal = F.greatest(*surprisals.values())
    reason = F.coalesce(
        *(F.when(value == max_surprisal, name) for name, value in surprisals.items())
    )
    return (
        join_skewed_lookup(orders_df, lookup_df, ["_cell"], weight="_orders")
        .withColumns(numeric_surprisals)
        .select(
            *orders.columns,
            *surprisals.values(),
            sum(surprisals.values()).alias("score"),
            (max_surprisal > threshold).alias("is_anomaly"),
            F.when(max_surprisal > threshold, reason).alias("reason"),
        )
    )


def _label_key(col_name: str) -> Column:
    """Return a fixed-size hash of the label, ignoring case and padding, or null if it is blank."""
    return F.when(F.trim(col_name) != "", F.unhex(F.md5(fold(col_name))))


def _log_magnitude(col_name: str) -> Column:
    """Return log1p of the absolute value, so returns score like purchases of the same size."""
    return F.log1p(F.abs(F.col(col_name).cast("double")))


def _compute_robust_stats(counts: DataFrame) -> DataFrame:
    """Compute each product's median and outlier-robust spread for every numeric column."""
    # With ten orders or fewer the outer deciles are the extremes, so ignore the product's spread.
    agg_exprs = [F.greatest(F.sum("_orders") - 10, F.lit(0)).alias("_trust")]
    for name in NUMERIC_COLUMNS:
        deciles = F.percentile(f"_{name}", [0.1, 0.5, 0.9], F.col("_orders"))
        agg_exprs.append(deciles[1].alias(f"_{name}_middle"))
        agg_exprs.append(
            ((deciles[2] - deciles[0]) / _INTERDECILE_RANGE).alias(f"_{name}_spread")
        )

    weight = F.col("_trust")
    product_stats, global_spreads = checkpoint_with_metrics(
        counts.groupBy("_product").agg(*agg_exprs),
        *(
            F.try_divide(F.sum(weight * F.col(spread_col)), F.sum(weight)).alias(
                spread_col
            )
            for spread_col in (f"_{name}_spread" for name in NUMERIC_COLUMNS)
        ),
    )

    def shrink_spread(spread_col: str, global_spread: float | None) -> Column:
        observed = F.col(spread_col)
        prior = F.coalesce(F.lit(global_spread), spread_col)
        mean = (weight * observed + _PRIOR_ORDERS * prior) / (weight + _PRIOR_ORDERS)
        return F.greatest(mean, F.lit(_MIN_SPREAD))

    spreads = {
        name: shrink_spread(name, value) for name, value in global_spreads.items()
    }
    return product_stats.withColumns(spreads).drop("_trust")


def _compute_label_surprisal(counts: DataFrame) -> DataFrame:
    """Compute each label's surprisal given the product, per observed (product, region, channel).

    The windows run over a product's label combinations rather than its individual orders.
    """
    total_orders = counts.agg(F.sum("_orders")).scalar()
    product_orders = F.sum("_orders").over(Window.partitionBy("_product"))
    joined, surprisals = counts, []
    for name in CATEGORICAL_COLUMNS:
        label_col = f"_{name}"
        total_col = f"_orders_of_{name}"
        label_totals = counts.groupBy(label_col).agg(F.sum("_orders").alias(total_col))
        joined = join_lookup(joined, label_totals, [label_col])
        joint_count = F.sum("_orders").over(Window.partitionBy("_product", label_col))
        pseudo_count = _PRIOR_ORDERS * F.col(total_col) / total_orders
        # Leave the order out of the counts so that it does not inflate its own probability.
        probability = (joint_count - 1 + pseudo_count) / (
            product_orders - 1 + _PRIOR_ORDERS
        )
        surprisal = F.when(
            F.col(label_col).isNotNull(), F.log(1 / probability)
        ).otherwise(0.0)
        surprisals.append(surprisal.alias(f"{name}_surprise"))
    return joined.select(*counts.columns, *surprisals)


def learned_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its anomaly score and, if it is flagged, the reason."""
    return score_orders(SALES_ORDERS.load(spark, data_dir))
