"""Sigma clipping: compute a mean after iteratively removing outliers until convergence."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import (
    MeasuredTable,
    join_lookup,
    null_safe_join,
    measure,
)
from tallywash.sources.scratch import release_materialized, materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-11
# A variance below this fraction of the mean square has lost too much precision to cancellation.
_PRECISION_THRESHOLD = 1e-3


def clipped_means(
    df: DataFrame, key: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return `kept`, `removed`, `rounds` (those that removed values) and `clipped_mean` per key.

    Each round removes values more than `num_stddevs` population standard deviations from the mean.
    The remaining values always form an interval, so two bounds per key identify them between
    iterations. `df` is read once; iterations read only the value counts of unconverged keys.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than 1 deviation could remove every value")
    counts_df = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_times"))
    )
    initial_state = {
        "size": F.lit(0),
        "kept": F.lit(0),
        "rounds": F.lit(0),
        "mean": F.lit(0.0),
    }
    bounds_df = counts_df.groupBy(key).agg(
        F.min("_value").alias("low"), F.max("_value").alias("high")
    )
    state = _run_clipping_iteration(
        join_lookup(counts_df, bounds_df, [key]).withColumns(initial_state),
        key,
        num_stddevs,
    )
    iteration_dfs = [state.rows]
    while state.facts["open_keys"]:
        remaining_df = null_safe_join(
            counts_df, state.lookup.filter(~F.col("settled")), [key], "inner"
        ).filter(F.col("_value").between(F.col("low"), F.col("high")))
        state = _run_clipping_iteration(remaining_df, key, num_stddevs)
        iteration_dfs.append(state.rows)
    release_materialized(counts_df)

    converged_df = reduce(DataFrame.unionByName, iteration_dfs).filter("settled")
    removed = (F.col("size") - F.col("kept")).alias("removed")
    return converged_df.select(
        key, "kept", removed, "rounds", F.col("mean").alias("clipped_mean")
    )


def _run_clipping_iteration(
    remaining_df: DataFrame, key: str, num_stddevs: float
) -> MeasuredTable:
    """Compute each key's next state from its remaining value counts joined with its previous state.

    Squared deviations are centered on the previous mean. If that is far from the new mean, as after
    an extreme outlier, the variance is imprecise: the iteration then removes nothing and the next
    one uses the new mean. To avoid overflow in the sums, values are scaled by a power of two near
    the key's largest absolute value.
    """
    max_abs = F.greatest(F.abs("low"), F.abs("high"), F.lit(1e-300))
    scale = F.col("unit")
    value = F.col("_value") / scale
    mean = F.col("mean") / scale
    frequency = F.col("_times")
    scaled_df = remaining_df.withColumn(
        "unit", F.pow(2.0, F.floor(F.log2(max_abs)) - 1)
    )
    moments_df = scaled_df.groupBy(key, scale).agg(
        F.max("size").alias("size"),
        F.max("rounds").alias("rounds"),
        F.max("kept").alias("last_kept"),
        F.sum(frequency).alias("kept"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
        (F.sum(frequency * value) / F.sum(frequency) * scale).alias("new_mean"),
        (F.sum(frequency * (value - mean)) / F.sum(frequency)).alias("shift"),
        (F.sum(frequency * (value - mean) ** 2) / F.sum(frequency)).alias("squares"),
    )
    kept_count = F.col("kept")
    min_value = F.col("least")
    max_value = F.col("greatest")
    variance = F.col("squares") - F.col("shift") ** 2
    is_precise = (variance > _PRECISION_THRESHOLD * F.col("squares")) | (
        kept_count == F.col("last_kept")
    )
    max_deviation = F.when(
        is_precise & (min_value < max_value) & (variance > 0) & ~F.isnan(variance),
        num_stddevs * _TOLERANCE_FACTOR * F.sqrt(variance) * scale,
    )
    low = F.greatest(min_value, F.col("new_mean") - max_deviation)
    high = F.least(max_value, F.col("new_mean") + max_deviation)
    state_df = moments_df.select(
        key,
        F.greatest("size", kept_count).alias("size"),
        kept_count,
        (F.col("rounds") + (kept_count < F.col("last_kept")).cast("int")).alias(
            "rounds"
        ),
        F.col("new_mean").alias("mean"),
        low.alias("low"),
        high.alias("high"),
        (
            (min_value == max_value)
            | (is_precise & (low == min_value) & (high == max_value))
        ).alias("settled"),
    )
    return measure(state_df, open_keys=F.count_if(~F.col("settled")))
