"""Exact percentiles and medians.

Spark's exact `percentile` and `median` hold all distinct values of a group in one task's memory.
This module counts values first and derives their ranks from distributed running totals. Nulls are
ignored, and keys with no non-null values are omitted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.operators.ordering import with_running_totals


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return `count` and each named percentile p per key, as the value at rank ceil(p * count / 100).

    Percentile 0 is the minimum. `weight` names an optional column of frequency weights.
    """
    percentile_exprs = (
        F.min(
            F.when(
                F.col("through") * 100 >= F.col("total") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    cumulative_df = _cumulative_counts(df, keys, value_col, weight)
    return cumulative_df.groupBy(*keys).agg(
        F.max("total").alias("count"), *percentile_exprs
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` per key, averaging the two middle values when the count is even."""
    lower = F.min(F.when(F.col("through") * 2 >= F.col("total"), F.col(value_col)))
    upper = F.min(F.when(F.col("through") * 2 > F.col("total"), F.col(value_col)))
    return (
        _cumulative_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def _cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each key's distinct values with the inclusive cumulative count (`through`) and `total`."""
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_times"))
    )
    return with_running_totals(
        counts_df, keys, [value_col], {"_times": F.col("_times")}
    ).select(
        *keys,
        value_col,
        (F.col("_times_before") + F.col("_times")).alias("through"),
        F.col("_times_total").alias("total"),
    )
