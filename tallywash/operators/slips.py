"""Detect scale errors, such as cents entered as whole units or monthly pay as annual pay."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import join_lookup
from tallywash.operators.quantiles import compute_percentiles
from tallywash.sources.scratch import checkpoint


def find_scale_errors(
    df: DataFrame,
    key: str,
    value_col: str,
    factors: Mapping[str, float],
    tolerance: float = 2.0,
) -> DataFrame:
    """Return rows whose value falls in their key's expected range when divided by one of `factors`.

    Adds `usual_<value_col>` (the key's lower median), `group_rows` (the number of values used for
    the median), `slip` (the name of the first matching factor) and `repaired_<value_col>`. The
    expected range is within a factor of `tolerance` of the median. Every non-null key is checked,
    using only its positive values.

    Detection runs on distinct value counts, and only the flagged values are joined back. Scans
    `df` twice.
    """
    if tolerance < 1 or any(
        tolerance**-2 <= factor <= tolerance**2 for factor in factors.values()
    ):
        raise ValueError(
            "every factor must set a value apart from those within the tolerance"
        )
    value = F.col(value_col)
    median = F.col(f"usual_{value_col}")
    counts_df = checkpoint(
        df.filter(F.col(key).isNotNull() & (value > 0))
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    medians_df = compute_percentiles(
        counts_df, [key], value_col, {f"usual_{value_col}": 50}, weight="_rows"
    )

    def build_repair(name: str, factor: float) -> Column:
        in_range = (value / factor).between(median / tolerance, median * tolerance)
        repaired = (value / factor).alias(f"repaired_{value_col}")
        return F.when(in_range, F.struct(F.lit(name).alias("slip"), repaired))

    scale_errors_df = (
        join_lookup(counts_df, medians_df, [key], "inner")
        .withColumn(
            "_repair", F.coalesce(*map(build_repair, factors, factors.values()))
        )
        .filter(F.col("_repair").isNotNull())
        .select(key, value_col, median, F.col("count").alias("group_rows"), "_repair.*")
    )
    return join_lookup(df, scale_errors_df, [key, value_col], "inner")
