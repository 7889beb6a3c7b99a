"""Exact-size stratified sampling that is independent of input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import row_hash
from tallywash.operators.duplicates import number_duplicates
from tallywash.operators.joins import null_safe_join, measure
from tallywash.operators.ordering import with_running_totals
from tallywash.sources.scratch import checkpoint


def stratified_sample(
    df: DataFrame, key: str, one_in: int, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample ceil(n / `one_in`) of each stratum's n rows, adding `weight` (n / sample size).

    Every row, including each duplicate, is hashed from its content, copy number and the seed, and
    the lowest hashes are selected. Only hashes below the expected cutoff plus about `margin`
    standard deviations are sorted. If a stratum has too few candidates, sampling is retried with a
    wider margin, so `margin` never affects the result.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1 and margin above 0")
    strata = measure(
        df.groupBy(key)
        .agg(F.count("*").alias("_size"))
        .withColumn("_quota", F.ceil(F.col("_size") / one_in))
    )
    target_size = strata.rows.agg(F.sum("_quota")).first()[0] or 0
    sample_hash = F.xxhash64(F.lit(seed), row_hash(df.columns), "copy")
    hashed_df = null_safe_join(number_duplicates(df), strata.lookup, [key]).withColumn(
        "_ticket", sample_hash
    )
    scaled_hash = F.col("_ticket") / 2.0**64 + 0.5
    quota = F.col("_quota")

    while True:
        candidates_df = hashed_df.filter(
            scaled_hash * F.col("_size") <= quota + margin * (F.sqrt(quota) + margin)
        )
        ranked_df = with_running_totals(
            checkpoint(candidates_df), [key], ["_ticket"], {"_tickets": F.lit(1)}
        )
        sample_df = ranked_df.filter(F.col("_tickets_before") < quota)
        if sample_df.count() == target_size:
            return sample_df.select(
                *df.columns, (F.col("_size") / quota).alias("weight")
            )
        margin *= 4
