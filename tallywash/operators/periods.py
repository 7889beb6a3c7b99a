"""Build validity periods (SCD Type 2) from a log of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywash.operators.ordering import (
    RANGE_COLUMN,
    with_range_id,
    repartition_by_range_id,
)


def build_validity_periods(
    log_df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive identical states into one validity period.

    Returns the key, `valid_from`, `valid_to` (null for the current period) and the state columns.
    `log_df` must have at most one row per key and time. Long histories are range-partitioned: runs
    are found within each range, and only its first and last run are compared across ranges.
    """
    entries_df = log_df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*state_cols).alias("state")
    )
    range_window = Window.partitionBy(key, RANGE_COLUMN).orderBy("valid_from")
    runs_df = (
        repartition_by_range_id(with_range_id(entries_df, [key], ["valid_from"]))
        .withColumn("previous", F.lag("state").over(range_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(range_window))
    )
    is_boundary = F.isnull("previous") | F.isnull("valid_to")
    columns = [key, "valid_from", "valid_to", "state.*"]
    interior_df = runs_df.filter(~is_boundary).select(*columns)
    return interior_df.unionByName(
        _merge_boundary_runs(runs_df.filter(is_boundary), key).select(*columns)
    )


def _merge_boundary_runs(boundary_df: DataFrame, key: str) -> DataFrame:
    """Close each range's last run where the next range begins, merging runs with the same state."""
    key_window = Window.partitionBy(key).orderBy("valid_from")
    is_continuation = F.isnull("previous") & F.col("state").eqNullSafe(
        F.lag("state").over(key_window)
    )
    run_end = F.coalesce("valid_to", F.lead("valid_from").over(key_window))
    return (
        boundary_df.withColumns(
            {"opens": (~is_continuation).cast("int"), "ends": run_end}
        )
        .withColumn("period", F.sum("opens").over(key_window))
        .groupBy(key, "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("ends", "valid_from").alias("valid_to"),
        )
    )
