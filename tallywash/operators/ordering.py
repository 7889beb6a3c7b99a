"""Ranks and running totals for groups of any size.

A window sorts each group in a single task. These operators instead split the data into range
partitions of similar size, process each separately, and exchange only one subtotal per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName
from tallywash.functions.numbers import zero_if_null
from tallywash.operators.joins import join_lookup
from tallywash.sources.scratch import checkpoint

RANGE_COLUMN = "_range"


def with_range_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `RANGE_COLUMN`, an ID that splits large keys and is non-decreasing in `order_by` per key.

    Ranges are balanced only if few rows tie on `order_by`. Spark resamples the range boundaries on
    every action, so the checkpoint is required for all consumers to see the same ranges.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned_df.withColumn(RANGE_COLUMN, F.spark_partition_id()))


def repartition_by_range_id(
    ranged_df: DataFrame, added: DataFrame | None = None
) -> DataFrame:
    """Put each range, with any `added` rows, in its own partition for a window by `RANGE_COLUMN`.

    The window alone would hash-partition the ranges, giving some tasks several and others none.
    """
    df = (
        ranged_df
        if added is None
        else ranged_df.unionByName(added, allowMissingColumns=True)
    )
    return df.repartitionById(max(ranged_df.rdd.getNumPartitions(), 1), RANGE_COLUMN)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add `<name>_before` and `<name>_total` for each named amount, which must not be null.

    `<name>_before` sums the key's preceding rows in `order_by`; `<name>_total` sums all its rows.
    """
    addends = {f"_{name}_addend": amount for name, amount in amounts.items()}
    ranged_df = with_range_id(df, keys, order_by).withColumns(
        addends | {"_is_row": F.lit(True)}
    )
    key_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    preceding_ranges = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy("_is_row", *order_by)
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)

    # Prepend an offset row to each range that holds the sum of all preceding ranges.
    offset_cols = [F.lit(False).alias("_is_row")]
    result_cols = []
    for name, addend in zip(amounts, addends, strict=True):
        offset_cols.append(
            zero_if_null(F.sum(F.sum(addend)).over(preceding_ranges)).alias(addend)
        )
        offset_cols.append(
            F.sum(F.sum(addend)).over(all_ranges).alias(f"_{name}_total")
        )
        result_cols.append(F.sum(addend).over(preceding_rows).alias(f"{name}_before"))
        result_cols.append(
            F.first(f"_{name}_total").over(preceding_rows).alias(f"{name}_total")
        )
    return (
        repartition_by_range_id(
            ranged_df, added=ranged_df.groupBy(*keys, RANGE_COLUMN).agg(*offset_cols)
        )
        .select(*df.columns, *result_cols, "_is_row")
        .filter("_is_row")
        .drop("_is_row")
    )


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank`: 1 plus the number of the key's rows with a higher value. Reads `df` twice.

    Only distinct values are sorted, so ties add no sorting cost.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    ranks_df = with_running_totals(
        counts_df, keys, [F.desc(value_col)], {"_rows": F.col("_tied")}
    ).select(*keys, value_col, (F.col("_rows_before") + 1).cast("int").alias("rank"))
    return join_lookup(df, ranks_df, [*keys, value_col])


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `position` column.

    Spark pushes a small limit down to each input task, so at most `n` rows per key and task
    reach the window.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def max_rows_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with the maximum value per key, including ties. Null is the lowest value.

    Equivalent to filtering on `rank() = 1`, but avoids sorting and moving tied rows to one task.
    """
    max_df = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return join_lookup(df, max_df, [*keys, value_col], "left_semi")
