"""Merge conflicting versions of a record by per-column majority vote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import null_safe_join, measure


def commonest(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def merge_by_majority_vote(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with the most frequent non-null value of each other column.

    Ties resolve to the largest value. `versions` counts the key's rows and `conflicts` the columns
    in which they disagree. Votes are pre-aggregated per value, so a key may have any number of
    versions. Keys with a single row bypass the vote. Scans `df` three times.
    """
    columns = [name for name in df.columns if name != key]
    duplicate_keys_df = measure(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    ).lookup
    unique_df = null_safe_join(df, duplicate_keys_df, [key], "left_anti").withColumns(
        {"versions": F.lit(1).cast("bigint"), "conflicts": F.lit(0)}
    )

    # Each grouping set counts votes for one column and leaves the other non-key columns null.
    votes_df = (
        null_safe_join(df, duplicate_keys_df, [key], "left_semi")
        .groupingSets([[key, name] for name in columns], key, *columns)
        .agg(
            F.count("*").alias("_votes"), F.grouping(columns[0]).alias("_other_column")
        )
    )
    mode_exprs = (
        F.max(F.when(F.col(name).isNotNull(), F.struct("_votes", name)))[name].alias(
            name
        )
        for name in columns
    )
    merged_df = votes_df.groupBy(key).agg(
        *mode_exprs,
        F.sum(F.when(F.col("_other_column") == 0, F.col("_votes"))).alias("versions"),
        sum((F.count(name) > 1).cast("int") for name in columns).alias("conflicts"),
    )
    return unique_df.unionByName(merged_df)
