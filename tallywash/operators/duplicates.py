"""Detect and remove duplicate and all-null rows.

Candidate duplicates are found by hash, and only those rows are shuffled and compared in full.
Both steps are hash aggregates, so duplicates are combined map-side and a heavily duplicated row
adds only one row per task to a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import all_null
from tallywash.operators.bloom import build_duplicate_filter, split_by_membership
from tallywash.operators.joins import join_lookup

COPIES_PER_TASK = 100_000


def drop_all_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. NaN is not treated as null."""
    return df.filter(~all_null(df.columns))


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`. Reads `df` three times."""
    row_hash = F.xxhash64(*df.columns)
    candidates_df, unique_df = split_by_membership(
        df, row_hash, build_duplicate_filter(df, row_hash)
    )
    # Grouping normalizes -0.0 to 0.0; adding zero does the same for the ungrouped rows.
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    normalized_floats = {
        name: F.col(name) + F.lit(0).cast(dtype) for name, dtype in float_types.items()
    }
    counts_df = candidates_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return counts_df.union(
        unique_df.withColumns(normalized_floats).select("*", F.lit(1))
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like `distinct`, optimized for large, mostly unique tables that are cheap to scan."""
    return count_row_occurrences(df).select(*df.columns)


def deduplicate_normalized(
    df: DataFrame, normalized_cols: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate rows after replacing the given columns with their normalized values.

    `copies` counts the input rows merged into each row, and `spellings` the distinct ones among them.
    """
    return (
        count_row_occurrences(df)
        .withColumns(dict(normalized_cols))
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("spellings"))
    )


def find_conflicting_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return non-null keys that have multiple distinct rows, with `aggregates` over those rows.

    `versions` counts the distinct rows and `differing` lists the columns in which they differ.
    Duplicate keys are found from the key column alone, and only their rows are compared.
    """
    keyed_df = df.dropna(subset=[key])
    duplicate_keys_df = (
        keyed_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    # Wrap values in a struct so that min and max treat null as the lowest value, not skip it.
    differing_cols = (
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in df.columns
    )
    return (
        join_lookup(keyed_df, duplicate_keys_df, [key], "left_semi")
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing"),
            *aggregates,
        )
        .filter(F.col("versions") > 1)
    )


def number_duplicates(
    df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add `copy`, which numbers identical rows from 1, regardless of input order and partitioning.

    A window would sort all duplicates of a row in one task. Instead, they are counted and
    regenerated, with long sequences split into chunks that are distributed across tasks.
    """
    counts_df = count_row_occurrences(df)
    chunk_starts = F.sequence(F.lit(1), F.col("copies"), F.lit(copies_per_task))
    single_chunk_df = counts_df.filter(F.col("copies") <= copies_per_task).withColumn(
        "_start", F.lit(1)
    )
    multi_chunk_df = (
        counts_df.filter(F.col("copies") > copies_per_task)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_start", *df.columns
        )
    )
    chunk_end = F.least("copies", F.col("_start") + (copies_per_task - 1))
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *df.columns, F.explode(F.sequence("_start", chunk_end)).alias("copy")
    )
