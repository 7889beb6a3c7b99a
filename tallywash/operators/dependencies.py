"""Discover exact and approximate functional dependencies between columns."""

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.operators.bloom import build_duplicate_filter, with_might_contain
from tallywash.operators.partitions import compute_task_count
from tallywash.sources.scratch import materialize

# Approximate number of rows whose value pairs are counted at once, before and after the shuffle.
ROWS_PER_BATCH = 400_000

_HASH_BYTES = 16

# Replaces values known to occur only once. Longer than any encoded value, so it cannot collide.
_SINGLETON_SENTINEL = bytes(_HASH_BYTES + 1)


def dependencies(df: DataFrame) -> DataFrame:
    """Return functional dependency statistics for each (`determinant`, `dependent`) column pair.

    `used_rows` counts the rows where both are non-null. Of the `determinant_values`,
    `conflicting_values` map to multiple dependent values. `violating_rows` is the minimum number of
    rows to remove for the dependency to hold, and `strength` is the fraction that would remain.

    Value pairs are counted once for both directions. Low-cardinality pairs are reduced map-side,
    and long values are shuffled as 128-bit hashes. A singleton (a value that occurs once) cannot
    conflict or repeat a pair, so all singletons in a near-unique column are counted together and
    reduced as well. Pairs are partitioned by the value of the higher-cardinality column, so its
    statistics are complete before the second shuffle. Cardinality estimates affect only
    performance; all counts are exact.
    """
    columns = df.columns
    encoded_df = materialize(df.select(*map(_hash_long_values, columns)))
    row_count, non_null_counts, cardinalities = encoded_df.agg(
        F.count("*"),
        F.array(*map(F.count, columns)),
        F.array(*map(F.approx_count_distinct, columns)),
    ).first()
    near_unique_cols = [
        name
        for i, name in enumerate(columns)
        if 2 * cardinalities[i] > non_null_counts[i]
    ]
    cardinality_order = sorted(range(len(columns)), key=lambda i: -cardinalities[i])
    pair_counts_df = (
        _count_value_pairs(
            _collapse_singletons(encoded_df, near_unique_cols), cardinality_order
        )
        .withColumn(
            "home",
            F.when(F.col("a") == _SINGLETON_SENTINEL, F.col("b")).otherwise(F.col("a")),
        )
        .repartition(
            compute_task_count(df.sparkSession, row_count, ROWS_PER_BATCH), "home"
        )
        .groupBy("home", "i", "j", "a", "b")
        .agg(F.sum("count").alias("count"))
    )
    has_singleton = (F.col("a") == _SINGLETON_SENTINEL) | (
        F.col("b") == _SINGLETON_SENTINEL
    )
    is_singleton = F.col("value") == _SINGLETON_SENTINEL
    used_rows = F.sum("count")
    value_stats_df = (
        pair_counts_df.withColumn(
            "agreeing", F.when(has_singleton, 1).otherwise(F.col("count"))
        )
        .selectExpr("stack(2, i, j, a, j, i, b) AS (i, j, value)", "count", "agreeing")
        .groupBy("i", "j", "value")
        .agg(
            used_rows.alias("used"),
            F.when(is_singleton, used_rows).otherwise(1).alias("values"),
            F.when(is_singleton, 0)
            .otherwise(used_rows - F.max("agreeing"))
            .alias("violating"),
        )
    )
    # Add a placeholder row per column pair, so pairs that are never both non-null still appear.
    all_pairs_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(map(list, permutations(range(len(columns)), 2))))).alias(
            "pair"
        )
    )
    placeholders_df = all_pairs_df.selectExpr("pair[0] AS i", "pair[1] AS j")
    determinant, dependent = (F.lit(columns)[F.col(index_col)] for index_col in "ij")
    return (
        value_stats_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(determinant.alias("determinant"), dependent.alias("dependent"))
        .agg(
            zero_if_null(F.sum("used")).alias("used_rows"),
            zero_if_null(F.sum("values")).alias("determinant_values"),
            F.count_if(F.col("violating") > 0).alias("conflicting_values"),
            zero_if_null(F.sum("violating")).alias("violating_rows"),
        )
        .withColumn(
            "strength", F.expr("try_divide(used_rows - violating_rows, used_rows)")
        )
    )


def _count_value_pairs(df: DataFrame, column_order: Sequence[int]) -> DataFrame:
    """Count, per batch of rows, how often value `a` in column `i` occurs with `b` in column `j`.

    `j` comes after `i` in `column_order`. Each batch's output is sorted by `a` to compress well.
    """

    def count_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        encoded = [
            column.combine_chunks().dictionary_encode() for column in table.columns
        ]
        codes = [
            column.indices.fill_null(-1).to_numpy().astype(np.int64)
            for column in encoded
        ]
        for position, i in enumerate(column_order[:-1]):
            pair_tables, a_codes = [], []
            for j in column_order[position + 1 :]:
                packed_pairs = (codes[i] << 32 | codes[j])[
                    (codes[i] >= 0) & (codes[j] >= 0)
                ]
                unique_pairs, counts = np.unique(packed_pairs, return_counts=True)
                a, b = np.divmod(unique_pairs, 1 << 32)
                indices = (
                    np.full(len(unique_pairs), index, np.int32) for index in (i, j)
                )
                values = encoded[i].dictionary.take(a), encoded[j].dictionary.take(b)
                pair_tables.append(
                    pa.table([*indices, *values, counts], ["i", "j", "a", "b", "count"])
                )
                a_codes.append(a)
            sort_order = np.concatenate(a_codes).argsort(stable=True)
            yield from pa.concat_tables(pair_tables).take(sort_order).to_batches(10_000)

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_BATCH:
                yield from count_pairs(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from count_pairs(pa.Table.from_batches(buffer))

    return df.mapInArrow(
        count_partition_pairs, "i int, j int, a binary, b binary, count bigint"
    )


def _collapse_singletons(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values in `columns` that are known to occur only once with `_SINGLETON_SENTINEL`."""
    collapsed_df = df
    for name in columns:
        duplicate_filter = build_duplicate_filter(df, F.xxhash64(name))
        value = F.when(F.col("_repeated") | F.isnull(name), F.col(name)).otherwise(
            F.lit(_SINGLETON_SENTINEL)
        )
        flagged_df = with_might_contain(
            collapsed_df, F.xxhash64(name), duplicate_filter, "_repeated"
        )
        collapsed_df = flagged_df.withColumn(name, value).drop("_repeated")
    return collapsed_df


def _hash_long_values(name: str) -> Column:
    value_bytes = F.col(name).cast("string").cast("binary")
    return (
        F.when(F.length(value_bytes) < _HASH_BYTES, value_bytes)
        .otherwise(F.unhex(F.md5(value_bytes)))
        .alias(name)
    )
