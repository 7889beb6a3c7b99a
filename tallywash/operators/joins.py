"""Joins that decide whether to broadcast a table from its measured size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import pairwise
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallywash.functions.columns import all_of
from tallywash.functions.numbers import zero_if_null
from tallywash.sources.scratch import checkpoint_with_metrics

BROADCAST_SETTING = "spark.tallywash.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# 8 bytes for the field's slot in a row, plus 8 for padding and hash table overhead.
_BYTES_PER_FIELD = 16

# Number of buckets to split the key range into, and maximum number of ranges in a key filter.
_KEY_CELLS, _KEY_RANGES = 4096, 128


@dataclass(frozen=True)
class MeasuredTable:
    """A checkpointed DataFrame with its row count, column sizes and extra metrics (`facts`)."""

    rows: DataFrame
    count: int
    column_bytes: Mapping[str, int]
    facts: Mapping[str, Any]

    def select(self, *columns: str) -> Self:
        """Select a subset of columns, which may be broadcastable even if the full table is not."""
        return replace(self, rows=self.rows.select(*columns))

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the `spark.tallywash.broadcastBytes` threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return sum(self.column_bytes[name] for name in self.rows.columns) <= int(
            threshold
        )

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint, for use as the right side of a join.

        A small table is broadcast to avoid shuffling the left side. Otherwise a sort-merge join
        shuffles both sides, and adaptive query execution (AQE) splits skewed partitions.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")


def measure(rows: DataFrame, **facts: Column) -> MeasuredTable:
    """Checkpoint `rows`, computing its size and the named aggregates in the same pass.

    Spark cannot predict the size of an aggregation's output. By the time AQE knows it, the other
    side of the join has already started to shuffle.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows,
        F.count("*").alias("_rows"),
        *(_size(field).alias(f"_bytes_{field.name}") for field in rows.schema),
        *(aggregate.alias(name) for name, aggregate in facts.items()),
    )
    column_bytes = {name: metrics[f"_bytes_{name}"] for name in rows.columns}
    return MeasuredTable(
        checkpointed_df,
        metrics["_rows"],
        column_bytes,
        {name: metrics[name] for name in facts},
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Downstream operators cannot rely on this join's output partitioning, so AQE is always free to
    split its skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to `rows`, broadcasting it to avoid a shuffle if it is small enough."""
    return null_safe_join(rows, measure(lookup_df).lookup, keys, how)


def key_bounds(key: str) -> dict[str, Column]:
    """Return an integer key's min and max aggregates for `measure`, used by `key_range_filter`."""
    return {f"least_{key}": F.min(key), f"greatest_{key}": F.max(key)}


def key_range_filter(key_table: MeasuredTable, key: str) -> Column:
    """Build a predicate that covers every key in `key_table` with ranges, omitting the widest gaps.

    Unlike a join, the predicate is pushed down to the scan, which skips out-of-range files and pages.
    """
    min_key, max_key = (key_table.facts[name] for name in key_bounds(key))
    if min_key is None:
        return F.lit(False)
    bucket_width = (max_key - min_key) // _KEY_CELLS + 1
    buckets_df = key_table.rows.groupBy(F.expr(f"{key} div {bucket_width}")).agg(
        F.min(key), F.max(key)
    )
    _, lows, highs = zip(*sorted(buckets_df.collect()), strict=True)
    gaps = {bucket: lows[bucket] - highs[bucket - 1] for bucket in range(1, len(lows))}
    splits = [
        bucket
        for bucket in nlargest(_KEY_RANGES - 1, gaps, gaps.get)
        if gaps[bucket] > bucket_width
    ]
    ranges = pairwise([0, *sorted(splits), len(lows)])
    return F.expr(
        " OR ".join(
            f"{key} >= {lows[start]} AND {key} <= {highs[end - 1]}"
            for start, end in ranges
        )
    )


def filter_by_keys(
    rows: DataFrame, key_table: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `key_table`. Keys with measured `key_bounds` also prune the scan."""
    for key in keys:
        if f"least_{key}" in key_table.facts:
            rows = rows.filter(key_range_filter(key_table, key))
    return null_safe_join(rows, key_table.select(*keys).lookup, keys, "left_semi")


def join_skewed_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    heavy_keys: int = 100_000,
) -> DataFrame:
    """Run a skew-aware left `join_lookup`, where the `weight` column holds each key's row count.

    If the lookup table is too large to broadcast, its hot keys (at least 1 / `heavy_keys` of all
    rows each) are still broadcast. Only the long tail is shuffled, but `rows` is read twice.
    """
    table = measure(lookup_df)
    if table.is_small:
        return null_safe_join(rows, table.lookup, keys)
    is_hot_key = F.col(weight) >= table.rows.agg(F.sum(weight) / heavy_keys).scalar()
    hot_table = measure(table.rows.filter(is_hot_key))
    tail_df = null_safe_join(rows, hot_table.select(*keys).lookup, keys, "left_anti")
    return null_safe_join(rows, hot_table.lookup, keys, "inner").union(
        null_safe_join(tail_df, table.lookup, keys)
    )


def _size(field: StructField) -> Column:
    """Return an aggregate expression that estimates a column's size in bytes."""
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        raise TypeError(f"cannot measure the nested column {field.name}")
    size = F.count("*") * _BYTES_PER_FIELD
    if isinstance(field.dataType, StringType | BinaryType):
        size += zero_if_null(F.sum(F.octet_length(field.name)))
    return size
