"""Aggregate a table at multiple grains in a single pass using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.sources.scratch import materialize


def aggregate_at_grains(
    df: DataFrame, grains: Sequence[Sequence[str]], aggregates: Mapping[str, Column]
) -> list[DataFrame]:
    """Return the named aggregates per grouping set, materialized in separate partitions for reuse."""
    columns = list(dict.fromkeys(name for grain in grains for name in grain))
    aggregated_df = df.groupingSets([list(grain) for grain in grains], *columns).agg(
        F.grouping_id().alias("_grain"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    materialized_df = materialize(aggregated_df, partition_by=["_grain"])

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    return [
        materialized_df.filter(F.col("_grain") == grouping_id(grain)).select(
            *grain, *aggregates
        )
        for grain in grains
    ]
