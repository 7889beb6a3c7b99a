"""Sort vectors along each Hilbert curve, split them into pages and plan each query's search windows.

Only keys are sorted, never the vectors themselves. A page is described by its minimum and maximum
key and the shards that contain its rows. Page boundaries are chosen by hash, so they are
deterministic and independent of Spark's range partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywash.operators.joins import join_lookup, null_safe_join
from tallywash.sources.scratch import materialize

# Average number of rows per page.
PAGE_ROWS = 16

# Wide windows are built from runs of consecutive pages, about this many on each side of the query.
_RUNS_PER_SIDE = 2

_PAGE_PARTS_SCHEMA = (
    "curve int, page bigint, mark bigint, asks boolean, "
    "opened bigint, low bigint, high bigint, shards array<int>"
)


def paginate(points: DataFrame) -> DataFrame:
    """Return page parts: `curve`, `page`, `mark`, `asks`, key bounds `low` and `high`, and `shards`.

    Points have an `id`, `keys` and a `shard`. Queries have a null shard, are flagged by `asks` and
    do not affect page boundaries. A point with a `mark` gets its own part, so that its page can be
    looked up.
    """
    is_boundary = F.pmod(F.xxhash64("id", "curve"), F.lit(PAGE_ROWS)) == 0
    starts_page = (is_boundary & F.isnotnull("shard")).cast("int").alias("opens")
    entries = points.select("*", F.posexplode("keys").alias("curve", "key")).select(
        "curve", "key", starts_page, "shard", "mark"
    )
    parts = materialize(
        entries.repartitionByRange(*entries.columns)
        .sortWithinPartitions(*entries.columns)
        .withColumn("asks", F.isnull("shard"))
        .mapInArrow(_paginate_partition, _PAGE_PARTS_SCHEMA)
        .withColumn("range", F.spark_partition_id())
    )
    last_page = F.sum(F.sum("opened")).over(
        Window.partitionBy("curve").orderBy("range")
    )
    offsets = parts.groupBy("curve", "range").agg(
        (last_page - F.max("page")).alias("offset")
    )
    with_offsets = join_lookup(parts, offsets, ["curve", "range"], "inner")
    return with_offsets.withColumn("page", F.expr("page + offset")).drop(
        "range", "opened", "offset"
    )


def estimate_search_radius(pages: DataFrame, pairs: DataFrame, recall: float) -> int:
    """Return the radius in pages that covers a fraction `recall` of `pairs` on their best curve.

    Each pair has a `query_id` and a `vec_id`, both matched against `mark`. The pairs are broadcast,
    so their number must be bounded.
    """
    pair_cols = "query_id", "vec_id"
    endpoints = pairs.select(
        *pair_cols, F.stack(F.lit(2), "query_id", F.lit(True), "vec_id", F.lit(False))
    )
    min_gaps = (
        pages.filter(F.isnotnull("mark"))
        .join(F.broadcast(endpoints.toDF(*pair_cols, "mark", "asks")), ["mark", "asks"])
        .groupBy(*pair_cols, "curve")
        .agg((F.max("page") - F.min("page")).alias("gap"))
        .groupBy(*pair_cols)
        .agg(F.min("gap").alias("gap"))
    )
    return min_gaps.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0


def plan_shard_searches(pages: DataFrame, reach: int, least_rows: int) -> DataFrame:
    """Return one row per query `id` and `shard` to search, with the `windows` to scan in that shard.

    A window is a key range from `low` to `high` on a `curve`. It covers at least `reach` pages on
    each side of the query and, on the first curve, at least `least_rows` rows if that many exist.
    """
    pages_per_run = max(reach // _RUNS_PER_SIDE, 1)

    def page_to_run(page: Column) -> Column:
        return F.floor(page / pages_per_run)

    radius = F.when(F.col("curve") == 0, max(reach, least_rows)).otherwise(reach)
    run_ids = F.sequence(
        page_to_run(F.col("page") - radius), page_to_run(F.col("page") + radius)
    )
    query_runs = pages.filter("asks").select(
        F.col("mark").alias("id"), "curve", F.explode(run_ids).alias("run")
    )
    runs = _merge_key_ranges(
        pages.filter("NOT asks").withColumn("run", page_to_run(F.col("page"))), "run"
    )
    # Each query has few runs, all from different tasks, so shuffle once for both aggregations.
    return (
        _merge_key_ranges(
            null_safe_join(query_runs, runs, ["curve", "run"], "inner").repartition(
                "id"
            ),
            "id",
        )
        .select("id", F.explode("shards").alias("shard"), "curve", "low", "high")
        .groupBy("id", "shard")
        .agg(F.collect_list(F.struct("curve", "low", "high")).alias("windows"))
    )


def _merge_key_ranges(parts: DataFrame, group_col: str) -> DataFrame:
    return parts.groupBy("curve", group_col).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.array_distinct(F.flatten(F.collect_set("shards"))).alias("shards"),
    )


def _paginate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the page parts of one sorted partition, with partition-local page numbers."""
    group_cols = ["curve", "page", "mark", "asks"]
    aggregations = [
        ("opens", "sum"),
        ("key", "min"),
        ("key", "max"),
        ("shard", "distinct"),
    ]
    last_page = 0
    for batch in batches:
        pages = last_page + np.cumsum(batch["opens"].to_numpy(), dtype=np.int64)
        last_page = pages.max(initial=last_page)
        entries = pa.table(batch).append_column("page", pa.array(pages))
        parts = entries.group_by(group_cols, use_threads=False).aggregate(aggregations)
        yield from parts.select(
            [*group_cols, *map("_".join, aggregations)]
        ).to_batches()
