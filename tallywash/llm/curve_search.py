"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark range-partitions the keys of all vectors on several curves, which gives each query a window of
neighbouring keys on every curve. The windows are merged, and their rows ranked by exact cosine. See
Liao, Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling Curves" (ICDE
2001).

Vectors are not shuffled with their keys. They are sharded along the first curve, so nearby vectors
fall into few shards, and a query is routed only to the shards that have rows in its windows.

The required window width depends on the data: narrow when vectors are clustered, wide when they are
spread evenly over many dimensions. It is therefore calibrated on the exact neighbours of a bounded
sample of queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.curve_pages import (
    estimate_search_radius,
    paginate,
    plan_shard_searches,
)
from tallywash.llm.hilbert import HilbertCurves
from tallywash.llm.samples import sample_by_hash, uniform_hash
from tallywash.llm.vectors import TopKHits, rank_hits, to_scaled_matrix, usable
from tallywash.operators.joins import join_lookup, null_safe_join, measure
from tallywash.operators.ordering import top_n_per_key
from tallywash.sources.scratch import checkpoint, materialize_with_metrics, materialize

# Sample size for estimating shard boundaries: keys per shard, and an approximate overall cap.
_KEYS_PER_SHARD, _MOST_KEYS = 64, 1 << 20

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class CurveSettings:
    """Configuration for the Hilbert curve index.

    Axis scaling is fitted on at most `fit_rows` candidates. Windows are sized to achieve the target
    `recall` on at most `probes` sampled queries, and span at least `least_reach` pages on each
    side. There are at least `least_shards` shards, and a task processes up to roughly `shard_rows`
    candidates and the same number of queries.
    """

    curves: int = 32
    recall: float = 0.96
    probes: int = 256
    fit_rows: int = 4096
    least_reach: int = 1
    least_shards: int = 8
    shard_rows: int = 16384
    seed: int = 0


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding`, and `score` is the exact cosine similarity. A query
    never matches its own id, ties go to the smaller id, and if there are fewer than k candidates
    all are returned. Shorter vectors are zero-padded. Zero vectors and rows that are not `usable`
    are excluded. Results are deterministic.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_queries = checkpoint(usable(queries, is_nonzero))
    # Identical vectors tie, so only their k + 1 lowest ids can appear in any result.
    capped_candidates = _limit_duplicate_vectors(usable(candidates, is_nonzero), k + 1)
    sample = sample_by_hash(capped_candidates, "id", settings.fit_rows).toArrow()
    curves = HilbertCurves.fit(sample["vector"], settings.curves, settings.seed)
    keyed, metrics = materialize_with_metrics(
        _with_hilbert_keys(capped_candidates, curves), F.count("*").alias("rows")
    )
    sharded = keyed.withColumn("shard", _assign_shard(keyed, metrics["rows"], settings))

    query_sample = sample_by_hash(valid_queries, "id", settings.probes).toArrow()
    ground_truth = _find_exact_neighbours(query_sample, keyed.drop("keys"), k)
    neighbour_ids = F.broadcast(
        ground_truth.selectExpr("vec_id AS id", "vec_id AS mark").distinct()
    )
    pages = paginate(
        sharded.join(neighbour_ids, "id", "left").unionByName(
            _with_hilbert_keys(valid_queries, curves).withColumn("mark", F.col("id")),
            allowMissingColumns=True,
        )
    )
    radius = max(
        estimate_search_radius(pages, ground_truth, settings.recall),
        settings.least_reach,
    )
    search_plan = materialize(plan_shard_searches(pages, radius, k + 1))

    def search_shard(table: pa.Table) -> pa.Table:
        return _search_top_k(table, _iter_window_candidates(table, curves), k)

    search_batches = _build_search_batches(
        search_plan, valid_queries, sharded.drop("keys"), settings.shard_rows
    )
    return rank_hits(
        search_batches.groupBy("shard", "turn").applyInArrow(
            search_shard, _HITS_SCHEMA
        ),
        k,
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` lowest ids of each distinct vector, identified by a 128-bit hash."""
    hash_exprs = {
        f"hash_{salt}": F.xxhash64(F.lit(salt), "vector") for salt in range(2)
    }
    hashed = df.withColumns(hash_exprs)
    hash_cols = list(hash_exprs)
    ranked = top_n_per_key(hashed.drop("vector"), hash_cols, [F.col("id")], max_copies)
    cutoffs = ranked.filter(F.col("position") == max_copies).select(
        *hash_cols, F.col("id").alias("last")
    )
    return (
        join_lookup(hashed, cutoffs, hash_cols)
        .filter("last IS NULL OR id <= last")
        .select(*df.columns)
    )


def _with_hilbert_keys(df: DataFrame, curves: HilbertCurves) -> DataFrame:
    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(vectors)
        return pa.ListArray.from_arrays(
            keys.shape[1] * np.arange(len(keys) + 1), keys.ravel()
        )

    return df.withColumn("keys", F.arrow_udf(compute_keys, "array<bigint>")("vector"))


def _assign_shard(keyed: DataFrame, num_rows: int, settings: CurveSettings) -> Column:
    """Assign shards by key range on the first curve, salting hot keys across several shards."""
    num_shards = max(math.ceil(num_rows / settings.shard_rows), settings.least_shards)
    key = F.col("keys")[0]
    sample_size = min(_KEYS_PER_SHARD * num_shards, _MOST_KEYS)
    sample = keyed.filter(uniform_hash("id") * num_rows < sample_size).select(key)
    # Gaps between adjacent sampled keys vary widely, so use every 16th key for more even ranges.
    boundaries = np.sort(sample.toArrow()[0].to_numpy())[15::16]

    def compute_shard_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            boundaries.searchsorted(keys.to_numpy(), side) for side in ("left", "right")
        )
        quantiles = (first + salts.to_numpy() * (last - first + 1)) / (
            len(boundaries) + 1
        )
        return pa.array((quantiles * num_shards).astype(np.int32))

    return F.arrow_udf(compute_shard_ids, "int")(key, uniform_hash("id"))


def _find_exact_neighbours(
    query_sample: pa.Table, candidates: DataFrame, k: int
) -> DataFrame:
    """Find the exact k nearest neighbours of a small query sample in one scan of all candidates."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [
            (query_idx, slice(len(query_sample), None))
            for query_idx in range(len(query_sample))
        ]
        for batch in batches:
            table = pa.concat_tables([query_sample.cast(batch.schema), pa.table(batch)])
            yield from _search_top_k(table, searches, k).to_batches()

    return checkpoint(rank_hits(candidates.mapInArrow(scan_partition, _HITS_SCHEMA), k))


def _build_search_batches(
    plan: DataFrame, queries: DataFrame, candidates: DataFrame, batch_size: int
) -> DataFrame:
    """Split each shard's queries into batches of up to about `batch_size`.

    A batch is keyed by `shard` and `turn`, and the shard's candidates are replicated into each one.
    """
    batch_counts = measure(
        plan.groupBy("shard").agg(F.ceil(F.count("*") / batch_size).alias("turns"))
    )
    query_rows, candidate_rows = (
        null_safe_join(df, batch_counts.lookup, ["shard"], "inner")
        for df in (plan.join(queries, "id"), candidates)
    )
    query_rows = query_rows.withColumn("turn", F.pmod(F.xxhash64("id"), "turns") + 1)
    candidate_rows = candidate_rows.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), "turns"))
    )
    return query_rows.unionByName(candidate_rows, allowMissingColumns=True).drop(
        "turns"
    )


def _iter_window_candidates(
    table: pa.Table, curves: HilbertCurves
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's row index in a shard, with the indices of the candidates in its windows."""
    windows = table["windows"].combine_chunks()
    candidate_indices = np.flatnonzero(windows.is_null())
    keys = curves.keys(table["vector"].take(candidate_indices)).T
    order = keys.argsort(axis=1)
    sorted_indices = candidate_indices[order]

    curve_ids, lows, highs = (field.to_numpy() for field in windows.flatten().flatten())
    starts, ends = np.zeros((2, len(curve_ids)), np.int64)
    for curve, sorted_keys in enumerate(np.take_along_axis(keys, order, axis=1)):
        curve_mask = curve_ids == curve
        starts[curve_mask] = sorted_keys.searchsorted(lows[curve_mask], "left")
        ends[curve_mask] = sorted_keys.searchsorted(highs[curve_mask], "right")

    spans = zip(
        windows.value_parent_indices().to_numpy(), curve_ids, starts, ends, strict=True
    )
    for query_idx, query_spans in groupby(spans, itemgetter(0)):
        in_window = np.zeros(len(table), bool)
        for _, curve, start, end in query_spans:
            in_window[sorted_indices[curve, start:end]] = True
        yield query_idx, np.flatnonzero(in_window)


def _search_top_k(
    table: pa.Table, searches: Iterable[tuple[int, slice | np.ndarray]], k: int
) -> pa.Table:
    """Return the top k by cosine for each (query index, candidate indices) pair in `searches`."""
    ids = table["id"].to_numpy()
    vectors = to_scaled_matrix(table["vector"])
    hits = TopKHits(k, np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    for query_idx, candidate_indices in searches:
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        dot_products = np.einsum(
            "ij,j->i", vectors[candidate_indices], vectors[query_idx]
        )
        hits.add(
            ids[query_idx],
            ids[candidate_indices],
            dot_products / (norms[candidate_indices] * norms[query_idx]),
        )
    return hits.table()
