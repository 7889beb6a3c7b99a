"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each dimension is a term, and a vector's quantized component is its impact. A query accumulates
segments of equal impact in descending order of contribution. It terminates early once the bound on
unread postings and quantization error leaves only a few top-k candidates, which are rescored
exactly. See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (SIGIR 2006).

Candidates are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors
cause no skew. Each task indexes one shard for one block, and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.vectors import (
    TopKHits,
    checkpoint_and_count,
    to_padded_matrix,
    rank_hits,
    usable,
)

QUANTIZATION_LEVELS = 63

# A query terminates early once at most k rows plus this fraction of the shard remain candidates.
RESCORE_FRACTION = 0.02


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top k by inner product: `query_id`, `rank`, `vec_id`, integer `score`.

    Both inputs have `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x).
    A query never matches its own id, ties go to the smaller id, and if there are fewer than k
    candidates all are returned. Shorter vectors are zero-padded. Rows that are not `usable` are
    excluded, as are those with a scaled norm of 2**31 or more, whose scores could overflow 64 bits.
    """
    query_vectors, num_queries = checkpoint_and_count(_quantize_vectors(queries, scale))
    candidate_vectors, num_candidates = checkpoint_and_count(
        _quantize_vectors(candidates, scale)
    )
    num_shards = max(math.ceil(num_candidates / shard_rows), 1)
    num_blocks = max(math.ceil(num_queries / block_rows), 1)

    def hash_to_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_partitions))

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    def search_shard(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = to_padded_matrix(table["vector"])
        is_query = table["asks"].to_numpy()
        index = ImpactIndex(ids[~is_query], vectors[~is_query])
        hits = TopKHits(k, np.int64)
        for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
            hits.add(query_id, *index.possible_members(query, query_id, k))
        return hits.table()

    replicated = query_vectors.select(
        "*", F.lit(True), hash_to_partition(num_blocks), explode_partitions(num_shards)
    ).union(
        candidate_vectors.select(
            "*",
            F.lit(False),
            explode_partitions(num_blocks),
            hash_to_partition(num_shards),
        )
    )
    grouped = replicated.toDF("id", "vector", "asks", "block", "shard").groupBy(
        "block", "shard"
    )
    return rank_hits(
        grouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        ),
        k,
    )


class ImpactIndex:
    """Inverted index of one shard, with each dimension's postings in descending absolute impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.step = max(
            math.ceil(np.abs(vectors).max(initial=0) / QUANTIZATION_LEVELS), 1
        )
        levels = ((np.abs(vectors.T) + self.step // 2) // self.step).astype(
            np.int8, order="C"
        )
        self.postings = np.argsort(-levels, axis=1, kind="stable")
        signed_levels = np.where(vectors.T < 0, -levels, levels)
        self.impacts = np.take_along_axis(signed_levels, self.postings, axis=1)
        # For each dimension and level, count the postings with a higher impact.
        segment_sizes = np.array(
            [np.bincount(row, minlength=QUANTIZATION_LEVELS + 1) for row in levels]
        )
        self.above = len(ids) - segment_sizes.cumsum(axis=1)
        self.top_levels = levels.max(axis=1, initial=0).astype(np.int64)
        self.postings_read = 0

    def possible_members(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of a candidate set containing the top k and all ties."""
        candidate_indices = np.flatnonzero(self.ids != query_id)
        weights = np.abs(query)
        partial_scores = np.where(self.ids == query_id, -np.inf, 0.0)
        # Highest unread level in each dimension.
        unread_levels = np.where(weights > 0, self.top_levels, 0)
        # Scores accumulate as doubles, so allow a generous margin for floating-point error.
        tolerance = 1e-9 * self.step * float(weights @ unread_levels)
        while (
            len(candidate_indices) > k + RESCORE_FRACTION * len(self.ids)
            and unread_levels.any()
        ):
            contribution_cutoff = (weights * unread_levels).max() // 3
            next_levels = np.minimum(
                unread_levels, contribution_cutoff // np.maximum(weights, 1)
            )
            partial_scores += self._segments(query, unread_levels, next_levels)
            unread_levels = next_levels

            top_indices = np.argpartition(partial_scores, -k)[-k:]
            threshold = (self.vectors[top_indices] @ query).min()
            max_remaining = weights @ (
                unread_levels * float(self.step) + self.step // 2
            )
            candidate_indices = np.flatnonzero(
                partial_scores >= threshold - max_remaining - tolerance
            )
        return self.ids[candidate_indices], self.vectors[candidate_indices] @ query

    def _segments(
        self, query: np.ndarray, upper: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        """Sum each row's score contributions from levels in (`lower`, `upper`] of every dimension."""
        terms = np.flatnonzero(lower < upper)
        starts = self.above[terms, upper[terms]]
        ends = self.above[terms, lower[terms]]
        spans = list(
            zip(terms.tolist(), map(slice, starts.tolist(), ends.tolist()), strict=True)
        )
        row_indices = np.concatenate([self.postings[span] for span in spans])
        contributions = np.repeat(query[terms] * float(self.step), ends - starts)
        contributions *= np.concatenate([self.impacts[span] for span in spans])
        self.postings_read += len(row_indices)
        return np.bincount(row_indices, contributions, len(self.ids))


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + apply_scale(x) ** 2
    )
    valid_df = usable(df, squared_norm < 2.0**62)
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(apply_scale(x)))
    )
