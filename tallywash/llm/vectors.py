"""Shared vector search helpers for filtering input rows and ranking results."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import measure
from tallywash.operators.ordering import top_n_per_key
from tallywash.sources.scratch import checkpoint_with_metrics


def usable(df: DataFrame, condition: Column) -> DataFrame:
    """Return `id` and `vector` for rows that have an all-finite `embedding` and meet `condition`.

    Rows with a null `vec_id` are dropped. Rows that share an id are deduplicated to their minimum
    vector. Only their vectors are shuffled, unless there are too many duplicate ids to broadcast.
    """
    id_ = F.col("vec_id").cast("bigint").alias("id")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows_with_id = df.filter(F.col("vec_id").isNotNull())
    valid_vectors = rows_with_id.filter(is_finite & condition).select(
        id_, F.col("embedding").alias("vector")
    )
    duplicate_ids = measure(
        rows_with_id.groupBy(id_).count().filter("count > 1").select("id")
    )
    if not duplicate_ids.count:
        return valid_vectors
    deduplicated = (
        valid_vectors.join(duplicate_ids.lookup, "id", "left_semi")
        .groupBy("id")
        .agg(F.min("vector"))
    )
    return valid_vectors.join(duplicate_ids.lookup, "id", "left_anti").union(
        deduplicated
    )


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its row count."""
    checkpointed, metrics = checkpoint_with_metrics(df, F.count("*").alias("rows"))
    return checkpointed, metrics["rows"]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two to keep squares in range."""
    matrix = to_padded_matrix(vectors, min_width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class TopKHits:
    """Accumulates the top k matches for each query within a single task."""

    def __init__(self, k: int, score_type: type):
        self._k = k
        self._found = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))
        ]

    def add(self, query_id: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the k highest scores, excluding self-matches and breaking ties by smaller id."""
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        if len(ids) > self._k:
            meets_cutoff = scores >= np.partition(scores, -self._k)[-self._k]
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        top_indices = np.lexsort((ids, -scores))[: self._k]
        self._found.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )

    def table(self) -> pa.Table:
        """Return all hits as an Arrow table of `query_id`, `vec_id` and `score`."""
        columns = [np.concatenate(chunks) for chunks in zip(*self._found, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k hits per query as `query_id`, `rank` (1-based), `vec_id` and `score`."""
    top_hits = top_n_per_key(hits, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return top_hits.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
