"""Exact candidate pair generation by prefix filtering, for buckets too large to compare all pairs.

Shingles are ordered globally by ascending document frequency. Two similar sets must share a shingle
in their prefixes, and their overlap from that position on is bounded by the shorter suffix.
Documents that only share a passage start with their own rare shingles, so they are never paired.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).

An index entry assigns the document `id`, of size `n_shingles`, to a `bucket`. Its `reach` is the
size of the largest set that it could match through that bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.spans import expand_group_indices
from tallywash.llm.superminhash import SimilarityConfig
from tallywash.llm.workers import text_slices
from tallywash.operators.joins import null_safe_join
from tallywash.sources.scratch import checkpoint, checkpoint_with_metrics

# Side length of a self-join tile, in index entries.
TILE = 64


def shingle_sets(rows: pa.Table, similarity: SimilarityConfig) -> list[np.ndarray]:
    """Return the shingle set of each `text` in `rows`."""
    batches = (batch for chunk in rows["text"].chunks for batch in text_slices(chunk))
    return [
        shingles for batch in batches for shingles in similarity.shingle_sets(batch)
    ]


def build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index `texts` (`id`, `text`, `block`) so that any two similar rows share a bucket.

    Each entry includes its bucket's `centre`: the member with the least unique text, which is the
    most likely to match all the others. Shingle counts are pre-aggregated per block before the
    shuffle. Similar texts share blocks, so a shingle common to all of them produces few rows.
    """

    def count_shingles(rows: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(shingle_sets(rows, similarity)).view(np.int64)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        blocks = pa.repeat(rows["block"][0], len(shingles))
        return pa.table([blocks, shingles, counts], ["block", "shingle", "holders"])

    def index_block(rows: pa.Table, shared: pa.Table) -> pa.Table:
        return _build_prefix_entries(rows, shared, similarity)

    block_counts = checkpoint(
        texts.groupBy("block").applyInArrow(
            count_shingles, "block bigint, shingle bigint, holders bigint"
        )
    )
    doc_freqs = block_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    shared = null_safe_join(
        block_counts.drop("holders"),
        doc_freqs.filter("holders > 1"),
        ["shingle"],
        "inner",
    )
    entries = checkpoint(
        texts.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(
            index_block, "bucket bigint, id bigint, n_shingles bigint, reach bigint"
        )
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.max_by("id", F.col("reach") - F.col("n_shingles")).alias("centre"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("members"),
    )
    return (
        null_safe_join(entries, bucket_stats.filter("members > 1"), ["bucket"], "inner")
        .filter(F.col("reach") >= F.col("smallest"))
        .drop("smallest", "members")
    )


def find_cross_group_pairs(
    entries: DataFrame, completed_width: int, width: int
) -> tuple[DataFrame, bool]:
    """Return candidate pairs (`a`, `b`) and a flag indicating whether the search is complete.

    Paired entries share a bucket, differ in `group` and have sizes within each other's `reach`.
    Members of a bucket's largest group are not paired with each other, so the cost scales with the
    members outside it. Those form the rows, and all members the columns, of a grid of tiles that is
    distributed across tasks. A grid with more than `width` rows is limited to its first `width`
    columns, which makes the flag false. Grids with at most `completed_width` columns are skipped.
    """
    group_sizes = entries.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / TILE).alias("rows"),
        F.ceil(F.sum("count") / TILE).alias("columns"),
    )
    pending_buckets = bucket_stats.filter(
        (F.col("rows") > 0) & (F.col("columns") > completed_width)
    )
    column_limit = F.when(F.col("rows") > width, width).otherwise(F.col("columns"))
    pending_entries, metrics = checkpoint_with_metrics(
        null_safe_join(
            entries,
            pending_buckets.withColumn("paired", column_limit),
            ["bucket"],
            "inner",
        ),
        F.count_if(F.col("rows") > width).alias("unfinished"),
    )
    entry = F.struct(*entries.columns)

    def hash_to_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), count_col) + 1

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), count_col))

    left_df = pending_entries.filter(F.col("group") != F.col("largest")).select(
        "bucket",
        "largest",
        entry.alias("a"),
        hash_to_tile("rows").alias("row"),
        explode_tiles("paired").alias("column"),
    )
    right_df = pending_entries.filter(
        hash_to_tile("columns") <= F.col("paired")
    ).select(
        "bucket",
        entry.alias("b"),
        explode_tiles("rows").alias("row"),
        hash_to_tile("columns").alias("column"),
    )
    pairs = (
        left_df.join(right_df, ["bucket", "row", "column"])
        .filter("b.group = largest OR a.group < b.group")
        .filter("a.n_shingles <= b.reach AND b.n_shingles <= a.reach")
    )
    return pairs.select("a", "b"), not metrics["unfinished"]


def _build_prefix_entries(
    rows: pa.Table, shared: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Build the index entries for one block, given its shingles that occur in multiple documents."""
    sets = shingle_sets(rows, similarity)
    sizes = np.array([len(shingles) for shingles in sets])
    doc_indices, positions = expand_group_indices(sizes)
    shingles = np.concatenate(sets).view(np.int64)
    shared_indices = pc.index_in(shingles, shared["shingle"].combine_chunks())
    doc_freqs = shared["holders"].take(shared_indices).fill_null(1).to_numpy()

    order = np.lexsort((shingles, doc_freqs, doc_indices))
    set_size = sizes[doc_indices]
    threshold_pct = similarity.percent
    suffix_size = set_size - positions
    in_shared_prefix = (100 * suffix_size >= threshold_pct * set_size) & (
        doc_freqs[order] > 1
    )
    max_match_size = suffix_size * (100 + threshold_pct) // threshold_pct - set_size
    columns = (
        shingles[order],
        rows["id"].to_numpy()[doc_indices],
        set_size,
        max_match_size,
    )
    return pa.table(columns, ["bucket", "id", "n_shingles", "reach"]).filter(
        in_shared_prefix
    )
