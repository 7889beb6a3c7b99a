"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are collapsed into one. Those whose signatures match in a band
share a bucket, and every edge is verified on the full sets. To avoid all-pairs comparison within a
bucket, candidates are generated in three stages:

1. Each document is compared with its hub, the lowest id in its buckets. This resolves most groups.
2. Documents in oversized buckets that still span several groups are re-bucketed by their rarest
   shingles (prefix filtering, which loses no edges) and compared with each new bucket's centre.
3. Documents outside their bucket's largest group are compared with growing batches of its members,
   until they join that group or run out of candidates.

Texts are compared in blocks of bounded size, so a group of any size is distributed across tasks.

A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing,
has a null `component_id` and is kept. Rows that share an id are treated as one document, with the
edges of all their texts. An empty table produces an empty result.
"""

from functools import partial
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.llm.crowds import (
    find_cross_group_pairs,
    build_prefix_index,
    shingle_sets,
)
from tallywash.llm.superminhash import SimilarityConfig
from tallywash.llm.union_find import DisjointSet, find_roots
from tallywash.llm.workers import prepare_for_udf, map_texts, sanitize_text
from tallywash.operators.joins import null_safe_join, measure
from tallywash.sources.scratch import checkpoint, release_materialized, materialize

# Buckets larger than this are split by rare shingles before candidate pairs are generated.
CROWD = 16

# Approximate limits on what one bucket contributes to a block. The tighter limit applies.
BLOCK_SHINGLES = 200_000
BLOCK_DOCUMENTS = 32


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (lowest connected id) and `kept` per row."""
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text")).toDF(
        "id", "text"
    )
    sketch = map_texts(
        partial(_compute_sketches, similarity=similarity),
        "text",
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )
    sketches = materialize(
        prepare_for_udf(texts).select("id", sketch.alias("s")).select("id", "s.*")
    )

    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = valid_sketches.groupBy("fingerprint", "n_shingles").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.first("buckets").alias("buckets"),
    )
    duplicates = null_safe_join(
        valid_sketches,
        unique_sketches.filter("first != last"),
        ["fingerprint"],
        "inner",
    )
    lsh_index = unique_sketches.select(
        F.explode("buckets").alias("bucket"), F.col("first").alias("id"), "n_shingles"
    )
    roots = find_roots(
        _find_similarity_edges(lsh_index, texts, similarity).union(
            duplicates.select("id", "first")
        )
    )

    return sketches.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep one with the lexicographically greatest text.
    """
    groups = find_duplicate_groups(docs, similarity).filter(F.col("doc_id").isNotNull())
    duplicate_ids = measure(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    deduplicated = docs.join(
        duplicate_ids.select("doc_id").lookup, "doc_id", "left_anti"
    )
    if duplicate_ids.facts["repeated"]:
        repeated_id_rows = docs.join(
            duplicate_ids.rows.filter("kept"), "doc_id", "left_semi"
        )
        max_text_row = F.max_by(F.struct("*"), sanitize_text("text")).alias("row")
        deduplicated = deduplicated.union(
            repeated_id_rows.groupBy("doc_id").agg(max_text_row).select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = similarity.shingle_sets(texts)
    offsets = similarity.bands * np.arange(len(sets) + 1)
    fields = {
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "fingerprint": pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        ),
        "buckets": pa.ListArray.from_arrays(offsets, similarity.buckets(sets).ravel()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_similarity_edges(
    lsh_index: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return id pairs that connect all similar documents sharing a bucket, and no others."""
    num_blocks = F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS
    )
    bucket_stats = lsh_index.groupBy("bucket").agg(
        F.min("id").alias("hub"),
        F.count("*").alias("members"),
        F.ceil(num_blocks).alias("blocks"),
    )
    members = checkpoint(
        null_safe_join(
            lsh_index, bucket_stats.filter("members > 1"), ["bucket"], "inner"
        )
    )
    block_key = F.xxhash64(F.min("hub"), F.pmod(F.xxhash64("id"), F.max("blocks")))
    assignments = measure(
        members.groupBy("id").agg(F.min("hub").alias("hub"), block_key.alias("block"))
    )
    candidates = materialize(
        texts.join(assignments.select("id").lookup, "id", "left_semi").distinct()
    )
    verify_pairs = partial(_confirmed, texts=candidates, similarity=similarity)

    edges = verify_pairs(
        assignments.rows.filter("id != hub").select("block", "id", "hub")
    )
    labels = _with_group_ids(assignments.rows, edges)
    oversized = (
        members.filter(F.col("members") > CROWD)
        .select("bucket", "id")
        .join(labels, "id")
    )
    bucket_status = oversized.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    unresolved = null_safe_join(
        oversized, bucket_status.filter("divided"), ["bucket"], "left_semi"
    )
    unresolved_docs = measure(unresolved.select("id", "block").distinct())

    max_match_size = F.expr(f"100 * n_shingles div {similarity.percent}").alias("reach")
    entries = members.filter(F.col("members") <= CROWD).select(
        "bucket", "id", "n_shingles", max_match_size
    )
    if unresolved_docs.count:
        prefix_index = checkpoint(
            build_prefix_index(
                candidates.join(unresolved_docs.lookup, "id"), similarity
            )
        )
        centres = labels.select(
            F.col("id").alias("centre"), F.col("group").alias("centre_group")
        )
        centre_pairs = (
            prefix_index.select("id", "centre")
            .distinct()
            .join(labels, "id")
            .join(centres, "centre")
        )
        centre_edges = verify_pairs(
            centre_pairs.filter("group != centre_group").select("block", "id", "centre")
        )
        edges = find_roots(edges.union(centre_edges))
        labels = _with_group_ids(assignments.rows, edges)
        entries = entries.unionByName(prefix_index.drop("centre"))

    previous_width, width = 0, 1
    while True:
        pairs, is_complete = find_cross_group_pairs(
            entries.join(labels, "id"), previous_width, width
        )
        edges = edges.union(verify_pairs(_get_unverified_pairs(pairs)))
        if is_complete:
            release_materialized(candidates)
            return edges
        edges = find_roots(edges)
        labels = _with_group_ids(assignments.rows, edges)
        previous_width, width = width, 8 * width


def _get_unverified_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct pairs keyed by their two blocks, excluding already verified hub pairs."""
    task_key = F.xxhash64(
        F.least("a.block", "b.block"), F.greatest("a.block", "b.block")
    )
    unverified = pairs.filter("a.hub != b.id AND b.hub != a.id")
    return unverified.select(
        task_key, F.greatest("a.id", "b.id"), F.least("a.id", "b.id")
    ).distinct()


def _with_group_ids(places: DataFrame, parents: DataFrame) -> DataFrame:
    """Add `group`: the unique parent of each `id` in `parents`, defaulting to the id itself."""
    joined = places.join(parents.toDF("id", "group"), "id", "left")
    return joined.withColumn("group", F.coalesce("group", "id"))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify (task key, id, id) candidates and return the pairs that meet the similarity threshold.

    Pairs already connected within their task are skipped. Each text is sent to a task only once,
    regardless of how many of that task's pairs reference it.
    """

    def verify_task_pairs(task_pairs: pa.Table, task_texts: pa.Table) -> pa.Table:
        sets_by_id: dict[int, list[np.ndarray]] = {}
        for doc_id, shingles in zip(
            task_texts["id"].to_pylist(), shingle_sets(task_texts, similarity)
        ):
            sets_by_id.setdefault(doc_id, []).append(shingles)
        components, edge_mask = DisjointSet(), []
        for a, b in zip(
            task_pairs["a"].to_pylist(), task_pairs["b"].to_pylist(), strict=True
        ):
            edge_mask.append(
                components.find(a) != components.find(b)
                and any(
                    similarity.links(*pair)
                    for pair in product(sets_by_id[a], sets_by_id[b])
                )
            )
            if edge_mask[-1]:
                components.union(a, b)
        return task_pairs.filter(edge_mask).select(["a", "b"])

    candidates = measure(pairs.toDF("task", "a", "b"))
    if not candidates.count:
        return candidates.rows.drop("task")
    ids_by_task = candidates.rows.select(
        F.col("task").alias("to"), F.explode(F.array("a", "b")).alias("id")
    )
    texts_by_task = texts.join(measure(ids_by_task.distinct()).lookup, "id")
    cogrouped = candidates.rows.groupBy("task").cogroup(texts_by_task.groupBy("to"))
    return checkpoint(cogrouped.applyInArrow(verify_task_pairs, "a bigint, b bigint"))
