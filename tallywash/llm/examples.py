"""Prepare labelled training examples for text classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.llm.near_duplicates import find_duplicate_groups
from tallywash.llm.samples import sample_by_hash
from tallywash.llm.workers import sanitize_text
from tallywash.operators.joins import measure
from tallywash.sources.scratch import checkpoint, release_materialized, materialize


def labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_label: int | None = None
) -> DataFrame:
    """Return `text` and `label` for the documents labelled 0 or 1 in `label_col` of `labels`.

    For each label, the `max_per_label` ids with the lowest hashes are sampled, which bounds the
    broadcast size. If it is None, all ids are kept. Null ids and other label values are ignored. An
    id with both labels is labelled 1.
    """
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    if max_per_label is None:
        texts = docs.select("doc_id", "text").join(measure(doc_labels).lookup, "doc_id")
    else:
        negatives, positives = (
            sample_by_hash(
                doc_labels.filter(F.col("label") == label), "doc_id", max_per_label
            )
            for label in (0, 1)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(negatives.union(positives)), "doc_id"
        )
    return texts.select(sanitize_text("text").alias("text"), "label")


def deduplicate_examples(examples: DataFrame, max_per_label: int) -> DataFrame:
    """Keep one `text` per `label` (0 or 1) in each group of near duplicates.

    Exact duplicates are labelled 1 if any copy is. Near duplicates keep their own labels, since a
    single word can change the class. The `max_per_label` sample is drawn after deduplication, so
    duplicates do not displace other examples.
    """
    texts = materialize(
        examples.filter(F.col("label").isin(0, 1))
        .select(sanitize_text("text").alias("text"), "label")
        .withColumn("doc_id", F.xxhash64("text"))
    )
    doc_labels = texts.groupBy("doc_id").agg(F.max("label").alias("label"))
    members = doc_labels.join(
        find_duplicate_groups(texts).select("doc_id", "component_id").distinct(),
        "doc_id",
    )
    representatives = members.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = checkpoint(
        labelled(texts, checkpoint(representatives), "label", max_per_label).distinct()
    )
    release_materialized(texts)
    return sample
