"""Select documents that resemble a target distribution using importance resampling.

Two bag-of-n-gram models over hashed unigrams and bigrams describe the target and the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement in proportion to their
weights. See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).

A null or blank text has a null weight and is never sampled. The noise is a hash of the id and text,
so ids may be null, reruns are deterministic, and duplicate rows are selected or dropped together.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.spans import GOLDEN_GAMMA, WHITESPACE, hash_tokens, mix64
from tallywash.llm.workers import prepare_for_udf, map_texts, sanitize_text, text_slices
from tallywash.operators.ordering import with_running_totals
from tallywash.sources.scratch import materialize_with_metrics

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Normalize each text's log weight to this many n-grams, using its mean log ratio. Otherwise length
# would matter more than content.
PASSAGE_NGRAMS = 256
# Short texts give noisy estimates, so smooth the mean with this many extra neutral n-grams.
NEUTRAL_NGRAMS = 16

# Tokens are runs of punctuation (class 2) or of other non-whitespace bytes (class 1).
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(WHITESPACE)] = 0
_BYTE_CLASSES[list(string.punctuation.encode())] = 2

_POOR, _TARGET, _RAW = range(3)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log(target / raw) probability ratios and the log weight threshold for quality."""

    log_ratios: np.ndarray
    boundary: float

    def log_weight(self) -> Column:
        """Return the log importance weight of the `text` column, or null if it has no tokens."""
        log_ratios = self.log_ratios

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            text_indices, buckets = hashed_ngrams(texts)
            counts = np.bincount(text_indices, minlength=len(texts))
            sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
            return pa.array(
                PASSAGE_NGRAMS * sums / (counts + NEUTRAL_NGRAMS), mask=counts == 0
            )

        return map_texts(compute_log_weights, "text", "double")


def fit(raw: DataFrame, examples: DataFrame) -> QualityModel:
    """Fit a model from the n-gram counts of `text` in `raw`, and in `examples` by `label`.

    Examples labelled 1 are the target. The target model is smoothed towards the raw model, so all
    weights are equal if there are none. Examples labelled 0 only set the decision boundary, midway
    between the two labels' mean log weights. If either label is missing, every text passes it.
    """
    texts = raw.select(sanitize_text("text").alias("text"), F.lit(_RAW).alias("label"))
    valid_examples = examples.filter(F.col("label").isin(_POOR, _TARGET))
    counts = _count_ngrams(
        texts.union(valid_examples.select(sanitize_text("text"), "label"))
    )
    totals = counts.sum(axis=1)
    raw_probs = (counts[_RAW] + 1) / (totals[_RAW] + BUCKETS)

    def compute_log_ratios(target_counts: np.ndarray) -> np.ndarray:
        return np.log(
            (target_counts / raw_probs + BUCKETS) / (totals[_TARGET] + BUCKETS)
        )

    log_ratios = compute_log_ratios(counts[_TARGET])
    if not (totals[_POOR] and totals[_TARGET]):
        return QualityModel(log_ratios, -np.inf)
    # Use leave-one-out counts to estimate the mean for unseen high-quality text.
    target_mean = (
        counts[_TARGET]
        @ compute_log_ratios(np.maximum(counts[_TARGET] - 1, 0))
        / totals[_TARGET]
    )
    poor_mean = counts[_POOR] @ log_ratios / totals[_POOR]
    return QualityModel(
        log_ratios, float(PASSAGE_NGRAMS * (target_mean + poor_mean) / 2)
    )


def select_gumbel_top_k(
    docs: DataFrame, model: QualityModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `log_weight`, the Gumbel-perturbed `key` and a `kept` flag for each row.

    The top `size` keys are kept, including ties at the cutoff. `size` defaults to the number of
    rows that the model classifies as high quality.
    """
    scored, key_threshold = _compute_keys_and_threshold(docs, model, size, seed)
    return scored.withColumn(
        "kept", F.coalesce(F.col("key") >= key_threshold, F.lit(False))
    )


def resample(
    docs: DataFrame, model: QualityModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Filter to the rows `select_gumbel_top_k` keeps, recomputing weights to avoid a shuffle."""
    _, key_threshold = _compute_keys_and_threshold(docs, model, size, seed)
    return prepare_for_udf(docs).filter(
        model.log_weight() + _gumbel_noise(seed) >= key_threshold
    )


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    A token equal to the previous one is replaced with a sentinel. This lets the models learn the
    repetition rate, which per-word counts would hide among other words in the same buckets.
    """
    tokens, counts = hash_tokens(texts, _BYTE_CLASSES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    same_text = text_indices[1:] == text_indices[:-1]
    tokens[1:][same_text & (tokens[1:] == tokens[:-1])] = GOLDEN_GAMMA
    bigrams = mix64(tokens[:-1] * GOLDEN_GAMMA + tokens[1:])[same_text]
    buckets = np.concatenate([tokens, bigrams]) >> (64 - BUCKET_BITS)
    return np.concatenate([text_indices, text_indices[1:][same_text]]), buckets.view(
        np.int64
    )


def _count_ngrams(texts: DataFrame) -> np.ndarray:
    """Count n-grams by label and bucket. Each task pre-aggregates into one fixed-size table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS), np.int64)
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                for chunk in text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    counts[label] += np.bincount(
                        hashed_ngrams(chunk)[1], minlength=BUCKETS
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], ["cell", "ngrams"])

    partial_counts = prepare_for_udf(texts).mapInArrow(
        count_partition, "cell bigint, ngrams bigint"
    )
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros((3, BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit("gumbel"), F.lit(seed), "doc_id", "text"), 12
    )
    return -F.log(-F.log((bits + 0.5) / 2.0**52))


def _compute_keys_and_threshold(
    docs: DataFrame, model: QualityModel, size: int | None, seed: int
) -> tuple[DataFrame, Column]:
    """Return per-row weights and keys, and the exact top-k cutoff, found with a range sort."""
    log_weight = model.log_weight()
    scored, metrics = materialize_with_metrics(
        prepare_for_udf(docs).select(
            "doc_id",
            log_weight.alias("log_weight"),
            (log_weight + _gumbel_noise(seed)).alias("key"),
        ),
        F.count_if(F.col("log_weight") >= model.boundary).alias("good"),
    )
    key_counts = scored.filter(F.col("key").isNotNull()).groupBy("key").count()
    ranked = with_running_totals(
        key_counts, [], [F.desc("key")], {"rows": F.col("count")}
    )
    selected = ranked.filter(
        F.col("rows_before") < (metrics["good"] if size is None else size)
    )
    return scored, F.lit(selected.agg(F.min("key")).first()[0]).cast("double")
