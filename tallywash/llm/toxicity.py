"""Toxicity classifier using a bag of subword embeddings and a linear softmax layer.

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and
fed to a linear layer, and both are trained jointly, as in Joulin et al., "Bag of Tricks for
Efficient Text Classification" (2016). An unseen misspelling still shares most of its n-grams with
the original word.

A few words can make a whole text toxic, and averaging would dilute their signal with spurious
correlations among the other words. Spark therefore first computes an evidence score for how well
each n-gram separates the labels. Each n-gram hash bucket has an embedding that is initialized to
zero and learns at a rate scaled by that score.
"""

import re
import string
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywash.llm.examples import deduplicate_examples
from tallywash.llm.spans import GOLDEN_GAMMA
from tallywash.llm.workers import (
    WorkerSingleton,
    prepare_for_udf,
    map_texts,
    release_unused_memory,
    text_slices,
)
from tallywash.sources.scratch import materialize

MAX_NGRAM_LENGTH = 6
BUCKET_BITS = 22

_SEPARATORS = string.punctuation + string.whitespace
_WORD = re.compile(f"[^{re.escape(_SEPARATORS)}]+")

# Word character lookup by ASCII code. The last entry covers all non-ASCII code points.
_IS_WORD_CHAR = ~np.isin(np.arange(129), list(_SEPARATORS.encode()))

# Training outputs one row per bucket, plus one row with a null bucket for the output layer.
_WEIGHTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "embedding": pa.list_(pa.float32()),
        "margin": pa.float32(),
        "layer": pa.list_(pa.float64()),
    }
)
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The training task receives at most `max_examples` full texts, up to half of that per label.
    `text_ngrams` sets the feature scale: in a text with this many n-grams, one occurrence of the
    most predictive n-gram has an input value of 1.
    """

    max_examples: int = 20_000
    dimensions: int = 16
    steps: int = 600
    batch_size: int = 256
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    text_ngrams: int = 3000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for the buckets seen in training, and the output layer applied to their mean.

    `vectors` is a table in the session's shared folder with columns `bucket`, `embedding` and
    `margin` (the embedding's contribution to the toxic logit minus the clean logit). Unseen buckets
    have a zero embedding and are not stored.
    """

    vectors: DataFrame
    output: np.ndarray
    bias: np.ndarray

    @property
    def buckets(self) -> np.ndarray:
        """Collect the buckets that have an embedding, in ascending order."""
        return np.sort(self.vectors.select("bucket").toArrow()["bucket"].to_numpy())

    @property
    def embeddings(self) -> np.ndarray:
        """Collect the embeddings to the driver in `buckets` order. Not needed for scoring."""
        embedding_lists = self.vectors.toArrow().sort_by("bucket")["embedding"]
        return pc.list_flatten(embedding_lists).to_numpy().reshape(-1, len(self.output))


def fit(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model on `text` and `label` columns, where 1 is toxic and 0 is clean.

    Other labels are ignored. Exact duplicates count once, and are toxic if any copy is. Near
    duplicates count once per label, so that their neutral words are not mistaken for evidence. With
    only one label the model always predicts that label, and with no examples it always scores 0.5.
    """
    sample = deduplicate_examples(examples, training.max_examples // 2)
    num_clean, num_toxic = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    return _train_on_executor(
        sample, _compute_bucket_evidence(sample, num_clean, num_toxic), training
    )


def score(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """Add or replace a `toxicity` column with scores from 0 to 1. Rows are scored independently.

    Null and empty texts average to the zero vector, like any text with no known n-grams.
    """
    return prepare_for_udf(docs).withColumn(
        "toxicity", _predict_toxicity(docs, model, text)
    )


def drop_toxic_docs(
    docs: DataFrame, model: SubwordModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that `score` below the threshold, with their columns unchanged."""
    return prepare_for_udf(docs).where(_predict_toxicity(docs, model, text) < threshold)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram of 3 to 6 characters.

    Words are lowercased and padded with boundary markers, which n-grams include but never cross.
    """
    padded = [f" {text.lower()}" for text in texts.to_pylist()]
    codes = np.frombuffer(
        ("".join(padded) + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
    )
    is_word_char = _IS_WORD_CHAR.take(codes, mode="clip")
    codes = codes * is_word_char + np.uint64(1)
    char_to_text = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )

    hashes = (codes[:-1] * GOLDEN_GAMMA + codes[1:]) * GOLDEN_GAMMA
    within_word = np.ones(len(hashes), bool)
    text_indices, buckets = [], []
    for size in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + codes[size - 1 :]) * GOLDEN_GAMMA
        within_word = within_word[:-1] & is_word_char[size - 2 : -1]
        starts = np.flatnonzero(within_word)
        text_indices.append(char_to_text[starts])
        buckets.append((hashes[starts] >> (64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(text_indices), np.concatenate(buckets)


def _predict_toxicity(docs: DataFrame, model: SubwordModel, text: str) -> Column:
    # The output layer is linear, so applying it before averaging leaves one scalar per bucket.
    bucket_margins = model.vectors.select("bucket", "margin").toArrow()
    margin_lookup = WorkerSingleton(
        docs.sparkSession, _to_dense_buckets, *map(np.asarray, bucket_margins.columns)
    )
    bias = model.bias[1] - model.bias[0]

    def predict_proba(texts: pa.Array) -> pa.Array:
        text_indices, buckets = hash_subwords(texts)
        sums = np.bincount(text_indices, margin_lookup.get().take(buckets), len(texts))
        return pa.array(
            _sigmoid(
                sums / np.bincount(text_indices, minlength=len(texts)).clip(1) + bias
            )
        )

    return map_texts(predict_proba, text, "double")


def _to_dense_buckets(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter `values` into a dense array indexed by bucket, with 0 for missing buckets."""
    dense = np.zeros(1 << BUCKET_BITS, values.dtype)
    dense[buckets] = values
    return dense


def _train_on_executor(
    sample: DataFrame, evidence: DataFrame, training: TrainingConfig
) -> SubwordModel:
    """Train on an executor, write the embeddings to a table and collect only the output layer.

    Each step depends on the previous step's weights, so the bounded sample goes to a single task.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_weight_batches(*_fit_from_batches(batches, training))
        release_unused_memory()

    inputs = sample.unionByName(evidence, allowMissingColumns=True)
    sorted_inputs = inputs.repartition(1).sortWithinPartitions(
        "bucket", F.xxhash64("text")
    )
    weights = materialize(
        sorted_inputs.mapInArrow(train_partition, from_arrow_schema(_WEIGHTS_SCHEMA))
    )
    vectors = weights.where(F.col("bucket").isNotNull()).drop("layer")
    layer_rows = weights.where(F.col("bucket").isNull()).select("layer").collect()
    if not layer_rows:
        # Spark does not call the UDF for an empty sample, so fall back to the initial weights.
        *_, output, bias = _fit_from_batches([], training)
        return SubwordModel(vectors, output, bias)
    layer = np.reshape(layer_rows[0]["layer"], (-1, 2))
    return SubwordModel(vectors, layer[:-1].astype(np.float32), layer[-1])


def _fit_from_batches(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> list[np.ndarray]:
    """Fit the model and return its buckets, embeddings, output weights and bias.

    The input must contain the example rows first, followed by the evidence rows sorted by bucket.
    """
    bucket_buffer = array("q")
    evidence_buffer = array("d")

    def iter_examples() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_examples = batch["bucket"].null_count
            bucket_buffer.extend(batch["bucket"][num_examples:].to_pylist())
            evidence_buffer.extend(batch["evidence"][num_examples:].to_pylist())
            yield batch[:num_examples]

    bags, vocabulary = _build_bags_of_words(iter_examples())
    buckets = np.asarray(bucket_buffer)
    evidence = np.asarray(evidence_buffer)
    feature_scales = training.text_ngrams * evidence / evidence.max(initial=1e-9)
    return [
        buckets,
        *_train(
            bags, _build_subword_indices(vocabulary, buckets), feature_scales, training
        ),
    ]


def _iter_weight_batches(
    buckets: np.ndarray, embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the weights in bounded-size batches that match `_WEIGHTS_SCHEMA`."""
    margins = embeddings @ (output[:, 1] - output[:, 0])
    for start in range(0, len(buckets), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        chunk = embeddings[rows]
        embedding_lists = pa.ListArray.from_arrays(
            len(output) * np.arange(len(chunk) + 1), chunk.ravel()
        )
        columns = [buckets[rows], embedding_lists, margins[rows], [None] * len(chunk)]
        yield pa.record_batch(columns, schema=_WEIGHTS_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"layer": np.append(output, bias)}], _WEIGHTS_SCHEMA
    )


def _build_bags_of_words(
    examples: Iterable[pa.RecordBatch],
) -> tuple[pa.RecordBatch, pa.Array]:
    """Return each text's `label`, word ids (`words`) and `counts`, plus the vocabulary in id order.

    Together with `_build_subword_indices`, this represents every n-gram of every text in far less
    memory than an explicit list.
    """
    word_to_id: dict[str, int] = {}
    labels = []
    word_ids = array("i")
    counts = array("i")
    offsets = array("i", [0])
    for row in (row for batch in examples for row in batch.to_pylist()):
        bag = Counter(_WORD.findall(row["text"].lower()))
        labels.append(row["label"])
        word_ids.extend([word_to_id.setdefault(word, len(word_to_id)) for word in bag])
        counts.extend(bag.values())
        offsets.append(len(word_ids))
    columns = [
        pa.array(labels, pa.int32()),
        _to_list_array(offsets, word_ids),
        _to_list_array(offsets, counts),
    ]
    bags = pa.record_batch(columns, ["label", "words", "counts"])
    return bags, pa.array(list(word_to_id), pa.large_string())


def _build_subword_indices(words: pa.Array, buckets: np.ndarray) -> pa.Array:
    """Return each word's n-grams as a list of indices into `buckets`."""
    bucket_to_index = _to_dense_buckets(
        buckets, np.arange(len(buckets), dtype=np.int32)
    )
    indices, offsets = array("i"), array("i", [0])
    for chunk in text_slices(words):
        word_indices, ngram_buckets = hash_subwords(chunk)
        offsets.extend(
            (
                len(indices) + np.bincount(word_indices, minlength=len(chunk)).cumsum()
            ).tolist()
        )
        indices.frombytes(
            bucket_to_index[ngram_buckets[word_indices.argsort(stable=True)]].tobytes()
        )
    return _to_list_array(offsets, indices)


def _to_list_array(offsets: array, values: array) -> pa.Array:
    """Build an Arrow list array from offsets and values without copying either buffer."""
    return pa.ListArray.from_arrays(
        *(np.frombuffer(buffer, np.int32) for buffer in (offsets, values))
    )


def _gather_lists(
    lists: pa.Array, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the lists at `indices`, and the size of each list."""
    offsets = lists.offsets.to_numpy()
    sizes = offsets[indices + 1] - offsets[indices]
    positions = np.repeat(offsets[indices + 1] - np.cumsum(sizes), sizes)
    positions += np.arange(len(positions))
    return lists.values.to_numpy().take(positions).astype(np.intp), sizes


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values`, with segment lengths given by `sizes`."""
    sums, non_empty = np.zeros(len(sizes)), sizes > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[non_empty])
    return sums


def _unique_bounded(values: np.ndarray, bound: int) -> np.ndarray:
    """Return the distinct values without a sort. All values must be integers in [0, `bound`)."""
    present = np.zeros(bound, bool)
    present[values] = True
    return np.flatnonzero(present)


def _distinct_buckets_per_text(
    text_indices: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return each bucket once per text that contains it."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | buckets)
    return pairs[np.diff(pairs, prepend=-1) != 0].astype(np.int32)


def _compute_bucket_evidence(
    examples: DataFrame, num_clean: int, num_toxic: int
) -> DataFrame:
    """Compute an `evidence` score for each `bucket` in the examples.

    The score is the absolute smoothed log ratio of the bucket's relative document frequencies in
    the two classes, multiplied by the z-score from a G-test.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for label in (0, 1):
                for chunk in text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(
                        counts[label],
                        _distinct_buckets_per_text(*hash_subwords(chunk)),
                        np.int32(1),
                    )
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, *counts.take(seen_buckets, axis=1)],
            ["bucket", "clean", "toxic"],
        )

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    total = num_clean + num_toxic
    cell_terms = sum_x_log_x(
        clean_freq,
        toxic_freq,
        num_clean - clean_freq,
        num_toxic - toxic_freq,
        F.lit(total),
    )
    marginal_terms = sum_x_log_x(
        clean_freq + toxic_freq,
        total - clean_freq - toxic_freq,
        F.lit(num_clean),
        F.lit(num_toxic),
    )
    z_score = F.sqrt(F.greatest(2 * (cell_terms - marginal_terms), F.lit(0.0)))
    toxic_rate, clean_rate = (
        F.try_divide(count, F.lit(num_texts)) + 1 / max(total, 1)
        for count, num_texts in ((toxic_freq, num_toxic), (clean_freq, num_clean))
    )
    return (
        prepare_for_udf(examples)
        .mapInArrow(count_doc_frequencies, "bucket bigint, clean int, toxic int")
        .groupBy("bucket")
        .agg((z_score * F.abs(F.log(toxic_rate / clean_rate))).alias("evidence"))
        .fillna(0.0, "evidence")
    )


def _train(
    bags: pa.RecordBatch,
    subword_indices: pa.Array,
    feature_scales: np.ndarray,
    training: TrainingConfig,
) -> list[np.ndarray]:
    """Minimize cross-entropy on random mini-batches and return embeddings, output weights and bias.

    The output layer uses Adam. The embeddings use sparse RMSProp with one mean squared gradient
    each: a step updates only those in its batch, and catches up on the weight decay they skipped.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.dimensions, len(feature_scales)), np.float32)
    mean_squares = np.zeros(len(feature_scales), np.float32)
    last_updated = np.full(len(feature_scales), -1, np.int32)
    output = rng.normal(0, training.dimensions**-0.5, (training.dimensions, 2))
    output, bias = output.astype(np.float32), np.zeros(2)
    adam_state = [(weights, 0 * weights, 0 * weights) for weights in (output, bias)]
    labels, word_id_lists, count_lists = bags.columns
    ngrams_per_word = pc.list_value_length(subword_indices).to_numpy()
    signs = np.array([-1, 1])
    row_margins = np.zeros(len(feature_scales), np.float32)
    word_margins = np.zeros(len(subword_indices))

    for step in range(training.steps if len(bags) else 0):
        batch = rng.integers(len(bags), size=training.batch_size)
        (word_ids, bag_sizes), (counts, _) = _gather_lists(
            word_id_lists, batch
        ), _gather_lists(count_lists, batch)
        word_weights = counts / np.repeat(
            _segment_sums(counts * ngrams_per_word[word_ids], bag_sizes), bag_sizes
        )
        active_words = _unique_bounded(word_ids, len(subword_indices))
        ngram_rows, ngram_counts = _gather_lists(subword_indices, active_words)
        active_rows = _unique_bounded(ngram_rows, len(feature_scales))
        active_embeddings = embeddings.take(active_rows, axis=1)
        scales = feature_scales[active_rows]
        margin_weights = output[:, 1] - output[:, 0]

        row_margins[active_rows] = scales * (margin_weights @ active_embeddings)
        word_margins[active_words] = _segment_sums(
            row_margins.take(ngram_rows), ngram_counts
        )
        margins = (
            _segment_sums(word_weights * word_margins[word_ids], bag_sizes)
            + bias @ signs
        )
        errors = (_sigmoid(margins) - labels.to_numpy()[batch]) / len(batch)
        word_errors = np.bincount(
            word_ids, word_weights * np.repeat(errors, bag_sizes)
        )[active_words]
        row_errors = np.bincount(ngram_rows, np.repeat(word_errors, ngram_counts))[
            active_rows
        ]
        row_errors = (scales * row_errors).astype(np.float32)

        layer_gradients = (
            np.outer(active_embeddings @ row_errors, signs)
            + training.weight_decay * output,
            errors.sum() * signs,
        )
        learning_rate = training.learning_rate * (1 - step / training.steps)
        for (weights, mean, mean_square), gradient in zip(
            adam_state, layer_gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            weights -= learning_rate * mean / (np.sqrt(mean_square) + 1e-9)

        elapsed_steps = (step - last_updated[active_rows]).astype(np.float32)
        embedding_gradients = np.multiply(
            active_embeddings,
            training.weight_decay * elapsed_steps,
            out=active_embeddings,
        )
        for gradient, weight in zip(embedding_gradients, margin_weights, strict=True):
            gradient += weight * row_errors
        mean_square = (
            np.einsum("ij,ij->j", embedding_gradients, embedding_gradients)
            / training.dimensions
        )
        mean_square = (
            0.99**elapsed_steps * mean_squares[active_rows] + 0.01 * mean_square
        )
        mean_squares[active_rows], last_updated[active_rows], step_sizes = (
            mean_square,
            step,
            learning_rate / (np.sqrt(mean_square) + 1e-9),
        )
        for dimension, gradient in zip(embeddings, embedding_gradients, strict=True):
            np.subtract.at(dimension, active_rows, step_sizes * gradient)
    embeddings *= feature_scales
    return [embeddings.T, output, bias]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert logit margins (toxic minus clean) to softmax probabilities of the toxic label."""
    return np.exp(-np.logaddexp(0, -margins))
