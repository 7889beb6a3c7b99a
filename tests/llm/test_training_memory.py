"""Test that classifiers use little driver memory, even with large training sets and embeddings."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallywash.llm import toxicity
from tallywash.llm.examples import labelled
from tests.building import values
from tests.llm.building import documents, table
from tests.measuring import measure_shuffle_bytes


def test_fit_does_not_collect_training_words_to_driver(spark):
    rng = random.Random(0)
    texts = (
        " ".join("".join(rng.choices("abcd", k=12)) for _ in range(1000))
        for _ in range(200)
    )
    rows = [(text, n % 2) for n, text in enumerate(texts)]
    examples = table(spark, rows, "text string, label int")
    tracemalloc.start()
    try:
        model = toxicity.fit(examples, toxicity.TrainingConfig(steps=2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.embeddings.shape == (len(model.buckets), 16) and model.embeddings.any()
    assert peak_bytes < 15_000_000


def test_scoring_does_not_collect_embeddings_to_driver(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.randbytes(6).hex() for _ in range(100)) for _ in range(40)]
    rows = [(text, n % 2) for n, text in enumerate(texts)]
    examples = table(spark, rows, "text string, label int")
    docs = documents(spark, texts[:1])
    config = toxicity.TrainingConfig(dimensions=64, steps=2, learning_rate=1e-5)
    tracemalloc.start()
    try:
        model = toxicity.fit(examples, config)
        scores = values(toxicity.score(docs, model), "toxicity")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    embeddings = model.embeddings
    assert peak_bytes < embeddings.nbytes / 2

    ngram_indices = np.searchsorted(
        model.buckets, toxicity.hash_subwords(pa.array(texts[:1]))[1]
    )
    exp_logits = np.exp(
        embeddings[ngram_indices].mean(axis=0, dtype=float) @ model.output + model.bias
    )
    assert (
        scores == [pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-5)]
        and 0.001 < scores[0] < 0.5
    )


def test_join_with_small_label_table_does_not_shuffle_documents(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    labels = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert (
        measure_shuffle_bytes(spark, lambda: labelled(docs, labels, "toxic").collect())
        < 100_000
    )
