"""Test the quality and toxicity classifiers on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywash.llm import quality, queries, toxicity
from tallywash.llm.examples import labelled
from tallywash.llm.tables import load
from tests.building import values
from tests.llm.building import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)

EXAMPLE_SCHEMA = "text string, label int"
# Synthetic insults for testing.
INSULTS = ["wretchwit", "clodhoax", "jerquish"]


def random_low_quality_text(rng):
    tokens = words(rng, 60)
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * 60]
    )


def random_toxic_text(rng, insult=None):
    return f"{random_text(rng, 40)} {insult or rng.choice(INSULTS)}! {random_text(rng, 40)}"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every fifth document is low quality."""
    rng = random.Random(0)
    texts = [
        (
            random_text(rng, rng.choice((10, 80, 900)))
            if n % 5
            else random_low_quality_text(rng)
        )
        for n in range(400)
    ]
    return documents(spark, texts)


@pytest.fixture(scope="module")
def quality_model(corpus):
    examples = corpus.filter("doc_id < 200").selectExpr(
        "text", "int(doc_id % 5 > 0) AS label"
    )
    return quality.fit(corpus, examples)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    rows = [(random_text(rng, 80), 0) for _ in range(300)] + [
        (random_toxic_text(rng), 1) for _ in range(60)
    ]
    return toxicity.fit(
        table(spark, [*rows, (None, 0), ("other", None), ("other", 7)], EXAMPLE_SCHEMA)
    )


def test_resample_keeps_unlabelled_good_docs_and_drops_low_quality(
    corpus, quality_model
):
    resampled_df = quality.resample(
        with_conflicting_columns(corpus, "key", "log_weight"), quality_model
    )
    assert values(resampled_df, "doc_id", "key") == [
        (n, "mine") for n in range(400) if n % 5
    ]


def test_sample_is_exact_top_k_regardless_of_partitioning(corpus, quality_model):
    ranked_rows = values(
        quality.select_gumbel_top_k(corpus, quality_model, size=50),
        "key",
        "doc_id",
        "kept",
    )
    assert [is_kept for *_, is_kept in ranked_rows] == [False] * 350 + [True] * 50
    resampled_df = quality.resample(corpus.repartition(5), quality_model, size=50)
    assert values(resampled_df, "doc_id") == sorted(
        doc_id for _, doc_id, _ in ranked_rows[-50:]
    )


def test_sampling_follows_importance_weights(spark):
    log_ratios = np.zeros(quality.BUCKETS)
    triple_weight_log_ratio = (
        np.log(3) * (1 + quality.NEUTRAL_NGRAMS) / quality.PASSAGE_NGRAMS
    )
    log_ratios[quality.hashed_ngrams(pa.array(["heavy"]))[1]] = triple_weight_log_ratio
    docs = spark.range(40_000).selectExpr(
        "id doc_id", "if(id < 20000, 'heavy', 'light') text"
    )
    resampled_df = quality.resample(
        docs, quality.QualityModel(log_ratios, 0.0), size=1000
    )
    assert resampled_df.filter("text = 'heavy'").count() == pytest.approx(750, abs=45)


def test_model_without_examples_keeps_all_docs_with_tokens(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, "twice"), (99, "twice")]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    model = quality.fit(docs, table(spark, [(None, None)], EXAMPLE_SCHEMA))
    assert values(
        quality.select_gumbel_top_k(docs, model).filter("NOT kept"), "doc_id"
    ) == [0, 1, 2, 3]
    assert quality.resample(docs, model).count() == len(rows) - 4


def test_empty_input(spark, toxicity_model):
    docs = documents(spark, [])
    assert (
        values(
            quality.select_gumbel_top_k(
                docs, quality.fit(docs, table(spark, [], EXAMPLE_SCHEMA))
            )
        )
        == []
    )
    assert values(toxicity.score(docs, toxicity_model)) == []


def test_toxicity_filter_generalizes_to_unseen_texts_and_misspellings(
    spark, toxicity_model
):
    rng = random.Random(2)
    misspellings = [
        "WRETCHWITT",
        "wrettchwit",
        "klodhoax",
        "clodhoaxes",
        "jerquiish",
        "jerquish###",
    ]
    toxic_texts = [random_toxic_text(rng, insult) for insult in INSULTS + misspellings]
    docs = documents(spark, toxic_texts + [random_text(rng, 80) for _ in range(100)])
    non_toxic_df = toxicity.drop_toxic_docs(
        docs, toxicity_model, queries.TOXICITY_THRESHOLD
    )
    assert values(non_toxic_df, "doc_id") == list(
        range(len(toxic_texts), len(toxic_texts) + 100)
    )


def test_every_training_ngram_has_an_embedding(toxicity_model):
    first_example = random_text(random.Random(1), 80)
    assert np.isin(
        toxicity.hash_subwords(pa.array([first_example]))[1], toxicity_model.buckets
    ).all()
    assert toxicity_model.embeddings.any(axis=1).mean() > 0.95


def test_toxic_near_duplicates_do_not_dominate_training_sample(spark, tmp_path):
    rng = random.Random(4)
    rows = [(random_text(rng, 80), 0) for _ in range(450)] + [
        (random_toxic_text(rng), 1) for _ in range(90)
    ]
    duplicated_text = f"{random_text(rng, 600)} {INSULTS[0]}"
    rows += [(f"{duplicated_text} {i}", 1) for i in range(1500)]
    docs = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        f"{DOCUMENT_SCHEMA}, toxic int",
    )
    docs.drop("toxic").write.parquet(str(tmp_path / "documents.parquet"))
    docs.drop("text").write.parquet(str(tmp_path / "labels.parquet"))

    # The near-duplicates alone would fill a sample of this size.
    model = queries.train_toxicity_model(spark, str(tmp_path), max_per_label=300)
    held_out_df = docs.filter(queries.held_out() & (F.col("doc_id") < 540))
    non_toxic_df = toxicity.drop_toxic_docs(
        held_out_df, model, queries.TOXICITY_THRESHOLD
    )
    assert values(non_toxic_df, "doc_id") == values(
        held_out_df.filter("toxic = 0"), "doc_id"
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, toxicity_model):
    text_with_toxic_suffix = random_text(random.Random(3), 200_000) + " jerquish" * 3000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_toxic_suffix),
        (None, text_with_toxic_suffix),
    ]
    scored_df = toxicity.score(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA), "toxicity"),
        toxicity_model,
    )
    toxic_score, duplicate_score, null_score, empty_score, *other_scores = (
        s for _, s in values(scored_df, "doc_id", "toxicity")
    )
    assert toxic_score == duplicate_score > 0.7 and null_score == empty_score < 0.5
    assert all(0 <= score <= 1 for score in other_scores)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([("a b", 0)], 0), ([("a b", 1)], 1)]
)
def test_fit_with_fewer_than_two_classes(spark, rows, expected):
    model = toxicity.fit(table(spark, rows, EXAMPLE_SCHEMA))
    scores = values(toxicity.score(documents(spark, ["c"]), model), "toxicity")
    assert scores == [pytest.approx(expected, abs=0.01)]


def test_sample_size_is_capped_per_label(spark):
    label_rows = [(n, 0) for n in range(20)] + [(3, 1), (None, 1), (21, None), (22, 2)]
    labels = table(spark, label_rows, "doc_id bigint, toxic int")
    examples = labelled(
        documents(spark, map(str, range(30))), labels, "toxic", max_per_label=5
    )
    assert values(examples, "label") == [0] * 5 + [1]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = load(spark, medium_dir, "labels")
    scores = queries.toxicity_scores(spark, medium_dir)
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    assert held_out_df.filter("predicted = toxic").count() >= 0.93 * held_out_df.count()

    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    load(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(queries.toxicity_scores(spark, str(tmp_path))) == values(scores)
