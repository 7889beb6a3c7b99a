"""Curate, mix and tokenize raw documents into a training dataset.

Each stage takes a session, the previous stage's output and the corpus table directory. All stages
except the last preserve their input columns. Edge cases are handled as documented by each operator:
documents without words are dropped in the first stage, and duplicate rows in the third.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.llm import bpe, mixing, near_duplicates, quality, queries, toxicity
from tallywash.llm.tables import load
from tallywash.session import build_session
from tallywash.sources.scratch import release_materialized, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high quality."""
    return quality.resample(docs, queries.train_quality_model(docs, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the subword classifier flags as toxic."""
    return toxicity.drop_toxic_docs(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, matching pairs with at least 80% five-word shingle overlap."""
    return near_duplicates.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it, so output ids may repeat."""
    return mixing.mix(docs, queries.MIX_CONFIG).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with `token_ids`, `n_tokens` and a `lossless` round-trip flag."""
    encoded_df = bpe.round_trip(
        docs, queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    metrics = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediates to shared Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        stage_df = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_df
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Curate, mix and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
