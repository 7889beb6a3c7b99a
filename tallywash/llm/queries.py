"""Queries that run each operator on a full corpus table with production settings.

Every query takes a Spark session and a directory containing the tables as `<table>.parquet`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.llm import (
    bpe,
    curve_search,
    impact_search,
    mixing,
    near_duplicates,
    quality,
    toxicity,
    warc_reader,
    warc_writer,
)
from tallywash.llm.examples import labelled
from tallywash.llm.superminhash import SimilarityConfig
from tallywash.llm.tables import load
from tallywash.llm.token_counts import count_tokens
from tallywash.llm.url_filter import Rule, UrlPolicy, apply_url_policy
from tallywash.llm.workers import sanitize_text
from tallywash.sources.scratch import new_scratch_path

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), total_share=1.0, max_epochs=3)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
URL_POLICY = UrlPolicy(
    rules=(
        Rule("allow", "com", "/"),
        Rule("block", "example.com", "/en/"),
        Rule("allow", "www.example.com", "/en/"),
        Rule("block", "net", "/es/"),
        Rule("block", "net", "/fr/"),
    ),
    # Keywords that indicate advertising, adult, gambling and spam hosts.
    blocked_words=(
        "ads",
        "adult",
        "bets",
        "betting",
        "casino",
        "pills",
        "porn",
        "spam",
        "xxx",
    ),
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(
    docs: DataFrame, data_dir: str, max_per_label: int = 50_000
) -> quality.QualityModel:
    """Train on `docs` as the raw corpus and up to `max_per_label` documents per quality label."""
    corpus, labels = (
        load(docs.sparkSession, data_dir, name) for name in ("documents", "labels")
    )
    return quality.fit(docs, labelled(corpus, labels, "quality", max_per_label))


def held_out() -> Column:
    """Return a predicate for the third of documents held out as the toxicity test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_per_label: int = 10_000
) -> toxicity.SubwordModel:
    """Train on up to `max_per_label` near-duplicate groups per label, excluding `held_out` rows."""
    corpus, labels = (load(spark, data_dir, name) for name in ("documents", "labels"))
    examples = labelled(corpus, labels.filter(~held_out()), "toxic")
    return toxicity.fit(
        examples, toxicity.TrainingConfig(max_examples=2 * max_per_label)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return near_duplicates.find_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's capture metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc_writer.write_pages(load(spark, data_dir, "pages"), warc_dir, datetime.now(UTC))
    records = warc_reader.read_records(spark, warc_dir).select(
        *("record_id", "record_type", "concurrent_to", "refers_to"),
        *("payload_bytes", "payload_digest"),
        F.when(F.col("record_type") == "metadata", F.col("payload")).alias("payload"),
    )

    def extract_page_id(metadata_col: str) -> Column:
        return warc_reader.metadata_field(F.col(metadata_col), "page-id").cast("bigint")

    payload_record = F.coalesce("original.response", "response")
    return warc_reader.with_originals(warc_reader.assemble_captures(records)).select(
        extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality importance weight and whether it was sampled."""
    docs = load(spark, data_dir, "documents")
    return quality.select_gumbel_top_k(docs, train_quality_model(docs, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = toxicity.score(
        load(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix under `MIX_CONFIG`."""
    return mixing.allocate_budget(load(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "source"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    joined_ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    token_counts = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five neighbours by integer inner product for every 50th vector."""
    return impact_search.top_k(
        *_load_queries_and_candidates(spark, data_dir), NUM_NEIGHBOURS
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate cosine neighbours for every 50th vector, using curve search."""
    return curve_search.nearest(
        *_load_queries_and_candidates(spark, data_dir), NUM_NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_POLICY`."""
    return apply_url_policy(load(spark, data_dir, "pages"), URL_POLICY)


def _load_queries_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = load(spark, data_dir, "embeddings")
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
