"""Test that each pipeline stage removes exactly the documents it is meant to filter."""

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tallywash.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tallywash.llm.tables import load
from tallywash.sources.scratch import materialize
from tests.building import values
from tests.llm.building import random_text, table, with_conflicting_columns

DOCUMENT_TABLE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text or "")) for n, text in texts
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_TABLE_SCHEMA), "key", "toxicity", "kept", "size"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(spark, labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    # The low-quality texts and the insult are synthetic.
    rng = random.Random(0)
    clean = {n: random_text(rng, 120) for n in range(200)}
    low_quality = {
        n: random_text(rng, 80).replace(" ", "$$$ ") for n in range(200, 240)
    }
    toxic = {
        n: f"{random_text(rng, 50)} clodhoax {random_text(rng, 20)}"
        for n in range(240, 280)
    }
    duplicates_and_blanks = {
        1001: clean[1],
        1003: clean[3] + " an addition",
        1005: None,
        1007: " ",
    }
    labels = [(n, int(n not in low_quality), int(n in toxic)) for n in range(0, 280, 2)]
    texts = [
        *(clean | low_quality | toxic | duplicates_and_blanks).items(),
        (5, clean[5]),
    ]
    data_dir = write_tables(spark, tmp_path, texts, labels)

    outputs = [load(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    input_df, high_quality_df, non_toxic_df, deduplicated_df, mixed_df, encoded_df = (
        outputs
    )

    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    assert values(high_quality_df, "doc_id") == sorted([*clean, 5, *toxic, 1001, 1003])
    assert values(non_toxic_df, "doc_id") == sorted([*clean, 5, 1001, 1003])
    assert values(deduplicated_df, "doc_id") == list(clean)
    word_counts = Counter()
    for source, text, n_chars in values(mixed_df, "source", "text", "n_chars"):
        assert n_chars == len(text)
        word_counts[source] += len(text.split())
    assert word_counts == {"a": 15_000, "b": 6000, None: 3000}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    assert values(encoded_df, "doc_id", "token_ids", "lossless") == sorted(
        (doc_id, tokenizer.encode(text).ids, True)
        for doc_id, text in values(mixed_df, "doc_id", "text")
    )


def test_empty_input(spark, tmp_path):
    assert (
        values(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
    )
