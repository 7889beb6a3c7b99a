"""Test that each source meets its word budget exactly and the mix matches the allocation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywash.llm import queries
from tallywash.llm.mixing import MixConfig, allocate_budget, mix, word_count
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    """Build rows for sources of 10, 600, 30 and 360 words, in code point order of source name."""
    rng = random.Random(0)
    doc_sizes = {"Z": [10], "a": [7, 13] * 30, "é": [15, 0, 15], None: [9] * 40}
    records = [
        (random_text(rng, size), source)
        for source in doc_sizes
        for size in doc_sizes[source]
    ]
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


def summarize_by_source(allocation_df):
    return values(
        allocation_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )


def test_allocation_applies_caps_iteratively_and_meets_budgets_exactly(
    spark, as_if_large, rows
):
    allocation_df = allocate_budget(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA), queries.MIX_CONFIG
    ).cache()
    # Z is capped at 30, which raises the share of é from 77 to 121, capped in turn at 90.
    # The remaining 880 words are split 2:5.
    assert summarize_by_source(allocation_df) == [
        (None, 360, 880 * 5 / 7, 629),
        ("Z", 10, 30.0, 30),
        ("a", 600, 880 * 2 / 7, 251),
        ("é", 30, 90.0, 90),
    ]
    assert allocation_df.filter("taken > 3 * size").isEmpty()
    assert values(allocation_df.filter("try_mod(taken, size) > 0"), "source") in (
        [None],
        [None, "a"],
    )


def test_mix_matches_allocation_regardless_of_row_order_and_partitioning(spark, rows):
    allocated_counts = values(
        allocate_budget(table(spark, rows, SOURCE_DOCUMENT_SCHEMA), queries.MIX_CONFIG),
        "doc_id",
        "taken",
    )
    docs = with_conflicting_columns(
        table(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA, 2),
        "key",
        "size",
        "left",
        "doc",
        "col",
    )
    mixed_df = mix(docs, queries.MIX_CONFIG)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.key == "mine"
        word_counts[row.doc_id] += len(row.text.split())
    assert mixed_df.columns == docs.columns and word_counts == Counter(
        dict(allocated_counts)
    )


def test_allocation_respects_named_weights_total_share_and_seed(spark, rows):
    docs = table(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    first_df, second_df = (
        allocate_budget(docs, MixConfig({"a": 3, None: 1}, 0.2, seed=seed))
        for seed in (0, 1)
    )
    assert [row[3] for row in summarize_by_source(first_df)] == [50, 0, 150, 0]
    assert values(first_df, "doc_id", "taken") != values(second_df, "doc_id", "taken")


def test_budget_cutoff_within_duplicate_rows_with_null_ids(spark):
    docs = table(
        spark,
        [(None, " one  two\tthree ", "a")] * 10 + [(None, None, "b")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    config = MixConfig([1], total_share=0.27)
    assert values(allocate_budget(docs, config), "taken") == [0] * 8 + [2, 3, 3]
    assert values(mix(docs, config), "text") == [
        " one  two",
        *[" one  two\tthree "] * 2,
    ]


def test_empty_input_and_blank_text(spark):
    assert (
        values(mix(table(spark, [], SOURCE_DOCUMENT_SCHEMA), queries.MIX_CONFIG)) == []
    )
    allocation_df = allocate_budget(
        table(spark, [(1, " ", None)], SOURCE_DOCUMENT_SCHEMA), queries.MIX_CONFIG
    )
    assert values(allocation_df) == [(1, None, 0, 0, 0.0, 0)]


def test_word_count_splits_only_on_ascii_whitespace(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count())
    expected = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert values(counts_df) == list(enumerate(expected))


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
