"""Test duplicate groups against brute force, and signatures against the SuperMinHash paper."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywash.llm import crowds, near_duplicates, queries, reference_sql, union_find
from tallywash.llm.superminhash import (
    FRACTION_BITS,
    UNSET,
    SimilarityConfig,
    compute_signatures,
)
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.building import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_clusters(texts, threshold_percent):
    shingle_sets, cluster_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low_id, high_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low_id if cluster_id == high_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


@pytest.fixture(scope="module")
def hard_texts():
    """Build texts that are difficult to cluster.

    Includes clusters near the similarity threshold (with and without their original text),
    texts that share a passage, and a chain of successive edits.
    """
    rng = random.Random(1)
    included_base, omitted_base, passage, chain_tokens = (
        words(rng, 200) for _ in range(4)
    )
    token_lists = [included_base] * 30 + [
        apply_random_edits(rng, included_base, rng.randint(1, 6)) for _ in range(90)
    ]
    token_lists += [
        apply_random_edits(rng, omitted_base, rng.randint(2, 4)) for _ in range(70)
    ]
    token_lists += [passage + words(rng, rng.randint(5, 90)) for _ in range(80)]
    for _ in range(25):
        token_lists.append(chain_tokens := apply_random_edits(rng, chain_tokens, 3))
    texts = (
        [" ".join(tokens) for tokens in token_lists]
        + [random_text(rng, 50) for _ in range(20)]
        + EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    return [*texts, "A  b\tC", "a b c", "a b c d", "É", "é"]


@pytest.mark.parametrize("percent", [80, 85])
def test_duplicate_groups_match_brute_force(
    spark, request, monkeypatch, hard_texts, percent
):
    if percent == 85:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(crowds, "TILE", 8)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    groups_df = near_duplicates.find_duplicate_groups(
        documents(spark, hard_texts), SimilarityConfig(percent)
    )
    assert values(groups_df) == brute_force_clusters(hard_texts, percent)


def test_near_duplicate_query_matches_reference_sql(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert_matches_sql(groups_df, reference_sql.NEAR_DUPLICATE_GROUPS, small_dir)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each verification step."""
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return pair_counts


def test_comparisons_scale_linearly_with_cluster_size(spark, compared):
    rng = random.Random(2)
    original = words(rng, 150)
    passage = words(rng, 100)
    token_lists = [apply_random_edits(rng, original, 1) for _ in range(700)]
    token_lists += [passage + words(rng, 40) for _ in range(700)]
    groups_df = near_duplicates.find_duplicate_groups(
        documents(spark, map(" ".join, token_lists))
    )
    assert groups_df.filter("kept").count() == 701 and sum(compared) < 2 * len(
        token_lists
    )


def test_sparse_cluster_without_centre_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(4)
    template = words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, template, 2)) for _ in range(1500)]
    groups_df = near_duplicates.find_duplicate_groups(documents(spark, texts))
    assert values(groups_df) == brute_force_clusters(texts, 80) and sum(
        compared
    ) < 100 * len(texts)


def test_similarity_threshold_is_inclusive():
    tokens = [str(i) for i in range(24)]
    texts = pa.array([" ".join(tokens[:count]) for count in (24, 21, 20)])
    config = SimilarityConfig(85)
    original, at_threshold, below_threshold = config.shingle_sets(texts)
    assert config.links(original, at_threshold) and not config.links(
        original, below_threshold
    )


def test_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "C D"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "id", "kept", "count", "row"
    )
    assert values(near_duplicates.find_duplicate_groups(docs).distinct()) == [
        (None, 1, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    expected_rows = [(None, "a b"), (1, "c d"), (3, None), (4, None)]
    assert values(near_duplicates.deduplicate(docs)) == [
        (*row, *["mine"] * 4) for row in expected_rows
    ]


def test_empty_input(spark):
    assert values(near_duplicates.deduplicate(documents(spark, []))) == []


def test_union_find_resolves_long_chains_across_small_forests(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(union_find, "FOREST_NODES", 10)
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2000) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges_df = table(spark, edges, "a bigint, b bigint").repartition(3, F.hash("a"))
    expected = [(node, 0) for node in range(1, 400)]
    expected += [(node, 1000) for node in [*range(1001, 1300), 2000]]
    assert values(union_find.find_roots(edges_df)) == expected


def random_sets(num_sets, set_size):
    return list(
        np.random.default_rng(0).integers(
            2**64, size=(num_sets, set_size), dtype=np.uint64
        )
    )


def test_single_element_signature_has_distinct_rank_per_slot():
    ranks = compute_signatures(random_sets(50, 1), 64) >> FRACTION_BITS
    assert (np.sort(ranks, axis=1) == np.arange(64)).all()
    assert (compute_signatures([np.empty(0, np.uint64)], 64) == UNSET).all()


def test_early_termination_does_not_change_signatures():
    (elements,) = random_sets(1, 300)
    element_signatures = compute_signatures(list(elements[:, None]), 64)
    assert (compute_signatures([elements], 64) == element_signatures.min(axis=0)).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions, num_slots = random_sets(1500, 40), 128
    left, right = (
        compute_signatures([union[i : i + 30] for union in unions], num_slots)
        for i in (0, 10)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / num_slots
