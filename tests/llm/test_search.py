"""Test exact and approximate nearest-neighbour search against brute-force scoring."""

from itertools import product

import numpy as np
import pytest

from tallywash.llm import queries, reference_sql
from tallywash.llm.curve_pages import paginate, plan_shard_searches
from tallywash.llm.curve_search import CurveSettings, nearest
from tallywash.llm.hilbert import hilbert_keys
from tallywash.llm.impact_search import ImpactIndex, top_k
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.building import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def vectors(spark, embeddings):
    return table(spark, list(enumerate(embeddings.tolist())), VECTOR_SCHEMA)


def brute_force_top_k(embeddings, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return hits


def unit(embeddings):
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)


def test_top_k_is_exact_with_ties_outliers_and_many_shards(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.2, (900, 12)) * (rng.random((900, 12)) < 0.7)
    embeddings[::3], embeddings[10], embeddings[20], embeddings[31] = (
        embeddings[0],
        0,
        1e5 * embeddings[1],
        -1e-9,
    )
    vectors_df = vectors(spark, embeddings)
    hits_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        shard_rows=250,
        block_rows=40,
    )
    assert values(hits_df) == brute_force_top_k(
        np.floor(256 * embeddings).astype(int), range(0, 900, 10), 5
    )


@pytest.mark.parametrize("spread", [2, 40, 100_000])
def test_index_scan_terminates_early_without_missing_top_k(spread):
    rng = np.random.default_rng(spread)
    embeddings = rng.laplace(0, spread, (3000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(len(embeddings)), embeddings)
    num_candidates = 0
    for query_id in range(100):
        candidate_ids, _ = index.possible_members(embeddings[query_id], query_id, 5)
        assert {
            vec_id for _, _, vec_id, _ in brute_force_top_k(embeddings, [query_id], 5)
        } <= set(candidate_ids)
        num_candidates += len(candidate_ids)
    assert (
        index.postings_read < 0.8 * 100 * embeddings.size
        and num_candidates < 0.03 * 100 * len(embeddings)
    )


def test_exact_neighbours_query_matches_reference_sql(spark, small_dir):
    hits_df = queries.exact_neighbours(spark, small_dir)
    assert_matches_sql(hits_df, reference_sql.EXACT_NEIGHBOURS, small_dir)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_meets_target_for_non_probe_queries(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = (
        rng.normal(0, 3, (clusters, 48)) + 5 if clusters > 1 else np.zeros((1, 48))
    )
    embeddings = centres[rng.integers(clusters, size=4000)] + rng.normal(
        size=(4000, 48)
    )
    vectors_df = vectors(spark, embeddings)
    settings = CurveSettings(probes=64, shard_rows=150)
    hits = values(
        nearest(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, settings)
    )
    embeddings = unit(embeddings)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            embeddings, range(0, 4000, 10), 5
        )
    }
    assert len(hits) == len(ground_truth)
    assert sum(
        (query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in hits
    ) >= 0.9 * len(ground_truth)
    assert all(
        abs(score - embeddings[query_id] @ embeddings[vec_id]) < 1e-12
        for query_id, _, vec_id, score in hits
    )


def test_query_searches_only_shards_with_neighbouring_keys(spark):
    rows = [(key, [key, -key], key // 100, None) for key in range(3000)]
    rows += [(key, [key, -key], None, key) for key in (0, 1499, 2950)]
    points = table(spark, rows, "id bigint, keys array<bigint>, shard int, mark bigint")
    searches = plan_shard_searches(paginate(points), reach=2, least_rows=3).collect()
    assert {search.id for search in searches} == {0, 1499, 2950}
    for query_id, _, windows in searches:
        for window in windows:
            min_key, max_key = sorted((abs(window.low), abs(window.high)))
            assert (
                min_key <= max(query_id - 2, 0)
                and query_id + 2 <= max_key < min_key + 300
            )
            searched_shards = {
                s.shard for s in searches if s.id == query_id and window in s.windows
            }
            assert searched_shards == set(range(min_key // 100, max_key // 100 + 1))


def test_near_duplicate_cluster_search_is_exact_and_deterministic(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1500, 16))
    embeddings[::3] = embeddings[0] + rng.normal(0, 1e-4, (500, 16))
    vectors_df = vectors(spark, embeddings)
    settings = CurveSettings(curves=4, shard_rows=40)
    hits, repartitioned_hits = (
        values(nearest(df.filter("vec_id % 10 = 0"), df, 5, settings))
        for df in (vectors_df, vectors_df.repartition(5))
    )
    ground_truth = brute_force_top_k(unit(embeddings), range(0, 1500, 30), 5)
    assert [hit[:3] for hit in hits if hit[0] % 3 == 0] == [
        hit[:3] for hit in ground_truth
    ]
    assert hits == repartitioned_hits


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    embeddings = np.random.default_rng(0).normal(size=(900, 8))
    embeddings[::3] = embeddings[0]
    vectors_df = vectors(spark, embeddings)
    hits_df = nearest(vectors_df.filter("vec_id IN (3, 897)"), vectors_df, 3)
    assert [row[2] for row in values(hits_df)] == [0, 6, 9, 0, 3, 6]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (top_k, [(0, 1, 2, 131072), (0, 2, 1, 65536), (0, 3, 3, 0), (0, 4, 4, 0)]),
        (nearest, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, 0.0)]),
    ],
)
def test_edge_case_vectors_and_empty_input(spark, search, expected):
    embeddings = [
        [1.0, 0.0],
        [1.0],
        [2.0, 0.0, 0.0],
        [0.0, 0.0],
        [],
        None,
        [1.0, None],
        [NAN],
    ]
    rows = [
        *enumerate([*embeddings, [-INFINITY], [0.0, 1e300]]),
        (None, [9.0]),
        (1, [1.0]),
        (1, [5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "id", "vector", "score", "asks"
    )
    queries_df = vectors_df.filter("vec_id IN (0, 5, 6, 7)")
    assert values(search(queries_df, vectors_df, 5)) == expected
    assert values(search(queries_df, vectors_df.limit(0), 5)) == []
    assert values(search(queries_df.limit(0), vectors_df, 5)) == []
