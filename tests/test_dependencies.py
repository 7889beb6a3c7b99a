"""Functional dependency counts are exact, and near-unique columns add little shuffle cost."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from tallywash.operators.dependencies import dependencies
from tests.building import values
from tests.measuring import measure_shuffle_bytes


def test_unique_values_are_not_shuffled_per_column_pair(spark):
    df = spark.range(20_000).selectExpr(
        "id", *(f"id % {n} AS c{n}" for n in range(2, 8))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: dependencies(df).collect()) < 40 * 20_000
    )


def test_counts_are_exact_with_duplicate_and_null_keys(spark):
    rng = random.Random(0)
    rows = [
        [rng.randrange(size) or None for size in (3, 2000, 40, 900)] for _ in range(600)
    ]
    rows += [[1, None, 1, None], [2, 5000, None, None]]
    expected = []
    for i, j in permutations(range(4), 2):
        counts_by_key = defaultdict(Counter)
        for row in rows:
            if row[i] and row[j]:
                counts_by_key[row[i]][row[j]] += 1
        total = sum(counts.total() for counts in counts_by_key.values())
        consistent = sum(max(counts.values()) for counts in counts_by_key.values())
        conflicts = sum(len(counts) > 1 for counts in counts_by_key.values())
        pair = "wxyz"[i], "wxyz"[j]
        expected.append(
            (
                *pair,
                total,
                len(counts_by_key),
                conflicts,
                total - consistent,
                consistent / total,
            )
        )
    df = spark.createDataFrame(rows, "w int, x int, y int, z int")
    assert values(dependencies(df)) == expected
