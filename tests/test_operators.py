"""Test the distributed operators against brute-force reference implementations in Python."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallywash.operators import similarity
from tallywash.operators.blocking import BlockingKey, candidate_pairs
from tallywash.operators.casting import cast_columns
from tallywash.operators.clipping import clipped_means
from tallywash.operators.components import connected_components
from tallywash.operators.duplicates import number_duplicates
from tallywash.operators.impute import (
    column_means,
    column_medians,
    fill_with_group_mean,
)
from tallywash.operators.joins import (
    BROADCAST_SETTING,
    DEFAULT_BROADCAST_BYTES,
    measure,
)
from tallywash.operators.ordering import (
    max_rows_per_key,
    with_running_totals,
    with_rank,
)
from tallywash.operators.periods import build_validity_periods
from tallywash.operators.profile import profile_partitions
from tallywash.operators.quantiles import compute_medians, compute_percentiles
from tallywash.operators.rules import filter_valid, rejected
from tallywash.operators.sampling import stratified_sample
from tallywash.operators.similarity import find_pairs_within_one_edit
from tallywash.operators.slips import find_scale_errors
from tallywash.operators.spelling import correct_spellings
from tests.building import values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed():
    """Return key-value pairs with a hot key, a null key, a single-row key and many ties."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (rng.choice(keys), rng.choice([5, rng.randrange(-99, 99)])) for _ in range(900)
    ]
    return [*rows, ("alone", 3), ("a", 2**40), ("b", -(2**40))]


def reference_connected_components(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_running_totals_accumulate_across_range_partitions(spark, skewed):
    rows = [(position, key, value) for position, (key, value) in enumerate(skewed)]
    df = spark.createDataFrame(rows, "place int, key string, value bigint")
    result_df = with_running_totals(df, ["key"], ["place"], {"sum": F.col("value")})
    groups = reference_connected_components(skewed)
    running_totals = Counter()
    expected = []
    for position, key, value in rows:
        expected.append((position, running_totals[key], sum(groups[key])))
        running_totals[key] += value
    assert values(result_df, "place", "sum_before", "sum_total") == expected


def test_rank_is_one_plus_count_of_higher_values(spark, skewed):
    groups = reference_connected_components(skewed)
    ranked_df = with_rank(
        spark.createDataFrame(skewed, "key string, value bigint"), ["key"], "value"
    )
    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in skewed
    )


def test_percentiles_and_medians_are_exact(spark, skewed):
    df = spark.createDataFrame(
        [*skewed, ("a", None), ("void", None)], "key string, v bigint"
    )
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    groups = {
        key: sorted(group)
        for key, group in reference_connected_components(skewed).items()
    }
    assert {
        row[0]: row[1:]
        for row in compute_percentiles(df, ["key"], "v", percentiles).collect()
    } == {
        key: (
            len(group),
            *(group[-(-p * len(group) // 100) - 1] for p in percentiles.values()),
        )
        for key, group in groups.items()
    }
    assert dict(compute_medians(df, ["key"], "v").collect()) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_max_rows_per_key_keeps_ties_and_all_null_groups(spark):
    rows = [("a", 2), ("a", 2), ("a", 1), ("a", None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "key string, value int")
    assert (
        values(max_rows_per_key(df, ["key"], "value"))
        == [(None, None)] * 2 + [("a", 2)] * 2
    )


def reference_sigma_clip(numbers):
    remaining, iterations = [Fraction(number) for number in numbers], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [
            number for number in remaining if (number - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(numbers) - len(remaining),
                iterations,
                pytest.approx(float(mean)),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.lognormvariate(10, 0.6) for _ in range(300)],
        "all equal": [0.1] * 30,
        "single": [7.0],
        "exactly on the limit": [0.1] * 9 + [1.3],
        "huge outlier": [rng.gauss(5e4, 10) for _ in range(60)] + [5.02e4, 1e15],
        "narrow and far from zero": [1e12 + rng.randrange(4) for _ in range(60)]
        + [1e12 + 40],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    result_df = clipped_means(
        spark.createDataFrame(rows, "key string, value double"), "key", "value"
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        key: reference_sigma_clip(group) for key, group in groups.items()
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(1000), 300)
    star = [(5000, leaf) for leaf in range(2000, 2400)]
    edges = [*itertools.pairwise(chain), *star, (-1, -2), (-2, -1), (9999, 9999)]
    result_df = connected_components(spark.createDataFrame(edges, "x bigint, y bigint"))
    expected = [chain, [5000, *range(2000, 2400)], [-1, -2]]
    assert values(result_df) == sorted(
        (n, min(nodes), len(nodes)) for nodes in expected for n in nodes
    )


def test_connected_components_planning_stays_fast_over_many_iterations(
    spark, configure
):
    configure({BROADCAST_SETTING: str(DEFAULT_BROADCAST_BYTES)})
    chain_df = spark.range(200_000).select("id", F.col("id") + 1)
    assert values(
        connected_components(chain_df).groupBy("component", "size").count()
    ) == [(0, 200_001, 200_001)]


def reference_edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_finds_all_pairs_within_one_edit(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(250), rng.choice("xxy"), "".join(rng.choices("ab🎁", k=length)))
        for length in rng.choices(range(9), k=300)
    ]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in itertools.permutations(rows, 2):
        if (
            a < b
            and block_a == block_b
            and (distance := reference_edit_distance(text_a, text_b)) <= 1
        ):
            expected[a, b] = min(distance, expected.get((a, b), 1))
    null_key_rows = [(None, "x", "a"), (1, None, "a")]
    df = spark.createDataFrame(rows + null_key_rows, ["id", "block", "text"])
    result_df = find_pairs_within_one_edit(df, "id", "block", "text")
    assert values(result_df) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(5).choices("abc ", k=4000))
    rows = [
        (1, 0, text + "x"),
        (2, 0, text + "y"),
        (3, 0, text + "zz"),
        (4, 0, text[1:] + "x"),
    ]
    df = spark.createDataFrame(rows, ["id", "block", "text"])
    assert values(find_pairs_within_one_edit(df, "id", "block", "text")) == [
        (1, 2, 1),
        (1, 4, 1),
    ]


def test_finds_single_edit_for_every_position_and_segment_count(spark):
    edit_operations = [("é", 0), ("é", 1), ("", 1)]
    rows, expected = [], []
    for length in (1, 2, 31, 32, 49, 50, 72):
        text = "".join(random.Random(length).choices("abc", k=length))
        for pos, (inserted, num_deleted) in itertools.product(
            range(length), edit_operations
        ):
            key = len(rows)
            rows += [
                (key, key, text),
                (key + 1, key, text[:pos] + inserted + text[pos + num_deleted :]),
            ]
            expected.append((key, key + 1, 1))
    df = spark.createDataFrame(rows, ["id", "block", "text"])
    assert values(find_pairs_within_one_edit(df, "id", "block", "text")) == expected


def test_candidate_pairs_include_a_match_as_good_as_any_in_the_same_block(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdef", k=4)) for _ in range(40)]
    choices = [[0, 0, 0, 1, None], [*range(6), None], range(40), [*texts, None]]
    rows = sorted({tuple(map(rng.choice, choices)) for _ in range(400)}, key=repr)
    keys = [BlockingKey("w"), BlockingKey("xy")]
    columns = {name: F.col(name) for name in "wxyz"}
    measured = measure(spark.createDataFrame(rows, "w int, x int, y int, z string"))
    pairs = candidate_pairs(measured, columns, keys, text="z", edits=0).collect()

    def compare_fields(a, b, equal):
        field_pairs = zip("wxyz", a, b, strict=True)
        return {
            name
            for name, x, y in field_pairs
            if None not in (x, y) and (x == y) == equal
        }

    candidates = reference_connected_components([*pairs, *((b, a) for a, b in pairs)])
    for a, b in itertools.permutations(rows, 2):
        if any(key <= compare_fields(a, b, True) for key in keys):
            assert any(
                compare_fields(a, b, True) <= compare_fields(a, c, True)
                and compare_fields(a, c, False) <= compare_fields(a, b, False)
                for c in candidates[a]
            )
    assert len(pairs) < 10 * len(rows)


def test_pairs_for_a_hot_spelling_are_spread_across_tasks(spark):
    skewed_df = spark.range(1000).selectExpr("id", "1 AS group", "'orla venn' AS text")
    assert (
        find_pairs_within_one_edit(skewed_df, "id", "group", "text").count()
        == 1000 * 999 // 2
    )
    self_pair_df = spark.createDataFrame([(7, 7)], "spelling_a int, spelling_b int")
    pairs_df = similarity._expand_to_record_pairs(
        skewed_df.withColumn("spelling", F.lit(7)), self_pair_df
    )
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 1000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_sigma_clipping_removes_values_that_overflow_when_squared(spark):
    rows = [("a", float(pay)) for pay in range(100)] + [("a", 1e160), ("a", -1.7e308)]
    clipped_df = clipped_means(
        spark.createDataFrame(rows, "key string, pay double"), "key", "pay"
    )
    assert values(clipped_df) == [("a", 100, 2, 2, 49.5)]


def test_validity_periods_span_range_partitions(spark):
    rng = random.Random(6)
    states_by_key = {
        "restless": rng.choices(["a", "b", None], k=300),
        "steady": ["a"] * 400,
        "slow": [None] * 150 + ["a"] * 200 + [None],
        "once": ["b"],
    }
    expected = []
    for key, states in sorted(states_by_key.items()):
        starts = [
            t for t, state in enumerate(states) if t == 0 or state != states[t - 1]
        ]
        expected += [
            (key, t, end, states[t])
            for t, end in itertools.zip_longest(starts, starts[1:])
        ]
    rows = [
        (key, t, state)
        for key, states in states_by_key.items()
        for t, state in enumerate(states)
    ]
    log_df = spark.createDataFrame(rows, "key string, time int, label string")
    assert values(build_validity_periods(log_df, "key", "time", ["label"])) == expected


def test_duplicates_are_numbered_without_gaps(spark):
    df = spark.createDataFrame(
        [("many",)] * 25 + [(None,)] * 10 + [("one",)], "text string"
    )
    assert values(number_duplicates(df, copies_per_task=10)) == [
        *((None, copy_number) for copy_number in range(1, 11)),
        *(("many", copy_number) for copy_number in range(1, 26)),
        ("one", 1),
    ]


def test_stratified_sample_depends_on_seed_but_not_partitioning_or_margin(
    spark, skewed
):
    df = spark.createDataFrame(skewed, "key string, value bigint")
    sample = values(stratified_sample(df, "key", 10, seed=1))
    assert Counter(key for key, _, _ in sample) == {
        key: -(-len(group) // 10)
        for key, group in reference_connected_components(skewed).items()
    }
    assert not Counter(row[:2] for row in sample) - Counter(skewed)
    assert (
        values(stratified_sample(df.repartition(3), "key", 10, seed=1, margin=0.1))
        == sample
    )
    assert values(stratified_sample(df, "key", 10, seed=2)) != sample


def test_corrections_prefer_most_frequent_spelling_and_are_not_transitive(spark):
    words = ["cart"] * 30 + ["card"] * 20 + ["care", "cares", None]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    assert values(correct_spellings(df, "word", one_in=10)) == [
        ("card", 20, "card", "common"),
        ("care", 1, "cart", "corrected"),
        ("cares", 1, "cares", "unmatched"),
        ("cart", 30, "cart", "common"),
    ]


def test_scale_errors_are_distinguished_from_other_outliers(spark):
    groups = {
        "full": [
            1100.0,
            1200.0,
            1200.0,
            1300.0,
            90.0,
            115_000.0,
            115_000.0,
            4000.0,
            10.0,
            0.0,
        ],
        "small": [1200.0, 1200.0, 1200.0, 120_000.0, -1.0, None],
        None: [1200.0] * 9 + [120_000.0],
    }
    rows = [(key, pay) for key, group in groups.items() for pay in group]
    df = spark.createDataFrame(rows, "key string, pay double")
    assert values(
        find_scale_errors(df, "key", "pay", {"monthly": 1 / 12, "cents": 100})
    ) == [
        ("full", 90.0, 1200.0, 9, "monthly", pytest.approx(1080)),
        *[("full", 115_000.0, 1200.0, 9, "cents", 1150.0)] * 2,
        ("small", 120_000.0, 1200.0, 4, "cents", 1200.0),
    ]
    with pytest.raises(ValueError, match="tolerance"):
        find_scale_errors(df, "key", "pay", {"double": 2})


def test_integer_imputation_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(2, 3, None), (3, 4, None)], "a int, b bigint, c double"
    )
    assert df.agg(*column_means(df, {"a": 0, "b": 0, "c": 2})).first() == (2, 4, None)
    assert column_medians(df, ["a", "b", "c"]).first() == (2, 4, None)


def test_group_mean_imputation_falls_back_to_global_mean_then_null(spark):
    rows = [("a", 10.0, -1), ("a", -99.0, None), ("a", None, -1)]
    rows += [(None, 30.0, -1), (None, None, -1)]
    df = spark.createDataFrame(rows, "team string, pay double, age int")
    imputed_df = fill_with_group_mean(
        df, "team", {"pay": F.col("pay") >= 0, "age": F.col("age") >= 0}
    )
    assert values(imputed_df, "pay", "pay_source", "age_source") == [
        (-99.0, "given", "none"),
        (10.0, "given", "given"),
        (10.0, "team", "given"),
        (20.0, "overall", "given"),
        (30.0, "given", "given"),
    ]


def test_rule_evaluating_to_null_fails_validation(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (-1, None)], "a int, b int")
    rules = {"bad_a": F.col("a") > 0, "bad_b": F.col("b") > 0}
    assert values(filter_valid(df, rules)) == [(1, 1)]
    assert values(rejected(df, rules), "reasons") == ["bad_a", "bad_a,bad_b"]


def test_invalid_casts_return_null(spark):
    df = spark.createDataFrame(
        [(2**40, 1e300, "2024-1-5")], "a bigint, b double, c string"
    )
    assert cast_columns(df, {"a": "int", "b": "float", "c": "date"}).first() == (
        None,
        None,
        None,
    )


def test_partition_profile_counts_empty_partitions(spark):
    df = spark.range(0, 40, numPartitions=4).filter("id < 16")
    assert profile_partitions(df).first() == (4, 2, 16, 0, 10, 4.0, 2.5)
