"""Unsupervised probabilistic record linkage for employee records.

Implements the Fellegi-Sunter (1969) model, which compares each field's agreement rate among matches
(m) with its rate among non-matches (u). The u probabilities are estimated from random pairs and the
m probabilities by expectation maximisation. A field that is null on either side has zero weight.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import row_hash, row_fingerprint
from tallywash.functions.dates import lenient_date
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import fold_spacing, letters_only
from tallywash.operators.blocking import BlockingKey, candidate_pairs
from tallywash.operators.duplicates import drop_all_null_rows
from tallywash.operators.joins import MeasuredTable, join_lookup, measure
from tallywash.plans.employees.cleaning import DEFAULT_POLICY, with_finite_salary
from tallywash.plans.employees.identity import cluster_ids
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import EMPLOYEE_FIELDS, EMPLOYEES

FIELDS = list(EMPLOYEE_FIELDS)
DIFFERENT, CLOSE, EQUAL = range(3)
CLOSE_NAME_EDITS = 2
# A single false positive merges two people, so the threshold must be well above 0.5.
LINK_PROBABILITY = 0.9

# Records are compared if they agree on all parts of any blocking key. No field is in every key,
# and a typo in a name leaves its first or last word intact. Gender and department are not
# selective enough for blocking, so they only contribute to the score.
_FACTS = ("join_date", "age", "salary")
_WORDS = ("first_word", "last_word")
BLOCKING_KEYS = [
    BlockingKey({"emp_id"}),
    *(BlockingKey({"name", field}) for field in _FACTS),
    *(
        BlockingKey({word, *fields})
        for word in _WORDS
        for fields in combinations(_FACTS, 2)
    ),
]

_MAX_ITERATIONS = 200


def link_records(employees: DataFrame) -> DataFrame:
    """Return scored candidate pairs of normalized records, as `<field>_a` and `<field>_b`.

    `match_weight` is the log2 likelihood ratio. `match_probability` also includes the prior odds of
    a match in a table of this size. The pairs include a best match for every record and, at any
    probability threshold, give the same connected components as all within-block pairs would.
    """
    records = measure(_normalize_records(employees))
    candidates = checkpoint(_compare_pairs(_candidate_pairs(records)))
    random_pairs = _compare_pairs(_random_pairs(records))
    total_pairs = records.count * (records.count - 1) / 2
    weights, prior = _fit(
        _count_agreement_patterns(candidates),
        _count_agreement_patterns(random_pairs),
        total_pairs,
    )

    match_weight = sum(
        zero_if_null(F.get(F.lit(level_weights.tolist()), name))
        for name, level_weights in zip(FIELDS, weights, strict=True)
    )
    return candidates.select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for side in "ab"
            for name in FIELDS
        ),
        match_weight.alias("match_weight"),
        (1 / (1 + F.pow(2.0, -(match_weight + prior)))).alias("match_probability"),
    )


def best_partners(pairs: DataFrame) -> DataFrame:
    """Reduce `link_records` pairs to one row per record `_a` with its top-scoring match `_b`."""
    cols_a, cols_b = ([f"{name}_{side}" for name in FIELDS] for side in "ab")
    score_cols = ["match_weight", "match_probability"]
    swapped = (
        F.col(old).alias(new)
        for old, new in zip(cols_b + cols_a, cols_a + cols_b, strict=True)
    )
    both_directions = F.struct(*cols_a, *cols_b), F.struct(*swapped)
    best_match = F.max(F.struct(*score_cols, *cols_b)).alias("best")
    matches = (
        pairs.select(F.inline(F.array(*both_directions)), *score_cols)
        .groupBy(cols_a)
        .agg(best_match)
    )
    return matches.select(*cols_a, *(f"best.{name}" for name in cols_b + score_cols))


def linked_people(
    employees: DataFrame, pairs: DataFrame, min_probability: float = LINK_PROBABILITY
) -> DataFrame:
    """Return each id with `person_id` and `id_count`, clustering `link_records` matches transitively.

    A record without an id gets no output row, but can still connect two records that have one.
    """
    matches = pairs.filter(F.col("match_probability") >= min_probability)
    id_a, id_b = F.col("emp_id_a"), F.col("emp_id_b")
    fingerprint_a, fingerprint_b = (
        row_fingerprint([f"{name}_{side}" for name in FIELDS]) for side in "ab"
    )
    single_id_matches = matches.filter(id_a.isNull() != id_b.isNull()).select(
        F.coalesce(id_a, id_b).alias("emp_id"),
        F.when(id_a.isNull(), fingerprint_a).otherwise(fingerprint_b).alias("record"),
    )
    min_ids = single_id_matches.groupBy("record").agg(F.min("emp_id").alias("lowest"))
    indirect_edges = join_lookup(single_id_matches, min_ids, ["record"]).select(
        "emp_id", "lowest"
    )
    return cluster_ids(
        employees, matches.select(id_a, id_b).dropna().union(indirect_edges)
    )


def _normalize_records(employees: DataFrame) -> DataFrame:
    """Normalize text and dates, set out-of-range values to null and deduplicate the records."""
    validated = {
        name: F.when(in_range, F.col(name))
        for name, in_range in DEFAULT_POLICY.in_range.items()
    }
    normalized = {
        "name": fold_spacing("name"),
        "gender": fold_spacing("gender"),
        "department": letters_only("department"),
        "join_date": lenient_date("join_date"),
    }
    return (
        drop_all_null_rows(with_finite_salary(employees))
        .withColumns(validated | normalized)
        .distinct()
    )


def _candidate_pairs(records: MeasuredTable) -> DataFrame:
    """Generate candidate pairs `a` and `b` that include a best match for every record."""
    key_exprs = {name: F.col(name) for name in ("emp_id", "name", *_FACTS)} | {
        "first_word": F.substring_index("name", " ", 1),
        "last_word": F.substring_index("name", " ", -1),
    }
    return candidate_pairs(records, key_exprs, BLOCKING_KEYS, "name", CLOSE_NAME_EDITS)


def _random_pairs(records: MeasuredTable) -> DataFrame:
    """Sample pseudo-random pairs as presumed non-matches, about one per four records."""
    record = F.struct(*FIELDS)
    record_hash = row_hash(FIELDS)
    return (
        records.rows.groupBy(F.pmod(record_hash, F.lit(records.count // 3 + 1)))
        .agg(
            F.min_by(record, record_hash).alias("a"),
            F.max_by(record, record_hash).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add an agreement level column named after each field, null if either side is null."""

    def compare_field(name: str) -> Column:
        a, b = F.col("a")[name], F.col("b")[name]
        agreement = F.when(a == b, EQUAL)
        if name == "name":
            agreement = agreement.when(F.levenshtein(a, b, CLOSE_NAME_EDITS) > 0, CLOSE)
        return agreement.when(a != b, DIFFERENT).alias(name)

    return pairs.select("a", "b", *map(compare_field, FIELDS))


def _count_agreement_patterns(comparisons: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot agreement patterns, indexed by (pattern, field, level), and their pair counts.

    Seven fields allow fewer than 3,000 patterns, so they fit in driver memory at any table size.
    """
    rows = comparisons.groupBy(*FIELDS).count().collect()
    table = np.array(rows, dtype=float).reshape(len(rows), len(FIELDS) + 1)
    return (table[:, :-1, None] == [DIFFERENT, CLOSE, EQUAL]).astype(float), table[
        :, -1
    ]


def _fit(
    candidates: tuple[np.ndarray, np.ndarray],
    strangers: tuple[np.ndarray, np.ndarray],
    all_pairs: float,
) -> tuple[np.ndarray, float]:
    """Estimate the log2 match weight per field and level, and the log2 prior odds of a match."""

    def estimate_level_probs(
        patterns: np.ndarray, pair_counts: np.ndarray
    ) -> np.ndarray:
        smoothed_counts = np.einsum("p,pfl->fl", pair_counts, patterns) + 0.5
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    patterns, pair_counts = candidates
    u_probs = estimate_level_probs(*strangers)
    num_disagreements = patterns[:, :, DIFFERENT].sum(axis=1)
    match_counts = pair_counts * (2 * num_disagreements < patterns.sum(axis=(1, 2)))
    for _ in range(_MAX_ITERATIONS):
        weights = np.log2(estimate_level_probs(patterns, match_counts) / u_probs)
        # Agreement must never score below disagreement. Candidate pair generation relies on this.
        weights = np.maximum(weights, weights[:, [DIFFERENT]])
        prior = float(
            np.log2((match_counts.sum() + 0.5) / (all_pairs - match_counts.sum() + 0.5))
        )
        odds = np.exp2(np.einsum("pfl,fl->p", patterns, weights) + prior)
        previous_counts = match_counts
        match_counts = pair_counts * odds / (1 + odds)
        if np.allclose(previous_counts, match_counts):
            break
    return weights, prior


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee record's best match and its match probability."""
    return best_partners(link_records(EMPLOYEES.load(spark, data_dir)))


def learned_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all employee ids by person, tolerating name typos and missing join dates."""
    employees = EMPLOYEES.load(spark, data_dir)
    return linked_people(employees, link_records(employees))
