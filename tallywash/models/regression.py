"""Linear regression with per-group effects and out-of-fold predictions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.operators.joins import join_lookup
from tallywash.sources.scratch import checkpoint

# Pseudo-count of rows that shrinks each group's effect toward zero.
GROUP_SHRINKAGE = 1.0
# L2 penalty on the slopes; it matters only when there are very few rows.
RIDGE_PENALTY = 1.0


def predict_out_of_fold(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    target_col: str,
    fold_key: Column,
    num_folds: int = 5,
) -> DataFrame:
    """Add `prediction`: intercept + slopes * features + group effect. Scans `df` twice.

    Rows are assigned to folds by hashing `fold_key`, and each fold is predicted by a model trained
    on the other folds' labelled rows. Least squares needs only sums of products, so one aggregate
    per group and fold fits all models, for any number of groups. Features must not be null.
    """
    df = df.withColumn("_fold", F.pmod(F.hash(fold_key), F.lit(num_folds)))
    terms = [F.lit(1.0), *map(F.col, feature_cols), F.col(target_col)]
    term_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("_fold")
    )
    training_stats = checkpoint(
        df.filter(F.col(target_col).isNotNull())
        .groupBy(group_col, "_fold")
        .agg(
            *(
                F.sum(terms[i] * terms[j]).alias(_sum_column_name(i, j))
                for i, j in term_pairs
            )
        )
        .withColumn("_fold", F.explode(other_folds))
        .groupBy(group_col, "_fold")
        .agg(
            *(
                F.sum(_sum_column_name(i, j)).alias(_sum_column_name(i, j))
                for i, j in term_pairs
            )
        )
    )

    # Term 0 is the intercept, so its products are the group's row count and column sums.
    sums = [F.col(_sum_column_name(0, i)) for i in range(len(terms))]
    smoothed_count = sums[0] + GROUP_SHRINKAGE
    scatter = training_stats.groupBy("_fold").agg(
        *(
            F.sum(
                F.col(_sum_column_name(i, j)) - sums[i] * sums[j] / smoothed_count
            ).alias(_sum_column_name(i, j))
            for i, j in term_pairs
        )
    )
    fold_coefs = {
        row["_fold"]: _solve_normal_equations(row, len(terms))
        for row in scatter.collect()
    }
    zero_coefs = [0.0] * (len(terms) - 1)
    coefs = F.lit([fold_coefs.get(fold, zero_coefs) for fold in range(num_folds)])[
        F.col("_fold")
    ]

    def apply_coefs(values: Sequence[Column]) -> Column:
        return sum(coefs[i] * value for i, value in enumerate(values))

    group_effect = (sums[-1] - apply_coefs(sums[:-1])) / smoothed_count
    return (
        join_lookup(
            df,
            training_stats.select(group_col, "_fold", group_effect.alias("_effect")),
            [group_col, "_fold"],
        )
        .withColumn("prediction", apply_coefs(terms[:-1]) + zero_if_null("_effect"))
        .drop("_fold", "_effect")
    )


def _sum_column_name(i: int, j: int) -> str:
    return f"_sum_{min(i, j)}_{max(i, j)}"


def _solve_normal_equations(sums: Row, num_terms: int) -> list[float]:
    """Solve the ridge normal equations for the coefficients. The last term is the target."""
    gram_matrix = np.array(
        [
            [sums[_sum_column_name(i, j)] for j in range(num_terms)]
            for i in range(num_terms)
        ]
    )
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (num_terms - 2))
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
    ).tolist()
