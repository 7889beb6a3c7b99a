"""Imputation strategies for salary and age, and detection of outliers that can bias them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import as_scalar_columns
from tallywash.functions.text import fold
from tallywash.operators.clipping import clipped_means
from tallywash.operators.impute import column_medians, fill_nulls, fill_with_group_mean
from tallywash.operators.joins import join_lookup
from tallywash.operators.quantiles import compute_percentiles
from tallywash.operators.slips import find_scale_errors
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    deduplicate_records,
    fill_labels,
    lazy_fill_values,
)
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import EMPLOYEES

# Common scale errors in annual salaries, mapped to the ratio of recorded to true value.
SALARY_SCALE_FACTORS = {"monthly": 1 / 12, "tenfold": 10.0, "hundredfold": 100.0}


def impute(records: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY) -> DataFrame:
    """Impute salary, age and labels as the cleaning pipeline does, flagging imputed numbers."""
    return fill_labels(fill_nulls(records, lazy_fill_values(records, policy)), policy)


def impute_median(records: DataFrame) -> DataFrame:
    """Impute salary and age with their exact medians, flagging imputed values."""
    records = checkpoint(records)
    return fill_nulls(
        records, as_scalar_columns(column_medians(records, ["salary", "age"]))
    )


def impute_by_department(
    records: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Impute salary and age with the mean of valid values per department, or else overall."""
    projected = records.select(
        "emp_id", fold("department").alias("department"), "age", "salary"
    )
    return fill_with_group_mean(checkpoint(projected), "department", policy.in_range)


def valid_salaries(
    records: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select `emp_id`, normalized `department` and `salary` from records with a valid salary."""
    return records.filter(policy.in_range["salary"]).select(
        "emp_id", fold("department").alias("department"), "salary"
    )


def salary_outliers(salaries: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find salaries more than `iqr_multiplier` IQRs below their department's Q1 or above its Q3."""
    salaries = checkpoint(salaries)
    quartiles = compute_percentiles(
        salaries, ["department"], "salary", {"q1": 25, "q3": 75}
    ).drop("count")
    salary = F.col("salary")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(salary < q1 - margin, "low").when(salary > q3 + margin, "high")
    return (
        join_lookup(salaries, quartiles, ["department"])
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def salary_slips(salaries: DataFrame) -> DataFrame:
    """Find salaries that are typical for their department once a unit or decimal error is fixed."""
    return find_scale_errors(
        checkpoint(salaries), "department", "salary", SALARY_SCALE_FACTORS
    )


def clean_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the deduplicated records with column means and default labels."""
    return impute(_load_distinct_records(spark, data_dir))


def clean_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the deduplicated records with medians, which are robust to outliers."""
    return impute_median(_load_distinct_records(spark, data_dir))


def clean_impute_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the deduplicated records by department and report each value's source."""
    return impute_by_department(_load_distinct_records(spark, data_dir))


def clean_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid salaries that are outliers for their department, such as decimal point errors."""
    return salary_outliers(valid_salaries(_load_distinct_records(spark, data_dir)))


def clean_salary_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for salaries entered per month or with a misplaced decimal point."""
    return salary_slips(valid_salaries(_load_distinct_records(spark, data_dir)))


def clean_salary_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's mean salary after iterative 3-sigma clipping."""
    return clipped_means(
        valid_salaries(_load_distinct_records(spark, data_dir)), "department", "salary"
    )


def _load_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_records(EMPLOYEES.load(spark, data_dir))
