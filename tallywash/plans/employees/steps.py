"""Queries that apply each cleaning step to the raw records in isolation to show its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import all_null, all_of
from tallywash.functions.dates import iso_date
from tallywash.functions.text import fold_spacing, normalize_text_columns
from tallywash.operators.casting import cast_with_losses, repair_dates
from tallywash.operators.duplicates import (
    count_row_occurrences,
    drop_all_null_rows,
    deduplicate_normalized,
)
from tallywash.operators.impute import fill_nulls
from tallywash.operators.rules import is_violated, filter_valid
from tallywash.operators.spelling import correct_spellings
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    deduplicate_records,
    fill_labels,
    lazy_fill_values,
    normalize_text,
    with_finite_salary,
)
from tallywash.sources.tables import EMPLOYEE_FIELDS, EMPLOYEES, TYPED_EMPLOYEE_FIELDS


def clean_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows and deduplicate the rest, counting occurrences in `copies`."""
    return count_row_occurrences(drop_all_null_rows(_load_employees(spark, data_dir)))


def clean_dedup_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records after normalizing case and whitespace."""
    normalized_columns = {
        name: fold_spacing(name)
        for name, dtype in EMPLOYEE_FIELDS.items()
        if dtype == "string"
    }
    return deduplicate_normalized(
        _load_employees(spark, data_dir), normalized_columns
    ).filter(~all_null(EMPLOYEE_FIELDS))


def clean_drop_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows without deduplicating."""
    return drop_all_null_rows(EMPLOYEES.load(spark, data_dir))


def clean_fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null gender and department values with 'Unknown'."""
    return fill_labels(EMPLOYEES.load(spark, data_dir))


def clean_normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's normalized name and department alongside the raw values."""
    with_raw_columns = EMPLOYEES.load(spark, data_dir).select(
        "emp_id",
        F.col("name").alias("raw_name"),
        F.col("department").alias("raw_department"),
        "name",
        "department",
    )
    return normalize_text(with_raw_columns)


def clean_department_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each department spelling to its most likely canonical spelling."""
    employees = EMPLOYEES.load(spark, data_dir)
    return correct_spellings(
        employees.withColumns(normalize_text_columns("department")), "department"
    )


def clean_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass every validation rule without imputation."""
    return filter_valid(_load_employees(spark, data_dir), DEFAULT_POLICY.rules)


def clean_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw records that fail each rule and those imputation fixes (`rescued`)."""
    records = deduplicate_records(EMPLOYEES.load(spark, data_dir))
    rules = DEFAULT_POLICY.rules
    is_valid = all_of(rules.values())
    raw_violations = {
        name: is_violated(rule)
        for name, rule in {**rules, "invalid_as_delivered": is_valid}.items()
    }
    return fill_nulls(
        records.withColumns(raw_violations), lazy_fill_values(records)
    ).agg(
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in raw_violations),
        F.count_if(is_violated(is_valid)).alias("invalid_after_filling"),
        F.count_if(F.col("invalid_as_delivered") & is_valid).alias("rescued"),
    )


def clean_cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all rows to the target schema; `lost` lists the columns whose cast failed."""
    return cast_with_losses(_load_employees(spark, data_dir), TYPED_EMPLOYEE_FIELDS)


def clean_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse join dates as the cleaning pipeline does, keeping the raw strings for comparison."""
    return _load_raw_dates(spark, data_dir).withColumn(
        "join_date", iso_date("raw_date")
    )


def clean_repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse join dates with fallback formats, marked 'ok', 'repaired', 'missing' or 'invalid'."""
    return repair_dates(_load_raw_dates(spark, data_dir), "raw_date", "join_date")


def _load_raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return EMPLOYEES.load(spark, data_dir).select(
        "emp_id", F.col("join_date").alias("raw_date")
    )


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_finite_salary(EMPLOYEES.load(spark, data_dir))
