"""Deduplicate, impute, normalize, validate and cast raw employee records, and write them as CSV."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.jobs.publishing import Report, check_rejections, publish
from tallywash.operators.duplicates import drop_all_null_rows
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    checkpoint_with_fill_values,
    clean_records,
    build_cleaning_report,
    deduplicate_records,
    lazy_fill_values,
    get_rejected_records,
    with_finite_salary,
)
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import EMPLOYEES


def run(
    spark: SparkSession,
    source: str,
    output: str,
    policy: CleaningPolicy = DEFAULT_POLICY,
    max_rejected_share: float = 1.0,
) -> Report:
    """Clean employee records into `employees` (CSV) and `quarantine`, replacing previous output.

    The report contains the raw null counts, both fill values, rows removed per step and the schema.
    If the share of records failing validation exceeds `max_rejected_share`, nothing is replaced.
    """
    employees = EMPLOYEES.read(spark, source)
    raw = Observation()
    distinct_df, fill_values = checkpoint_with_fill_values(
        _deduplicate(employees, raw), policy
    )
    records = drop_all_null_rows(distinct_df)
    cleaned_df = clean_records(records, fill_values, policy)

    counts = build_cleaning_report(
        F.lit(raw.get["total_rows"]), distinct_df, fill_values, policy
    ).first()
    report = counts.asDict() | {
        "null_counts": raw.get,
        "schema": dict(cleaned_df.dtypes),
    }
    check_rejections(report, max_rejected_share)
    writes = {
        "employees": Replace(cleaned_df, file_format="csv"),
        "quarantine": Replace(get_rejected_records(records, fill_values, policy)),
    }
    return publish(Store(spark, output), writes, report)


def _deduplicate(employees: DataFrame, raw: Observation) -> DataFrame:
    """Deduplicate rows, recording the input's null counts in `raw` during the same scan."""
    salary_flags = {"was_null": F.isnull("salary"), "was_nan": F.isnan("salary")}
    counts_df = (
        with_finite_salary(employees.withColumns(salary_flags))
        .groupBy(employees.columns)
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(name).alias(name) for name in salary_flags)
        )
    )
    count_exprs = {
        "total_rows": "copies",
        **{name: F.when(F.isnull(name), F.col("copies")) for name in employees.columns},
        "salary": "was_null",
        "salary_nan": "was_nan",
    }
    totals = (
        zero_if_null(F.sum(expr)).alias(name) for name, expr in count_exprs.items()
    )
    return counts_df.observe(raw, *totals).select(employees.columns)


def write_quarantine_table(
    spark: SparkSession,
    source: str,
    output: str,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> None:
    """Write only the `quarantine` table, so that records can be corrected before a full run."""
    records = deduplicate_records(EMPLOYEES.read(spark, source))
    rejected_df = get_rejected_records(
        records, lazy_fill_values(records, policy), policy
    )
    Store(spark, output).commit({"quarantine": Replace(rejected_df)})


def employee_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned records from the CSV files it wrote."""
    output = new_scratch_path(spark, "clean-employees")
    run(spark, EMPLOYEES.path(data_dir), output)
    return Store(spark, output).read("employees")


def clean_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return them with all rejection reasons."""
    output = new_scratch_path(spark, "rejected-employees")
    write_quarantine_table(spark, EMPLOYEES.path(data_dir), output)
    return Store(spark, output).read("quarantine")
