"""Reports on raw employee records, each published as a set of tables."""

from pyspark.sql import SparkSession

from tallywash.functions.text import normalize_text_columns
from tallywash.jobs.publishing import Report, publish_tables
from tallywash.models.linkage import best_partners, link_records, linked_people
from tallywash.operators.clipping import clipped_means
from tallywash.operators.dependencies import dependencies
from tallywash.operators.profile import profile_columns, date_layouts
from tallywash.operators.spelling import correct_spellings
from tallywash.plans.employees import identity, salaries, workforce
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    build_change_audit,
    deduplicate_records,
)
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import EMPLOYEE_CHANGES, EMPLOYEES


def audit(
    spark: SparkSession,
    source: str,
    output: str,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> Report:
    """Report data quality issues in employee records and the changes cleaning would make."""
    employees = EMPLOYEES.read(spark, source)
    deduplicated = checkpoint(deduplicate_records(employees))
    valid_salaries = salaries.valid_salaries(deduplicated, policy)
    tables = {
        "columns": profile_columns(employees),
        "date_layouts": date_layouts(employees, "join_date"),
        "dependencies": dependencies(deduplicated),
        "changes": build_change_audit(deduplicated, policy),
        "departments": correct_spellings(
            employees.withColumns(normalize_text_columns("department")), "department"
        ),
        "salary_outliers": salaries.salary_outliers(valid_salaries),
        "salary_slips": salaries.salary_slips(valid_salaries),
        "clipped_means": clipped_means(valid_salaries, "department", "salary"),
    }
    return publish_tables(spark, output, tables)


def resolve_identities(
    spark: SparkSession,
    source: str,
    output: str,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> Report:
    """Build a golden record per id, resolve each person to one id, and list possible duplicates.

    `people` clusters ids by matching name and join date, `likely_people` by pairwise match scores.
    """
    employees = EMPLOYEES.read(spark, source)
    scored_pairs = link_records(employees)
    tables = {
        "golden_records": identity.golden_records(employees, policy),
        "people": identity.identity_clusters(employees),
        "near_duplicates": identity.near_duplicates(employees),
        "best_partners": best_partners(scored_pairs),
        "likely_people": linked_people(employees, scored_pairs),
    }
    return publish_tables(spark, output, tables)


def report_workforce(
    spark: SparkSession,
    source: str,
    output: str,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> Report:
    """Report headcount, pay, the gender pay gap and hiring for each department."""
    employees = EMPLOYEES.read(spark, source)
    tables = {
        "departments": workforce.summarize_by_department(employees, policy),
        "pay_gap": workforce.pay_gap(employees, policy),
        "hiring": workforce.hiring_trend(employees),
    }
    return publish_tables(spark, output, tables)


def report_turnover(
    spark: SparkSession, employees: str, changes: str, output: str
) -> Report:
    """Report each department's joiners, leavers and headcount over the change log."""
    snapshot = EMPLOYEES.read(spark, employees)
    change_log = EMPLOYEE_CHANGES.read(spark, changes)
    return publish_tables(
        spark, output, {"turnover": workforce.turnover(snapshot, change_log)}
    )
