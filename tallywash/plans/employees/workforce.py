"""Workforce reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date, utc_date
from tallywash.functions.text import fold, normalize_text_columns
from tallywash.operators.joins import null_safe_join
from tallywash.operators.quantiles import compute_medians
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    checkpoint_with_fill_values,
    deduplicate_records,
    get_valid_records,
)
from tallywash.plans.logs import EMPLOYEE_LOG
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import EMPLOYEE_CHANGES, EMPLOYEES

# Change in department headcount for each movement type.
HEADCOUNT_DELTAS = {"joined": 1, "moved_in": 1, "moved_out": -1, "departed": -1}


def summarize_by_department(
    employees: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate cleaned headcount, salary and age per department, including imputed values."""
    records, fill_values = checkpoint_with_fill_values(
        deduplicate_records(employees), policy
    )
    cleaned = get_valid_records(records, fill_values, policy)
    projected = checkpoint(
        cleaned.select("department", "emp_id", "age", "salary", "salary_filled")
    )
    stats = projected.groupBy("department").agg(
        F.count("*").alias("records"),
        F.count_distinct("emp_id").alias("headcount"),
        F.count_if("salary_filled").alias("filled_salaries"),
        F.sum("salary").alias("total_salary"),
        F.avg("salary").alias("avg_salary"),
        F.avg("age").alias("avg_age"),
    )
    return null_safe_join(
        stats, compute_medians(projected, ["department"], "salary"), ["department"]
    ).select(
        "department",
        "records",
        "headcount",
        "filled_salaries",
        "total_salary",
        "avg_salary",
        F.col("median").alias("median_salary"),
        "avg_age",
    )


def pay_gap(employees: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute female and male median salaries and the gender pay gap per department.

    The gap is a percentage of the male median. Salaries are not imputed, since imputed values
    would pull both medians toward the same value.
    """
    genders = ["female", "male"]
    eligible = employees.filter(
        policy.in_range["salary"] & fold("gender").isin(genders)
    )
    records = deduplicate_records(eligible).withColumns(
        normalize_text_columns("department", "gender")
    )
    female_median, male_median = (
        F.max(F.when(F.col("gender") == gender, F.col("median"))) for gender in genders
    )
    return (
        compute_medians(records, ["department", "gender"], "salary")
        .groupBy("department")
        .agg(
            female_median.alias("median_female"),
            male_median.alias("median_male"),
            F.try_divide(100 * (male_median - female_median), male_median).alias(
                "gap_pct"
            ),
        )
    )


def hiring_trend(employees: DataFrame) -> DataFrame:
    """Count hires per department and year with a running total, using each id's earliest record."""
    department = fold("department")
    sort_key = F.struct(
        "join_date", department.isNull(), department.alias("department")
    )
    first_records = (
        employees.withColumn("join_date", iso_date("join_date"))
        .dropna(subset=["emp_id", "join_date"])
        .groupBy("emp_id")
        .agg(F.min(sort_key).alias("first"))
        .select("first.department", F.year("first.join_date").alias("join_year"))
    )
    # Each window partition has one row per year, regardless of department size.
    department_window = Window.partitionBy("department").orderBy("join_year")
    return (
        first_records.groupBy("department", "join_year")
        .agg(F.count("*").alias("hires"))
        .withColumn("hires_to_date", F.sum("hires").over(department_window))
    )


def turnover(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Count hires, transfers, departures and ending `headcount` per department and UTC month.

    Months without movement in a department are omitted. Month-end snapshots are compared, so an
    employee who joins and leaves within the same month is not counted.
    """
    current_dept = F.col("post")
    previous_dept = F.col("before")
    # Each window partition has one row per month, regardless of the changes per id or department.
    employee_window, department_window = (
        Window.partitionBy(key).orderBy("month_start")
        for key in ("emp_id", "department")
    )
    entry_type = F.when(previous_dept.isNull(), "joined").otherwise("moved_in")
    exit_type = F.when(current_dept.isNull(), "departed").otherwise("moved_out")
    movements = F.stack(
        F.lit(2), current_dept, entry_type, previous_dept, exit_type
    ).alias("side", "move")
    net_change = sum(delta * F.col(move) for move, delta in HEADCOUNT_DELTAS.items())
    return (
        _month_end_departments(employees, changes)
        .withColumn("before", F.lag(current_dept).over(employee_window))
        .filter(~current_dept.eqNullSafe(previous_dept))
        .select("month_start", movements)
        .filter(F.col("side").isNotNull())
        .groupBy("side.department", "month_start")
        .agg(
            *(
                F.count_if(F.col("move") == move).alias(move)
                for move in HEADCOUNT_DELTAS
            )
        )
        .withColumn("headcount", F.sum(net_change).over(department_window))
        .filter(F.col("month_start").isNotNull())
    )


def _month_end_departments(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's month-end department for every month in which the id has changes.

    `post` is a struct holding the department, or null after a delete. Rows with a null month hold
    the initial department, taking the minimum if the id's stored records conflict.
    """
    initial_state = (
        employees.dropna(subset=["emp_id"])
        .groupBy("emp_id")
        .agg(F.struct(F.min(fold("department")).alias("department")).alias("post"))
    )
    department_struct = F.when(
        ~EMPLOYEE_LOG.removes, F.struct(fold("department").alias("department"))
    )
    month_end_state = (
        changes.filter(EMPLOYEE_LOG.usable)
        .groupBy(
            "emp_id", F.trunc(utc_date("changed_at"), "month").alias("month_start")
        )
        .agg(F.max_by(department_struct, EMPLOYEE_LOG.version).alias("post"))
    )
    return initial_state.unionByName(month_end_state, allowMissingColumns=True)


def workforce_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, salary and age per department after cleaning."""
    return summarize_by_department(EMPLOYEES.load(spark, data_dir))


def workforce_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gender pay gap per department."""
    return pay_gap(EMPLOYEES.load(spark, data_dir))


def workforce_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual and cumulative hires per department."""
    return hiring_trend(EMPLOYEES.load(spark, data_dir))


def workforce_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly hires, transfers, departures and ending headcount from the change log."""
    return turnover(
        EMPLOYEES.load(spark, data_dir), EMPLOYEE_CHANGES.load(spark, data_dir)
    )
