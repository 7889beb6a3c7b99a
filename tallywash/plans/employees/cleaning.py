"""Cleaning pipeline for employee records: deduplicate, impute, normalize, validate, cast.

Step order matters. Duplicates are removed first so that they do not bias the means. Nulls are
imputed before validation, so a missing age alone does not reject a record. The trade-off is that
invalid values contribute to the means, unless the policy excludes them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import all_null, all_of, as_scalar_columns
from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import finite
from tallywash.functions.text import tidy_label
from tallywash.operators.casting import cast_columns
from tallywash.operators.duplicates import drop_all_null_rows
from tallywash.operators.impute import column_means, column_medians, fill_nulls
from tallywash.operators.rules import (
    Rules,
    filter_valid,
    rejected,
    rules_from_sql,
    violation_counts,
)
from tallywash.sources.scratch import checkpoint, checkpoint_with_metrics
from tallywash.sources.tables import EMPLOYEE_FIELDS, EMPLOYEES, TYPED_EMPLOYEE_FIELDS

# Mean-imputed columns and the number of decimal places each mean is rounded to.
MEAN_DECIMAL_PLACES = {"salary": 2, "age": 0}

FillValues = Mapping[str, Column]


@dataclass(frozen=True)
class CleaningPolicy:
    """Validation and imputation settings for employee records.

    Nulls are imputed with the mean of all non-null values. `median_fills` uses the median instead,
    and `valid_fills` excludes out-of-range values. `repair_dates` also parses non-ISO join dates.
    `require` is an additional SQL rule, evaluated after imputation and normalization.
    """

    min_salary: float = 0
    min_age: int = 18
    max_age: int = 80
    default_label: str = "Unknown"
    median_fills: bool = False
    valid_fills: bool = False
    repair_dates: bool = False
    require: str | None = None

    @property
    def in_range(self) -> dict[str, Column]:
        """Range checks for age and salary, keyed by column name."""
        return {
            "age": F.col("age").between(self.min_age, self.max_age),
            "salary": F.col("salary") >= self.min_salary,
        }

    @property
    def rules(self) -> Rules:
        """Validation rules that a record must pass after imputation."""
        return {
            "bad_salary": self.in_range["salary"],
            "bad_age": self.in_range["age"],
            "missing_id": F.col("emp_id").isNotNull(),
            **rules_from_sql(self.require),
        }

    @property
    def join_date(self) -> Column:
        """The parsed join date, or null if it is unparseable."""
        return lenient_date("join_date") if self.repair_dates else iso_date("join_date")


DEFAULT_POLICY = CleaningPolicy()


def with_finite_salary(employees: DataFrame) -> DataFrame:
    """Replace NaN and infinite salaries with null, since a single one would corrupt the mean."""
    return employees.withColumn("salary", finite("salary"))


def distinct_rows(employees: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the all-null row if there is one."""
    return with_finite_salary(employees).distinct()


def deduplicate_records(employees: DataFrame) -> DataFrame:
    """Drop duplicate and all-null rows to produce the input for all downstream steps."""
    return drop_all_null_rows(distinct_rows(employees))


def compute_fill_values(
    df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the imputation values for `salary` and `age`."""
    if policy.median_fills:
        return column_medians(
            df, list(MEAN_DECIMAL_PLACES), _imputation_filters(policy)
        )
    return df.agg(*column_means(df, MEAN_DECIMAL_PLACES, _imputation_filters(policy)))


def lazy_fill_values(
    df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> FillValues:
    """Return fill values as scalar subqueries over `df`, evaluated in the plan that uses them."""
    return as_scalar_columns(compute_fill_values(df, policy))


def checkpoint_with_fill_values(
    df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> tuple[DataFrame, FillValues]:
    """Checkpoint `df` and return it with its fill values. Means are computed in the same pass."""
    if policy.median_fills:
        checkpointed_df = checkpoint(df)
        return checkpointed_df, literal_fill_values(
            compute_fill_values(checkpointed_df, policy).first().asDict()
        )
    mean_exprs = column_means(df, MEAN_DECIMAL_PLACES, _imputation_filters(policy))
    checkpointed_df, means = checkpoint_with_metrics(df, *mean_exprs)
    return checkpointed_df, literal_fill_values(means)


def literal_fill_values(values: Mapping[str, float | None]) -> FillValues:
    """Convert precomputed fill values to literal columns cast to the employee schema types."""
    return {
        name: F.lit(value).cast(EMPLOYEE_FIELDS[name]) for name, value in values.items()
    }


def fill_labels(df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fill a null gender or department with the default label. Blank strings are left unchanged."""
    return df.fillna(policy.default_label, ["gender", "department"])


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim names and normalize department labels."""
    return df.withColumns(
        {"name": F.trim("name"), "department": tidy_label("department")}
    )


def get_valid_records(
    df: DataFrame, fill_values: FillValues, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return imputed, normalized records that pass validation, with `salary_filled` and `age_filled`."""
    return filter_valid(_prepare_for_validation(df, fill_values, policy), policy.rules)


def clean_records(
    df: DataFrame, fill_values: FillValues, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return valid records cast to the output schema. Stateless, so it also supports streaming."""
    valid_df = get_valid_records(df, fill_values, policy).select(*df.columns)
    return cast_columns(valid_df, TYPED_EMPLOYEE_FIELDS)


def clean(employees: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY) -> DataFrame:
    """Apply the full cleaning pipeline to raw employee rows."""
    deduplicated_df = deduplicate_records(employees)
    return clean_records(
        deduplicated_df, lazy_fill_values(deduplicated_df, policy), policy
    )


def get_rejected_records(
    df: DataFrame, fill_values: FillValues, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the records that `clean_records` rejects, with their original values and `reasons`."""
    with_original_df = df.withColumn("delivered", F.struct(*df.columns))
    prepared_df = _prepare_for_validation(with_original_df, fill_values, policy)
    return rejected(prepared_df, policy.rules).select("delivered.*", "reasons")


def build_cleaning_report(
    input_count: Column,
    distinct_df: DataFrame,
    fill_values: FillValues,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a one-row reconciliation report from the input row count and the `distinct_rows` output.

    original_rows = duplicates_removed + all_null_removed + invalid_removed + final_rows.
    """
    is_unparseable_date = F.col("join_date").isNotNull() & policy.join_date.isNull()
    flagged_df = distinct_df.withColumns(
        {"empty": all_null(EMPLOYEE_FIELDS), "lost_date": is_unparseable_date}
    )
    counts_df = _prepare_for_validation(flagged_df, fill_values, policy).agg(
        F.count("*").alias("distinct_rows"),
        F.count_if("empty").alias("all_null_removed"),
        *violation_counts(policy.rules, among=~F.col("empty")),
        F.count_if(all_of(policy.rules.values()) & F.col("lost_date")).alias(
            "bad_dates"
        ),
    )
    return counts_df.select(
        input_count.alias("original_rows"),
        (input_count - F.col("distinct_rows")).alias("duplicates_removed"),
        "all_null_removed",
        *(value.alias(f"{name}_fill") for name, value in fill_values.items()),
        *policy.rules,
        "invalid_removed",
        "final_rows",
        "bad_dates",
    )


def build_change_audit(
    df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each string value that cleaning fills, rewrites or sets to null, with its record count."""
    audited_columns = ["name", "gender", "department", "join_date"]
    cleaned_df = normalize_text(
        fill_labels(df.withColumn("old", F.struct(*audited_columns)), policy)
    )
    cleaned_df = cleaned_df.withColumn("join_date", policy.join_date.cast("string"))
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in audited_columns
    )
    action = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "lost")
        .otherwise("rewritten")
    )
    return (
        cleaned_df.select(F.inline(F.array(*change_structs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .groupBy("column_name", "old_value", "new_value", action.alias("action"))
        .agg(F.count("*").alias("records"))
    )


def _prepare_for_validation(
    df: DataFrame, fill_values: FillValues, policy: CleaningPolicy
) -> DataFrame:
    """Apply the pre-validation steps shared by the clean table, quarantine and report."""
    normalized_df = normalize_text(fill_labels(fill_nulls(df, fill_values), policy))
    return normalized_df.withColumn("join_date", policy.join_date)


def _imputation_filters(policy: CleaningPolicy) -> dict[str, Column]:
    """Return the conditions that values must meet to contribute to the fill values."""
    return policy.in_range if policy.valid_fills else {}


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows removed by each cleaning step and rule, and the fill values used."""
    employees = EMPLOYEES.load(spark, data_dir)
    distinct_df = distinct_rows(employees)
    return build_cleaning_report(
        employees.agg(F.count("*")).scalar(), distinct_df, lazy_fill_values(distinct_df)
    )


def clean_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the string values changed by cleaning."""
    return build_change_audit(deduplicate_records(EMPLOYEES.load(spark, data_dir)))
