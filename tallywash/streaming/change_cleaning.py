"""Clean streaming employee records with the same transformations as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    clean_records,
    deduplicate_records,
    compute_fill_values,
    literal_fill_values,
    get_rejected_records,
    with_finite_salary,
)
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Store
from tallywash.sources.tables import EMPLOYEE_CHANGES, EMPLOYEE_FIELDS, EMPLOYEES
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    append_to_files,
    read_appended,
    await_queries,
)


def start(
    spark: SparkSession,
    employees: str,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Append cleaned upserts to `employees` and rejected ones to `quarantine`.

    Fill values are computed from the stored employee table on the first run and persisted with
    the output, so a restart imputes the same values.
    """
    store = Store(spark, output)
    if "fills" not in store.notes:
        records = deduplicate_records(EMPLOYEES.read(spark, employees))
        store.commit(
            {}, notes={"fills": compute_fill_values(records, policy).first().asDict()}
        )
    fill_values = literal_fill_values(store.notes["fills"])

    changes = EMPLOYEE_CHANGES.stream(spark, source, pace.files_per_batch)
    upserts = with_finite_salary(changes.filter("kind = 'upsert'")).select(
        "change_id", *EMPLOYEE_FIELDS
    )
    return [
        append_to_files(
            clean_records(upserts, fill_values, policy), output, "employees", pace
        ),
        append_to_files(
            get_rejected_records(upserts, fill_values, policy),
            output,
            "quarantine",
            pace,
        ),
    ]


def stream_employee_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole change log and return its cleaned upserts."""
    output = new_scratch_path(spark, "clean-changes")
    await_queries(
        start(spark, EMPLOYEES.path(data_dir), EMPLOYEE_CHANGES.path(data_dir), output)
    )
    return read_appended(spark, output, "employees")
