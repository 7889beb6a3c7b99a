"""Merge upserts and deletes into the employee table, handling late and out-of-order changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywash.plans.logs import EMPLOYEE_LOG
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import REMOVED_COLUMN, Store
from tallywash.sources.tables import EMPLOYEE_CHANGES, EMPLOYEE_FIELDS, EMPLOYEES
from tallywash.streaming.merging import MergedTable
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    commit_batches,
    await_queries,
)


def _to_stored_rows(records: DataFrame) -> DataFrame:
    return records.select(*EMPLOYEE_FIELDS, "change_id", REMOVED_COLUMN)


TABLE = MergedTable("employees", EMPLOYEE_LOG, partition_by=(), shape=_to_stored_rows)


def start(
    spark: SparkSession,
    employees: str,
    source: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> list[StreamingQuery]:
    """Initialize the employee table on the first run, then merge each micro-batch of changes."""
    store = Store(spark, output)
    TABLE.create(store, EMPLOYEES.read(spark, employees))
    changes = EMPLOYEE_CHANGES.stream(spark, source, pace.files_per_batch)
    return [commit_batches(changes, store, partial(TABLE.merge, store), pace)]


def current_employees(spark: SparkSession, output: str) -> DataFrame:
    """Return the merged records, each with its last applied `change_id` (null if unchanged)."""
    return Store(spark, output).read(TABLE.name)


def employee_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change log into the employee table and return the result."""
    output = new_scratch_path(spark, "merge-employees")
    await_queries(
        start(spark, EMPLOYEES.path(data_dir), EMPLOYEE_CHANGES.path(data_dir), output)
    )
    return current_employees(spark, output)
