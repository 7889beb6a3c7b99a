"""Maintain an SCD Type 2 history of each employee's salary and department.

A late change can split a validity period or merge two, and a no-op change may become significant
once an earlier one arrives. All changes are therefore retained, and each affected employee's
periods are recomputed from their earliest change in the batch. Periods are partitioned by end
month and clustered by id range. A batch reads only the time and id ranges that its changes affect,
and writes only the periods that differ.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywash.functions.columns import ColumnOrName
from tallywash.functions.dates import utc_date
from tallywash.functions.numbers import finite
from tallywash.operators.changes import MICROS
from tallywash.operators.joins import (
    MeasuredTable,
    null_safe_join,
    key_bounds,
    measure,
    key_range_filter,
)
from tallywash.operators.periods import build_validity_periods
from tallywash.plans.logs import EMPLOYEE_LOG
from tallywash.sources.scratch import checkpoint, new_scratch_path
from tallywash.sources.store import (
    REMOVED_COLUMN,
    Append,
    Replace,
    Store,
    Upsert,
    Write,
)
from tallywash.sources.tables import EMPLOYEE_CHANGES
from tallywash.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    commit_batches,
    await_queries,
)

_TRACKED_COLUMNS = ["emp_id", "changed_at", "change_id", "kind", "salary", "department"]
_PARTITION_COLUMNS = ["ended_in"]
# With the partition column in the key, compaction can skip other months when applying deletes.
_KEY_COLUMNS = ["emp_id", "valid_from", *_PARTITION_COLUMNS]


def start(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = CATCH_UP
) -> list[StreamingQuery]:
    """Update the `history` table after each micro-batch of changes."""
    store = Store(spark, output)
    changes = EMPLOYEE_CHANGES.stream(spark, source, pace.files_per_batch)
    valid_changes = changes.filter(EMPLOYEE_LOG.usable).select(*_TRACKED_COLUMNS)
    return [commit_batches(valid_changes, store, partial(_update_history, store), pace)]


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored validity periods. `valid_to` is exclusive, and null for current rows."""
    history = Store(spark, output).read("history")
    return history.withColumn("is_current", F.isnull("ended_in")).drop("ended_in")


def build_history(changes: DataFrame) -> DataFrame:
    """Build validity periods from each employee's complete change log. A delete leaves a gap."""
    state = F.struct(
        EMPLOYEE_LOG.removes.alias("deleted"),
        finite("salary").alias("salary"),
        "department",
    )
    change_log = (
        changes.groupBy("emp_id", "changed_at")
        .agg(F.max_by(state, "change_id").alias("state"))
        .select("emp_id", "changed_at", "state.*")
    )
    periods = build_validity_periods(
        change_log, "emp_id", "changed_at", ["deleted", "salary", "department"]
    )
    return periods.filter(~F.col("deleted")).drop("deleted")


def _update_history(store: Store, batch: DataFrame) -> dict[str, Write]:
    log_append = Append(batch.withColumn(MICROS, EMPLOYEE_LOG.micros))
    if "history" not in store:
        return {
            "changes": log_append,
            "history": Replace(
                _to_stored_rows(batch), _PARTITION_COLUMNS, key=_KEY_COLUMNS
            ),
        }

    earliest = batch.groupBy("emp_id").agg(F.min("changed_at").alias("since"))
    affected = measure(
        earliest, oldest=F.min(F.unix_micros("since")), **key_bounds("emp_id")
    )
    if affected.count == 0:
        return {}
    periods = checkpoint(_read_periods_since(store, affected))
    existing = periods.drop("since")
    recomputed = _to_stored_rows(
        _read_changes_since(store, affected, periods).unionByName(batch)
    )
    diff = (
        existing.withColumn(REMOVED_COLUMN, F.lit(True))
        .unionByName(recomputed.withColumn(REMOVED_COLUMN, F.lit(False)))
        .groupBy(*recomputed.columns)
        .agg(
            F.bool_or(REMOVED_COLUMN).alias(REMOVED_COLUMN), F.count("*").alias("sides")
        )
        .filter("sides = 1")
    )
    # If a period changes but keeps its key, the new row takes precedence over the tombstone.
    change = F.min_by(
        F.struct(*recomputed.columns, REMOVED_COLUMN), REMOVED_COLUMN
    ).alias("change")
    updates = diff.groupBy(*_KEY_COLUMNS).agg(change).select("change.*")
    return {
        "changes": log_append,
        "history": Upsert(updates, _PARTITION_COLUMNS, key=_KEY_COLUMNS),
    }


def _read_periods_since(store: Store, affected: MeasuredTable) -> DataFrame:
    """Read each affected employee's periods that are open or end at or after their `since`."""
    first_month = _month_key(F.timestamp_micros(F.lit(affected.facts["oldest"])))
    recent = store.read("history").filter(
        F.isnull("ended_in") | (F.col("ended_in") >= first_month)
    )
    in_key_range = recent.filter(key_range_filter(affected, "emp_id"))
    joined = null_safe_join(in_key_range, affected.lookup, ["emp_id"], "inner")
    return joined.filter("valid_to IS NULL OR valid_to >= since")


def _read_changes_since(
    store: Store, affected: MeasuredTable, periods: DataFrame
) -> DataFrame:
    """Read each affected employee's stored changes from `since` onward.

    Earlier changes are represented by a synthetic upsert for the period in effect before `since`.
    """
    recent = store.read("changes").filter(F.col(MICROS) >= affected.facts["oldest"])
    changes = null_safe_join(recent, affected.lookup, ["emp_id"], "inner").filter(
        "changed_at >= since"
    )
    initial_state = periods.filter("valid_from < since").withColumns(
        {
            "changed_at": F.col("valid_from"),
            "change_id": F.lit(0),
            "kind": F.lit("upsert"),
        }
    )
    return changes.select(*_TRACKED_COLUMNS).union(
        initial_state.select(*_TRACKED_COLUMNS)
    )


def _to_stored_rows(changes: DataFrame) -> DataFrame:
    return build_history(changes).withColumn("ended_in", _month_key("valid_to"))


def _month_key(timestamp: ColumnOrName) -> Column:
    """Return the UTC month as a yyyyMM integer, e.g. 202503."""
    day = utc_date(timestamp)
    return F.year(day) * 100 + F.month(day)


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the whole change log and return its validity periods."""
    output = new_scratch_path(spark, "employee-history")
    await_queries(start(spark, EMPLOYEE_CHANGES.path(data_dir), output))
    return read_history(spark, output)
