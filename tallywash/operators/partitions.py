"""Control how rows are partitioned across tasks and output files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of rows, at a few hundred bytes each, that a task can sort without spilling.
SORT_ROWS_PER_TASK = 500_000

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
_scan_setting_lock = RLock()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    Cluster-scale inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count needed for at most about `rows_per_task` each, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so each output partition gets a few well-sized files.

    Unlike `repartition`, this splits a large partition across tasks. An unpartitioned table is
    returned unchanged.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], expected_rows: int = 0
) -> DataFrame:
    """Range-partition and sort by `keys`, so selective scans can skip most output files.

    Including the row hash lets a hot key span several tasks. For large inputs, the partition count
    is derived from `expected_rows` instead of the session setting.
    """
    is_large = expected_rows > SORT_ROWS_PER_TASK
    partition_args = (
        [compute_task_count(df.sparkSession, expected_rows, SORT_ROWS_PER_TASK)]
        if is_large
        else []
    )
    partitioned_df = df.repartitionByRange(
        *partition_args, *keys, F.xxhash64(*df.columns)
    )
    return partitioned_df.sortWithinPartitions(*keys)


@contextmanager
def sortable_scans(spark: SparkSession, expected_rows: int) -> Iterator[None]:
    """Temporarily split scans of `expected_rows` into partitions small enough to sort in memory."""
    with _scan_setting_lock:
        previous_value = spark.conf.get(SCAN_TASKS_SETTING, None)
        spark.conf.set(
            SCAN_TASKS_SETTING,
            compute_task_count(spark, expected_rows, SORT_ROWS_PER_TASK),
        )
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(SCAN_TASKS_SETTING)
            else:
                spark.conf.set(SCAN_TASKS_SETTING, previous_value)


def partial_merge_key(num_groups: int = 256) -> Column:
    """Return a grouping key for partially merging sketches, so no single task receives them all."""
    return F.spark_partition_id() % num_groups
