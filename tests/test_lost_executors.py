"""Tests that multi-step queries tolerate the loss of executor-local state."""

import pytest

from tallywash.jobs import duckdb_sql as jobs_sql
from tallywash.jobs.order_cleaning import sales_cleaning_job
from tallywash.plans.employees import duckdb_sql as employees_sql
from tallywash.plans.employees.identity import employee_identity_clusters
from tallywash.plans.employees.salaries import clean_salary_clipped_mean
from tallywash.plans.sales import duckdb_sql as sales_sql
from tallywash.plans.sales.products import sales_abc_classes
from tallywash.streaming import duckdb_sql as streaming_sql
from tallywash.streaming.history import employee_history
from tests.comparing import assert_matches_sql


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss: drop cached blocks and shuffle outputs after every checkpoint."""
    df_class = type(spark.range(0))
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    original_checkpoint = df_class.checkpoint
    checkpoints = []

    def checkpoint_and_drop_executor_state(df):
        checkpoints.append(original_checkpoint(df))
        for cached_rdd in java_context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpoints[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_drop_executor_state)
    return checkpoints


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (employee_identity_clusters, employees_sql.EMPLOYEE_IDENTITY_CLUSTERS),
        (clean_salary_clipped_mean, employees_sql.CLEAN_SALARY_CLIPPED_MEAN),
        (sales_abc_classes, sales_sql.SALES_ABC_CLASSES),
        (sales_cleaning_job, jobs_sql.SALES_CLEANING_JOB),
        (employee_history, streaming_sql.EMPLOYEE_HISTORY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_survive_repeated_executor_loss(
    spark, as_if_large, losses, odd_dir, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
    assert losses
