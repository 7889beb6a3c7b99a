"""Checkpoint, materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallywash.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each live DataFrame returned by `materialize` to its scratch folder.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallywash-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory for reuse."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named aggregates in the same pass.

    Metrics are collected in the job's final stage, where Spark counts each partition once
    regardless of task retries. Observing an earlier stage would double-count rows after an
    executor is lost.
    """
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, *aggregates))
    return checkpointed, observation.get


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet and read them back. Unlike `checkpoint`, this allows data skipping.

    Iterative self-joins require this. A checkpoint inherits its plan's size estimate and a join
    multiplies the estimates of its inputs, so planning hangs after about a dozen iterations.
    """
    folder = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(folder)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    if partition_by:
        materialized = materialized.select(*rows.columns)
    _scratch_folders[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that no plan will read again.

    Other DataFrames are ignored, so only the library's own scratch files can be deleted.
    """
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            files.delete_folder(df.sparkSession, folder)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_with_metrics`, but backed by Parquet for selective reads of large tables."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *aggregates))
    return materialized, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
