"""Test that store commits are atomic and never delete existing data files."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallywash.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    release_materialized,
    get_checkpoint_dir,
    materialize,
)
from tallywash.sources.store import REMOVED_COLUMN, Append, Replace, Store, Upsert
from tests.building import values


@pytest.fixture
def parts(spark):
    return spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "part int, text string"
    )


def test_commit_replaces_appends_and_merges_metadata(spark, output):
    store = Store(spark, output)
    store.commit(
        {"a": Replace(spark.range(2)), "b": Append(spark.range(1))}, {"kept": 1}
    )
    store.commit(
        {"a": Replace(spark.range(5, 6)), "b": Append(spark.range(2))}, {"added": 2}
    )
    reopened = Store(spark, output)
    assert values(reopened.read("a"), "id") == [5]
    assert values(reopened.read("b"), "id") == [0, 0, 1]
    assert reopened.notes == {"kept": 1, "added": 2}


def test_store_opens_latest_commit(spark, output):
    store = Store(spark, output)
    for version in range(1, 25):
        store.commit({}, {"number": version})
    assert Store(spark, output).notes == {"number": 24}


def test_failed_table_write_aborts_entire_commit(spark, output):
    Store(spark, output).commit({"a": Replace(spark.range(1))})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("int").alias("id")
    )
    with pytest.raises(PySparkException):
        Store(spark, output).commit(
            {"a": Replace(spark.range(9)), "b": Replace(failing_df)}
        )
    store = Store(spark, output)
    assert (store.tables, store.read("a").count()) == (["a"], 1)


def test_reader_keeps_its_snapshot_and_conflicting_commit_is_rejected(spark, output):
    Store(spark, output).commit({"a": Replace(spark.range(1))})
    stale_store = Store(spark, output)
    Store(spark, output).commit({"a": Replace(spark.range(2))})
    assert stale_store.read("a").count() == 1
    with pytest.raises(FileExistsError):
        stale_store.commit({"a": Replace(spark.range(3))})
    assert Store(spark, output).read("a").count() == 2


def test_individual_partitions_can_be_overwritten_or_emptied(spark, output, parts):
    store = Store(spark, output)
    store.commit({"t": Replace(parts, ["part"])})
    old_paths = store.folders("t", [(1,), (None,)])
    update_df = parts.filter("part = 1").withColumn("text", F.lit("new"))
    store.commit({"t": Replace(update_df, ["part"], only=[(1,), (None,)])})
    assert values(store.read("t")) == [(1, "new"), (2, "b")]
    assert store.read("t", [(None,)]).dtypes == parts.dtypes
    assert store.superseded() == old_paths
    assert all(Path(path).exists() for path in old_paths)


def test_append_rejects_schema_mismatch(spark, output, parts):
    store = Store(spark, output)
    store.commit({"t": Append(parts)})
    with pytest.raises(ValueError, match="differ in schema"):
        store.commit({"t": Append(parts.drop("text"))})


@pytest.mark.parametrize("compaction", [(9, 9.0), (2, 9.0), (9, 0.0)])
def test_upsert_results_are_independent_of_compaction_settings(
    spark, output, parts, compaction
):
    store = Store(spark, output)
    schema = f"part int, text string, {REMOVED_COLUMN} boolean"
    store.commit({"t": Replace(parts, ["part"], key=["text"])})
    for rows in (
        [(3, "a", False), (None, "b", True)],
        [(None, "a", False), (4, "d", False)],
    ):
        store.commit(
            {"t": Upsert(spark.createDataFrame(rows, schema), ["part"], key=["text"])}
        )
    store.compact(*compaction)
    assert values(Store(spark, output).read("t")) == [
        (None, "a"),
        (None, "c"),
        (4, "d"),
    ]
    assert values(store.read("t", [(None,), (1,)]), "text") == ["a", "c"]


def test_release_materialized_deletes_only_scratch_files(spark, output):
    spark.range(1).write.parquet(output)
    dfs = spark.read.parquet(output), materialize(spark.range(1))
    source_file, scratch_file = (
        Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs
    )
    release_materialized(*dfs)
    assert source_file.exists() and not scratch_file.exists()


def mock_cluster_session(conf):
    """Return a mock cluster SparkSession whose context has no checkpoint directory set."""
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_cluster_session({}))
