"""Test that compacting upserts shuffles only the changed rows, not the whole table."""

from tallywash.operators.partitions import SCAN_TASKS_SETTING
from tallywash.sources.store import REMOVED_COLUMN, Replace, Store, Upsert
from tests.building import values
from tests.measuring import measure_shuffle_bytes


def test_unchanged_rows_in_large_files_are_not_shuffled(
    spark, as_if_large, configure, output
):
    configure({"spark.sql.shuffle.partitions": "2"})
    store = Store(spark, output)
    base_df = spark.range(40_000).selectExpr(
        "id", "sha2(string(id), 512) text", "int(id % 2) part"
    )
    store.commit({"t": Replace(base_df, ["part"], key=["id"])})
    changes_df = spark.range(0, 41_000, 99).selectExpr(
        "id",
        "'new' text",
        "int(nullif(id % 4, 0)) part",
        f"id % 5 = 0 {REMOVED_COLUMN}",
    )
    store.commit({"t": Upsert(changes_df, ["part"], key=["id"])})
    expected = values(store.read("t"))

    assert (
        measure_shuffle_bytes(spark, lambda: store.compact(64, rewrite_share=0))
        < 50 * 40_000
    )
    assert values(store.read("t")) == expected
    assert sum(spark.read.parquet(path).count() for path in store.folders("t")) == len(
        expected
    )
    assert spark.conf.get(SCAN_TASKS_SETTING, None) is None
