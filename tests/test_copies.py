"""Deduplication is exact and avoids shuffling unique rows."""

from hashlib import sha512

from tallywash.jobs import order_cleaning
from tallywash.operators import bloom
from tallywash.operators.duplicates import count_row_occurrences
from tallywash.sources.store import Store
from tallywash.sources.tables import SALES_ORDERS
from tests.building import write_next_file, order, values
from tests.measuring import measure_shuffle_bytes


def test_cleaning_shuffles_hashes_instead_of_full_rows(spark, tmp_path, output):
    rows = [
        order(n, product=sha512(bytes(n % 5000)).hexdigest()) for n in range(10_000)
    ]
    source = write_next_file(tmp_path / "raw", SALES_ORDERS, rows + rows[:100])
    assert (
        measure_shuffle_bytes(spark, lambda: order_cleaning.run(spark, source, output))
        < 1_200_000
    )
    report = Store(spark, output).notes["report"]
    assert (report["duplicates_removed"], report["final_rows"]) == (100, 10_000)


def test_counts_are_exact_with_hash_collisions_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "_WORD_BITS", 1)
    expected = [(None, None, 3), (None, 1, 1), (1, None, 1)]
    expected += [(n, n, 1 + n % 2) for n in range(2, 100)]
    rows = [(a, b) for a, b, count in expected for _ in range(count)]
    assert (
        values(count_row_occurrences(spark.createDataFrame(rows, "a int, b int")))
        == expected
    )


def test_negative_zero_is_normalized_in_unique_rows(spark):
    counts_df = count_row_occurrences(spark.createDataFrame([(-0.0,)], "x float"))
    assert counts_df.dtypes == [("x", "float"), ("copies", "bigint")]
    assert str(values(counts_df)) == "[(0.0, 1)]"
