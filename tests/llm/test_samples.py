"""Test bounded hash sampling against a full sort of the input."""

import pytest
from pyspark.sql import functions as F

from tallywash.llm.samples import sample_by_hash


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 5), (3, 5), (20_000, 1), (20_000, 700)]
)
def test_sample_returns_first_rows_in_hash_order(spark, count, limit):
    df = spark.range(count, numPartitions=7)
    sorted_rows = df.orderBy(F.xxhash64("id")).collect()
    assert sample_by_hash(df, "id", limit).collect() == sorted_rows[:limit]
