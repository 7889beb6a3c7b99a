"""Deterministic, bounded-size sampling based only on row ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(key_col: str) -> Column:
    """Map a column's hash monotonically to a value in [0, 1)."""
    return F.shiftright(F.xxhash64(key_col), 32) / 2.0**32 + 0.5


def sample_by_hash(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest hashes of `key_col`, which must be unique.

    A plain top-k would send `limit` rows from every partition to one task. To avoid that, count the
    rows and prefilter to those whose hash is low enough to have a realistic chance of selection.
    """
    candidates = df.filter(uniform_hash(key_col) * df.count() < 2 * limit + 100)
    return candidates.orderBy(F.xxhash64(key_col), key_col).limit(limit)
