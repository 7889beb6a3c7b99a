"""Prefilter the rows relevant to a join or aggregation, so that all others can skip the shuffle.

Each Bloom filter is a table of at most about a million 64-bit words, so it can be broadcast however
many hashes it contains. There are no false negatives. False positives increase with the number of
hashes, which costs time but cannot change the result of the exact step that follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20


def build_bloom_filter(rows: DataFrame, hash_expr: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit hash of each row."""
    hashes = rows.select(hash_expr.alias("_hash"))
    return hashes.groupBy(_word().alias("_word")).agg(
        F.bit_or(_bit_mask()).alias("_bits")
    )


def build_duplicate_filter(rows: DataFrame, hash_expr: Column) -> DataFrame:
    """Build a Bloom filter of the hashes that occur more than once. Only hashes are shuffled."""
    counts = rows.groupBy(hash_expr.alias("_hash")).count()
    return build_bloom_filter(counts.filter(F.col("count") > 1), F.col("_hash"))


def with_might_contain(
    rows: DataFrame, hash_expr: Column, bloom: DataFrame, name: str
) -> DataFrame:
    """Add the boolean column `name`, false only if the row's hash is definitely not in `bloom`."""
    probes = rows.withColumn("_hash", hash_expr)
    joined = probes.join(F.broadcast(bloom), _word() == F.col("_word"), "left")
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask()) == _bit_mask()
    return joined.withColumn(name, might_contain).drop("_hash", "_word", "_bits")


def split_by_membership(
    rows: DataFrame, hash_expr: Column, bloom: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible filter members and definite non-members. Each scans `rows`."""
    flagged = with_might_contain(rows, hash_expr, bloom, "_passes")
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def _word() -> Column:
    return F.shiftrightunsigned("_hash", 64 - _WORD_BITS)


def _bit_mask() -> Column:
    """Return a word mask with three bit positions taken from the low-order bits of the hash."""
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    )
    return F.expr(" | ".join(bits))
