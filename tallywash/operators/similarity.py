"""Exact similarity join for strings within edit distance 1, without all-pairs comparison.

When split into segments, two matching strings share the prefix and suffix around the edited
segment. Hashing these gives cheap blocking keys, and strings that share no block are pruned. For
the remaining candidates, only that segment is searched, by hashing each of its single-character
deletion variants. Cost therefore scales with the number of near matches rather than group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import join_lookup, measure
from tallywash.session import SHUFFLE_PARTITIONS_SETTING
from tallywash.sources.scratch import checkpoint

# With only two segments, a shared first or last name would be enough to make a string a candidate.
_MIN_SEGMENTS = 3
# Target number of keys per salt bucket (`tile`) when joining keys that share a spelling.
_TILE_KEYS = 64


def find_pairs_within_one_edit(
    df: DataFrame, key: str, group_col: str, text_col: str
) -> DataFrame:
    """Find pairs of keys in the same group whose strings are within edit distance 1.

    Returns `<key>_a` < `<key>_b` and their minimum `distance`. Rows with a null key, group or text
    are dropped. Hashes only generate candidates; each pair is verified against the full strings.
    """
    non_null_df = (
        df.select(key, group_col, text_col)
        .toDF("id", "group", "text")
        .dropna()
        .distinct()
    )
    records_df = checkpoint(
        non_null_df.withColumn("spelling", F.xxhash64("group", "text"))
    )
    spelling_pairs = measure(
        _find_similar_spellings(_find_candidate_segments(records_df))
    )

    matched_spellings_df = spelling_pairs.rows.select(
        F.col("spelling_a").alias("spelling")
    ).distinct()
    matched_df = checkpoint(
        join_lookup(records_df, matched_spellings_df, ["spelling"], "left_semi")
    )
    return (
        _expand_to_record_pairs(matched_df, spelling_pairs.rows)
        .filter(
            (F.col("id_a") < F.col("id_b")) & (F.col("group_a") == F.col("group_b"))
        )
        .withColumn("distance", F.levenshtein("text_a", "text_b", 1))
        .filter(F.col("distance") >= 0)
        .groupBy(F.col("id_a").alias(f"{key}_a"), F.col("id_b").alias(f"{key}_b"))
        .agg(F.min("distance").alias("distance"))
    )


def _expand_to_record_pairs(df: DataFrame, spelling_pairs_df: DataFrame) -> DataFrame:
    """Expand spelling pairs into record pairs (`_a`, `_b`), using a salted join to handle skew.

    A small input can produce a very large number of pairs, so the partition count is set
    explicitly to stop adaptive query execution (AQE) from coalescing partitions.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    salt_counts_df = df.groupBy("spelling").agg(
        F.ceil(F.count("*") / _TILE_KEYS).alias("tiles")
    )
    salt_lookup_df = measure(
        salt_counts_df.withColumnRenamed("spelling", "spelling_b")
    ).lookup
    left, right = (df.toDF(*(f"{name}_{side}" for name in df.columns)) for side in "ab")
    pair_lookup_df = spelling_pairs_df.join(salt_lookup_df, "spelling_b")
    left = join_lookup(
        left.repartition(num_partitions, "id_a"),
        pair_lookup_df,
        ["spelling_a"],
        "inner",
    )
    replicated = left.withColumn("tile", F.explode(F.sequence(F.lit(1), "tiles")))
    salted = right.join(salt_lookup_df, "spelling_b").withColumn(
        "tile", F.pmod(F.hash("id_b"), "tiles") + 1
    )
    keys = ["spelling_b", "tile"]
    return replicated.repartition(num_partitions, *keys).join(
        salted.repartition(num_partitions, *keys).hint("merge"), keys
    )


def _find_candidate_segments(df: DataFrame) -> DataFrame:
    """Return the segments whose blocking key (`block`) is shared with another id.

    `owner` is the id that has the spelling, or null if several do.
    """
    segments_df = _split_into_segments(df)
    shared_blocks_df = (
        segments_df.groupBy("block")
        .agg(
            ((F.min("id") < F.max("id")) & ~F.bool_and("is_longer")).alias("is_shared")
        )
        .filter("is_shared")
    )
    candidates_df = segments_df.join(
        measure(shared_blocks_df.select("block")).lookup, "block", "left_semi"
    )
    owner = F.when(F.min("id") == F.max("id"), F.min("id")).alias("owner")
    return candidates_df.groupBy("spelling", "block", "part", "is_longer").agg(owner)


def _split_into_segments(df: DataFrame) -> DataFrame:
    """Segment each string twice: at its own length, and as the longer string of a pair.

    Longer strings get more segments so that cost does not grow quadratically with length.
    """
    length = F.length("text") - F.col("is_longer").cast("int")
    num_segments = F.greatest(
        F.lit(_MIN_SEGMENTS), F.floor(F.sqrt(F.col("length") / 2))
    )
    start, end = (
        F.floor(F.col("length") * (F.col("number") + offset) / F.col("count")).cast(
            "int"
        )
        for offset in (0, 1)
    )
    prefix = F.left("text", start)
    suffix = F.right("text", F.col("length") - end)
    return (
        df.withColumn("is_longer", F.explode(F.lit([False, True])))
        .withColumn("length", length)
        .withColumn("count", num_segments)
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select(
            "id",
            "spelling",
            "is_longer",
            F.xxhash64("group", "length", "number", prefix, suffix).alias("block"),
            F.substr(
                "text", start + 1, end - start + F.col("is_longer").cast("int")
            ).alias("part"),
        )
    )


def _find_similar_spellings(segments_df: DataFrame) -> DataFrame:
    """Return spelling pairs within edit distance 1, in both orders, unless only one id has them."""
    # Position 0 deletes nothing. A longer segment needs one deletion to match such an intact segment,
    # while two segments of equal length need a deletion at the same position.
    positions = F.sequence(F.col("is_longer").cast("int"), F.length("part"))
    match_position = F.when(F.col("is_longer"), 0).otherwise(F.col("place"))
    variant_hash = F.xxhash64("block", match_position, _remove_char_at("part", "place"))
    variants_df = segments_df.withColumn("place", F.explode(positions)).select(
        variant_hash, "spelling", "owner", "is_longer"
    )
    left, right = (
        variants_df.toDF(
            "variant", f"spelling_{side}", f"owner_{side}", f"is_longer_{side}"
        )
        for side in "ab"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        left.join(right.hint("merge"), "variant")
        .filter(~(F.col("is_longer_a") & F.col("is_longer_b")))
        .filter(F.coalesce(F.col("owner_a") != F.col("owner_b"), F.lit(True)))
        .select("spelling_a", "spelling_b")
        .distinct()
    )


def _remove_char_at(text_col: str, position_col: str) -> Column:
    """Remove the character at the given 1-based position."""
    return F.concat(
        F.left(text_col, F.col(position_col) - 1),
        F.substr(text_col, F.col(position_col) + 1),
    )
