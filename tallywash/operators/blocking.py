"""Generate candidate pairs by blocking, at linear cost regardless of block size.

A block is a set of rows that agree on all parts of a blocking key. Small blocks are paired
exhaustively. In a large block, each row is joined on every subset of its fields to one
representative per null pattern. Together, those representatives cover every way another row can
agree with it, with no additional disagreements. So under any additive per-field agreement score,
each row is paired with a best match, and rows directly linked by a high score stay connected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import all_of, row_fingerprint
from tallywash.operators.joins import MeasuredTable, null_safe_join, measure
from tallywash.sources.scratch import checkpoint, checkpoint_with_metrics

# Names of the key expressions on which all rows in a block agree.
BlockingKey = frozenset[str]

SMALL_BLOCK = 32

# Prefix length. Strings within k edits have equal prefixes after at most k deletions from each.
_BEGINNING = 20


def candidate_pairs(
    records: MeasuredTable,
    key_exprs: Mapping[str, Column],
    keys: Sequence[BlockingKey],
    text: str,
    edits: int,
) -> DataFrame:
    """Return candidate pairs from the distinct `records`, as structs `a` < `b`.

    The field named by `text` is also fuzzy matched: values within edit distance `edits` count as
    partial agreement.
    """
    blocked, metrics = checkpoint_with_metrics(
        _assign_blocks(records, key_exprs, keys),
        F.count_if(F.col("_size") > SMALL_BLOCK).alias("crowded"),
    )
    small_blocks = blocked.filter(F.col("_size") <= SMALL_BLOCK).select(
        "_block", "record"
    )
    pairs = (
        small_blocks.toDF("_block", "a")
        .join(small_blocks.toDF("_block", "b"), "_block")
        .filter("a < b")
    )
    pairs = pairs.drop("_block")
    if metrics["crowded"]:
        large_blocks = blocked.filter(F.col("_size") > SMALL_BLOCK)
        large_block_pairs = _pair_large_blocks(
            large_blocks, records.rows.columns, keys, text, edits
        )
        pairs = pairs.union(
            large_block_pairs.filter("a != b").select(
                F.least("a", "b"), F.greatest("a", "b")
            )
        )
    return pairs.distinct()


def _assign_blocks(
    records: MeasuredTable, key_exprs: Mapping[str, Column], keys: Sequence[BlockingKey]
) -> DataFrame:
    """Return one row per `record` and non-singleton `_block`, with the block's `_key` and `_size`.

    Only hashes are exploded per key. Full records are joined back once singletons are dropped.
    """

    def hash_blocking_key(index: int, key: BlockingKey) -> Column:
        key_cols = [key_exprs[name] for name in sorted(key)]
        return F.when(
            all_of(map(F.isnotnull, key_cols)), F.xxhash64(F.lit(index), *key_cols)
        )

    row_id = row_fingerprint(records.rows.columns).alias("_row")
    block_ids = F.array(
        *(hash_blocking_key(index, key) for index, key in enumerate(keys))
    ).alias("_blocks")
    hashed = records.rows.select(row_id, block_ids)
    assignments = hashed.select(
        "_row", F.posexplode("_blocks").alias("_key", "_block")
    ).dropna()
    block_sizes = measure(
        assignments.groupBy("_block")
        .agg(F.count("*").alias("_size"))
        .filter("_size > 1")
    )
    full_records = records.lookup.select(row_id, F.struct("*").alias("record"))
    return (
        assignments.join(block_sizes.lookup, "_block")
        .join(full_records, "_row")
        .drop("_row")
    )


def _pair_large_blocks(
    large_blocks: DataFrame,
    fields: Sequence[str],
    keys: Sequence[BlockingKey],
    text: str,
    edits: int,
) -> DataFrame:
    """Pair each record `a` with a representative `b` for every agreement pattern in its block."""
    field_bits = {name: 1 << index for index, name in enumerate(fields)}
    key_mask = F.lit([sum(field_bits.get(name, 0) for name in key) for key in keys])[
        F.col("_key")
    ]
    null_mask = sum(
        F.isnull(F.col("record")[name]).cast("int") * bit
        for name, bit in field_bits.items()
    )
    records = large_blocks.select(
        "_block", "record", key_mask.alias("_fixed"), null_mask.alias("_gaps")
    ).withColumn("_text", F.col("record")[text])

    def explode_field_subsets(df: DataFrame) -> DataFrame:
        """Emit each row once per subset of its non-null fields that includes all `_fixed` ones."""
        values = {name: F.col("record")[name] for name in fields} | {
            text: F.col("_text")
        }
        subset_cols = (
            F.when(F.col("_set").bitwiseAND(bit) > 0, values[name]).alias(name)
            for name, bit in field_bits.items()
        )
        return (
            df.withColumn(
                "_set", F.explode(F.sequence(F.lit(0), F.lit(sum(field_bits.values()))))
            )
            .filter("_set & _fixed = _fixed AND _set & _gaps = 0")
            .select("_block", F.struct(*subset_cols).alias("_cell"), "_gaps", "record")
        )

    fuzzy_eligible = records.filter(F.col("_fixed").bitwiseAND(field_bits[text]) == 0)
    similar_texts = _find_similar_texts(
        fuzzy_eligible.select("_block", "_text").dropna().distinct(), edits
    )
    fuzzy_variants = null_safe_join(
        fuzzy_eligible, similar_texts, ["_block", "_text"], "inner"
    ).withColumns(
        {"_text": F.col("_near"), "_fixed": F.col("_fixed") + field_bits[text]}
    )
    probes = explode_field_subsets(records.unionByName(fuzzy_variants.drop("_near")))
    # Keep two representatives per group, so that the first can also pair with another record.
    min_max_exprs = F.min("record").alias("_first"), F.max("record").alias("_last")
    representatives = (
        explode_field_subsets(records)
        .groupBy("_block", "_cell", "_gaps")
        .agg(*min_max_exprs)
    )
    candidate = F.when(F.col("record") == F.col("_first"), F.col("_last")).otherwise(
        F.col("_first")
    )
    joined = null_safe_join(
        probes, representatives.hint("merge"), ["_block", "_cell"], "inner"
    )
    return joined.select(F.col("record").alias("a"), candidate.alias("b"))


def _find_similar_texts(texts: DataFrame, edits: int) -> DataFrame:
    """Pair each `_text` with the other strings (`_near`) in its `_block` within `edits` edits.

    Candidates share a deletion variant of their prefix and are verified on the full strings.
    """

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda i: F.concat(F.left(text, i), F.substr(text, i + 2))
        )

    variants = F.array(F.left("_text", F.lit(_BEGINNING)))
    for _ in range(edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    left_df = checkpoint(texts).select(
        "_block", F.explode(variants).alias("_variant"), "_text"
    )
    right_df = left_df.withColumnRenamed("_text", "_near").hint("merge")
    return (
        left_df.join(right_df, ["_block", "_variant"])
        .filter(F.levenshtein("_text", "_near", edits) > 0)
        .drop("_variant")
        .distinct()
    )
