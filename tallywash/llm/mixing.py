"""Mix data sources according to target weights, with exact word budgets.

Every document gets a pseudorandom hash key. Each source's documents are range-partitioned and
sorted by key, so a source of any size is spread over all tasks, and a distributed prefix sum of
document sizes finds the cutoff for the source's budget. A budget larger than the source is filled
with full epochs first.

A null source is treated as its own source. Null or blank texts have size 0 and are never selected.
Duplicate rows are counted separately, and ids may be null. Results depend on the rows and the seed,
not on row order or partitioning. Empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import as_scalar_columns
from tallywash.llm.workers import sanitize_text
from tallywash.operators.joins import join_lookup, null_safe_join, measure
from tallywash.operators.ordering import with_running_totals
from tallywash.operators.partitions import spread
from tallywash.sources.scratch import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. The mix targets
    `total_share` times the corpus size. Each source is capped at `max_epochs` times its own size,
    and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace (space, and tab through carriage return)."""
    return F.regexp_count(sanitize_text(text_col), F.lit(r"\S+")).cast("bigint")


def allocate_budget(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row's allocation: `doc_id`, `source`, `size`, `source_size`, `target`, `taken`.

    `size` defaults to the word count, but can be another measure such as a token count. `taken` is
    the amount of the row included in the mix across all epochs. Per source, it sums to `target`
    rounded to an integer, so one document in each source may be partially included.
    """
    partial_epoch_size = F.greatest(F.lit(0), F.least("left", "size"))
    allocated = (F.col("epochs") * F.col("size") + partial_epoch_size).alias("taken")
    budgeted = _with_epoch_budgets(docs, config, word_count() if size is None else size)
    return budgeted.select(
        "doc_id", "source", "size", "source_size", "target", allocated
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, according to `allocate_budget`.

    The copy that exhausts a source's budget has its `text` truncated after the last allocated word.
    Texts are not shuffled, since a row's key and its source's cutoff key determine its copy count.
    """
    cutoff = F.max(F.when(F.col("left") > 0, F.struct("key", "left")))
    cutoffs = measure(
        _with_epoch_budgets(docs, config, word_count())
        .groupBy("source", "epochs")
        .agg(cutoff["key"].alias("last_key"), cutoff["left"].alias("left"))
    )
    keyed = docs.filter(sanitize_text("text").rlike(r"\S")).select(
        F.struct("*").alias("doc"), "source", _key(config).alias("key")
    )
    keyed = null_safe_join(keyed, cutoffs.lookup, ["source"], "inner")

    in_last_epoch = F.when(F.col("key") < F.col("last_key"), 1).otherwise(0)
    copies = F.array_repeat(F.lit(0), (F.col("epochs") + in_last_epoch).cast("int"))
    full_docs = keyed.select("doc", F.explode(copies)).select("doc.*")

    # Duplicate rows share a key, so the remaining budget at the cutoff key can span several copies.
    remaining_words = F.explode(
        F.sequence("left", F.lit(1), -word_count("doc.text"))
    ).alias("words")
    words = F.split(sanitize_text("doc.text"), r"(?<=\S)(?=\s+\S)")
    truncated_words = F.slice(
        words, 1, F.least("words", word_count("doc.text")).cast("int")
    )
    cutoff_docs = (
        keyed.filter(F.col("key") == F.col("last_key"))
        .dropDuplicates(["source"])
        .select("doc", remaining_words)
        .select(
            F.col("doc")
            .withField("text", F.array_join(truncated_words, ""))
            .alias("doc")
        )
    )
    return full_docs.union(cutoff_docs.select("doc.*"))


def _key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text")


def _with_epoch_budgets(docs: DataFrame, config: MixConfig, size: Column) -> DataFrame:
    """Return each row with its source's full `epochs` and the partial-epoch budget `left` before it."""
    doc_sizes = checkpoint(
        spread(docs).select(
            "doc_id",
            "source",
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            _key(config).alias("key"),
            # Tie-breaker only, so that a heavily duplicated row can span several range partitions.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    targets = _compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    budgets = targets.withColumn("budget", F.round("target").cast("bigint")).withColumn(
        "epochs", F.expr("budget div greatest(source_size, 1)")
    )
    running_totals = with_running_totals(
        doc_sizes, ["source"], ["key", "copy"], {"size": F.col("size")}
    )
    remaining_budget = (
        F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("size_before")
    )
    return join_lookup(running_totals, budgets, ["source"]).withColumn(
        "left", remaining_budget
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `source` with its `source_size` and `target`. Scales to any number of sources.

    Uses water-filling: sources reach their caps in order of cap per unit weight. At each split
    point in that order, earlier sources contribute their caps and the rest share the remaining
    budget. The correct split point maximizes the remaining budget per unit weight.
    """
    cap = F.col("source_size") * config.max_epochs
    weighted = checkpoint(_with_source_weights(sources, config.weights))
    splits = with_running_totals(
        weighted.filter(F.col("weight") > 0),
        [],
        [cap / F.col("weight"), "source"],
        {"size": F.col("source_size"), "weight": F.col("weight")},
    )
    total_budget = weighted.agg(F.sum("source_size") * config.total_share).scalar()
    splits = splits.withColumn(
        "spare", total_budget - F.col("size_before") * config.max_epochs
    )
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), "weight"
    )
    best = F.max(
        F.struct(
            F.col("spare") / remaining_weight,
            "spare",
            remaining_weight.alias("sharing"),
        )
    )
    best_split = as_scalar_columns(
        splits.agg(best["spare"].alias("spare"), best["sharing"].alias("sharing"))
    )
    uncapped_target = F.coalesce(
        best_split["spare"] * F.col("weight") / best_split["sharing"], F.lit(0.0)
    )
    return weighted.select(
        "source", "source_size", F.least(uncapped_target, cap).alias("target")
    )


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], {"sources": F.lit(1)}
    )
    weight_idx = (F.col("sources_before") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_idx]
    return numbered.select(*sources.columns, weight.alias("weight"))
