"""Propagate trust and distrust over the host link graph using personalised PageRank.

Trust propagates forward from trusted seeds, since good hosts rarely link to bad ones. Distrust
propagates backward from blocked seeds, since linking to bad hosts is suspicious, whereas a host
cannot control its inbound links. See Gyöngyi et al., "Combating Web Spam with TrustRank" (VLDB
2004), and Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (AIRWeb 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import null_safe_join
from tallywash.sources.scratch import release_materialized, materialize

_STEPS_PER_JOB = 5


def propagate_trust(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    distrust_per_link: bool = False,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host within `steps` hops of a seed.

    `links` has a source and a target host, and the seeds have a `host`. A score is the expected
    number of visits when one random walk starts at each seed and continues with probability
    `damping`. This is personalised PageRank, scaled so that a seed scores at least 1 regardless of
    graph size. Links and seeds are deduplicated. Nulls and self-loops are ignored.

    With `distrust_per_link`, a blocked seed starts one walk per host that links to it, with a
    minimum of one. Each linking host then scores at least `damping`, whatever the seed's in-degree.
    """
    edges = links.toDF("source", "target").filter("source != target").distinct()
    both_directions = F.stack(
        F.lit(2), F.lit(True), "source", "target", F.lit(False), "target", "source"
    )
    adjacency = edges.select(both_directions.alias("trusting", "host", "next"))
    key_cols = ["trusting", "host"]
    degrees = adjacency.groupBy(*key_cols).agg(F.count("*").alias("degree"))
    edge_weights = degrees.select(*key_cols, (damping / F.col("degree")).alias("share"))
    transitions = materialize(null_safe_join(adjacency, edge_weights, key_cols))

    seed_hosts = trusted.select(F.lit(True), "host").union(
        blocked.select(F.lit(False), "host")
    )
    seed_hosts = seed_hosts.toDF(*key_cols).dropna().distinct()
    seed_score = F.lit(1.0)
    if distrust_per_link:
        seed_hosts = null_safe_join(
            seed_hosts, degrees.filter("NOT trusting"), key_cols
        )
        seed_score = F.greatest("degree", seed_score)
    seeds = materialize(seed_hosts.select(*key_cols, seed_score.alias("score")))
    scores, materialized = seeds, [transitions, seeds]
    for step in range(1, steps + 1):
        contribs = null_safe_join(transitions, scores, key_cols, "inner").selectExpr(
            "trusting", "next", "score * share"
        )
        scores = (
            seeds.union(contribs).groupBy(*key_cols).agg(F.sum("score").alias("score"))
        )
        if step % _STEPS_PER_JOB == 0 or step == steps:
            scores = materialize(scores)
            materialized.append(scores)
    release_materialized(*materialized[:-1])

    def sum_scores(is_trust: bool) -> Column:
        # Round to mask differences caused by floating-point summation order.
        return F.round(
            F.sum(F.when(F.col("trusting") == is_trust, F.col("score")).otherwise(0)), 9
        )

    return scores.groupBy("host").agg(
        sum_scores(True).alias("trust"), sum_scores(False).alias("distrust")
    )
