"""Connected components by iterative graph contraction.

Each iteration labels every node with a nearby low-hash node and rewrites the edges over the labels.
On average this more than halves a chain, so chains of any length take a logarithmic number of
iterations. A star takes one, and fully contracted components drop out of later iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import MeasuredTable, join_lookup, measure
from tallywash.sources.scratch import checkpoint, release_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID) and the component's `size`.

    `edges_df` must have two non-null node columns. Nodes with only self-loops are omitted.
    """
    graph_df = materialize(_simplify_edges(edges_df.toDF("a", "b")))
    label_mappings: list[MeasuredTable] = []
    while not label_mappings or not graph_df.isEmpty():
        mapping = measure(_representatives(graph_df, seed=len(label_mappings)))
        contracted_df = materialize(
            _simplify_edges(_relabel(_relabel(graph_df, "a", mapping), "b", mapping))
        )
        release_materialized(graph_df)
        graph_df = contracted_df
        label_mappings.append(mapping)
    release_materialized(graph_df)

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    labels_df = label_mappings.pop().rows
    for mapping in reversed(label_mappings):
        labels_df = _relabel(mapping.rows, "label", measure(labels_df))
    labels_df = checkpoint(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels_df, components_df, ["label"]).drop("label")


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour, or that neighbour's own if it hashes lower."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    adjacency_df = edges_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbour = F.min_by("neighbour", hash_node("neighbour")).alias("label")
    pointers = measure(adjacency_df.groupBy("node").agg(min_neighbour))
    two_hop_df = _relabel(
        pointers.rows.withColumn("next", F.col("label")), "next", pointers
    )
    representative = F.when(
        hash_node("next") < hash_node("label"), F.col("next")
    ).otherwise(F.col("label"))
    return two_hop_df.select("node", representative.alias("label"))


def _relabel(df: DataFrame, column: str, labels: MeasuredTable) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.lookup.select(
        F.col("node").alias(column), F.col("label").alias("_new")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(*df.columns)
    )
