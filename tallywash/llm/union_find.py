"""Connected components using a distributed union-find.

Each node is stored with its parents, which have smaller ids. Each iteration runs a local union-find
per partition to merge each node's parents, then applies pointer jumping to link every node to its
grandparent. Edges are partitioned by child, and pointer jumping is a join that adaptive execution
can split, so skew on the root of a huge component is not a bottleneck. Each iteration halves the
path lengths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.sources.scratch import release_materialized, materialize_with_metrics

# A task flushes its forest and starts a new one once it reaches this many nodes.
FOREST_NODES = 1_000_000

_EDGES = "node bigint, parent bigint"


class DisjointSet:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the node's set, applying path compression."""
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def union(self, first: int, second: int) -> None:
        """Merge the sets of two nodes."""
        min_root, max_root = sorted((self.find(first), self.find(second)))
        if min_root != max_root:
            self.parents[max_root] = min_root


def find_roots(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its connected component.

    `links` must have exactly two columns of non-null ids.
    """
    src_col, dst_col = links.columns
    edges = links.select(
        F.col(src_col).alias("node"), F.array(dst_col).alias("parents")
    )
    nodes, num_multi_parent, _ = _collect_parents(
        edges.mapInArrow(_union_partition_edges, _EDGES).withColumn(
            "jumped", F.lit(False)
        )
    )
    while True:
        grandparents = nodes.select(
            F.col("node").alias("parent"), F.array_min("parents").alias("above")
        )
        edges = (
            nodes.drop("jumped")
            .mapInArrow(_union_partition_edges, _EDGES)
            .join(grandparents, "parent", "left")
        )
        previous_nodes = nodes
        was_forest = not num_multi_parent
        nodes, num_multi_parent, num_jumped = _collect_parents(
            edges.select(
                "node",
                F.coalesce("above", "parent").alias("parent"),
                F.col("above").isNotNull().alias("jumped"),
            )
        )
        release_materialized(previous_nodes)
        if was_forest and not num_jumped:
            return nodes.select("node", F.col("parents")[0].alias("root"))


def _collect_parents(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize each `node` with its `parents`, one per local forest.

    Also return the number of nodes with multiple parents and the number moved by pointer jumping.
    """
    nodes, metrics = materialize_with_metrics(
        edges.groupBy("node").agg(
            F.collect_set("parent").alias("parents"),
            F.bool_or("jumped").alias("jumped"),
        ),
        F.count_if(F.size("parents") > 1).alias("forked"),
        F.count_if("jumped").alias("jumped"),
    )
    return nodes, metrics["forked"], metrics["jumped"]


def _union_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flatten_forest(forest: DisjointSet) -> pa.RecordBatch:
        nodes = list(forest.parents)
        columns = nodes, [forest.find(node) for node in nodes]
        return pa.record_batch(
            [pa.array(ids, pa.int64()) for ids in columns], ["node", "parent"]
        )

    forest = DisjointSet()
    for batch in batches:
        for node, parents in zip(*batch.to_pydict().values(), strict=True):
            for parent in parents:
                forest.union(node, parent)
        if len(forest.parents) >= FOREST_NODES:
            yield flatten_forest(forest)
            forest = DisjointSet()
    yield flatten_forest(forest)
