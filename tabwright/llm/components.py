"""Connected components of a graph represented as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tabwright.llm.frames import stage


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``initial_roots`` is a previous result to update with the new edges. Each iteration hooks every node to its smallest
    neighbour and contracts the trees, so the iteration count is logarithmic in the size of the largest component.
    """
    roots = (
        edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
        if initial_roots is None
        else initial_roots
    )
    while True:
        edges = relabel_with_roots(
            relabel_with_roots(edges, "a", roots), "b", roots
        ).where("a != b")
        edges = stage(
            edges.select(
                greatest("a", "b").alias("a"), least("a", "b").alias("b")
            ).distinct(),
            "links",
        )
        if edges.isEmpty():
            return roots
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        roots = _compress_paths(roots.unionByName(parents))


def relabel_with_roots(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_column`` with its root."""
    lookup = roots.select(col("node").alias(node_column), col("root").alias("_root"))
    return (
        df.join(lookup, node_column, "left")
        .withColumn(node_column, coalesce("_root", node_column))
        .drop("_root")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root using pointer jumping, which halves the tree depth on each iteration."""
    while True:
        compressed = stage(
            relabel_with_roots(
                forest.withColumn("before", col("root")), "root", forest
            ),
            "forest",
        )
        forest = compressed.select("node", "root")
        if compressed.where("root != before").isEmpty():
            return forest
