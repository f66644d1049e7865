"""Connected components of links between numbered things, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member each node of `links` (a, b: long) can reach, as (node, component).

    Each turn hangs every node's larger neighbours on its smallest neighbour, then does the
    same from the other side, until all nodes hang on their component's smallest. That
    takes about log(longest chain) turns. A node's neighbours are only ever reduced to
    their minimum, so no task holds a component. Nodes without a link are not listed.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, state = None, _fingerprint(edges)
    while state != before:
        edges = written(_hung_on_smallest(_hung_on_smallest(edges, larger=True), larger=False), "links")
        before, state = state, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a turn changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hung_on_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace links (a > b): connect the neighbours of each node to the smallest of them and itself.

    With `larger`, the neighbours above a node move; else those below it, and the node.
    """
    if larger:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        smallest = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        moved = around.where("near > node").join(smallest, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    return moved.where("a <> b").distinct()
