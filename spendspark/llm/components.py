"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendspark.llm.tasks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node, component``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter, links with a null end are ignored. Nodes without
    a link are not listed.

    Each step orders the nodes by a fresh hash, points every node to the first
    among itself and its neighbours, and merges it into that node. A step keeps
    only a fraction of the nodes whatever the shape of the graph, so a chain of
    n nodes takes about log n steps. Nothing is collected: a node's neighbours
    are only ever reduced to a minimum, which Spark combines before shuffling.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(merges))).alias("h"), F.col(c).alias("n"))
        ends = links.select(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("first")).unionAll(
            links.select(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("first")))
        into = stored(ends.groupBy("node").agg(F.min("first")["n"].alias("into")), "merges")
        merges.append(into)
        links = stored(
            links.join(into.toDF("a", "x"), "a").join(into.toDF("b", "y"), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merges.pop()
    while merges:  # a node's root is the root of what it was merged into
        roots = merges.pop().join(roots.toDF("into", "root"), "into", "left").select(
            "node", F.coalesce("root", "into").alias("into"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(smallest, "into").select("node", "component")


def spanning_links(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` indices by the links ``a[i] - b[i]``.

    Used inside tasks to send on at most one link per row, however dense a group is.
    """
    root = np.arange(count)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
