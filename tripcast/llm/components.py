"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by at most one per node that keep the same components.

    A dense group of n nodes then yields n - 1 links instead of n * n.
    """
    nodes, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = codes[: len(left)], codes[len(left) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the root of its component.

    ``links`` has two columns ``a`` and ``b`` of 64-bit integers.  Returns
    ``node`` and ``root``, one row for each node that has a link.

    Each pass moves every node to its smallest neighbour and drops links that
    have closed.  Nodes are renamed by a one-to-one hash first: in random
    order, chains shrink by a constant factor a pass, so the number of passes
    grows with the logarithm of the longest path.  Only aggregates and joins
    touch the links; a hub of many links is pre-aggregated before its shuffle.
    """
    a, b = F.xxhash64("a"), F.xxhash64("b")
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = F.explode(F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b"))))
    open_links = links.where("a != b").select(ends.alias("end")).select("end.*").distinct().checkpoint()
    roots = names.select("node", F.xxhash64("node").alias("root"))
    while not open_links.isEmpty():
        moves = open_links.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        roots = (
            roots.join(moves, roots.root == moves.a, "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        moved = open_links.join(moves, "a").select(F.col("to").alias("from"), "b")
        moves = moves.select(F.col("a").alias("b"), F.col("to").alias("into"))
        open_links = (
            moved.join(moves, "b")
            .where(F.col("from") != F.col("into"))
            .select(F.col("from").alias("a"), F.col("into").alias("b"))
            .distinct()
            .checkpoint()
        )
    return roots
