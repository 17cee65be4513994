"""Connected components: within one task, and of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import stored


class Groups:
    """Union-find over positions; ``root`` holds each position's least linked position."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        pairs = np.unique(np.stack([self.root[a], self.root[b]], axis=1), axis=0)
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                x = above[x]
            return x

        for x, y in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
            x, y = top(x), top(y)
            if x != y:
                above[max(x, y)] = min(x, y)
        if above:
            moved = np.arange(len(self.root))
            for x in above:
                moved[x] = top(x)
            self.root = moved[self.root]


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the least of u and its neighbours.

    Both join sides are stored tables, so a node with very many links is split
    between tasks; the minimum itself is combined before it is shuffled.
    """
    least = stored(links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least-neighbours")
    return links.join(least, "u")


def _size(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root (the least node of its component), for each node of ``edges`` (a, b).

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on the least one, then its smaller neighbours. The number of
    links never grows and each component ends as a star around its least node.
    Null ends and loops are ignored.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before, size = None, _size(links)
    while size != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least_neighbour(stored(both, "both-ways")).where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u <> v").distinct(), "large-star")
        small = _with_least_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v")))
        links = stored(small.where("u <> v").distinct(), "small-star")
        before, size = size, _size(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
