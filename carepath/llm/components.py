"""Connected components of a graph whose links do not fit one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every node of ``links`` (two long columns): root is the smallest id reachable.

    Alternates two star-forming steps until nothing changes.  Each step keeps
    at most as many links as it gets, a hub is combined before the shuffle, and
    every round is written to the shared checkpoint folder.  Links with a null
    end and links of a node with itself are ignored; no links give no rows.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), a.isNotNull() & b.isNotNull() & (a != b))
    stars = cut_lineage(stars.where(F.col(stars.columns[2])).select("a", "b").distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        state = now
        stars = cut_lineage(_small_star(_large_star(stars)))


def star_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Connect ``size`` items of one task: yields (first item, items reachable from it).

    ``linked(i, others)`` says which of ``others`` link with item i.  An item
    is compared only with those that nothing has reached yet, so a dense group
    costs few comparisons, and every group leaves one link per item at most.
    """
    rest = np.arange(size)
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                queue += found.tolist()
                yield root, found
