"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (columns a, b), component being the smallest id reachable.

    Each round moves every node onto the neighbour (or itself) that comes first
    in a random order, and renames the links accordingly, so a component of n
    nodes shrinks to one in about log n rounds, also when it is a long chain.
    Minima are taken map-side first, so a node with very many links is no
    burden to one task. Self-links and repeated links are ignored; an empty
    link table gives no rows.
    """
    links = _between(links.select("a", "b"))
    moved = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.select("a", "b")
        for x, y in (("b", "a"), ("a", "a"), ("b", "b")):
            ends = ends.union(links.select(x, y))
        place = F.struct(F.xxhash64(F.lit(turn), "b"), F.col("b").alias("node"))
        step = stored(ends.groupBy("a").agg(F.min(place).getField("node").alias("target")), "steps")
        if moved is None:
            moved = step.select(F.col("a").alias("id"), F.col("target").alias("root"))
        else:
            moved = moved.join(step, moved.root == step.a, "left").select("id", F.coalesce("target", "root").alias("root"))
        moved = stored(moved, "moves")
        of_b = step.select(F.col("a").alias("b"), F.col("target").alias("to_b"))
        links = _between(links.join(step, "a").join(of_b, "b").select(F.col("target").alias("a"), F.col("to_b").alias("b")))
    if moved is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = moved.groupBy("root").agg(F.min("id").alias("component"))
    return stored(moved.join(smallest, "root").select("id", "component"), "components")


def _between(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once."""
    once = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return stored(once, "links")
