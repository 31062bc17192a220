"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, label: str) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is
    named by one of its nodes. Self-loops and repeated edges change nothing.

    Each round hooks every node to its smallest neighbour and contracts the
    graph, so the edges left shrink geometrically and no node's neighbours are
    ever gathered in one place. A round's result is written before the next.
    """
    edges = scratch.save(edges.select("a", "b").where("a <> b").distinct(), f"{label}-edges")
    hooks, rounds = [], 0
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hook = scratch.save(hook.select("node", F.least("node", "low").alias("target")), f"{label}-hook{rounds}")
        hooks.append(hook)
        rounds += 1
        to_a = hook.select(F.col("node").alias("a"), F.col("target").alias("na"))
        to_b = hook.select(F.col("node").alias("b"), F.col("target").alias("nb"))
        moved = edges.join(to_a, "a").join(to_b, "b").where("na <> nb")
        edges = scratch.save(
            moved.select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(),
            f"{label}-edges{rounds}",
        )
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = hooks[0].select("node", F.col("target").alias("component"))
    for hook in hooks[1:]:
        step = hook.select(F.col("node").alias("component"), "target")
        found = found.join(step, "component", "left").select("node", F.coalesce("target", "component").alias("component"))
    return scratch.save(found, f"{label}-components")
