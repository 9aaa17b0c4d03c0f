"""Connected components of a graph whose edges are the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import materialize


def with_least(pairs: DataFrame) -> DataFrame:
    """Add to every pair (u, v) the smallest node m of u and all its partners.

    Partners are never gathered: their minimum is aggregated and joined back.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) of every node that has an edge; component is its smallest reachable node.

    `edges` has the columns `a` and `b`; direction, loops and repeats don't
    matter. Each round hangs every node's larger partners on its smallest one,
    then every node and its smaller partners on the smallest of these, so the
    graph turns into stars in about log(nodes) rounds.
    """

    def state(graph: DataFrame) -> tuple:
        return tuple(graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    graph = materialize(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(graph)
    for _ in range(most_rounds if before[0] else 0):
        both = graph.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            graph.select(F.col("b").alias("u"), F.col("a").alias("v")))
        larger = with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = with_least(larger)
        graph = materialize(smaller.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
                            .where("a <> b").distinct())
        after = state(graph)
        if after == before:
            break
        before = after
    else:
        if before[0]:
            raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return (graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(graph.select("b", "b")).distinct())
