"""Placing rows on shards by weighted hash draws down a tree of regions, racks and shards.

A row's key descends the tree. At each level every child makes a hash draw
with the key, weighted by the shards below it, and the best draw wins. A key
therefore moves only when a weight on its own way down changes. A new shard
opens a region of its own, so it takes rows from all shards but no row moves
between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

#: {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Tree:
    """Equal shards, numbered from 0 in tree order."""
    return {f"region{g}": {f"rack{k}": {(g * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for g in range(regions)}


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {"rack0": {shard: weight}}}


def shard_for(key: Column, tree: Tree) -> Column:
    """The shard number of a key. A NULL key is a key like any other."""

    def weight(node) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else node

    def descend(node, path: str) -> Column:
        children = {name: child for name, child in node.items() if weight(child) > 0}
        draws = []
        for i, (name, child) in enumerate(children.items()):
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
            # -ln(u) / weight is smallest for a child with probability weight / sum of weights.
            draws.append(F.struct((-F.log((bits + 0.5) / F.lit(float(2 ** 53))) / weight(child)).alias("draw"),
                                  F.lit(i).alias("child")))
        best = F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(0)
        chosen = None
        for i, (name, child) in enumerate(children.items()):
            below = descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)
            chosen = F.when(best == i, below) if chosen is None else chosen.when(best == i, below)
        return chosen

    return descend(tree, "").cast("int")


def shard_rows(rows: DataFrame, key: str, tree: Tree, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard, gapless from 0.

    A shard is numbered in pieces: rows are dealt to as many hash buckets as
    the session has shuffle partitions, each bucket is numbered by itself and
    starts after the rows of the buckets before it. `ties` orders rows that
    share a key; rows equal in those too are interchangeable. Columns named
    `shard` or `slot` are replaced.
    """
    pieces = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.drop("slot").withColumns({
        "shard": shard_for(F.col(key), tree),
        "__piece": F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(pieces)).cast("int")})
    before = Window.partitionBy("shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "__piece").agg(F.count(F.lit(1)).alias("__n"))
              .select("shard", "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy("shard", "__piece").orderBy(key, *ties)
    return (placed.withColumn("slot", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "__piece"])
            .withColumn("slot", F.col("slot") + F.col("__start"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among eight shards, and its shard if there were nine.

    One row per document: `size` is the text's UTF-8 bytes plus one (a missing
    text has none), `text_crc32` checks the text (0 for none).
    """
    tree = even_tree()
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_rows(docs, "doc_id", tree, ties=("text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         shard_for(F.col("doc_id"), add_shard(tree, 8)).alias("grown_shard"))
