"""Mixing sources to target weights by whole blocks.

Each source is dealt into at most `blocks` hash blocks. A source's target is
met by repeating all its blocks and drawing some of them once more. A
splitting tree then deals the drawn blocks to output shards: at each node a
multivariate hypergeometric draw decides how many blocks of each source go
left, which is what dealing one shuffled deck would give. Every shard reads
its own blocks and shuffles only them. A corpus with more shards than the blocks
can fill evenly has each dealt shard cut into parts by document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import materialize
from farelens.sources.tables import read_table


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    # Each run starts where white space, or nothing, stands before it.
    words = F.size(F.split(F.col(text), r"[\x20\x09-\x0D]+")) \
        - F.col(text).rlike(r"\A[\x20\x09-\x0D]").cast("int") \
        - F.col(text).rlike(r"[\x20\x09-\x0D]\z").cast("int")
    blank = F.col(text).isNull() | ~F.col(text).rlike(r"[^\x20\x09-\x0D]")
    return F.when(blank, 0).otherwise(words).cast("long")


def cycled_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... over the sources in code point order, the missing source last."""
    named = sorted(s for s in sources if s is not None)
    return {s: float(i % 3 + 1) for i, s in enumerate(named + [None] * (None in sources))}


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float],
              repeats: float) -> dict[str | None, float]:
    """Targets that share the sum of sizes by weight, none above `repeats` times its size.

    What a full source can't take is shared again among the others.
    """
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), dict(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s, size in open_.items() if unit * weights[s] > repeats * size]
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        for s in full:
            targets[s] = float(repeats * open_.pop(s))
            left -= targets[s]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets; columns sum to the quotas."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def split(first: int, count: int, have: np.ndarray) -> None:
        if count == 1:
            out[first] = have
            return
        half = count // 2
        take = int(have.sum()) * half // count
        rng = np.random.default_rng([seed, first, count])
        go = rng.multivariate_hypergeometric(have, take, method="marginals") if have.sum() else have
        split(first, half, go)
        split(first + half, count - half, have - go)

    split(0, shards, quotas.astype(np.int64))
    return out


def draw_blocks(docs: DataFrame, key: str, source: str, size: str,
                weigh: Callable[[list], dict] = cycled_weights, repeats: int = 3, blocks: int = 1024,
                words_per_shard: int = 5_000_000, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Decide which blocks the mix takes: (source totals, taken blocks).

    Source totals: `source`, `source_size`, `target`. Taken blocks: one row per
    block and copy, with `source`, `block`, the `dealt` shard and the `parts` that
    every shard is cut into. The driver holds one row per source and one number
    per source and dealt shard, of which there are at most `blocks` / 8; nothing
    per document.
    """
    spark = docs.sparkSession
    sized = materialize(docs.groupBy(F.col(source).cast("string").alias("source"), block_of(key, blocks, seed).alias("block"))
                        .agg(F.sum(size).alias("words")))
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    weights = weigh(list(sizes))
    targets = share_out(sizes, weights, repeats)
    totals = spark.createDataFrame([(s, int(n), float(targets[s])) for s, n in sizes.items()],
                                   "source string, source_size long, target double")

    def take(group: pd.DataFrame) -> pd.DataFrame:
        """Whole passes over the source, then blocks in hashed order as long as they fit."""
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        group = group.sort_values(["place", "block"])
        words = group["words"].to_numpy()
        passes = min(repeats, int(targets[name] // sizes[name])) if sizes[name] else 0
        left = targets[name] - passes * sizes[name]
        copies = np.full(len(group), passes)
        if passes < repeats:
            for i, n in enumerate(words):
                if n <= left:
                    copies[i] += 1
                    left -= n
            rest = np.flatnonzero(copies == passes)
            if len(rest) and words[nearest := rest[words[rest].argmin()]] < 2 * left:
                copies[nearest] += 1
        drawn = group.loc[group.index.repeat(copies), ["source", "block"]].reset_index(drop=True)
        rank = np.random.default_rng([seed, int(group["place"].iloc[0]) & 0xFFFFFFFF]).permutation(len(drawn))
        return drawn.assign(rank=rank)

    # At most `blocks` rows a source, whatever the number of documents.
    drawn = materialize(sized.withColumn("place", F.xxhash64("source", "block", F.lit(seed)))
                        .groupBy("source").applyInPandas(take, "source string, block int, rank long"))
    quotas = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(quotas, key=lambda s: (s is None, s))
    wanted = max(1, round(sum(sizes.values()) / words_per_shard))
    parts = -(-wanted // max(1, blocks // 8))
    shards = -(-wanted // parts)
    ends = dict(zip(names, split_quotas(np.array([quotas[s] for s in names], dtype=np.int64), shards, seed)
                    .cumsum(axis=0).T)) if names else {}

    def deal(batches):
        for rows in batches:
            shard = [int(np.searchsorted(ends[None if pd.isna(s) else s], r, side="right"))
                     for s, r in zip(rows["source"], rows["rank"])]
            yield rows[["source", "block"]].assign(dealt=shard)

    return totals, drawn.mapInPandas(deal, "source string, block int, dealt int").withColumn("parts", F.lit(parts))


def shard_of(key: str, dealt: Column, parts: Column, seed: int) -> Column:
    """The output shard of a document whose block was dealt there."""
    return dealt * parts + F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), parts).cast("int")


def block_of(key: str, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(blocks)).cast("int")


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        blocks: int = 1024, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: a row for each copy that the mix takes, shuffled within its shard.

    Documents without words count nothing towards a target; a source of only
    such documents is taken once. Documents that share a key are taken
    together. A missing source is a source of its own. The columns are those
    of `docs`.
    """
    sized = docs.select(key, source, word_count(text).alias("__size"))
    _, drawn = draw_blocks(sized, key, source, "__size", blocks=blocks, seed=seed, **options)
    drawn = drawn.select(F.col("source").alias("__source"), F.col("block").alias("__block"),
                         F.col("dealt").alias("__dealt"), F.col("parts").alias("__parts"))
    dealt = docs.withColumn("__key_block", block_of(key, blocks, seed))
    taken = dealt.join(drawn, (dealt[source].cast("string").eqNullSafe(drawn["__source"]))
                       & (dealt["__key_block"] == drawn["__block"]))
    taken = taken.withColumn("__shard", shard_of(key, F.col("__dealt"), F.col("__parts"), seed))
    return (taken.repartition("__shard")
            .sortWithinPartitions("__shard", F.xxhash64(F.col(key), "__shard", F.lit(seed)))
            .drop("__key_block", "__source", "__block", "__dealt", "__parts", "__shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target, and the shards its copies are in."""
    blocks, seed = 1024, 7
    docs = materialize(read_table(spark, folder, "documents")
                       .select("doc_id", "source", word_count("text").alias("size")))
    totals, drawn = draw_blocks(docs, "doc_id", "source", "size", blocks=blocks, seed=seed)
    # A block has at most three copies.
    copies = drawn.groupBy("source", "block").agg(F.array_sort(F.collect_list("dealt")).alias("dealt"), F.first("parts").alias("parts"))
    shards = F.transform("dealt", lambda dealt: shard_of("doc_id", dealt, F.col("parts"), seed))
    d, t, c = docs.withColumn("block", block_of("doc_id", blocks, seed)).alias("d"), totals.alias("t"), copies.alias("c")
    return (d.join(F.broadcast(t), F.col("d.source").eqNullSafe(F.col("t.source")))
            .join(c, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.block") == F.col("c.block")), "left")
            .withColumn("shards", F.coalesce(shards, F.array().cast("array<int>")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))
