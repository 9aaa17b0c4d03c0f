"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Two fingerprints within `distance` bits agree in
one half up to half that distance, so each fingerprint is filed under both
halves and looks up the small Hamming ball around each half. Whole distances
are then compared. Equal fingerprints are joined into one before the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.session import materialize
from farelens.sources.tables import read_table

BITS = 64


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 hashes (seed 42), repeats
    counted. A text with fewer words has one shingle; one without words, or
    NULL, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        digest = xxhash.xxh64_intdigest
        for bodies in batches:
            found = np.zeros(len(bodies), dtype=np.int64)
            for i, body in enumerate(bodies):
                words = (body or "").encode().lower().split()
                if not words:
                    continue
                size = min(shingle_words, len(words))
                shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
                hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=np.uint64,
                                     count=len(words) - size + 1).astype(">u8")
                ones = np.zeros(BITS, dtype=np.int64)
                for at in range(0, len(hashes), 16_384):
                    rows = hashes[at:at + 16_384].view(np.uint8).reshape(-1, 8)
                    ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
                found[i] = np.packbits(2 * ones > len(hashes)).view(">i8")[0]
            yield pd.Series(found)

    return fingerprint(text.cast("string"))


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ball(bits: range, radius: int) -> list[int]:
    """All masks that set up to `radius` of these bits."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]


def masks_column(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks]))


def close_fingerprints(prints: DataFrame, distance: int = 3, crowd: int = 2000) -> DataFrame:
    """Edges (a, b) that join distinct fingerprints within `distance` bits.

    `prints` has one column, `fp`, without repeats. The edges connect just what
    the distance connects, though not each close pair has an edge of its own: a
    half that more than `crowd` fingerprints share is not compared pair by pair
    but in `linked_through_balls`.
    """
    low = range(BITS // 2)
    high = range(BITS // 2, BITS)
    half = {0: sum(1 << b for b in low), 1: signed(sum(1 << b for b in high))}
    key = lambda fp, side: F.when(side == 0, fp.bitwiseAND(F.lit(half[0]))).otherwise(fp.bitwiseAND(F.lit(half[1])))
    filed = prints.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "fp", "side", key(F.col("fp"), F.col("side")).alias("key"))
    around = [(side, m) for side, bits in ((0, low), (1, high)) for m in ball(bits, distance // 2)]
    # Of two halves that differ, only the one whose lowest differing bit is 0 looks the other up.
    asks = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.lit(signed(m)).cast("long").alias("mask"),
                                        F.lit(signed(m & -m)).cast("long").alias("lowest")) for s, m in around]))
    asked = (prints.withColumn("s", asks).select("fp", "s.*")
             .where(F.col("fp").bitwiseAND(F.col("lowest")) == 0)
             .select(F.col("fp").alias("other"), "side", "mask",
                     key(F.col("fp"), F.col("side")).bitwiseXOR(F.col("mask")).alias("key")))

    crowded = materialize(filed.groupBy("side", "key").count().where(F.col("count") > crowd).select("side", "key"))
    hot = not crowded.isEmpty()
    if hot:
        members = (filed.join(crowded, ["side", "key"]).select("fp")
                   .union(asked.join(crowded, ["side", "key"]).select("other")).distinct())
        filed = filed.join(crowded, ["side", "key"], "left_anti")
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    links = (filed.join(asked, ["side", "key"])
             .where(((F.col("mask") != 0) | (F.col("fp") < F.col("other"))) & (apart <= distance))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    return links.union(linked_through_balls(members, distance)) if hot else links


def linked_through_balls(prints: DataFrame, distance: int) -> DataFrame:
    """Edges with the same components as all pairs within `distance`, linear in the fingerprints.

    Two fingerprints are that close exactly if some 64-bit value lies within
    half the distance of one and the rest of it of the other. Everything around
    such a value is linked to one fingerprint in the value's inner ball.
    """
    inner = distance // 2
    around = prints.withColumn("mask", masks_column(ball(range(BITS), distance - inner))).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"),
        (F.bit_count("mask") <= inner).alias("near"))
    centres = (around.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("centre"),
                                           F.count(F.lit(1)).alias("n"))
               .where("centre is not null and n > 1"))
    return (around.join(centres, "value").where("fp <> centre")
            .select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct())


def components_of_rows(docs: DataFrame, key: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """(key, fingerprint, component_id, component) of every row; `component` also tells groups apart whose smallest keys are equal."""
    prints = materialize(docs.select(F.col(key), fingerprint_of(F.col(text), shingle_words).alias("fp")))
    groups = materialize(prints.groupBy("fp").agg(F.min(key).alias("least")))
    parts = connected_components(close_fingerprints(groups.select("fp"), distance))
    labelled = groups.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    ids = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(labelled.join(ids, "component").select("fp", "component_id", "component"), "fp")
            .select(key, F.col("fp").alias("fingerprint"), "component_id", "component"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 3) -> DataFrame:
    """(key, fingerprint, component_id): component_id is the smallest key among linked documents.

    Rows that repeat a key are fingerprinted each by itself. A component whose
    keys are all NULL has a NULL id.
    """
    return components_of_rows(docs, key, text, shingle_words, distance).drop("component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     distance: int = 3) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest key stays.

    Of a component's rows that repeat that key the one with the shortest text
    stays. Rows without a key all stay.
    """
    found = materialize(components_of_rows(docs, key, text, shingle_words, distance).withColumnRenamed(key, "__key"))
    first = found.where(F.col("__key") == F.col("component_id"))
    repeated = materialize(found.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).where("__key is not null and n > 1").select("__key"))
    alone = first.join(repeated, "__key", "left_anti")
    kept = docs.join(alone, docs[key] == alone["__key"], "left_semi").unionByName(docs.where(F.col(key).isNull()))
    if repeated.isEmpty():
        return kept
    # The key doesn't tell these rows apart, but their fingerprints tell their components.
    parts = (first.join(repeated, "__key", "left_semi")
             .select("__key", F.col("fingerprint").alias("__fp"), F.col("component").alias("__component")).distinct())
    rows = docs.join(repeated, docs[key] == repeated["__key"], "left_semi").withColumn("__print", fingerprint_of(F.col(text), shingle_words))
    order = Window.partitionBy("__component").orderBy(F.octet_length(text), text)
    rows = (rows.join(parts, (rows[key] == parts["__key"]) & (F.col("__print") == F.col("__fp")))
            .withColumn("__copy", F.row_number().over(order)).where("__copy = 1"))
    return kept.unionByName(rows.drop("__print", "__key", "__fp", "__component", "__copy"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
