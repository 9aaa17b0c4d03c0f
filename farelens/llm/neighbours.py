"""Linking near-equal vectors by neighbour descent.

Every vector keeps a short list of its nearest neighbours. The lists start
from vectors that lie next to each other in some random order and improve by
comparing neighbours of neighbours. Pairs above the threshold are links, and
links make components. A list that is full of links may hide more. Those inside
its component are counted by comparing the component as a whole. For those that
lead out of it, later rounds look only for partners in other components. Rounds
go on until they join nothing more and a sample's links, found by comparing it
with all vectors, have been found.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.session import materialize
from farelens.sources.tables import read_table

PAIRS = pa.schema([("u", pa.int64()), ("v", pa.int64()), ("cosine", pa.float64())])


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not NULL, not zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_pairs(left: np.ndarray, left_ids: np.ndarray, left_parts: np.ndarray, right: np.ndarray, right_ids: np.ndarray,
               right_parts: np.ndarray, most: int) -> pa.RecordBatch:
    """Each left vector's `most` nearest right ones that are in another part."""
    cosines = np.where(left_parts[:, None] == right_parts, -2.0, left @ right.T)
    most = min(most, len(right_ids))
    near = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(cosines, near, axis=1)
    keep = found > -2
    return pa.RecordBatch.from_arrays([np.repeat(left_ids, most).reshape(-1, most)[keep], right_ids[near][keep], found[keep]],
                                      schema=PAIRS)


def neighbours_in_order(points: DataFrame, size: int, orders: range, most: int = 4, reach: int = 256) -> DataFrame:
    """Pairs of vectors of different parts that stand near each other when sorted by the signs of random projections."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {t: np.random.default_rng([5, t]).standard_normal((size, 48)) for t in orders}
        for batch in batches:
            rows = unit_rows(batch.column("vector"), size)
            for t in orders:
                signs = (rows @ planes[t] > 0) @ (1 << np.arange(47, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), t, dtype=np.int32)), pa.array(signs), *batch.columns],
                                                 names=["sorting", "signs", "node", "part", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.empty((0, size)), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            rows = unit_rows(batch.column("vector"), size), batch.column("node").to_numpy(), batch.column("part").to_numpy()
            for at in range(0, len(rows[0]), reach):
                new = [x[at:at + reach] for x in rows]
                before = [np.concatenate([x[-reach:], y]) for x, y in zip(before, new)]
                yield best_pairs(*new, *before, most)

    kind = points.schema["vector"].dataType.simpleString()
    return (points.select("node", "part", "vector").mapInArrow(place, f"sorting int, signs long, node long, part long, vector {kind}")
            .repartitionByRange("sorting", "signs", "node").sortWithinPartitions("sorting", "signs", "node")
            .select("node", "part", "vector").mapInArrow(compare, "u long, v long, cosine double"))


def shortest_lists(pairs: DataFrame, most: int) -> DataFrame:
    """Every vector's `most` nearest partners among the pairs, read in both directions."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"), "cosine"))
    order = Window.partitionBy("u").orderBy(F.desc("cosine"), "v")
    return (both.groupBy("u", "v").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place"))


def neighbours_of_neighbours(points: DataFrame, lists: DataFrame, size: int, most: int = 3) -> DataFrame:
    """Pairs of vectors that meet in somebody's list: each one's `most` nearest of other parts there."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            owners = table.column("u").to_numpy()
            starts = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1)).tolist()
            rest = table.slice(starts[-1])
            yield from groups(table, starts)
        if rest is not None:
            yield from groups(rest, [0, rest.num_rows])

    def groups(table: pa.RecordBatch, starts: list[int]) -> Iterator[pa.RecordBatch]:
        rows = unit_rows(table.column("vector"), size), table.column("v").to_numpy(), table.column("part").to_numpy()
        found = [best_pairs(*(own := [x[a:b] for x in rows]), *own, most) for a, b in zip(starts, starts[1:]) if b - a > 1]
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return (lists.select("u", "v").join(points.select(F.col("node").alias("v"), "part", "vector"), "v")
            .repartition("u").sortWithinPartitions("u").select("u", "v", "part", "vector").mapInArrow(meet, "u long, v long, cosine double"))


def audit_sample(points: DataFrame, sample: int, seed: int) -> DataFrame:
    """About `sample` vectors from parts of each order of magnitude, so that no large part outweighs the small ones."""
    sizes = points.groupBy("part").agg(F.count(F.lit(1)).alias("nodes"))
    sizes = sizes.select("part", F.length(F.col("nodes").cast("string")).alias("magnitude"), "nodes")
    held = {r["magnitude"]: r["held"] for r in sizes.groupBy("magnitude").agg(F.sum("nodes").alias("held")).collect()}
    share = F.coalesce(*[F.when(F.col("magnitude") == m, F.lit(sample / n)) for m, n in held.items()], F.lit(0.0))
    drawn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)
    chosen = points.select("node", "part").join(sizes, "part").where(drawn).select("node", "magnitude")
    return points.join(chosen, "node")


def links_of_sample(points: DataFrame, size: int, threshold: float, sample: int, seed: int) -> pd.DataFrame:
    """The parts that each vector of a sample links to, as (u, magnitude, part, other), by comparing it with every vector."""
    asked = audit_sample(points, sample, seed).select("node", "part", "magnitude", "vector").toArrow()
    if not asked.num_rows:
        return pd.DataFrame({name: [] for name in ("u", "magnitude", "part", "other")})
    asked = asked.combine_chunks().to_batches()[0]
    left, left_ids = unit_rows(asked.column("vector"), size), asked.column("node").to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, parts = unit_rows(batch.column("vector"), size), batch.column("node").to_numpy(), batch.column("part").to_numpy()
            for at in range(0, len(ids), 1024):
                one, other = np.nonzero((left @ rows[at:at + 1024].T >= threshold) & (left_ids[:, None] != ids[at:at + 1024]))
                linked = np.unique(np.stack([left_ids[one], parts[at + other]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(linked[0]), pa.array(linked[1])], names=["u", "other"])

    linked = points.select("node", "part", "vector").mapInArrow(compare, "u long, other long").distinct().toPandas()
    known = pd.DataFrame({"u": left_ids, "magnitude": asked.column("magnitude").to_numpy(), "part": asked.column("part").to_numpy()})
    return known.merge(linked, on="u")


def least_recall(linked: pd.DataFrame) -> float:
    """The share of sampled vectors with links that have all of them in their own part, where it is lowest."""
    whole = (linked["part"] == linked["other"]).groupby([linked["magnitude"], linked["u"]]).all()
    return whole.groupby("magnitude").mean().min() if len(whole) else 1.0


def count_links(members: DataFrame, size: int, threshold: float, block: int = 1024) -> DataFrame:
    """(node, n_links): how many rows each member of a component links to, itself left out.

    `members` has node, component, copies (rows with this vector) and vector.
    If all members lie so close around the component's mean that any two of
    them must link, nothing is compared. The other components are compared
    block by block, which yields counts and no pairs.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(dot(F.col("vector"), F.col("vector")))
    unit = members.withColumn("unit", F.transform("vector", lambda x: x.cast("double") / length))
    middles = unit.groupBy("component").agg(Summarizer.mean(array_to_vector("unit")).alias("m"), F.sum("copies").alias("rows"),
                                            F.count(F.lit(1)).alias("nodes")).withColumn("m", vector_to_array("m"))
    away = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot(F.col("unit"), F.col("m"))
                                                 / F.sqrt(dot(F.col("m"), F.col("m"))))))
    widths = (unit.join(middles, "component").groupBy("component", "rows", "nodes").agg(F.max(away).alias("away"))
              .withColumn("tight", F.coalesce(2 * F.col("away") < math.acos(threshold) - 1e-6, F.lit(False))))
    parted = members.join(widths, "component")
    tight = parted.where("tight").select("node", (F.col("rows") - 1).alias("n_links"))

    blocks = F.ceil(F.col("nodes") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    loose = parted.where("not tight").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = loose.select("component", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "node", "copies", "vector").union(
        loose.select("component", "other", "own", F.lit(False), "node", "copies", "vector"))

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell.filter(cell.column("asks")).combine_chunks()
        there = cell.filter(pa.compute.invert(cell.column("asks"))).combine_chunks()
        if not asks.num_rows or not there.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
        rows = lambda t: unit_rows(pa.concat_arrays(t.column("vector").chunks), size)
        linked = rows(asks) @ rows(there).T >= threshold
        same = asks.column("node").to_numpy()[:, None] == there.column("node").to_numpy()
        counts = (linked | same) @ there.column("copies").to_numpy() - same.sum(axis=1)
        return pa.table({"node": asks.column("node"), "n_links": pa.array(counts.astype(np.int64))})

    compared = cells.groupBy("component", "i", "j").applyInArrow(compare, "node long, n_links long")
    return tight.union(compared.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def link_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 neighbours: int = 8, orders: int = 6, recall: float = 0.99, sample: int = 1024, most_rounds: int = 6) -> DataFrame:
    """(key, n_links, component_id): links to other rows with a cosine of at least `threshold`.

    component_id is the smallest key reachable by links. Vectors without a
    direction (NULL, zero, or with a component that is not finite) link with
    nothing. Shorter vectors are filled up with zeros. Rows with equal vectors
    are searched once and counted each. If `most_rounds` rounds leave more than
    a share of 1 - `recall` of the sampled vectors with links unfound and a
    further round joins nothing, an error is raised.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), usable(F.col(vector)).alias("usable"))
    size = rows.where("usable").agg(F.max(F.size("vector"))).first()[0] or 1
    kind = table.schema[vector].dataType.elementType.simpleString()
    filled = rows.where("usable").select("key", F.concat("vector", F.array_repeat(F.lit(0).cast(kind), F.lit(size) - F.size("vector")))
                                         .alias("vector"))
    points = materialize(filled.groupBy("vector").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
                         .withColumn("node", F.monotonically_increasing_id()))
    parts = points.select("node", F.col("node").alias("component")).limit(0)
    placed = lambda: (points.join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("part"), "vector"))
    lists, searched, enough = None, placed(), False
    for round_ in itertools.count():
        apart = materialize(shortest_lists(neighbours_in_order(searched, size, range(round_ * orders, (round_ + 1) * orders)), neighbours))
        known = apart if lists is None else apart.select("u", "v").union(lists.select("u", "v")).distinct()
        found = materialize(shortest_lists(apart.union(neighbours_of_neighbours(searched, known, size)), neighbours))
        links = found.where(F.col("cosine") >= threshold).select(F.col("u").alias("a"), F.col("v").alias("b"))
        joined = not links.isEmpty()
        if joined:
            parts = materialize(connected_components(links.union(parts)))
        if joined or not enough:
            linked = links_of_sample(placed(), size, threshold, sample, round_)
            enough = least_recall(linked) >= recall
            missed = linked[linked["part"] != linked["other"]]
            if len(missed):
                pairs = points.sparkSession.createDataFrame(missed[["part", "other"]].astype("int64"), "a long, b long")
                parts = materialize(connected_components(pairs.union(parts)))
        lists = found if lists is None else materialize(shortest_lists(lists.union(found), neighbours))
        # Only vectors whose whole list links can have further links that no list shows.
        full = lists.where(F.col("cosine") >= threshold).groupBy("u").count().where(F.col("count") >= neighbours).select(F.col("u").alias("node"))
        searched = placed().join(full, "node", "left_semi") if enough else placed()
        if enough and (round_ and not joined or searched.select("part").distinct().limit(2).count() < 2):
            break
        if round_ + 1 >= most_rounds and not joined:
            raise RuntimeError(f"{round_ + 1} rounds did not find a share of {recall} of the links")
    members = points.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    many = members.join(parts.select("component").distinct(), "component")
    counts = count_links(many, size, threshold)
    ids = members.groupBy("component").agg(F.min("least").alias("component_id"))
    known = (members.join(counts, "node", "left").join(ids, "component")
             .select("vector", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), "component_id"))
    linked = filled.join(known, "vector").select("key", "n_links", "component_id")
    alone = rows.where("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).withColumnRenamed("key", key)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of links and its group of near-equal vectors, of which the first is kept."""
    found = link_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
