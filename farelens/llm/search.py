"""Ranked lexical search over blocks of documents, by MaxScore with bounds for pairs of terms.

Every block holds the postings of its documents: for each term the documents
that hold it and what it adds to their scores. The largest such impact bounds
what a term can add in the block. Two common terms seldom reach their largest
impacts in one document, so for pairs of them the block also stores the largest
joint impact over the documents that hold both. A search adds up these bounds
and only scores documents that could still be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.session import materialize, new_work_dir
from farelens.sources.tables import read_table

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + LETTERS + bytes(range(128, 256))
#: Lower-cases A-Z and turns every other byte that no term holds into a space.
FOLD = bytes.maketrans(LETTERS + bytes(b for b in range(128) if b not in KEPT), LETTERS.lower() + b" " * (128 - 62))
#: The weight of the document length in a score, in per cent, and the scale of an impact.
LENGTH_SHARE = 90
SCALE = 1_000_000_000
INDEX = "docs {}, terms array<int>, sizes array<int>, places array<int>, impacts array<long>, paired array<int>, joint array<long>"


def terms_of(body: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (body or "").encode().translate(FOLD).split()


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """(item, term), each once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [(i, t.decode()) for i, body in enumerate(rows["body"].to_pylist()) for t in set(terms_of(body))]
            yield pa.record_batch({"item": rows["item"].take(pa.array([i for i, _ in found], pa.int32())),
                                   "term": pa.array([t for _, t in found], pa.string())})

    kind = items.schema[key].dataType.simpleString()
    return (items.select(F.col(key).alias("item"), F.col(text).cast("string").alias("body"))
            .mapInArrow(cut, f"item {kind}, term string").distinct())


def index_blocks(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per block of documents: their keys and lengths, and the postings of the vocabulary's terms.

    `terms` lists the block's terms and `sizes` their numbers of postings;
    `places` and `times` hold all postings in that order: a document's place in
    the block and the term's occurrences in it. Documents without terms are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.take(pc.sort_indices(rows, sort_keys=[("key", "ascending")], null_placement="at_end"))
            lengths, found, held = [], [], []
            for place, body in enumerate(rows["body"].to_pylist()):
                terms = terms_of(body)
                if terms:
                    ids = np.array([t for t in map(known.value.get, terms) if t is not None], dtype=np.int64)
                    found.append(ids << 32 | len(held))
                    lengths.append(len(terms))
                    held.append(place)
            if held:
                postings, times = np.unique(np.concatenate(found), return_counts=True)
                terms, sizes = np.unique(postings >> 32, return_counts=True)
                columns = {"docs": rows["key"].take(pa.array(held, pa.int32())), "lengths": lengths, "terms": terms, "sizes": sizes,
                           "places": postings & 0xFFFFFFFF, "times": times}
                yield one_row(columns, {"docs": rows["key"].type})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("body")).mapInArrow(
        index, f"docs array<{kind}>, lengths array<int>, terms array<int>, sizes array<int>, places array<int>, times array<int>")


def one_row(columns: dict, kinds: dict) -> pa.RecordBatch:
    """A batch of one row whose columns are these lists."""
    lists = {name: pa.array(values, kinds.get(name, pa.int32())) for name, values in columns.items()}
    return pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in lists.items()})


def add_impacts(blocks: DataFrame, most_paired: int) -> DataFrame:
    """Replace `times` by `impacts`, and add the joint maxima of the `most_paired` terms that most documents hold.

    `paired` lists these terms and `joint` holds, row by row, the largest sum of
    impacts over the documents that hold both terms; 0 if none does.
    """
    documents, words = blocks.agg(F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    held = blocks.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("n")).collect()
    weights = np.zeros(1 + max((r["terms"] for r in held), default=0), dtype=np.int64)
    for row in held:
        weights[row["terms"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))
    common = np.array(sorted(r["terms"] for r in sorted(held, key=lambda r: (-r["n"], r["terms"]))[:most_paired]), dtype=np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(len(rows)):
                terms, sizes, places, times, lengths = (rows[c][i].values.to_numpy().astype(np.int64)
                                                        for c in ("terms", "sizes", "places", "times", "lengths"))
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // words
                impacts = np.repeat(weights[terms], sizes) * (SCALE * times // (1000 * times + 8 * m[places]))
                table = np.zeros((len(lengths), len(common)), dtype=np.int64)
                column = np.searchsorted(common, np.repeat(terms, sizes))
                paired = np.append(common, -1)[column] == np.repeat(terms, sizes)
                table[places[paired], column[paired]] = impacts[paired]
                joint = np.zeros((len(common), len(common)), dtype=np.int64)
                for c in range(len(common)):
                    both = table[table[:, c] > 0]
                    if len(both):
                        joint[c] = np.where(both > 0, both + both[:, c:c + 1], 0).max(axis=0)
                yield one_row({"docs": rows["docs"][i].values, "terms": terms, "sizes": sizes, "places": places, "impacts": impacts,
                               "paired": common, "joint": joint.ravel()},
                              {"docs": rows["docs"].type.value_type, "impacts": pa.int64(), "joint": pa.int64()})

    kind = blocks.schema["docs"].dataType.simpleString()
    return blocks.mapInArrow(weigh, INDEX.format(kind))


class Block:
    """One indexed block, ready to be searched."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray, paired: np.ndarray, joint: np.ndarray):
        ends = sizes.cumsum()
        self.postings = {t: (places[e - n:e], impacts[e - n:e]) for t, e, n in zip(terms.tolist(), ends.tolist(), sizes.tolist())}
        self.most = dict(zip(terms.tolist(), np.maximum.reduceat(impacts, ends - sizes).tolist() if len(terms) else []))
        self.pair = {t: i for i, t in enumerate(paired.tolist())}
        self.joint = joint.reshape(len(paired), len(paired)).tolist()

    def bounds(self, terms: list[int]) -> list[int]:
        """What the first 0, 1, 2, ... terms can add to one document's score at most.

        Every common term is paired with the earlier one that lowers the bound
        most. Of a pair, a document holds one term, the other, or both.
        """
        bounds, free = [0], []
        for t in terms:
            saved, partner = 0, None
            if t in self.pair:
                row = self.joint[self.pair[t]]
                for u in free:
                    less = self.most[t] + self.most[u] - max(row[self.pair[u]], self.most[t], self.most[u])
                    if less > saved:
                        saved, partner = less, u
                if partner is None:
                    free.append(t)
                else:
                    free.remove(partner)
            bounds.append(bounds[-1] + self.most[t] - saved)
        return bounds

    def best(self, terms: list[int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the `k` best documents that score at least `floor` and more than 0."""
        terms = sorted((t for t in terms if t in self.most), key=lambda t: (self.most[t], t))
        bounds = self.bounds(terms)
        # Documents that hold only the first `skipped` terms stay below the floor.
        skipped = sum(b < max(floor, 1) for b in bounds) - 1
        if skipped == len(terms):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        held = [self.postings[t] for t in terms[skipped:]]
        places, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        scores = np.zeros(len(places), dtype=np.int64)
        np.add.at(scores, at, np.concatenate([i for _, i in held]))
        for n in range(skipped, 0, -1):
            could = scores + bounds[n] >= floor
            places, scores = places[could], scores[could]
            listed, impacts = self.postings[terms[n - 1]]
            found = np.minimum(np.searchsorted(listed, places), len(listed) - 1)
            scores = scores + np.where(listed[found] == places, impacts[found], 0)
        good = np.flatnonzero((scores >= floor) & (scores > 0))
        good = good[np.lexsort((places[good], -scores[good]))[:k]]
        return places[good], scores[good]


def search_blocks(index: DataFrame, searches: list[list[int]], floors: dict[int, int], k: int) -> DataFrame:
    """(search, doc, score): the `k` best documents of every search in the whole index, ties by document key."""
    shared = index.sparkSession.sparkContext.broadcast((searches, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, floors = shared.value
        for rows in batches:
            for i in range(len(rows) if searches else 0):
                block = Block(*(rows[c][i].values.to_numpy() for c in ("terms", "sizes", "places", "impacts", "paired", "joint")))
                found = [block.best(terms, k, floors.get(s, 0)) for s, terms in enumerate(searches)]
                yield pa.record_batch({
                    "search": np.repeat(np.arange(len(found), dtype=np.int32), [len(p) for p, _ in found]),
                    "doc": rows["docs"][i].values.take(pa.array(np.concatenate([p for p, _ in found]), pa.int32())),
                    "score": np.concatenate([s for _, s in found])})

    kind = index.schema["docs"].dataType.elementType.simpleString()
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    return (index.mapInArrow(search, f"search int, doc {kind}, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_key: str = "doc_id", doc_text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", items_at_once: int = 20_000, most_paired: int = 64,
                   first_blocks: int = 4) -> DataFrame:
    """The `k` documents that score highest for every item: item, rank, doc, score.

    A document's score adds up, over the different terms it shares with the
    item, the term's rarity times its saturated share in the document. Equal
    scores are ordered by document key, NULL last. Items and documents with
    NULL or empty texts, and items that share no term with any document, give
    no rows; fewer than `k` rows come out if fewer documents score. Rows that
    repeat an item key are one item with the terms of all; rows that repeat a
    document are ranked each.

    Tasks hold the terms of `items_at_once` items; more items are searched in
    turns, each over an index of its own terms. The best scores in about
    `first_blocks` blocks are a floor for the search of all blocks: no worse
    document can be among the best, so the rest of the index is mostly skipped.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "search")
    words = materialize(item_terms(items, item_key, item_text))
    turns = max(1, -(-words.select("item").distinct().count() // items_at_once))
    results = f"{work}/results"
    for turn in range(turns):
        rows = words.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).groupBy("item").agg(F.collect_list("term").alias("terms")).toArrow()
        terms = rows["terms"].to_pylist()
        vocabulary = {t: i for i, t in enumerate(sorted({t for held in terms for t in held}))}
        searches = [sorted(vocabulary[t] for t in held) for held in terms]
        index_blocks(docs, doc_key, doc_text, {t.encode(): i for t, i in vocabulary.items()}).write.parquet(f"{work}/{turn}/postings")
        postings = spark.read.parquet(f"{work}/{turn}/postings")
        early = F.pmod(F.xxhash64("docs"), F.lit(max(1, postings.count() // first_blocks))) == 0
        (add_impacts(postings, most_paired).withColumn("early", early).write.partitionBy("early").parquet(f"{work}/{turn}/index"))
        index = spark.read.schema(f"{INDEX.format(postings.schema['docs'].dataType.simpleString())}, early boolean").parquet(f"{work}/{turn}/index")
        floors = {r["search"]: r["score"] for r in search_blocks(index.where("early"), searches, {}, k).where(F.col("rank") == k).collect()}
        names = spark.createDataFrame(pa.table({"search": pa.array(range(len(terms)), pa.int32()), "item": rows["item"]}))
        found = search_blocks(index, searches, floors, k).join(names, "search").select("item", "rank", "doc", "score")
        found.write.mode("append").parquet(results)
    return spark.read.parquet(results)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    found = rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
