"""Removes passages that the corpus already holds, found with suffix arrays.

A byte goes if a run of `size` bytes over it also starts earlier, in a document
with a smaller key or before it in the same one.

Suffix arrays are built in shards that fit a task, so equal runs must meet in
one shard. Every run of `size` bytes has an anchor: the `GRAM` bytes in it with
the lowest hash. Equal runs have equal anchors, and neighbouring runs mostly
share one, so a text splits into pieces of runs with the same anchor. Equal
pieces are found by their hashes. Only where different pieces have the same
anchor are they cut out, each once, and sent to the shard of that anchor. There
the suffix array, made by induced sorting, brings equal runs together, and the
first of them stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import materialize, new_work_dir
from farelens.sources.tables import read_table

#: Bytes of an anchor.
GRAM = 24
#: Texts are searched for anchors in stretches of this many bytes.
STRETCH = 1 << 23


def anchors(body: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and number of the runs of `size` bytes that share an anchor, for each of a text's anchors."""
    parts = [anchors_of_stretch(body[at:at + STRETCH + size - 1], size, at)
             for at in range(0, max(1, len(body) - size + 1), STRETCH)] if len(body) >= size else []
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3


def anchors_of_stretch(body: bytes, size: int, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    eight = np.ndarray((len(body) - 7,), dtype="<u8", buffer=body, strides=(1,))
    grams = len(body) - GRAM + 1
    hashes = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    for i in range(8, GRAM, 8):
        hashes += eight[i:i + grams]
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
    # The lowest 24 bits give way to the place, so the leftmost of equal grams is the anchor.
    lowest = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(grams, dtype=np.uint64)
    width, across = 1, size - GRAM + 1
    while width * 2 <= across:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < across:
        lowest = np.minimum(lowest[:width - across], lowest[across - width:])
    places = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return hashes[places[starts]].view(np.int64), starts + at, np.diff(starts, append=len(places))


def find_anchors(texts: DataFrame, size: int) -> DataFrame:
    """(anchor, print, start, runs) of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [anchors(body.encode(), size) for body in rows["body"].to_pylist()]
            if found:
                anchor, start, runs = (np.concatenate(column) for column in zip(*found))
                prints = np.repeat(rows["print"].to_numpy(), [len(a) for a, _, _ in found])
                yield pa.record_batch({"anchor": anchor, "print": prints, "start": start, "runs": runs})

    return texts.select("print", "body").mapInArrow(find, "anchor long, print long, start long, runs long")


def busy_anchors(texts: DataFrame, size: int, share: int = 1000, one_in: int = 64) -> list[int]:
    """Anchors that hold over one in `share` of all rows, judged by a part of the texts; `share` of them at most.

    They only decide how rows are dealt to tasks.
    """
    part = texts.where(F.pmod("print", F.lit(one_in)) == 0)
    counts = materialize(find_anchors(part, size).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")))
    rows = counts.agg(F.sum("n")).first()[0] or 0
    return [r["anchor"] for r in counts.where(F.col("n") > max(rows / share, 100)).select("anchor").collect()]


def shared_places(texts: DataFrame, size: int) -> DataFrame:
    """(print, places): the runs of each text whose anchor occurs more than once, as structs of anchor, start and runs.

    Rows are sorted by anchor, so each needs only a look at its neighbours.
    """
    busy = busy_anchors(texts, size)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, False
        for rows in batches:
            if not len(rows):
                continue
            rows = rows if last is None else pa.concat_batches([last, rows])
            anchor = rows["anchor"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            shared = np.append(known, same) | np.append(same, False) | np.isin(anchor, busy)
            yield rows.slice(0, len(rows) - 1).filter(pa.array(shared[:-1]))
            last, known = rows.slice(len(rows) - 1), shared[-1]
        if known:
            yield last

    # Rows of busy anchors are spread, and all of them are shared.
    spot = F.when(F.col("anchor").isin(busy), F.xxhash64("print", "start")).otherwise(F.col("anchor")) if busy else F.col("anchor")
    found = find_anchors(texts, size).repartition(spot).sortWithinPartitions("anchor")
    shared = found.mapInArrow(keep, found.schema)
    return shared.groupBy("print").agg(F.collect_list(F.struct("start", "runs", "anchor")).alias("places"))


def cut(rows: pa.RecordBatch, size: int) -> tuple[pa.Array, np.ndarray, list[bytes]]:
    """The places of a batch's texts, the row of each, and the pieces of text there."""
    places = rows["places"].flatten()
    owner = np.repeat(np.arange(len(rows)), rows["places"].value_lengths().to_numpy())
    start = places.field("start").to_numpy()
    stop = start + places.field("runs").to_numpy() + size - 1
    bodies = [body.encode() for body in rows["body"].to_pylist()]
    return places, owner, [bodies[i][a:b] for i, a, b in zip(owner.tolist(), start.tolist(), stop.tolist())]


def different_pieces(texts: DataFrame, size: int) -> DataFrame:
    """(anchor, first): where each different piece occurs first. Pieces are told apart by their anchor and 128 bits of hashes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            places, owner, pieces = cut(rows, size)
            halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pieces)), dtype="<i8").reshape(-1, 2)
            owner = pa.array(owner)
            yield pa.record_batch({"anchor": places.field("anchor"), "one": np.ascontiguousarray(halves[:, 0]), "other": np.ascontiguousarray(halves[:, 1]),
                                   "key": rows["key"].take(owner), "print": rows["print"].take(owner), "start": places.field("start"),
                                   "runs": places.field("runs")})

    kind = texts.schema["key"].dataType.simpleString()
    found = texts.select("key", "print", "body", "places").mapInArrow(
        digest, f"anchor long, one long, other long, key {kind}, print long, start long, runs long")
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "print", "start", "runs"))
    return found.groupBy("anchor", "one", "other").agg(first.alias("first")).select("anchor", "first.print", "first.start", "first.runs")


def cut_pieces(texts: DataFrame, size: int) -> DataFrame:
    """(anchor, piece, no_key, key, print, start) of every place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            places, owner, pieces = cut(rows, size)
            owner = pa.array(owner)
            yield pa.record_batch({"anchor": places.field("anchor"), "piece": pa.array(pieces, pa.binary()), "key": rows["key"].take(owner),
                                   "print": rows["print"].take(owner), "start": places.field("start")})

    kind = texts.schema["key"].dataType.simpleString()
    found = texts.select("key", "print", "body", "places").mapInArrow(read, f"anchor long, piece binary, key {kind}, print long, start long")
    return found.withColumn("no_key", F.col("key").isNull())


def first_of_runs(pieces: DataFrame, size: int) -> DataFrame:
    """Where every different run of the pieces occurs first; runs are told apart by 128 bits of hashes."""
    starts = F.sequence(F.lit(0), F.length("piece") - size)
    runs = pieces.withColumn("at", F.explode(starts)).withColumn("run", F.substring("piece", F.col("at") + 1, F.lit(size)))
    hashed = runs.select(F.xxhash64("run").alias("one"), F.xxhash64(F.lit(1), "run").alias("other"),
                         F.struct("no_key", "key", "print", (F.col("start") + F.col("at")).alias("start")).alias("first"))
    return hashed.groupBy("one", "other").agg(F.min("first").alias("first")).select("first.print", "first.start", (F.col("first.start") + 1).alias("stop"))


def suffix_array(body: bytes, depth: int) -> np.ndarray:
    """The starts of a text's suffixes in the order of their first `depth` bytes; the empty suffix comes first.

    A suffix is small if it sorts before the next one. The leftmost ones of
    each stretch of small suffixes are sorted first. All other places follow
    from theirs in two passes over the letters. Suffixes that share `depth`
    bytes stand together in any order.
    """
    text = np.append(np.frombuffer(body, dtype=np.uint8).astype(np.uint16) + 1, np.uint16(0))
    turns = np.where(text[:-1] != text[1:], np.arange(len(body)), len(body))
    turns = np.minimum.accumulate(turns[::-1])[::-1]
    small = np.append(text[turns] < text[turns + 1], True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    eight = np.ndarray((len(text) + depth,), dtype=">u8", buffer=body + bytes(depth + 8), strides=(1,))
    return induce(text, small, sort_starts(eight, leftmost, np.zeros(len(leftmost), dtype=np.uint64), 0, depth)) if body else np.zeros(1, dtype=np.int64)


def sort_starts(eight: np.ndarray, starts: np.ndarray, group: np.ndarray, done: int, depth: int) -> np.ndarray:
    """The starts by group and the bytes from `done` to `depth` after them.

    As many bytes as fit beside the group are compared at once. The starts that
    tie are then sorted by themselves.
    """
    step = (64 - len(starts).bit_length()) // 8
    keys = group << np.uint64(8 * step) | eight[starts + done].astype(np.uint64) >> np.uint64(64 - 8 * step)
    order = np.argsort(keys)
    starts, keys = starts[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    tied = ~(new & np.append(new[1:], True))
    if done + step < depth and tied.any():
        starts[tied] = sort_starts(eight, starts[tied], new[tied].cumsum().astype(np.uint64) - np.uint64(1), done + step, depth)
    return starts


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the leftmost small ones.

    A suffix stands among those with its first letter in the order of the
    suffixes one letter shorter. Letters are taken upwards for the large and
    downwards for the small suffixes, so these are always in place.
    """
    order = np.full(len(text), -1, dtype=np.int64)
    sizes = np.bincount(text)
    ends = sizes.cumsum()
    begins = ends - sizes
    large = np.bincount(text[~small], minlength=len(sizes))
    fixed = np.bincount(text[leftmost], minlength=len(sizes))

    def put(found: np.ndarray, free: np.ndarray, way: int) -> None:
        letters = text[found]
        by_letter = np.argsort(letters, kind="stable")
        letters = letters[by_letter]
        counts = np.bincount(letters, minlength=len(sizes))
        order[free[letters] + way * (np.arange(len(found)) - (counts.cumsum() - counts)[letters])] = found[by_letter]
        free += way * counts

    def put_before(rows: np.ndarray, kind: bool, free: np.ndarray, way: int) -> None:
        before = rows[rows > 0] - 1
        before = before[small[before] == kind]
        if len(before):
            put(before, free, way)

    put(leftmost[::-1], ends - 1, -1)
    free = begins.copy()
    for letter in np.flatnonzero(sizes):
        at = begins[letter]
        while at < free[letter]:  # a letter that follows itself adds to its own rows
            rows, at = order[at:free[letter]], free[letter]
            put_before(rows, False, free, 1)
        put_before(order[ends[letter] - fixed[letter]:ends[letter]], False, free, 1)
    free = ends - 1
    for letter in np.flatnonzero(sizes)[::-1]:
        at = ends[letter] - 1
        while at > free[letter]:
            rows, at = order[free[letter] + 1:at + 1][::-1], free[letter]
            put_before(rows, True, free, -1)
        put_before(order[begins[letter]:begins[letter] + large[letter]][::-1], True, free, -1)
    return order


def common_prefixes(body: bytes, order: np.ndarray, most: int) -> np.ndarray:
    """For every place of the text, the bytes its suffix shares with the one sorted before it, counted up to `most`."""
    padded = body + bytes(most + 8)
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    before = np.full(len(order), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    common = np.zeros(len(order), dtype=np.int64)
    at = np.flatnonzero(before[:len(body)] >= 0)
    for done in range(0, most, 8):
        differ = eight[at + done] ^ eight[before[at] + done]
        lowest = differ & (~differ + np.uint64(1))
        common[at] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        at = at[differ == 0]
    return np.minimum(common, most)


def first_runs(pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the runs of `size` bytes occur first, for pieces in the order of their places: piece, start and stop."""
    body = b"\xff".join([*pieces, b""])  # a byte that UTF-8 text never holds
    order = suffix_array(body, size)
    common = common_prefixes(body, order, size)
    groups = np.flatnonzero(common[order] < size)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
    first = np.zeros(len(order), dtype=np.int8)
    first[order] = earliest == order
    first[-1] = 0
    lengths = np.array([len(p) for p in pieces])
    begins = np.cumsum(lengths + 1) - lengths - 1
    for begin, length in zip(begins.tolist(), lengths.tolist()):
        first[begin + length - size + 1:begin + length + 1] = 0
    edges = np.diff(first, prepend=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(begins, starts, side="right") - 1
    return piece, starts - begins[piece], stops - begins[piece]


def rate_pieces(pieces: DataFrame, size: int, shard_bytes: int) -> tuple[DataFrame, int, bool]:
    """(print, pieces) with a `rivals` mark for each piece, the bytes of those marked 1, and whether any is marked 2.

    0: no other piece has its anchor, so all its runs are first ones. 1: others
    have. 2: the pieces with its anchor exceed `shard_bytes`.
    """
    counts = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("runs") + size - 1).alias("bytes")).where("n > 1")
    counts = materialize(counts.select("anchor", "bytes", F.when(F.col("bytes") > shard_bytes, 2).otherwise(1).alias("rivals")))
    total = counts.agg(F.sum(F.when(F.col("rivals") == 1, F.col("bytes"))).alias("bytes"), F.max("rivals").alias("most")).first()
    rated = pieces.join(counts.drop("bytes").hint("merge"), "anchor", "left").withColumn("rivals", F.coalesce("rivals", F.lit(0)))
    return (rated.groupBy("print").agg(F.collect_list(F.struct("start", "runs", "anchor", "rivals")).alias("pieces")),
            total["bytes"] or 0, total["most"] == 2)


def first_occurrences(texts: DataFrame, total: int, crowded: bool, size: int, shard_bytes: int) -> DataFrame:
    """(print, firsts): the starts of runs that occur nowhere earlier, as structs of start and stop.

    `texts` has the rated pieces; those without rivals are left out.
    """
    shards = total // shard_bytes * 2 + 1
    marked = lambda mark: cut_pieces(texts.withColumn("places", F.filter("pieces", lambda p: p["rivals"] == mark)).where(F.size("places") > 0), size)

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("no_key", "ascending"), ("key", "ascending"), ("print", "ascending"), ("start", "ascending")])
        piece, first, last = first_runs(rows["piece"].to_pylist(), size)
        base = rows["start"].to_numpy()[piece]
        return pa.table({"print": rows["print"].to_numpy()[piece], "start": base + first, "stop": base + last})

    found = marked(1).withColumn("shard", F.pmod("anchor", F.lit(shards))).drop("anchor").groupBy("shard").applyInArrow(
        settle, "print long, start long, stop long")
    found = found.unionByName(first_of_runs(marked(2), size)) if crowded else found
    return found.groupBy("print").agg(F.collect_list(F.struct("start", "stop")).alias("firsts"))


def store_by_print(rows: DataFrame, path: str) -> DataFrame:
    """Rows with one print each, stored in buckets of prints; joins on the print read these as they are."""
    spark, name = rows.sparkSession, f"by_print_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "print").sortBy("print").option("path", path).option("compression", "zstd").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay for the readers
    return stored


def repeated_spans(size: int) -> Callable[..., Column]:
    """A function that gives the spans to remove from a text.

    It takes the text's length, the starts and numbers of its shared runs, and
    the starts and stops of those that occur nowhere earlier.
    """

    def spans(lengths, starts, runs, first_starts, first_stops):
        out = []
        for length, start, run, first, stop in zip(lengths, starts, runs, first_starts, first_stops):
            if start is None:
                out.append([])
                continue
            edge = np.zeros(length + 1, dtype=np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + run, -1)
            np.add.at(edge, first, -1)
            np.add.at(edge, stop, 1)
            at = np.flatnonzero(edge.cumsum() > 0)
            # Runs that overlap or touch are removed as one span.
            new = np.flatnonzero(np.diff(at, prepend=-size - 1) > size)
            ends = np.append(new[1:], len(at))[:len(new)] - 1
            out.append([{"start": a, "stop": b} for a, b in zip(at[new].tolist(), (at[ends] + size).tolist())])
        return pd.Series(out)

    return F.pandas_udf(spans, "array<struct<start: long, stop: long>>")


def kept_bytes(body: Column, spans: Column) -> Column:
    """The bytes of a text outside the spans."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["stop"])
    stops = F.concat(spans["start"], F.array(F.octet_length(body).cast("long")))
    whole = F.encode(body, "UTF-8")
    parts = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")),
                        lambda p: F.hex(F.substring(whole, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))))
    return F.when(F.size(spans) == 0, whole).otherwise(F.unhex(F.array_join(parts, "")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 100, shard_bytes: int = 1 << 21,
                   report: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Every document without the passages that occur earlier: key, n_bytes, spans, kept.

    `spans` are the removed byte ranges and `kept` the bytes that stay, which
    may end inside a character. `report` may reduce them, to a digest say, before
    they are joined. A document with a smaller key is earlier, a NULL key comes
    last, and of different texts with one key either may count as the earlier.
    Rows equal in key and text are one document and get the same result. NULL is
    an empty text; texts shorter than `size` bytes stay whole.

    Equal texts are compared once: of these only the first can keep anything.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeats")
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    docs = docs.withColumns({"print": F.xxhash64("body"), "n_bytes": F.octet_length("body").cast("long")})
    different = docs.where(F.col("n_bytes") >= size).groupBy("print").agg(F.min("key").alias("key"), F.any_value("body").alias("body"))
    texts = store_by_print(different, f"{work}/texts")

    places = store_by_print(shared_places(texts, size), f"{work}/places")
    different_pieces(texts.join(places, "print"), size).write.option("compression", "zstd").parquet(f"{work}/pieces")
    rated, total, crowded = rate_pieces(spark.read.parquet(f"{work}/pieces"), size, shard_bytes)
    pieces = store_by_print(rated, f"{work}/rated")
    firsts = first_occurrences(texts.join(pieces, "print"), total, crowded, size, shard_bytes)

    none = F.array().cast("array<struct<start: long, stop: long>>")
    alone = F.transform(F.filter("pieces", lambda p: p["rivals"] == 0), lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["runs"]).alias("stop")))
    cleaned = texts.join(places, "print", "left").join(pieces, "print", "left").join(firsts, "print", "left")
    cleaned = cleaned.withColumn("firsts", F.concat(F.coalesce(alone, none), F.coalesce("firsts", none)))
    spans = repeated_spans(size)(F.octet_length("body"), "places.start", "places.runs", "firsts.start", "firsts.stop")
    cleaned = cleaned.withColumn("spans", spans)
    cleaned = cleaned.select(F.col("print").alias("of"), F.col("key").alias("first"), "spans", report(kept_bytes(F.col("body"), F.col("spans"))).alias("kept"))

    short = F.col("n_bytes") < size
    every = docs.select("key", "print", "n_bytes", F.when(short, report(F.encode("body", "UTF-8"))).alias("short"))
    every = every.join(cleaned, (F.col("print") == F.col("of")) & F.col("key").eqNullSafe(F.col("first")), "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))
    later = F.col("of").isNull()
    return every.select(
        F.col("key").alias(key), "n_bytes", F.when(short, none).when(later, whole).otherwise(F.col("spans")).alias("spans"),
        F.when(short, F.col("short")).when(later, report(F.unhex(F.lit("")))).otherwise(F.col("kept")).alias("kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    found = remove_repeats(read_table(spark, folder, "documents"), report=lambda kept: F.sha2(kept, 256))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.col("kept").alias("kept_sha256"))
