"""Collocations: phrases whose words stand together more often than their parts suggest.

Words get ids by falling frequency, so the pairs that occur most have two low
ids. Pairs are split into square tiles of ids: crowded tiles are counted in a
table that the two ids address directly, the others by sorting. Frequent pairs
then get ids of their own and are paired with the word that follows, which
gives phrases of three words, and so on.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.session import materialize, new_work_dir
from farelens.sources.tables import read_table

#: Bytes that end a piece of text; no phrase crosses them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for the end of a piece. UTF-8 text never holds this byte.
BREAK = b"\xff"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + BREAK * len(ENDS))
UNKNOWN = "und"
#: Ids below this are ranks; above it they are hashes of words or phrases without a rank.
RANKS = 1 << 31
PAIRS = "lang string, first long, second long, n long"


def tokens(body: str | None) -> list[bytes]:
    """The lower-cased words of a text, with BREAK between its pieces."""
    return (body or "").encode().translate(FOLD).replace(BREAK, b" " + BREAK + b" ").split()


def hashed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ids from RANKS on for pairs without a rank, by mixing both ids into 62 bits."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(2)).astype(np.int64) | RANKS


def hashed_word(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) >> 2 | RANKS


@dataclass
class PhraseRanks:
    """Ranks of the frequent phrases of one length: per language the sorted codes of their pairs, and each one's rank.

    If `complete` is false there were more frequent phrases than ranks. What
    has no rank then keeps a hash as its id.
    """

    ranks: dict[str, tuple[np.ndarray, np.ndarray]]
    complete: bool

    def ids(self, lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The ids of the phrases made of these two parts, -1 if not frequent."""
        found = np.full(len(first), -1, dtype=np.int64)
        if not self.complete:
            both = (first >= 0) & (second >= 0)
            found[both] = hashed(first[both], second[both])
        if lang in self.ranks:
            codes, ranks = self.ranks[lang]
            low = np.flatnonzero((first >= 0) & (second >= 0) & (first < RANKS) & (second < RANKS))
            code = first[low] << 31 | second[low]
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            same = codes[place] == code
            found[low[same]] = ranks[place[same]]
        return found


def count_pairs(first: np.ndarray, second: np.ndarray, side: int = 1024, across: int = 4) -> tuple[np.ndarray, ...]:
    """The different pairs (first, second) and how often each occurs.

    Tiles are `side` ids wide and high. Of the `across` x `across` tiles with
    the lowest ids, those with at least `side` pairs are counted by direct
    address; all other pairs are sorted.
    """
    if len(first) and max(first.max(), second.max()) >= RANKS:
        known, places = np.unique(np.concatenate([first, second]), return_inverse=True)
        a, b, n = count_pairs(places[:len(first)], places[len(first):], side, across)
        return known[a], known[b], n
    inside = (first < side * across) & (second < side * across)
    tile = np.where(inside, first // side * across + second // side, across * across)
    crowded = np.bincount(tile, minlength=across * across + 1)[:-1] >= side
    parts = []
    for t in np.flatnonzero(crowded):
        here = tile == t
        row, column = t // across * side, t % across * side
        counts = np.bincount((first[here] - row) * side + second[here] - column, minlength=side * side)
        used = np.flatnonzero(counts)
        parts.append((used // side + row, used % side + column, counts[used]))
    rest = ~np.append(crowded, False)[tile]
    codes, counts = np.unique(first[rest].astype(np.int64) << 31 | second[rest], return_counts=True)
    parts.append((codes >> 31, codes & RANKS - 1, counts))
    return tuple(np.concatenate(column) for column in zip(*parts))


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over the columns lang and body."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counters = defaultdict(Counter)
            for lang, body in zip(rows["lang"].to_pylist(), rows["body"].to_pylist()):
                counters[lang].update(tokens(body))
            for lang, found in counters.items():
                found.pop(BREAK, None)
                yield pa.record_batch({"lang": pa.repeat(lang, len(found)), "word": pa.array([w.decode() for w in found], pa.string()),
                                       "n": pa.array(found.values(), pa.int64())})

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def encode_words(texts: DataFrame, ranked: dict[str, dict[bytes, int]], complete: bool) -> DataFrame:
    """(lang, ids): the word ids of every text as binary, -1 between pieces and for words that are not frequent."""
    kind = np.int32 if complete else np.int64
    shared = texts.sparkSession.sparkContext.broadcast(ranked)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            coded = []
            for lang, body in zip(rows["lang"].to_pylist(), rows["body"].to_pylist()):
                words, known = tokens(body), shared.value.get(lang, {})
                if complete:
                    ids = [known.get(w, -1) for w in words]
                else:
                    ids = [-1 if w == BREAK else known[w] if w in known else hashed_word(w) for w in words]
                coded.append(np.array(ids, dtype=kind).tobytes())
            yield pa.record_batch({"lang": rows["lang"], "ids": pa.array(coded, pa.binary())})

    return texts.mapInArrow(encode, "lang string, ids binary")


def count_phrases(coded: DataFrame, shorter: list[PhraseRanks], complete: bool, at_once: int = 1 << 20) -> DataFrame:
    """(lang, first, second, n) of all phrases made of a frequent phrase of the last length in `shorter`, and the next word.

    A task counts `at_once` words at a time, which bounds its memory.
    """
    kind = np.int32 if complete else np.int64
    shared = coded.sparkSession.sparkContext.broadcast(shorter)
    gap = np.array([-1], dtype=kind).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            coded_texts = defaultdict(list)
            for lang, ids in zip(rows["lang"].to_pylist(), rows["ids"].to_pylist()):
                coded_texts[lang].append(ids)
            for lang, texts in coded_texts.items():
                joined = np.frombuffer(gap.join(texts), dtype=kind)
                for at in range(0, len(joined), at_once):
                    # A phrase is counted where it starts; the last ones reach into the next part.
                    words = joined[at:at + at_once + len(shared.value) + 1].astype(np.int64)
                    units = words
                    for more, ranks in enumerate(shared.value, 1):
                        units = ranks.ids(lang, units[:-1], words[more:])
                    first, second = units[:-1], words[len(shared.value) + 1:]
                    both = (first >= 0) & (second >= 0)
                    a, b, n = count_pairs(first[both], second[both])
                    yield pa.record_batch({"lang": pa.repeat(lang, len(n)), "first": a, "second": b, "n": n})

    return coded.mapInArrow(count, PAIRS).groupBy("lang", "first", "second").agg(F.sum("n").alias("n"))


def rank(units: DataFrame, most: int) -> tuple[pd.DataFrame, bool]:
    """The `most` most frequent units with their rank in their language, and whether no other unit is left.

    A pair with a hash in it gets no rank.
    """
    names = [c for c in units.columns if c not in ("lang", "n")]
    top = units.orderBy(F.desc("n"), "lang", *names).limit(most + 1).toPandas()
    kept = top.iloc[:most]
    if "first" in names:
        kept = kept[(kept["first"] < RANKS) & (kept["second"] < RANKS)]
    kept = kept.assign(id=kept.groupby("lang").cumcount())
    return kept, len(kept) == len(top)


def hashed_pair(first: str, second: str) -> Column:
    return F.pandas_udf(lambda a, b: pd.Series(hashed(a.to_numpy(), b.to_numpy())), "long")(first, second)


def hashed_text(word: str) -> Column:
    return F.pandas_udf(lambda words: pd.Series([hashed_word(w.encode()) for w in words], dtype="int64"), "long")(word)


def with_ids(units: DataFrame, ranks: pd.DataFrame, otherwise: Column) -> DataFrame:
    """Frequent units with the id that stands for them in the coded texts."""
    names = [c for c in units.columns if c != "n"]
    schema = T.StructType([*units.select(*names).schema.fields, T.StructField("id", T.LongType())])
    table = units.sparkSession.createDataFrame(ranks[[*names, "id"]], schema)
    return units.join(table, names, "left").withColumn("id", F.coalesce("id", otherwise))


def frequent_phrases(texts: DataFrame, longest: int, at_least: int, most_ranked: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that occur `at_least` times (lang, phrase, words, a), and all words (lang, n).

    A phrase can only be frequent if its parts are, so each length is built
    from the frequent phrases one word shorter. At most `most_ranked` ids of a
    length go to the tasks; what is frequent beyond these is counted under
    62-bit hashes.
    """
    spark = texts.sparkSession
    work = new_work_dir(spark, "phrases")
    count_words(texts).write.parquet(f"{work}/words")
    counts = spark.read.parquet(f"{work}/words")
    frequent = counts.where(F.col("n") >= at_least)
    ranks, complete = rank(frequent, most_ranked)
    ranked = {lang: {w.encode(): i for w, i in zip(rows["word"], rows["id"])} for lang, rows in ranks.groupby("lang")}
    encode_words(texts, ranked, complete).write.option("compression", "zstd").parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")
    words = materialize(with_ids(frequent, ranks, hashed_text("word")).select("lang", "id", F.col("word").alias("phrase"), "n"))

    levels, shorter = [words], []
    for _ in range(2, longest + 1):
        pairs = materialize(count_phrases(coded, shorter, complete).where(F.col("n") >= at_least))
        ranks, all_ranked = rank(pairs, most_ranked)
        by_lang = {}
        for lang, rows in ranks.groupby("lang"):
            codes = rows["first"].to_numpy(np.int64) << 31 | rows["second"].to_numpy(np.int64)
            order = np.argsort(codes)
            by_lang[lang] = codes[order], rows["id"].to_numpy(np.int64)[order]
        shorter.append(PhraseRanks(by_lang, all_ranked))
        starts = levels[-1].select("lang", F.col("id").alias("first"), F.col("phrase").alias("start"))
        ends = words.select("lang", F.col("id").alias("second"), F.col("phrase").alias("end"))
        named = with_ids(pairs, ranks, hashed_pair("first", "second")).join(starts, ["lang", "first"]).join(ends, ["lang", "second"])
        levels.append(materialize(named.select("lang", "id", F.concat_ws(" ", "start", "end").alias("phrase"), "n")))
    found = [level.select("lang", "phrase", F.lit(size).alias("words"), F.col("n").alias("a")) for size, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, found), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, at_least: int = 100,
                 keep: int = 2000, most_ranked: int = 1 << 20, salts: int = 16) -> DataFrame:
    """The `keep` phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to `longest` words that occurs a >= `at_least` times is cut
    in two where its score floor(1000 * a * n / (l * r)) is lowest, the first
    such place on a tie; l and r count the two parts and n all words of the
    language. A phrase that never occurs outside a longer frequent phrase is
    left out. Equal scores are ordered by a, then by phrase. Words are split at
    spaces and tabs, and no phrase crosses punctuation or a line break. A NULL
    language is `und`; a NULL or empty text has no words, and a table without
    frequent phrases gives no rows. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("string").alias("body"))
    found, totals = frequent_phrases(texts, longest, at_least, most_ranked)
    whole = found.where("words > 1")
    # Each phrase also lies in the one-word-longer phrases that start or end with it.
    words = F.split("phrase", " ")
    inside = found.where("words > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("words") - 1), " "), F.array_join(F.slice(words, 2, F.col("words") - 1), " "))).alias("phrase"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = whole.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")

    # A common word starts or ends many phrases: rows are dealt to `salts` copies of its count.
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    cuts = whole.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
                        F.pmod(F.xxhash64("phrase"), F.lit(salts)).cast("int").alias("salt"))
    cuts = cuts.withColumn("start", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")).withColumn(
        "end", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    cuts = (cuts.join(parts.withColumnsRenamed({"part": "start", "times": "l"}), ["lang", "start", "salt"])
            .join(parts.withColumnsRenamed({"part": "end", "times": "r"}), ["lang", "end", "salt"]).join(totals, "lang"))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(16,0)") * F.col("n").cast("decimal(16,0)"),
                                                    exact("l") * exact("r")))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    found = collocations(read_table(spark, folder, "documents").select("text", "lang"))
    return found.withColumn("rank", F.col("rank").cast("long"))
