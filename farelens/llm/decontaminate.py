"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Every benchmark item is cut into windows of ten words. The automaton over all
windows reads each document once, in a normalised form, and its matches are
mapped back to words and to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

#: A word is a run of digits, ASCII letters and characters outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes to lower case, with every byte that is in no word turned into a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))

HITS = "n_words long, spans array<struct<start: int, end: int, first_word: int, last_word: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def find_windows(text: Column, windows: dict[str, list[str]]) -> Column:
    """struct(n_words, spans, items) of a text: the stretches of words that windows cover, and their items.

    `windows` maps a window, its words joined by spaces, to the items that hold
    it. Stretches that touch or overlap are one. `start` and `end` are code
    points of the original text.
    """

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for window in windows:
            automaton.add_word(f" {window} ", window)
        automaton.make_automaton()
        for bodies in batches:
            rows = []
            for body in bodies:
                words = words_of(body)
                normal = f" {b' '.join(words).decode()} "
                ends, found = [], []
                for end, window in automaton.iter(normal) if windows and words else ():
                    ends.append(end)
                    found.append(window)
                if not found:
                    rows.append((len(words), [], []))
                    continue
                # A window's closing space is the one after its last word.
                spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), dtype=np.uint32) == 32)
                last = np.searchsorted(spaces, ends) - 1
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, last - np.array([w.count(" ") for w in found]), 1)
                np.add.at(edge, last + 1, -1)
                hit = np.concatenate([[0], edge.cumsum()[:-1] > 0, [0]]).astype(np.int8)
                places = [m.span() for m in WORD.finditer(body)]
                spans = [(places[a][0], places[b - 1][1], a, b - 1) for a, b in
                         zip(np.flatnonzero(np.diff(hit) == 1).tolist(), np.flatnonzero(np.diff(hit) == -1).tolist())]
                rows.append((len(words), spans, sorted({i for w in set(found) for i in windows[w]})))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(text.cast("string"))


def benchmark_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(window, items): every run of `size` words of an item; a shorter item is one window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for item, body in zip(rows["item"], rows["body"]):
                words = [w.decode() for w in words_of(body)]
                out += [(item, " ".join(words[i:i + size])) for i in range(max(1, len(words) - size + 1)) if words]
            yield pd.DataFrame(out, columns=["item", "window"])

    return (items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"),
                         F.col(text).cast("string").alias("body"))
            .mapInPandas(cut, "item string, window string").groupBy("window").agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                       item_text: str = "text", size: int = 10, windows_at_once: int = 500_000) -> DataFrame:
    """Add `contamination`, struct(n_words, spans, items), to every document.

    An automaton holds at most `windows_at_once` windows, which is what a task
    keeps in memory. A benchmark with more is dealt to several automata, and
    each reads every document, so no window is left out. Without items, or
    words, nothing is found. A column named `contamination` is replaced.
    """
    windows = benchmark_windows(items, item_key, item_text, size)
    count = windows.count()
    parts = max(1, -(-count // windows_at_once))
    docs = docs.drop("contamination")
    for part in range(parts):
        share = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part) if parts > 1 else windows
        docs = docs.withColumn(f"__hits{part}", find_windows(
            F.col(text), {r["window"]: r["items"] for r in share.toLocalIterator()}))
    found = [F.col(f"__hits{part}") for part in range(parts)]
    joined = found[0] if parts == 1 else F.struct(
        found[0]["n_words"].alias("n_words"), F.flatten(F.array(*[f["spans"] for f in found])).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found])))).alias("items"))
    return docs.withColumn("contamination", joined).drop(*[f"__hits{part}" for part in range(parts)])


def words_hit(contamination: Column) -> Column:
    """Number of different words inside the spans, which may overlap."""
    # Sorted spans are walked with the end of what is counted so far.
    step = lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(s["first_word"] - 1, done["end"]))).alias("n"),
        F.greatest(done["end"], s["last_word"]).alias("end"))
    spans = F.array_sort(contamination["spans"])
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")), step, lambda done: done["n"].cast("long"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words lie in them."""
    found = find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    hits, items = words_hit(F.col("contamination")), F.col("contamination.items")
    return found.select("doc_id", F.col("contamination.n_words").alias("n_words"), hits.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("contamination.spans") > 0).alias("contaminated"))
