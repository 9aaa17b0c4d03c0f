"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter gram is the
product of its letters' vectors, each rotated by its place, and a text is the
sum of its grams. A language's prototype is the sum of its texts' vectors. A
text speaks the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Numbers such as ½ and ² that the pattern takes for parts of a word. There are none from 0x20000 on.
NUMBERS = frozenset(c for c in map(chr, range(128, 0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
UNKNOWN = "und"


class GramSpace:
    """The vectors of the letter grams seen so far, rebuilt when there are too many."""

    def __init__(self, dimensions: int, most: int = 30_000):
        self.dimensions, self.most = dimensions, most
        self.letters: dict[int, np.ndarray] = {}
        self.rows = np.empty((256, dimensions), dtype=np.float32)  # small enough for a core's cache
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.vectors = np.zeros((1024, self.dimensions), dtype=np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            if len(self.letters) > self.most:
                self.letters.clear()
            rng = np.random.default_rng([11, code])
            self.letters[code] = rng.integers(0, 2, self.dimensions).astype(np.float32) * 2 - 1
        return self.letters[code]

    def places_of(self, grams: list[int]) -> list[int]:
        for gram in grams:
            if gram not in self.places:
                at = self.places[gram] = len(self.places)
                if at == len(self.vectors):
                    self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
                first, second, third = gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF
                self.vectors[at] = np.roll(self.letter(first), 2) * np.roll(self.letter(second), 1) * self.letter(third)
        return [self.places[g] for g in grams]

    def add_up(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the grams' vectors."""
        total = np.zeros(self.dimensions, dtype=np.float32)
        for i in range(0, len(grams), len(self.rows)):
            part = grams[i:i + len(self.rows)].tolist()
            if len(self.places) + len(part) > self.most:
                self.forget()
            places = self.places_of(part)
            rows = np.take(self.vectors, places, axis=0, out=self.rows[:len(part)], mode="clip")
            total += weights[i:i + len(self.rows)].astype(np.float32) @ rows
        return total


def grams_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's three-letter grams and how often each occurs; words are parted by one blank."""
    text = (text or "").lower()
    for number in () if text.isascii() else NUMBERS.intersection(text):
        text = text.replace(number, " ")
    letters = NOT_LETTERS.sub(" ", text).strip()
    codes = np.frombuffer((f" {letters} " if letters else "").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     dimensions: int = 1024) -> dict[str, np.ndarray]:
    """One unit vector per language, from all rows that have a language.

    Tasks add up their texts, so one small vector per task and language is
    shuffled. The driver gets one vector per language.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, sums, waiting = GramSpace(dimensions), {}, {}

        def settle(name: str) -> None:
            grams, weights = map(np.concatenate, zip(*waiting.pop(name)))
            grams, places = np.unique(grams, return_inverse=True)
            sums[name] = sums.get(name, 0) + space.add_up(grams, np.bincount(places, weights)).astype(np.float64)

        for rows in batches:
            for body, name in zip(rows["text"], rows["lang"]):
                grams, counts = grams_of(body)
                if len(grams):
                    # Different grams are almost at right angles, so this gives every text about the same length.
                    waiting.setdefault(name, []).append((grams, counts / np.linalg.norm(counts)))
                    if len(waiting[name]) == 500:
                        settle(name)
        for name in list(waiting):
            settle(name)
        for name, total in sums.items():
            yield pd.DataFrame({"lang": name, "axis": np.arange(dimensions), "value": total})

    rows = (labelled.where(F.col(lang).isNotNull())
            .select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
            .mapInPandas(add_up, "lang string, axis int, value double")
            .groupBy("lang", "axis").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias("vector"))
            .collect())
    found = {r["lang"]: np.array(r["vector"]) for r in sorted(rows, key=lambda r: r["lang"])}
    return {name: v / (np.linalg.norm(v) or 1) for name, v in found.items()}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """struct(lang, score) of a text: the nearest prototype and its cosine, at least 0.

    A text that is NULL or has no letter is `und` with score 0. Of equal
    cosines the language first in code point order wins. Without prototypes the
    language of all other texts is NULL.
    """
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names], dtype=np.float32)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        space = GramSpace(table.shape[1]) if names else None
        for bodies in batches:
            found = []
            for body in bodies:
                grams, counts = grams_of(body)
                if not len(grams) or not names:
                    found.append((None if len(grams) else UNKNOWN, 0.0))
                else:
                    vector = space.add_up(grams, counts)
                    cosines = table @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best = int(cosines.argmax())
                    found.append((names[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text.cast("string"))


def held_out(key: Column) -> Column:
    """True for the fifth of the rows that no language is learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 5 == 0


def label_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Add `lang_pred` and `score`, learned from the rows that are not held out."""
    prototypes = learn_prototypes(docs.where(~held_out(F.col(key))).select(text, lang), text, lang)
    return (docs.withColumn("__said", language_of(F.col(text), prototypes))
            .withColumns({"lang_pred": F.col("__said.lang"), "score": F.col("__said.score")}).drop("__said"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language that every document's text speaks, whatever its label says."""
    docs = read_table(spark, folder, "documents")
    return label_languages(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
