"""Benchmark passages against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from farelens.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for key, body in items:
        item = words_of(body)
        for i in range(max(1, len(item) - size + 1) if item else 0):
            window = item[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(key))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(6)
    some = lambda n: " ".join(rng.choice(["a", "B", "c,", "é", "\U0001F600x", "1"]) for _ in range(n))
    items = [(i, some(rng.randint(3, 8))) for i in range(12)] + [(20, None), (21, "..."), (None, "only this"), (22, "A c")]
    texts = [some(rng.randint(0, 60)) for _ in range(80)] + [None, "", "...", "ONLY, this!", "only thisx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("contamination", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (500_000, 7):
        found = decontaminate.find_contamination(docs, bench, size=5, windows_at_once=at_once)
        rows = found.select("id", "contamination", decontaminate.words_hit(F.col("contamination")).alias("n")).collect()
        for r in rows:
            want = plain(texts[r["id"]], [("" if k is None else k, t) for k, t in items], 5)
            assert (r["contamination"]["n_words"], r["n"], r["contamination"]["items"]) == want


def test_spans_point_into_the_original_text(spark):
    docs = spark.createDataFrame([("\U0001F600 x -- One,  TWO three; y",)], "text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    span = decontaminate.find_contamination(docs, bench).first()["contamination"]["spans"][0]
    assert docs.first()["text"][span["start"]:span["end"]] == "One,  TWO three"
