"""SimHash groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from farelens.llm import simhash


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=3):
    """{item: smallest item reachable} for {item: fingerprint}."""
    least = {k: k for k in prints}
    while True:
        new = {k: min(least[o] for o, g in prints.items() if (f ^ g).bit_count() <= distance) for k, f in prints.items()}
        if new == least:
            return least
        least = new


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(300)]
    texts = [None, "", " \n", "one", "One two", "one TWO", "É é É"]
    for n in range(60):
        words = list(base[n % 5:])
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    want = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == groups(want)
    assert {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()} == set(groups(want).values())


def test_crowded_halves_give_the_same_groups(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) & (2 ** 64 - 2 ** 12) | rng.getrandbits(12) for _ in range(3)}
    for v in list(values):
        values |= {v ^ rng.getrandbits(10) for _ in range(25)}
    prints = {v - (v >> 63 << 64): v for v in values}
    frame = spark.createDataFrame([(v,) for v in prints], "fp long")
    want = groups(prints)
    for crowd in (2, 10_000):
        edges = simhash.close_fingerprints(frame, crowd=crowd)
        parts = {r["node"]: r["component"] for r in simhash.connected_components(edges).collect()}
        assert {k: parts.get(k, k) for k in prints} == want


def test_rows_that_repeat_a_key_or_have_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "q"), (2, "a b c")], "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs.withColumn("fp", F.lit(0)).withColumn("component", F.lit(1)))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "q"), (1, "a b c")]


def test_texts_that_share_the_smallest_key_both_stay(spark):
    one = "the ferry leaves the northern harbour every morning before the fog has lifted from the water"
    two = "bread dough rests under a damp cloth until it has doubled and the oven is hot enough to bake"
    docs = spark.createDataFrame([(1, one), (1, two), (1, two), (2, one), (3, two)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one_of_each(docs).collect()) == sorted([(1, one), (1, two)])
