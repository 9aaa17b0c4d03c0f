"""Source targets, the splitting tree and the mixed corpus."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from farelens.llm import mixing


def test_targets_share_all_words_and_respect_the_limit():
    sizes = {"a": 10, "b": 1000, "c": 500, None: 0}
    targets = mixing.share_out(sizes, mixing.cycled_weights(list(sizes)), 3)
    assert targets["a"] == 30 and targets[None] == 0
    assert abs(sum(targets.values()) - 1510) < 1e-6 and all(targets[s] <= 3 * n for s, n in sizes.items())
    assert mixing.cycled_weights(["b", None, "a", "é"]) == {"a": 1, "b": 2, "é": 3, None: 1}


def test_split_quotas_deal_every_block_once():
    quotas = np.array([1000, 0, 37, 5])
    dealt = mixing.split_quotas(quotas, 7, seed=1)
    assert (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 7
    assert (dealt == mixing.split_quotas(quotas, 7, seed=1)).all()


def test_mix_repeats_whole_documents_near_the_targets(spark):
    docs = spark.createDataFrame([(i, " w" * (1 + i % 9), ["x", "y", None][min(2, i % 7)], i) for i in range(700)]
                                 + [(700, None, "x", 0), (701, " \n", None, 0)], "doc_id long, text string, source string, block long")
    got = mixing.mix(docs, words_per_shard=500).collect()
    assert got and list(got[0].asDict()) == docs.columns
    assert sorted(got) == sorted(mixing.mix(docs, words_per_shard=500).collect())
    original = {r["doc_id"]: r for r in docs.collect()}
    copies = Counter(r["doc_id"] for r in got)
    assert max(copies.values()) <= 3 and all(r == original[r["doc_id"]] for r in got)
    words = lambda rows: Counter({s: sum(len((r["text"] or "").split()) for r in rows if r["source"] == s) for s in ("x", "y", None)})
    sizes = words(original.values())
    targets = mixing.share_out(dict(sizes), mixing.cycled_weights(list(sizes)), 3)
    assert all(abs(words(got)[s] - t) <= 9 for s, t in targets.items())


def test_taken_words_come_from_the_dealt_shards(spark, small, monkeypatch):
    """Targets against a plain version of the sharing, and shards that follow the splitting tree."""
    rows = mixing.mix_documents(spark, small).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in spark.read.parquet(f"{small}/documents.parquet").select("source", "text").collect():
        sizes[r["source"]] += len([w for w in re.split("[ \t\n\x0b\x0c\r]+", r["text"] or "") if w])
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights, want, full = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * weights[s] / sum(weights[o] for o in names if o not in full) for s in names}
        over = {s for s in names if want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert sorted({(r["source_size"], round(r["target"], 3)) for r in rows}) == sorted({(sizes[s], round(want[s], 3)) for s in names})
    assert all(r["taken"] == r["size"] * len(r["shards"]) and len(r["shards"]) <= 3 for r in rows)
    monkeypatch.setattr(mixing, "split_quotas", lambda quotas, shards, seed: np.zeros((shards, len(quotas)), dtype=np.int64))
    assert {tuple(r["shards"]) for r in mixing.mix_documents(spark, small).collect()} != {tuple(r["shards"]) for r in rows}


def test_more_shards_than_blocks_can_fill(spark):
    docs = spark.createDataFrame([(i, "w w", "x") for i in range(2000)], "doc_id long, text string, source string")
    _, drawn = mixing.draw_blocks(docs.withColumn("n", F.lit(2)), "doc_id", "source", "n", blocks=32, words_per_shard=200)
    assert {r["parts"] for r in drawn.collect()} == {5} and max(r["dealt"] for r in drawn.collect()) == 3
    got = mixing.mix(docs, blocks=32, words_per_shard=200)
    assert got.count() == 2000 and got.columns == docs.columns


def test_word_count(spark):
    texts = ["a b", " a\tb\n", "", " ", None, "é x y", "\x0b\x0ca\r"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count("text")).collect()
    assert [r[0] for r in got] == [2, 2, 0, 0, 0, 2, 1]
