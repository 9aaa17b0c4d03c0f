"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from farelens.llm import search as S

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain(docs, items, k):
    """The same ranking by scoring each document in full."""
    cut = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(d, Counter(cut(text))) for d, text in docs]
    counts = [(d, c, c.total()) for d, c in counts if c]
    N, L = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        terms = {t for i, text in items if i == item for t in cut(text)}
        scored = []
        for d, c, n in counts:
            m = 10 + 90 * n * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, d is None, d))
        out += [(item, r, d, -s) for r, (s, _, d) in enumerate(sorted(scored)[:k], 1)]
    return Counter(out)


def tables():
    rng = np.random.default_rng(5)
    word = lambda: ["The", "of", "x1", "ünder", "日本", "a-b", "c_d"][int(rng.integers(7))] if rng.random() < 0.6 else f"w{int(rng.zipf(1.5)) % 300}"
    docs = [(i, " ".join(word() for _ in range(int(rng.integers(1, 60))))) for i in range(500)]
    docs += [(500, None), (501, ""), (502, "... \x7f"), (503, "long tail " * 30_000), docs[7], (504, docs[7][1]), (None, docs[8][1])]
    items = [(f"i{i}", " ".join(word() for _ in range(12))) for i in range(30)] + [("none", None), (None, "the x1"), ("i0", "w7 w9"), ("far", "zzz")]
    return docs, items


@pytest.mark.parametrize("options", [{}, {"items_at_once": 9, "most_paired": 3, "first_blocks": 1}])
def test_equals_scoring_every_document(spark, options):
    docs, items = tables()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        got = S.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4),
                               spark.createDataFrame(items, "item_id string, text string"), **options).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(tuple(r) for r in got) == plain(docs, items, 10)


def test_pairs_of_terms_tighten_the_bound():
    """Two terms that never meet can add no more than one of them."""
    ints = lambda *values: np.array(values, dtype=np.int64)
    block = S.Block(ints(1, 2), ints(2, 1), ints(0, 1, 2), ints(5, 7, 6), ints(1, 2), ints(14, 0, 0, 12))
    assert block.bounds([1, 2]) == [0, 7, 7]
    assert block.best([1, 2], 10, 8)[0].tolist() == [] and block.best([1, 2], 2, 0)[0].tolist() == [1, 2]


def test_empty_tables_give_no_rows(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert S.rank_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).count() == 0
    assert S.rank_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], items)).count() == 0


def test_registered_result(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    got = S.documents_for_items(spark, small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)
    assert Counter(tuple(r) for r in got.collect()) == want
