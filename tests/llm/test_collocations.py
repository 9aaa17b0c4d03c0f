"""Phrases that hold together, against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelens.llm import collocations as C


def plain(rows, longest, at_least, keep):
    """The same result from counters over all phrases; `rows` holds (text, lang)."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= at_least}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and found[p[i:j]] <= a}
        scored = []
        for p, a in often.items():
            if p not in hidden:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


def texts():
    rng = np.random.default_rng(3)
    words = ["New", "york", "the", "of", "é", "ß", "a", "\x00", " x", "City"]
    rows = []
    for i in range(400):
        picked = [words[int(w)] for w in np.minimum(rng.geometric(0.3, 30), len(words)) - 1]
        body = " ".join(picked[:15]) + [". ", "\n", "\t ", "\r"][i % 4] + " ".join(picked[15:])
        rows.append((body, ["en", "de", None][i % 3]))
    return rows + [(None, "en"), ("", None), (" .,; ", "xx"), ("a a a a a a " * 2000, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("most_ranked", [1000, 7, 1])
def test_equals_plain_count(spark, most_ranked):
    """Also when most words and phrases get no rank."""
    rows = texts()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(5)
    got = C.collocations(docs, at_least=8, keep=40, most_ranked=most_ranked)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, 8, 40)


def test_parts_of_a_text_count_like_the_whole(spark):
    ids = np.random.default_rng(2).integers(-1, 6, 500).astype(np.int32)
    coded = spark.createDataFrame([("en", bytearray(ids.tobytes())), ("en", bytearray(ids[:40].tobytes()))], "lang string, ids binary")
    every = C.PhraseRanks({"en": (np.array([a << 31 | b for a in range(6) for b in range(6)]), np.arange(36))}, True)
    for shorter in ([], [every]):
        whole, parts = (sorted(C.count_phrases(coded, shorter, True, at_once=n).collect()) for n in (1 << 20, 7))
        assert whole == parts and whole


def test_no_frequent_phrase_gives_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert C.collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0


def test_pairs_are_counted_the_same_in_crowded_and_sparse_tiles():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.zipf(1.3, 50_000) - 1, 1 << 20) for _ in range(2))
    first[:3] = C.RANKS + 5
    want = Counter(zip(first.tolist(), second.tolist()))
    a, b, n = C.count_pairs(first, second, side=64)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want and len(a) == len(want)


def test_registered_columns(spark, small):
    got = C.document_collocations(spark, small)
    assert got.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"),
                          ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    rows = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang").collect()
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, 100, 2000)
