"""Removed passages against a dictionary of every run of bytes."""

import hashlib
import os

import numpy as np
import pytest

from farelens.llm import repeats as R


def plain(rows, size):
    """(key, kept bytes, removed spans) by remembering every run; keys differ."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        body = (text or "").encode()
        gone = np.zeros(len(body), dtype=np.int8)
        for i in range(len(body) - size + 1):
            run = body[i:i + size]
            if run in seen:
                gone[i:i + size] = 1
            seen.add(run)
        edges = np.diff(gone, prepend=0, append=0)
        spans = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))
        out.append((key, bytes(b for b, g in zip(body, gone) if not g), spans))
    return out


def texts():
    rng = np.random.default_rng(4)
    letters = list("abcdefgh éß日\x00 \n")
    fresh = lambda n: "".join(letters[i] for i in rng.integers(len(letters), size=n))
    shared = [fresh(n) for n in (150, 99, 400, 120)]
    rows = [fresh(int(rng.integers(300))) + shared[i % 4] + fresh(int(rng.integers(80))) + shared[i * 7 % 4][:140] for i in range(60)]
    rows += [rows[5], rows[5], rows[9][:-1] + "!", None, "", "x", "=" * 5000, "ab" * 800, "-" + "=" * 300, shared[2] * 3, fresh(200_000)]
    return [(int(k), t) for k, t in zip(rng.permutation(len(rows)), rows)] + [(None, rows[3] + shared[0])]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1500])
def test_equals_remembering_every_run(spark, shard_bytes):
    """Small shards make some anchors crowded, which are then settled run by run."""
    rows = texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, print string").repartition(5)
    got = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["spans"]], r["n_bytes"]) for r in R.remove_repeats(docs, shard_bytes=shard_bytes).collect()}
    want = {k: (kept, spans, len((dict(rows)[k] or "").encode())) for k, kept, spans in plain(rows, 100)}
    assert got == want


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 3, 200):
        for n in (0, 1, 2, 7, 300):
            text = bytes((rng.integers(letters, size=n) + 1).tolist())
            assert R.suffix_array(text, n + 1).tolist() == sorted(range(n + 1), key=lambda i: text[i:])
            assert [text[i:i + 3] for i in R.suffix_array(text, 3)] == sorted(text[i:i + 3] for i in range(n + 1))


def test_common_prefixes():
    body = b"abcabcabcabcdabcabcabcabce" * 2
    order = R.suffix_array(body, len(body))
    common = R.common_prefixes(body, order, 20)
    for before, i in zip(order[:-1].tolist(), order[1:].tolist()):
        assert common[i] == min(20, len(os.path.commonprefix([body[i:], body[before:]])))


def test_first_runs_stay_inside_their_pieces():
    piece, start, stop = R.first_runs([b"abcdefgh", b"xbcdefgy", b"abcdz"], 4)
    assert list(zip(piece.tolist(), start.tolist(), stop.tolist())) == [(0, 0, 5), (1, 0, 1), (1, 4, 5), (2, 1, 2)]


def test_rows_that_repeat_or_are_missing(spark):
    long = "many words stand here " * 9
    docs = spark.createDataFrame([(1, long), (1, long), (2, long), (None, None), (None, long)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 9, r["n_bytes"], len(r["kept"])) for r in R.remove_repeats(docs).collect())
    first = len(plain([(1, long)], 100)[0][1])
    assert got == [(1, 198, first), (1, 198, first), (2, 198, 0), (9, 0, 0), (9, 198, 0)]
    assert R.remove_repeats(docs.limit(0)).count() == 0


def test_registered_result(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    got = R.documents_without_repeats(spark, small)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = {(k, len((dict(rows)[k] or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
            for k, kept, spans in plain(rows, 100)}
    assert {tuple(r) for r in got.collect()} == want
