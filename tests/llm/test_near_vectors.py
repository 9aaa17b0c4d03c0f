"""Linked vectors against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest

from farelens.llm import neighbours


def brute(vectors, threshold=0.95):
    unit = np.array([np.array(v, dtype=np.float32).astype(float) for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    least = np.arange(len(unit))
    while (new := np.array([least[row].min() for row in linked])).tolist() != least.tolist():
        least = new
    return (linked.sum(axis=1) - 1).tolist(), least.tolist()


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    single = rng.standard_normal((150, 16))
    tight = rng.standard_normal(16) + 0.05 * rng.standard_normal((120, 16))
    # Neighbours on this arc link, its ends don't.
    arc = np.array([[np.cos(a), np.sin(a)] + [0.0] * 14 for a in np.linspace(0, 1.5, 40)])
    vectors = np.concatenate([single, tight, arc, single[:5], tight[:7]]).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, []]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.link_vectors(frame).collect()}
    want = dict(enumerate(zip(*brute(vectors)))) | {len(vectors) + i: (0, len(vectors) + i) for i in range(len(odd))}
    assert got == want


def test_blocks_count_like_one(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(8) + 0.35 * rng.standard_normal((60, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, 0, 1, v) for i, v in enumerate(vectors.tolist())]
    members = spark.createDataFrame(rows, "node long, component long, copies long, vector array<double>")
    got = {r["node"]: r["n_links"] for r in neighbours.count_links(members, 8, 0.95, block=10).collect()}
    assert got == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))


def test_tight_groups_that_link_to_each_other_are_one(spark):
    rng = np.random.default_rng(6)
    first, side = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    second = 0.97 * first + np.sqrt(1 - 0.97 ** 2) * side
    vectors = np.concatenate([c + 0.005 * rng.standard_normal((300, 32)) for c in (first, second)]).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.link_vectors(frame).collect()}
    assert got == dict(enumerate(zip(*brute(vectors))))
    assert {component for _, component in got.values()} == {0}


def test_a_large_group_does_not_hide_missed_pairs():
    whole = [(u, 3, 0, 0) for u in range(900)]
    missed = [(u, 1, u, u ^ 1) for u in range(1000, 1008)]
    linked = pd.DataFrame(whole + missed, columns=["u", "magnitude", "part", "other"])
    assert neighbours.least_recall(linked) == 0
    assert neighbours.least_recall(linked[:900]) == 1


def test_links_left_unfound_are_an_error(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.standard_normal((20, 16)), 2, axis=0) + 0.01 * rng.standard_normal((40, 16))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    with pytest.raises(RuntimeError, match="did not find"):
        neighbours.link_vectors(frame, orders=0, most_rounds=1).collect()
