"""k-means: the distributed Lloyd fit against a plain Python version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.operators import kmeans
from farelens.operators.observations import observations
from farelens.plans import jobs
from farelens.sources.tables import read_table


def _round_half_away(x: float) -> int:
    return int(x * 1e6 + (0.5 if x >= 0 else -0.5))


def brute_lloyd(rows, k=8, moves=10):
    """rows: (id, latitude, longitude). Returns centres (micro-degrees) and sizes."""
    pts = [(i, _round_half_away(a), _round_half_away(b)) for i, a, b in rows]
    order = sorted(pts, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1], r[2]))
    centres = []
    for _, x, y in order:
        if (x, y) not in centres:
            centres.append((x, y))
        if len(centres) == k:
            break
    centres = [(float(x), float(y)) for x, y in centres]

    def label(x, y):
        best = min(range(len(centres)), key=lambda c: ((x - centres[c][0]) ** 2 + (y - centres[c][1]) ** 2, c))
        return best

    for _ in range(moves):
        sums = {}
        for _, x, y in pts:
            c = label(x, y)
            sx, sy, n = sums.get(c, (0, 0, 0))
            sums[c] = (sx + x, sy + y, n + 1)
        centres = [(sums[c][0] / sums[c][2], sums[c][1] / sums[c][2]) if c in sums else centres[c]
                   for c in range(len(centres))]
    sizes = [0] * len(centres)
    for _, x, y in pts:
        sizes[label(x, y)] += 1
    return centres, sizes


def test_fit_matches_plain_lloyd(spark, small):
    obs = observations(read_table(spark, small, "archive_records"))
    rows = [(r["id"], r["latitude"], r["longitude"]) for r in obs.select("id", "latitude", "longitude").collect()]
    want_centres, want_sizes = brute_lloyd(rows)
    got = jobs.kmeans_fit(spark, small).orderBy("cluster").collect()
    assert [r["n"] for r in got] == want_sizes
    for r, (x, y) in zip(got, want_centres):
        assert r["latitude"] == pytest.approx(x / 1e6, abs=1e-9)
        assert r["longitude"] == pytest.approx(y / 1e6, abs=1e-9)
    assert sum(want_sizes) == len(rows)


def test_fewer_points_than_k(spark):
    # Three distinct points, one repeated, and a NULL id that sorts last.
    df = spark.createDataFrame(
        [(3, 1.0, 1.0), (1, 0.0, 0.0), (2, 0.0, 0.0), (None, 0.5, 0.5)],
        "id bigint, latitude double, longitude double")
    fit = kmeans.fit_lloyd(df, k=8, moves=10)
    rows = [(r["id"], r["latitude"], r["longitude"]) for r in df.collect()]
    want_centres, want_sizes = brute_lloyd(rows)
    assert list(fit.sizes) == want_sizes == [2, 1, 1]
    assert [tuple(c) for c in fit.centres_e6] == [tuple(c) for c in want_centres]


def test_ties_go_to_the_lower_cluster(spark):
    # (1, 0) lies exactly between the two start centres.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0), (3, 1.0, 0.0)],
                               "id bigint, latitude double, longitude double")
    fit = kmeans.fit_lloyd(df, k=2, moves=0)
    assert list(fit.sizes) == [2, 1]
    mid = kmeans.assign_micro(df, fit).where(F.col("id") == 3).first()
    assert mid["cluster"] == 0


def test_sums_beyond_64_bits_are_exact(spark):
    obs = spark.createDataFrame([(1, 4e12, -4e12), (2, 4e12, -4e12), (3, 4e12, -4e12), (4, -1e-6, 3e-6)],
                                "id long, latitude double, longitude double")
    fit = kmeans.fit_lloyd(obs, k=1, moves=1)
    assert fit.centres_e6 == (((12 * 10**18 - 1) / 4, (3 - 12 * 10**18) / 4),) and fit.sizes == (4,)


def test_moves_read_points_from_memory(spark, monkeypatch):
    in_memory, move = [], kmeans._move
    monkeypatch.setattr(kmeans, "_move", lambda points, centres: in_memory.append(points.storageLevel.useMemory) or move(points, centres))
    kmeans.fit_lloyd(spark.createDataFrame([(1, 37.7, -122.4), (2, 37.8, -122.3)], "id long, latitude double, longitude double"), k=2)
    assert in_memory and all(in_memory)


def test_no_observations_is_an_error(spark):
    df = spark.createDataFrame([], "id bigint, latitude double, longitude double")
    with pytest.raises(ValueError):
        kmeans.fit_lloyd(df)


def test_assignment_covers_every_observation(spark, small):
    labelled = jobs.kmeans_assign(spark, small)
    fit = jobs.kmeans_fit(spark, small)
    assert labelled.count() == fit.agg(F.sum("n")).first()[0]
    assert labelled.where(F.col("cluster").isNull()).count() == 0


def test_cluster_cost_matches_pandas(spark, small):
    from farelens.plans import transform as TR

    ca = TR.cluster_archive(read_table(spark, small, "archive_records"))
    pdf = ca.labelled.select("cluster", "latitude", "longitude").toPandas()
    centres = ca.fit.centres_deg
    pdf["sq"] = [(a - centres[c][0]) ** 2 + (b - centres[c][1]) ** 2
                 for c, a, b in zip(pdf["cluster"], pdf["latitude"], pdf["longitude"])]
    want = pdf.groupby("cluster")["sq"].agg(["count", "sum"])
    got = kmeans.cluster_cost(ca.labelled, ca.fit).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["n"] == want.loc[r["cluster"], "count"]
        assert r["cost"] == pytest.approx(want.loc[r["cluster"], "sum"], rel=1e-9, abs=1e-12)


def test_cost_job_counts_every_observation(spark, small):
    assert sum(r["n"] for r in jobs.cluster_cost(spark, small).collect()) == jobs.drop_incomplete(spark, small).count()
