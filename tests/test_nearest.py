"""Nearest-place lookups against a brute-force scan of every place."""

from __future__ import annotations

import math

import pytest

from farelens.constants import EARTH_RADIUS_KM
from farelens.operators import kmeans, nearest
from farelens.operators.observations import observations
from farelens.plans import ingest as ING
from farelens.plans import jobs
from farelens.sources.tables import read_table


def _hav(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    dp, dl = p2 - p1, math.radians(b_lon - a_lon)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _best(lat, lon, places, max_km=None):
    cands = [(_hav(lat, lon, p["latitude"], p["longitude"]), p["place_id"]) for p in places]
    if max_km is not None:
        cands = [c for c in cands if c[0] <= max_km]
    if not cands:
        return None, set()
    d = min(c[0] for c in cands)
    return d, {pid for dd, pid in cands if dd <= d + 1e-9}


def test_nearest_road_per_post(spark, small):
    places = read_table(spark, small, "gazetteer").where("road IS NOT NULL").collect()
    posts = {r["id"]: r for r in ING.ingest_table(ING.enriched_posts(
        read_table(spark, small, "search_pages"), read_table(spark, small, "quote_responses"))).collect()}
    got = jobs.nearest_road_per_post(spark, small).collect()
    assert sorted(r["id"] for r in got) == sorted(posts)
    found = 0
    for r in got:
        p = posts[r["id"]]
        d, ids = _best(p["latitude"], p["longitude"], places, 2.0)
        if d is None:
            assert r["place_id"] is None and r["distance_km"] is None
            continue
        found += 1
        assert r["place_id"] in ids and r["place_id"] == min(ids)
        assert r["distance_km"] == pytest.approx(d, abs=1e-9)
    assert found > 0


def test_grid_lookup_on_built_points(spark):
    # Made-up points near the poles, the date line and a cell edge.
    places = spark.createDataFrame(
        [(1, "a", 0.0, 179.999), (2, "b", 0.0, -179.999), (3, "c", 89.99, 10.0), (4, "d", 89.99, -170.0),
         (5, "e", 10.0, 10.0), (6, "f", 10.0, 10.0), (7, "g", -45.0, 0.0)],
        "place_id bigint, road string, latitude double, longitude double")
    pts = spark.createDataFrame(
        [(0.0, 180.0), (89.995, 100.0), (10.0, 10.0), (-45.0, 0.02), (-45.0, 5.0)],
        "latitude double, longitude double")
    got = {(r["latitude"], r["longitude"]): r for r in nearest.nearest_road_within(pts, places, 2.0).collect()}
    rows = places.collect()
    for (lat, lon), r in got.items():
        d, ids = _best(lat, lon, rows, 2.0)
        if d is None:
            assert r["place_id"] is None
        else:
            assert r["place_id"] in ids
    # Places 5 and 6 share one point exactly: the lower id wins.
    assert got[(10.0, 10.0)]["place_id"] == 5
    assert got[(-45.0, 5.0)]["place_id"] is None


def test_crowded_centre_equals_comparing_all(spark):
    """Half of the made-up points and places lie in one cell; it is searched in steps and by several tasks."""
    import random

    rng = random.Random(7)
    near = lambda: (37.77 + rng.random() * 0.01, -122.42 + rng.random() * 0.01)
    far = lambda: (37 + rng.random(), -123 + rng.random())
    places = spark.createDataFrame([(i, f"road {i}", *(near() if i % 2 else far())) for i in range(400)],
                                   "place_id bigint, road string, latitude double, longitude double")
    points = spark.createDataFrame([near() if i % 2 else far() for i in range(300)], "latitude double, longitude double")
    assert nearest.search_distances(places, 2.0, crowd=5) == [0.125, 0.5, 2.0]
    assert nearest.search_distances(places, 2.0) == [2.0]
    rows = places.collect()
    for crowd in (5, 1000):
        got = nearest.nearest_road_by_steps(points, places, 2.0, crowd=crowd).collect()
        assert len(got) == 300
        for r in got:
            d, ids = _best(r["latitude"], r["longitude"], rows, 2.0)
            assert r["place_id"] is None if d is None else r["place_id"] in ids and r["distance_km"] == pytest.approx(d, abs=1e-9)


def test_centroid_map_keeps_a_place_without_a_road(spark):
    fit = kmeans.KMeansFit(((1e6, 1e6), (5e6, 5e6)), (1, 1), 1)
    places = spark.createDataFrame([(1, None, 1.0, 1.001), (2, "far road", 1.0, 1.1), (3, "near road", 5.0, 5.001)],
                                   "place_id bigint, road string, latitude double, longitude double")
    assert sorted(tuple(r) for r in nearest.centroid_map(spark, fit, places).collect()) == [(0, 1.0, 1.0, None), (1, 5.0, 5.0, "near road")]


def test_label_nearest_place(spark, small):
    fit = kmeans.fit_lloyd(observations(read_table(spark, small, "archive_records")))
    places = read_table(spark, small, "gazetteer").collect()
    got = {r["cluster"]: r for r in jobs.label_nearest_place(spark, small).collect()}
    assert sorted(got) == list(range(len(fit.centres_deg)))
    for i, (lat, lon) in enumerate(fit.centres_deg):
        d, ids = _best(lat, lon, places)
        assert got[i]["place_id"] == min(ids)
        assert got[i]["distance_km"] == pytest.approx(d, abs=1e-9)


def test_pairs_are_summed_up_by_hash(spark):
    """A sort of all pairs of points and places would fill the disk."""
    places = spark.createDataFrame([(1, "road", 37.0, -122.0)], "place_id bigint, road string, latitude double, longitude double")
    plan = nearest.nearest_road_within(places, places, 2.0)._jdf.queryExecution().executedPlan().toString()
    pairs = [line for line in plan.splitlines() if "Aggregate(keys=[band" in line and "min(CASE WHEN" in line]
    assert pairs and all("HashAggregate" in line for line in pairs)
