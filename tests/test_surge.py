"""The quote service's surge multipliers: their check against fares and the live map."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farelens.operators import quotes, reports
from farelens.plans import jobs, stream_jobs
from farelens.sources.tables import read_table


def test_ratio_of_fares_at_each_multiplier(spark):
    rows = [(0, "X", 1.0, 10.0), (0, "X", 1.0, 10.0), (0, "X", 2.0, 40.0), (1, "X", 1.0, 5.0), (1, "X", None, 90.0),
            (1, "X", 3.0, None), (2, "X", 1.0, 0.0), (0, "XL", 1.5, 7.0)]
    got = reports.surge_index_check(spark.createDataFrame(rows, "cluster int, product string, multiplier double, high double"))
    assert {(r["product"], r["multiplier"]): (r["n"], r["avg_ratio"]) for r in got.collect()} == {
        ("X", 1.0): (3, pytest.approx((0.5 + 0.5 + 1) / 3)), ("X", 2.0): (1, 2.0), ("XL", 1.5): (1, 1.0)}


def test_mean_ratio_of_a_product_is_one(spark, small):
    total = defaultdict(lambda: [0, 0.0])
    for r in jobs.surge_index_check(spark, small).collect():
        total[r["product"]][0] += r["n"]
        total[r["product"]][1] += r["n"] * r["avg_ratio"]
    assert total and all(s == pytest.approx(n) for n, s in total.values())


def test_live_map_ignores_the_order_of_arrival(spark, small, tmp_path):
    """Posts and quotes that land in reverse and over two runs give what plain Python finds in the whole tables."""
    pages, responses = read_table(spark, small, "search_pages"), read_table(spark, small, "quote_responses")
    posts = {r["id"]: r for r in jobs.ingest_posts_with_quotes(spark, small).collect()}
    best = {}
    for r in quotes.latest_usable(responses).select("post_id", "body").collect():
        best[r["post_id"]] = {e.get("display_name"): e.get("surge_multiplier") for e in json.loads(r["body"])["prices"]}
    centres = [(37.8, -122.4), (37.3, -121.9)]
    want = defaultdict(list)
    for id_, post in posts.items():
        near = min(range(2), key=lambda c: (post["latitude"] - centres[c][0]) ** 2 + (post["longitude"] - centres[c][1]) ** 2)
        found = [m for p, m in best.get(id_, {}).items() if p in jobs.PRODUCTS and m is not None]
        want[post["ts"].replace(minute=0, second=0, microsecond=0), near] += found
    want = {k: (len(v), pytest.approx(sum(v) / len(v)), max(v)) for k, v in want.items() if v}

    table = spark.createDataFrame([(i, a, b, f"road {i}") for i, (a, b) in enumerate(centres)],
                                  "cluster int, latitude double, longitude double, road string")
    land = tmp_path / "landing"
    for late in (True, False):
        for name, rows, clock in (("pages", pages, "fetched_at"), ("quotes", responses, "requested_at")):
            middle = rows.agg(F.percentile_approx(F.unix_micros(clock), 0.5)).first()[0]
            half = rows.where((F.unix_micros(clock) >= middle) == late)
            half.write.parquet(str(land / name / f"part-{late}"))
        stream_jobs.surge_map_run(spark, str(land / "pages" / "*"), str(land / "quotes" / "*"), str(tmp_path / "work"))
    got = stream_jobs.read_surge_map(spark, str(tmp_path / "work"), table, centres).collect()
    assert {(r["hour_start"], r["cluster"]): (r["n"], r["avg_multiplier"], r["max_multiplier"]) for r in got} == want
    for cluster in {c for _, c in want}:
        last = max(h for h, c in want if c == cluster)
        assert [r["hour_start"] for r in got if r["cluster"] == cluster and r["latest"]] == [last]
