"""Fare forecasts against plain Python, and how far they beat the product's mean."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farelens.operators import forecast
from farelens.operators.observations import observations
from farelens.plans import jobs
from farelens.sources.tables import read_table

FARES = "ts timestamp, latitude double, longitude double, X array<double>, XL array<double>, WAV array<double>"


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_equals_plain_python(spark):
    seen = [(at(8), 37.77, -122.41, [1.0, 10.0], [0.0, 0.0], None), (at(8, 59), 37.775, -122.415, [1.0, 30.0], None, [5.0, None]),
            (at(9), 37.77, -122.41, [1.0, 14.0], [None, 0.0], []), (at(23), 37.3, -121.9, [2.0, 6.0], None, None)]
    wanted = [(1, at(8, 30), 37.779, -122.419), (2, at(23), 37.77, -122.41), (3, at(3), 10.0, 10.0)]
    sums = forecast.fare_sums(spark.createDataFrame(seen, FARES), ("X", "XL", "WAV"))
    asked = spark.createDataFrame([(*w, p) for w in wanted for p in ("X", "XL", "WAV")],
                                  "id long, ts timestamp, latitude double, longitude double, product string")
    got = {(r["id"], r["product"]): r["forecast_high"] for r in forecast.forecast(asked, sums, prior=2.0).collect()}

    cell = lambda lat, lon: (math.floor(lat / 0.02), math.floor(lon / 0.02))
    mean = 60.0 / 4
    places, hours = defaultdict(list), defaultdict(list)
    for ts, lat, lon, fare, *_ in seen:
        places[cell(lat, lon)].append(fare[1])
        hours[ts.hour].append(fare[1])
    drawn = lambda fares: (sum(fares) + 2 * mean) / (len(fares) + 2) / mean
    for id_, ts, lat, lon in wanted:
        assert got[id_, "X"] == pytest.approx(mean * drawn(places[cell(lat, lon)]) * drawn(hours[ts.hour]))
        assert got[id_, "XL"] == 0.0  # free rides are forecast as such
        assert got[id_, "WAV"] is None  # never had a fare


def test_new_quotes_change_no_forecast_and_forecasts_beat_the_mean(spark, small, tmp_path):
    got = {(r["id"], r["product"]): (r["forecast_high"], r["quoted_high"]) for r in jobs.forecast_fares(spark, small).collect()}
    posts = {r["id"]: r["fares"] for r in jobs.ingest_posts_with_quotes(spark, small).collect()}
    assert {k: quoted for k, (_, quoted) in got.items()} == {
        (i, p): fares[p]["high"] if p in fares else None for i, fares in posts.items() for p in jobs.PRODUCTS}

    seen = observations(read_table(spark, small, "archive_records"))
    means = seen.agg(*[F.avg(F.get(p, 1)).alias(p) for p in jobs.PRODUCTS]).first()
    both = [(f / means[p], q / means[p]) for (_, p), (f, q) in got.items() if f is not None and q is not None]
    assert sum((f - q) ** 2 for f, q in both) < 0.9 * sum((1 - q) ** 2 for _, q in both)

    for name in ("search_pages", "archive_records"):
        read_table(spark, small, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    read_table(spark, small, "quote_responses").limit(0).write.parquet(str(tmp_path / "quote_responses.parquet"))
    unquoted = {(r["id"], r["product"]): r["forecast_high"] for r in jobs.forecast_fares(spark, str(tmp_path)).collect()}
    assert unquoted == {k: pytest.approx(f) for k, (f, _) in got.items()}
