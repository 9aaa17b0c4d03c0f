"""Text cleaning, timestamp text and point formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelens.functions import geo, text, timefmt


def test_strip_newlines_and_ascii(spark):
    # Made-up post texts with line breaks, accents, emoji and CJK.
    rows = [("a\nb\tc",), ("x\r\n y ",), ("café 🚕 東京",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(text.strip_newlines("t").alias("s"), text.ascii_replace("t").alias("a")).collect()
    assert [r["s"] for r in out] == ["ab\tc", "x\r y ", "café 🚕 東京", "", None]
    assert [r["a"] for r in out] == ["a\nb\tc", "x\r\n y ", "caf? ? ??", "", None]
    twice = df.select(text.strip_newlines(text.strip_newlines("t")).alias("s")).collect()
    assert [r["s"] for r in twice] == [r["s"] for r in out]


def test_iso_timestamp_round_trip(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2024, 4, 1, 8, 15, 2, tzinfo=utc), dt.datetime(2024, 4, 1, 8, 15, 2, 1, tzinfo=utc),
              dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    out = df.select("ts", timefmt.iso_timestamp("ts").alias("iso")).withColumn(
        "back", timefmt.parse_utc("iso")).collect()
    assert [r["iso"] for r in out] == ["2024-04-01T08:15:02", "2024-04-01T08:15:02.000001",
                                       "1969-12-31T23:59:59.999999"]
    assert all(r["back"] == r["ts"] for r in out)


def test_geocode_text_and_distance(spark):
    df = spark.createDataFrame([(37.773972, -122.431297), (-1.5, 0.25)], "lat double, lon double")
    out = df.select(geo.format_geocode(F.col("lat"), F.col("lon"), 85.0).alias("g"),
                    geo.haversine_km(F.lit(37.773972), F.lit(-122.431297), F.col("lat"), F.col("lon")).alias("d"))
    rows = out.collect()
    assert rows[0]["g"] == "37.773972,-122.431297,85km"
    assert rows[1]["g"] == "-1.500000,0.250000,85km"
    assert rows[0]["d"] == 0.0
