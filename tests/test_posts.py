"""Searched posts: acceptance, de-duplication, rejection counts and cursor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelens.operators import posts as P
from farelens.plans import jobs

UTC = dt.timezone.utc
SCHEMA = ("page_id bigint, fetched_at timestamp, geocode string, since_id bigint, statuses array<struct<"
          "id: bigint, created_at: string, text: string, user: struct<id: bigint, screen_name: string>, "
          "geo: struct<type: string, coordinates: array<double>>, lang: string>>")


def _post(i, text="hello", name="ann", coords=(37.77, -122.43), geo=True):
    g = {"type": "Point", "coordinates": list(coords) if coords is not None else None} if geo else None
    user = {"id": 7, "screen_name": name} if name is not ... else None
    return {"id": i, "created_at": "Mon Apr 01 08:15:02 +0000 2024", "text": text, "user": user,
            "geo": g, "lang": "en"}


def _pages(spark):
    # Made-up search pages; page 2 arrives first but was fetched later.
    t1 = dt.datetime(2024, 4, 1, 8, 0, tzinfo=UTC)
    t2 = dt.datetime(2024, 4, 1, 9, 0, tzinfo=UTC)
    p1 = [_post(5), _post(4, text=" "), _post(3, geo=False), _post(0), _post(2, name=""),
          _post(1, coords=()), _post(6, coords=(37.0,)), _post(8, coords=(0.0, 0.0)),
          _post(9, text=None), _post(10, name=...)]
    p2 = [_post(5, text="copy"), _post(11)]
    rows = [(2, t2, "g", -1, p2), (1, t1, "g", -1, p1), (3, t1, "g", 11, [])]
    return spark.createDataFrame(rows, SCHEMA)


def test_accepted_posts_use_the_earliest_copy(spark):
    acc = P.accepted_table(P.accepted_posts(_pages(spark))).collect()
    got = {r["id"]: r for r in acc}
    assert sorted(got) == [4, 5, 11]
    assert got[5]["text"] == "hello" and got[4]["text"] == " "


def test_rejection_counts_sum_to_elements(spark):
    counts = {r["reason"]: r["posts"] for r in P.rejection_counts(_pages(spark)).collect()}
    assert counts == {"accepted": 3, "repeat": 1, "no_geo": 1, "bad_id": 1, "no_screen_name": 1,
                      "no_coordinates": 1, "bad_point": 1, "outside_radius": 1, "no_text": 1, "no_user": 1}


def test_cursor_and_page_since_id(spark):
    pages = _pages(spark)
    assert P.advance_cursor(P.accepted_posts(pages), -1).first()["cursor"] == 11
    empty = pages.where(F.lit(False))
    assert P.advance_cursor(P.accepted_posts(empty), 42).first()["cursor"] == 42
    ids = [r["id"] for r in P.page_since_id(pages, cursor=4, n=3).collect()]
    assert ids == [5, 6, 8]


def test_rejections_agree_with_ingest(spark, small):
    counts = {r["reason"]: r["posts"] for r in jobs.post_rejection_counts(spark, small).collect()}
    flat = jobs.flatten_pages(spark, small).count()
    assert sum(counts.values()) == flat
    assert counts["accepted"] == jobs.stamp_ingest_time(spark, small).count()
