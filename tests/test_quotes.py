"""Quote responses: which one counts and how its price list folds.

The response bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from farelens.operators import quotes as Q

T0 = dt.datetime(2024, 4, 1, 8, 0, tzinfo=dt.timezone.utc)


def _entry(name, low, high):
    return {"display_name": name, "low_estimate": low, "high_estimate": high}


def _responses(spark, rows):
    full = [(rid, pid, T0 + dt.timedelta(minutes=m), 37.7, -122.4, 37.7, -122.4, 2, st, body)
            for rid, pid, m, st, body in rows]
    return spark.createDataFrame(full, "request_id bigint, post_id bigint, requested_at timestamp, "
                                       "start_latitude double, start_longitude double, end_latitude double, "
                                       "end_longitude double, seat_count int, status int, body string")


def test_latest_usable_response_wins(spark):
    good = json.dumps({"prices": [_entry("X", 10, 12)]})
    later = json.dumps({"prices": [_entry("X", 20, 25), _entry("", 1, 1), _entry("X", 21, None),
                                   _entry("XL ", 30, 35), _entry("XL", 31, 36), {"display_name": None}]})
    rows = [
        (1, 100, 0, 200, good),
        (2, 100, 5, 200, later),
        (3, 100, 9, 429, json.dumps({"error": "rate limited"})),
        (4, 100, 10, 503, None),
        (5, 200, 0, 200, '{"prices": [{"display_name": "X"'),
        (6, 300, 0, 200, json.dumps({"prices": []})),
        (7, 300, 0, 200, json.dumps({"no_prices": 1})),
        (8, 400, 3, 200, json.dumps({"prices": [_entry("POOL", None, None)]})),
        (9, 400, 3, 200, json.dumps({"prices": [_entry("POOL", 5, 7)]})),
    ]
    df = _responses(spark, rows)
    latest = {r["post_id"]: r for r in Q.latest_quote_per_post(df).collect()}
    assert set(latest) == {100, 300, 400}
    assert latest[100]["request_id"] == 2 and latest[100]["n_responses"] == 4
    assert latest[100]["n_products"] == 3
    assert latest[300]["request_id"] == 6 and latest[300]["n_products"] == 0
    assert latest[400]["request_id"] == 9

    folded = {(r["post_id"], r["product"]): (r["low"], r["high"]) for r in Q.fold_quotes_long(df).collect()}
    assert folded == {
        (100, "X"): (21.0, None),
        (100, "XL "): (30.0, 35.0),
        (100, "XL"): (31.0, 36.0),
        (400, "POOL"): (5.0, 7.0),
    }


def test_decode_keeps_every_entry(spark):
    body = json.dumps({"prices": [_entry("X", 1, 2), _entry("X", 3, None), _entry("", 5, 6)]})
    df = _responses(spark, [(1, 1, 0, 200, body), (2, 2, 0, 429, body)])
    rows = sorted((r["pos"], r["display_name"], r["low_estimate"], r["high_estimate"])
                  for r in Q.decode_quotes(df).collect())
    assert rows == [(0, "X", 1.0, 2.0), (1, "X", 3.0, None), (2, "", 5.0, 6.0)]


def test_enrich_keeps_posts_without_quotes(spark):
    df = _responses(spark, [(1, 10, 0, 200, json.dumps({"prices": [_entry("X", 1, 2)]}))])
    posts = spark.createDataFrame([(10,), (11,)], "id bigint")
    out = {r["id"]: r["fares"] for r in Q.enrich_with_quotes(posts, Q.folded_quotes(df)).collect()}
    assert out[11] == {}
    assert out[10]["X"]["high"] == 2.0
    pivot = {r["id"]: r for r in Q.pivot_products(Q.enrich_with_quotes(posts, Q.folded_quotes(df))).collect()}
    assert pivot[10]["X"] == [1.0, 2.0] and pivot[10]["WAV"] is None and pivot[11]["X"] is None
