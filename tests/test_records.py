"""Merged post-and-fare records: JSON encoding and the framed archive files."""

from __future__ import annotations

import datetime as dt
import json

from farelens.constants import RECORD_TERMINATOR
from farelens.plans import ingest as ING
from farelens.plans import jobs
from farelens.sources.tables import read_table


def _enriched_rows(spark, small):
    rows = ING.ingest_table(ING.enriched_posts(read_table(spark, small, "search_pages"),
                                               read_table(spark, small, "quote_responses")))
    return {r["id"]: r for r in rows.collect()}


def _iso(ts: dt.datetime) -> str:
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def test_encode_json_holds_post_fields_time_and_fares(spark, small):
    posts = _enriched_rows(spark, small)
    encoded = {r["id"]: json.loads(r["json"]) for r in jobs.encode_json(spark, small).collect()}
    assert set(encoded) == set(posts)
    post_keys = {"id", "created_at", "text", "user", "geo", "lang"}
    for pid, obj in encoded.items():
        p = posts[pid]
        fares = p["fares"] or {}
        assert post_keys - set(fares) <= set(obj)
        assert obj["timestamp"] == _iso(p["ts"])
        for name, v in fares.items():
            assert obj[name] == [v["low"], v["high"]]
        if "text" not in fares:
            assert obj["text"] == p["text"]
        assert "lang" in obj


def test_framed_files_split_back_to_the_records(spark, small):
    encoded = {r["id"]: json.loads(r["json"]) for r in jobs.encode_json(spark, small).collect()}
    back = jobs.write_framed_json(spark, small).collect()
    assert sorted(r["id"] for r in back) == sorted(encoded)
    for r in back:
        assert RECORD_TERMINATOR not in r["record"]
        obj = json.loads(r["record"])
        assert obj == encoded[r["id"]]
        ts = dt.datetime.fromisoformat(obj["timestamp"])
        assert (str(r["dt"]), r["hour"]) == (ts.date().isoformat(), ts.hour)
