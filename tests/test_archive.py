"""Splitting framed archive chunks into records.

The chunks here are made up for the test: a record whose text holds the
terminator, a cut-off record, an HTML error page and a trailing piece.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farelens.constants import PRODUCTS, RECORD_TERMINATOR as T
from farelens.operators.observations import observations
from farelens.sources import archive as A

WHEN = dt.datetime(2024, 3, 16, 22, 5, tzinfo=dt.timezone.utc)


def _rec(i, text="hi", **extra):
    base = {"id": i, "text": text, "timestamp": "2024-03-16T22:00:01.000001",
            "geo": {"type": "Point", "coordinates": [37.7, -122.4]}}
    base.update(extra)
    return json.dumps(base)


def _chunks(spark, bodies):
    rows = [(f"2024/03/16/22/f{n}", n * 100, WHEN, b) for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, byte_offset bigint, delivered_at timestamp, body string")


def test_split_repairs_terminator_inside_text(spark):
    body = _rec(1) + T + _rec(2, text=f"odd {T} text") + T + _rec(3) + T
    out = A.scan_archive(_chunks(spark, [body])).orderBy("record_no").collect()
    assert [(r["record_no"], r["id"], r["corrupt"]) for r in out] == [(0, 1, False), (1, 2, False), (2, 3, False)]
    raw = A.split_records(_chunks(spark, [body])).where("record_no = 1").first()["raw"]
    assert json.loads(raw)["text"] == f"odd {T} text"


def test_corrupt_pieces_are_flagged_and_scanning_resumes(spark):
    cut = _rec(5)[:20]
    body = cut + T + "<html>502 Bad Gateway</html>" + T + _rec(6) + T + "  trailing"
    out = A.scan_archive(_chunks(spark, [body])).orderBy("record_no").collect()
    assert [(r["id"], r["corrupt"]) for r in out] == [(None, True), (None, True), (6, False), (None, True)]
    bad = A.corrupt_records(_chunks(spark, [body])).orderBy("record_no").collect()
    assert [r["raw"] for r in bad] == [cut, "<html>502 Bad Gateway</html>", "  trailing"]


def test_a_chunk_without_text_holds_no_record(spark):
    chunks = _chunks(spark, ["", None, _rec(1) + T])
    assert [(r["byte_offset"], r["id"], r["corrupt"]) for r in A.scan_archive(chunks).collect()] == [(200, 1, False)]


def test_text_after_an_object_makes_a_record_corrupt(spark):
    good = [_rec(1), _rec(2, places=[{"a": 1}]), _rec(3, text="odd }] text"), " " + _rec(4) + "\n"]
    bad = [_rec(5) + after for after in ("}", "] x}", "\n] {}", ",0] x}", ', "v": {}', "," + _rec(6), "x")]
    out = A.scan_archive(_chunks(spark, [T.join(good + bad) + T, *[b + T for b in bad]])).where("not corrupt")
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]


def test_projection_keeps_pairs_and_drop_incomplete(spark):
    full = {p: [10, 12] for p in PRODUCTS}
    no_wav = {p: [10, 12] for p in PRODUCTS if p != "WAV"}
    pool_nulls = dict(full, POOL=[None, None], TAXI=[None, None])
    body = T.join([_rec(1, **full), _rec(2, **no_wav), _rec(3, **pool_nulls),
                   _rec(4, geo={"type": "Point", "coordinates": [37.7]}, **full),
                   _rec(5, text="", **full)]) + T
    proj = A.project_observations(A.split_records(_chunks(spark, [body])))
    rows = {r["id"]: r for r in proj.collect()}
    assert rows[1]["X"] == [10.0, 12.0]
    assert rows[2]["WAV"] is None
    assert rows[3]["POOL"] == [None, None]
    assert "TAXI" not in proj.columns
    kept = sorted(r["id"] for r in A.drop_incomplete(proj).collect())
    assert kept == [1, 3, 5]


def test_each_record_is_parsed_once_whatever_is_read_of_it(spark):
    chunks = _chunks(spark, [_rec(1) + T])
    for rows in (observations(chunks), A.scan_archive(chunks), A.erase_account(chunks, "a")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # One pass finds where the records end, one reads them.
        assert plan.count("parseJson(") == 2


def test_each_field_is_read_once_whatever_filters_need_it(spark):
    plan = observations(_chunks(spark, [_rec(1) + T]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(") == len(A.observation_fields())


def test_parsing_uses_all_cores_however_the_chunks_are_stored(spark, tmp_path):
    _chunks(spark, [_rec(n) + T for n in range(200)]).coalesce(1).write.parquet(f"{tmp_path}/chunks")
    rows = A.split_records(spark.read.parquet(f"{tmp_path}/chunks"))
    tasks = rows.groupBy(F.spark_partition_id()).count().count()
    assert tasks >= spark.sparkContext.defaultParallelism


def test_period_scan_reads_only_its_folders(spark, small):
    from farelens.plans import jobs

    period = jobs.scan_archive_period(spark, small)
    assert period.where(~F.col("path").startswith("2024/02/")).count() == 0
    whole = jobs.scan_json_archive(spark, small).where(F.col("path").startswith("2024/02/"))
    assert period.count() == whole.count()
