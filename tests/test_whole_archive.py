"""Jobs over whole archive records: all fields, erasing an account, and repeated keys; against the json module."""

from __future__ import annotations

import datetime
import json

import pytest

from farelens.plans import jobs
from farelens.sources import all_fields, archive
from farelens.sources.tables import read_table

END = "\\$0$"


def plain_pieces(body):
    """(text with its terminator, record or None if corrupt) of a body, in order."""
    pieces, start = body.split(END), 0
    while start < len(pieces) - (pieces[-1] == ""):
        stop, record = start + 1, None
        for end in range(start + 1, len(pieces) + 1):
            try:
                found = json.loads(END.join(pieces[start:end]))
            except json.JSONDecodeError:
                continue
            if isinstance(found, dict):
                stop, record = end, found
                break
        yield END.join(pieces[start:stop]) + (END if stop < len(pieces) else ""), record
        start = stop


def plain_erase(body, account):
    def erased(text, record):
        return account in text if record is None else (record.get("user") or {}).get("screen_name") == account

    kept = [text for text, record in plain_pieces(body) if not erased(text, record)]
    return "".join(kept) if kept or not body else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_erased_archive(spark, request, which):
    chunks = read_table(spark, request.getfixturevalue(which), "archive_records")
    rows = chunks.collect()
    names = [r["user"]["screen_name"] for row in rows for _, r in plain_pieces(row["body"] or "") if r and (r.get("user") or {}).get("screen_name")]
    account = max(names, key=names.count)
    want = [(r["path"], r["byte_offset"], plain_erase(r["body"], account)) for r in rows if r["body"] is not None]
    left = archive.erase_account(chunks, account)
    assert sorted(tuple(r) for r in left.where("body is not null").select("path", "byte_offset", "body").collect()) == sorted(
        w for w in want if w[2] is not None)
    assert left.columns == chunks.columns


def test_erase_keeps_other_text(spark):
    # Made-up records: a cut-off one, one that only mentions the account, and one without a terminator.
    mine, other, cut = '{"user":{"screen_name":"a_b"}}', '{"text":"a_b  ","user":{"screen_name":"A_B"}}', '{"user":{"screen_name":"a_b"'
    bodies = [mine + END + other + END + cut, other + END + "junk" + END, mine + END + mine, cut + END + other]
    chunks = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "path int, body string")
    got = {r["path"]: r["body"] for r in archive.erase_account(chunks, "a_b").collect()}
    assert got == {0: other + END, 1: bodies[1], 3: other}


def test_last_value_of_a_repeated_key_counts(spark):
    chunks = spark.createDataFrame([('{"id":1,"id":2}' + END + '{"id":3' + END,)], "body string")
    assert [(r["corrupt"], r["rec"] and json.loads(str(r["rec"]))) for r in archive.split_records(chunks).collect()] == [(False, {"id": 2}), (True, None)]


def test_every_field_is_found(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    # Made-up records with fields that differ by case, hold mixed values or look like types.
    records = [('{"id": 1, "a/b": {"x": 1.0, "X": null}, "e": [], "OBJECT<": {}, "m": 1, "n": null}', day(3)),
               ('{"id": 2, "a/b": {"x": 5, "w.w": [[1]]}, "e": [{"in": 1}], "m": "t", "big": 99999999999999999999}', day(2)),
               ('{"id": 3, "ID": true, "a/b": null, "f": [1, 2.5], "g": [1, "t"]}', day(1)), ("no record", day(4))]
    chunks = spark.createDataFrame([(f"p{i}", 0, *r) for i, r in enumerate(records)], "path string, byte_offset long, body string, delivered_at timestamp")
    parsed = archive.split_records(chunks)
    fields = all_fields.infer_fields(parsed)
    table = all_fields.typed_records(parsed, fields)
    got = {r[0]: tuple(r)[1:] for r in all_fields.field_report(table, fields).collect()}
    assert got == {
        "/id": ("BIGINT", None, 3, day(1), day(3)), "/ID": ("BOOLEAN", None, 1, day(1), day(1)),
        "/a~1b": ("STRUCT", None, 2, day(2), day(3)), "/a~1b/x": ("DOUBLE", None, 2, day(2), day(3)),
        "/a~1b/X": ("STRING", None, 0, None, None), "/a~1b/w.w": ("ARRAY", "ARRAY", 1, day(2), day(2)),
        "/e": ("ARRAY", "STRUCT", 2, day(2), day(3)), "/OBJECT<": ("STRUCT", None, 1, day(3), day(3)),
        "/m": ("STRING", None, 2, day(2), day(3)), "/n": ("STRING", None, 0, None, None),
        "/big": ("DOUBLE", None, 1, day(2), day(2)), "/f": ("ARRAY", "DOUBLE", 1, day(1), day(1)), "/g": ("ARRAY", "STRING", 1, day(1), day(1))}


def test_stored_fields_count_every_record(spark, small):
    rows = {r["field"]: r for r in jobs.load_archive_with_all_fields(spark, small).collect()}
    records = [r for row in read_table(spark, small, "archive_records").collect() for _, r in plain_pieces(row["body"]) if r is not None]
    for name in {k for r in records for k in r}:
        assert rows["/" + name]["filled"] == sum(r.get(name) is not None for r in records)


def test_an_archive_without_records_has_no_fields(spark):
    chunks = spark.createDataFrame([], "path string, byte_offset long, body string, delivered_at timestamp")
    assert all_fields.infer_fields(archive.split_records(chunks)).fields == []
