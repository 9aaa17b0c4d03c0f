"""The stored history, the resumable ingest and appends to named columns, against plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farelens.plans import history, ingest, jobs
from farelens.sources import keyed, stored
from farelens.sources.tables import read_table


def plain_records(chunks):
    """(record, order of the copy) of every whole JSON object in the chunks, read with the json module."""
    for row in chunks.collect():
        pieces, start, number = row["body"].split("\\$0$"), 0, 0
        if pieces[-1] == "":
            pieces.pop()
        while start < len(pieces):
            for end in range(start + 1, len(pieces) + 1):
                try:
                    record = json.loads("\\$0$".join(pieces[start:end]))
                except json.JSONDecodeError:
                    continue
                if isinstance(record, dict):
                    yield record, (row["delivered_at"], row["path"], row["byte_offset"], number)
                    start = end - 1
                    break
            start, number = start + 1, number + 1


def plain_fares(record):
    number = lambda x: x is None or isinstance(x, (int, float)) and not isinstance(x, bool)
    return {k: tuple(v) for k, v in record.items() if isinstance(v, list) and len(v) == 2 and all(map(number, v))}


def as_dict(row):
    return (row["screen_name"], row["text"], row["latitude"], row["longitude"],
            {k: tuple(v) for k, v in row["fares"].items()})


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_holds_the_last_copy_of_every_post(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    chunks = read_table(spark, folder, "archive_records")
    want, order = {}, {}
    for record, copy in plain_records(chunks):
        if record.get("id") and (record["id"] not in order or copy >= order[record["id"]]):
            point = ((record.get("geo") or {}).get("coordinates") or []) + [None, None]
            order[record["id"]] = copy
            want[record["id"]] = ((record.get("user") or {}).get("screen_name"), record.get("text"), *point[:2],
                                  plain_fares(record))
    new = {r["id"]: as_dict(r) for r in jobs.ingest_posts_with_quotes(spark, folder).collect()}
    assert {r["id"]: as_dict(r) for r in jobs.build_fare_history(spark, folder).collect()} == want | new

    # January first, then all deliveries, then all once more.
    target = str(tmp_path / "history")
    for part in (chunks.where(F.col("path").startswith("2024/01")), chunks, chunks):
        history.merge_history(spark, history.archived_posts(part), target)
    assert {r["id"]: as_dict(r) for r in history.read_history(spark, target).collect()} == want


def test_the_first_merge_writes_its_rows_once(spark, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(keyed, "materialize", lambda df: copies.append(df) or df.localCheckpoint())
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (None, 1)], "id long, moment int")
    keyed.merge_keyed(spark, rows, str(tmp_path / "first"), "id", ["moment"])
    assert not copies
    keyed.merge_keyed(spark, rows.where("id = 2").withColumn("moment", F.lit(3)), str(tmp_path / "first"), "id", ["moment"])
    assert copies and sorted(map(tuple, spark.read.parquet(str(tmp_path / "first")).select("id", "moment").collect())) == [(1, 2), (2, 3)]


def test_a_merge_leaves_other_days_untouched(spark, tmp_path):
    from farelens.sources.keyed import IDS_PER_RANGE, merge_keyed

    target, rows = tmp_path / "table", lambda *r: spark.createDataFrame(list(r), "id long, v int, note string")
    merge_keyed(spark, rows((1, 1, "a"), (IDS_PER_RANGE + 1, 1, "b")), str(target), "id", ["v"])
    before = sorted(target.glob("id_range=0/*.parquet"))
    merge_keyed(spark, rows((IDS_PER_RANGE + 1, 1, "c"), (IDS_PER_RANGE + 2, 1, "d")), str(target), "id", ["v"])
    assert before == sorted(target.glob("id_range=0/*.parquet"))
    assert {tuple(r) for r in spark.read.parquet(str(target)).select("id", "note").collect()} == {
        (1, "a"), (IDS_PER_RANGE + 1, "c"), (IDS_PER_RANGE + 2, "d")}


def test_ingest_resumes_from_its_cursor(spark, small, tmp_path):
    pages, quotes = read_table(spark, small, "search_pages"), read_table(spark, small, "quote_responses")
    middle = pages.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = pages.where(F.unix_micros("fetched_at") < middle)
    store = str(tmp_path)
    ids = lambda table: {r["id"] for r in table.select("id").collect()}
    first = ids(ingest.enriched_posts(early, quotes))
    past = {i for i in ids(ingest.enriched_posts(pages, quotes)) if i > max(first)}
    assert [ingest.resume_ingest(spark, p, quotes, store) for p in (early, pages, pages)] == [1, 2, 3]
    got = ingest.read_runs(spark, store)
    assert sorted((r["run"], r["id"]) for r in got.select("run", "id").collect()) == sorted(
        [(1, i) for i in first] + [(2, i) for i in past])


def test_a_run_without_posts_keeps_the_cursor(spark, small, tmp_path):
    pages, quotes = read_table(spark, small, "search_pages"), read_table(spark, small, "quote_responses")
    ingest.resume_ingest(spark, pages.limit(0), quotes, str(tmp_path))
    assert [r["cursor"] for r in spark.read.parquet(f"{tmp_path}/cursors").collect()] == [-1]
    assert ingest.read_runs(spark, str(tmp_path)).count() == 0


def test_columns_are_appended_by_name(spark, tmp_path):
    store = str(tmp_path)
    stored.append_table(spark.createDataFrame([(1, "a", 0.5, 3)], "id long, text string, latitude double, cluster int"),
                        store, "observations", "old")
    columns = ["run_id", "id", "text", "latitude", "cluster"]
    read = lambda: sorted(tuple(r) for r in stored.scan_table(spark, store, "observations", columns).collect())
    for wrong in ("id long, run_id string, colour string", "text int, run_id string, id long", "id long, text string, latitude double"):
        with pytest.raises(ValueError):
            stored.append_named_columns(spark.createDataFrame([], wrong), store, "observations")
    assert read() == [("old", 1, "a", 0.5, 3)]
    stored.append_named_columns(spark.createDataFrame([("b", 2, "007")], "text string, id int, run_id string"), store, "observations")
    assert read() == [("007", 2, "b", None, None), ("old", 1, "a", 0.5, 3)]


def test_new_posts_join_the_stored_observations(spark, small):
    rows = jobs.append_named_columns(spark, small)
    old = [tuple(r) for r in rows.where("run_id = 'run1'").collect()]
    assert sorted(map(repr, old)) == sorted(repr(tuple(r)) for r in jobs.append_table(spark, small).collect())
    new = {r["id"]: r for r in rows.where("run_id = 'new'").collect()}
    posts = jobs.ingest_posts_with_quotes(spark, small).collect()
    assert len(posts) == len(new) == rows.where("run_id = 'new'").count()
    for post in posts:
        row = new[post["id"]]
        assert row["cluster"] is None and row["text"] == post["text"].replace("\n", "")
        assert row["X"] == (list(post["fares"]["X"]) if "X" in post["fares"] else None)


def test_study_of_new_posts(spark, small):
    """Fares per area and product add up to those of the complete new posts."""
    from farelens.constants import PRODUCTS

    complete = [r for r in jobs.ingest_posts_with_quotes(spark, small).collect() if set(PRODUCTS) <= set(r["fares"])]
    report = jobs.run_study_on_new_posts(spark, small).collect()
    assert len({(r["cluster"], r["product"]) for r in report}) == len(report)
    for product in PRODUCTS:
        highs = [r["fares"][product]["high"] for r in complete if r["fares"][product]["high"] is not None]
        rows = [r for r in report if r["product"] == product]
        assert sum(r["n"] for r in rows) == len(highs)
        assert max(r["max_high"] for r in rows if r["n"]) == max(highs)
        assert sum(r["n"] * r["avg_high"] for r in rows if r["n"]) == pytest.approx(sum(highs))
