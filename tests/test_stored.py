"""Stored tables: append with run ids, audit, delimited export and read-back."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelens.plans import jobs
from farelens.plans import transform as TR
from farelens.sources import stored


def test_export_round_trip(spark, small):
    named = jobs.name_columns(spark, small)
    assert named.columns == TR.LABELLED_COLUMNS
    lines = jobs.export_delimited(spark, small)
    assert lines.where(F.col("line").contains("\n")).count() == 0
    assert named.count() == lines.count()


def test_export_makes_each_text_once(spark):
    rows = spark.range(2).select(F.array(F.col("id").cast("double")).alias("pair"))
    plan = stored.to_delimited_lines(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("to_json|StructsToJson", plan)) == 1


def test_audit_and_scan(spark, small):
    audit = {r["table_name"]: r for r in jobs.audit_write(spark, small).collect()}
    assert set(audit) == {"centroids", "observations"}
    assert audit["centroids"]["rows"] == 8
    assert all(r["status"] == "ok" for r in audit.values())
    scanned = jobs.scan_table(spark, small)
    assert scanned.count() == audit["observations"]["rows"]
    assert scanned.select("run_id").distinct().count() == 1


def test_upsert_holds_each_post_once(spark, small):
    table = jobs.upsert_observations(spark, small)
    n = table.count()
    assert n == table.select("id").distinct().count()
    assert table.where(F.col("id").isNull()).count() == 0


def test_duplicate_and_late_deliveries(spark, small):
    dups = jobs.duplicate_deliveries(spark, small)
    assert dups.where("copies < 2").count() == 0
    late = jobs.archive_late_records(spark, small)
    assert late.where("folder_hour <= record_hour OR lag_hours < 1").count() == 0


def test_readers_see_all_tables_of_a_run_or_none(spark, tmp_path):
    store, rows = str(tmp_path), lambda n: spark.range(n).toDF("v")
    seen = lambda: sorted(tuple(r) for r in stored.rows_per_run(spark, store, ("a", "b")).collect())
    assert seen() == []
    stored.store_run({"a": rows(2), "b": rows(5)}, store, "1")
    with pytest.raises(PySparkException, match="made to fail"):
        stored.store_run({"a": rows(3), "b": rows(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("v"))}, store, "2")
    assert seen() == [("1", "a", 2), ("1", "b", 5)]
    assert stored.scan_table(spark, store, "a", run_id="2").count() == 0
    assert [r["status"] for r in stored.read_audit(spark, store, "2").orderBy("table_name").collect()] == ["ok", "failed"]
    stored.store_run({"a": rows(4), "b": rows(6)}, store, "2")
    assert stored.scan_table(spark, store, "a").groupBy("run_id").count().orderBy("run_id").collect() == [("1", 2), ("2", 4)]
    assert stored.store_run({}, store, "3") == []


def test_views_can_be_replaced(spark, tmp_path):
    for n in (2, 3):
        stored.store_run({"centroids": spark.range(n), "observations": spark.range(10 * n)}, str(tmp_path), f"run{n}")
        total = 2 if n == 2 else 5
        for _ in range(2):
            views = {r["view_name"]: r["rows"] for r in stored.replace_views(spark, str(tmp_path)).collect()}
            assert views == {"centroids": total, "observations": 10 * total}
    assert spark.table("observations").columns == ["id", "run_id"]
