"""Streaming jobs agree with their batch forms and resume from a checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from farelens.functions.timefmt import iso_timestamp
from farelens.plans import ingest as ING
from farelens.plans import jobs, stream_jobs
from farelens.sources.tables import read_table
from farelens.streaming import streams as S


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_stream_ingest_equals_batch_ingest(spark, small):
    batch = jobs.ingest_posts_with_quotes(spark, small)
    stream = stream_jobs.stream_enrich_archive(spark, small)
    assert _ids(stream) == _ids(batch)
    cols = ["id", "ts", "screen_name", "text", "latitude", "longitude"]
    assert sorted(stream.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_stream_dedupe_keeps_each_id_once(spark, small):
    out = stream_jobs.dedupe_stream_posts(spark, small)
    ids = _ids(out)
    assert len(ids) == len(set(ids))
    flat = jobs.flatten_pages(spark, small).where(F.col("id").isNotNull())
    assert set(ids) == {r["id"] for r in flat.select("id").distinct().collect()}


def test_late_pages_and_tables_stored_as_folders_change_nothing(spark, small, tmp_path):
    """Pages land out of fetch order, a few files per batch; the result is that of one batch job."""
    pages = read_table(spark, small, "search_pages")
    folder = str(tmp_path / "tables")
    pages.repartitionByRange(40, F.desc("fetched_at")).write.parquet(f"{folder}/search_pages.parquet")
    for name in ("quote_responses", "archive_records"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    cols = ["id", "ts", "screen_name", "text", "latitude", "longitude"]
    want = sorted(jobs.ingest_posts_with_quotes(spark, small).select(*cols).collect())
    assert sorted(stream_jobs.stream_enrich_archive(spark, folder).select(*cols).collect()) == want
    assert sorted(stream_jobs.stream_price_monitor(spark, folder).drop("avg_high").collect()) == sorted(
        stream_jobs.stream_price_monitor(spark, small).drop("avg_high").collect())
    assert stream_jobs.stream_posts(spark, folder).count() == stream_jobs.stream_posts(spark, small).count()


def test_restart_adds_only_new_records(spark, small):
    pages = read_table(spark, small, "search_pages")
    work = tempfile.mkdtemp(prefix="farelens-restart-")
    landing = os.path.join(work, "landing")
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    pages.where(F.col("fetched_at") < F.lit(cut)).write.parquet(f"{landing}/first")
    stream_jobs.enrich_archive_run(spark, f"{landing}/*", small, work)
    first = S.read_ingest_rows(spark, f"{work}/out").count()
    pages.where(F.col("fetched_at") >= F.lit(cut)).write.parquet(f"{landing}/second")
    stream_jobs.enrich_archive_run(spark, f"{landing}/*", small, work)
    after = S.read_ingest_rows(spark, f"{work}/out")
    ids = _ids(after)
    assert len(ids) == len(set(ids)) and len(ids) > first > 0
    batch = ING.ingest_table(ING.enriched_posts(pages, read_table(spark, small, "quote_responses")))
    assert ids == _ids(batch)


def test_price_monitor_equals_batch(spark, small):
    from farelens.operators import kmeans
    from farelens.operators.observations import observations

    got = {(r["window_start"], r["cluster"], r["product"]): r
           for r in stream_jobs.stream_price_monitor(spark, small).collect()}
    fit = kmeans.fit_lloyd(observations(read_table(spark, small, "archive_records")))
    rows = ING.ingest_table(ING.enriched_posts(read_table(spark, small, "search_pages"),
                                               read_table(spark, small, "quote_responses")))
    want = S.fare_rows(rows, fit.centres_deg).groupBy("window_start", "cluster", "product").agg(
        F.count("high").alias("n"), F.min("high").alias("min_high"), F.avg("high").alias("avg_high"),
        F.max("high").alias("max_high")).collect()
    assert len(got) == len(want) > 0
    for w in want:
        g = got[(w["window_start"], w["cluster"], w["product"])]
        assert g["n"] == w["n"] and g["min_high"] == w["min_high"] and g["max_high"] == w["max_high"]
        assert (g["avg_high"] is None) == (w["avg_high"] is None)
        if w["avg_high"] is not None:
            assert abs(g["avg_high"] - w["avg_high"]) < 1e-9


def test_stream_labels_equal_batch_assignment(spark, small):
    got = sorted(stream_jobs.stream_label_archive(spark, small).collect())
    want = sorted(jobs.kmeans_assign(spark, small).collect())
    assert got == want


def test_late_earlier_copies_replace_what_was_counted(spark, small, tmp_path):
    """Pages land latest first, one file per batch: fares of later copies are taken back out."""
    pages = read_table(spark, small, "search_pages")
    quotes = read_table(spark, small, "quote_responses")
    repeated = pages.where("size(statuses) > 0").orderBy("page_id").limit(6)
    for turn, hours in enumerate((48, 24, 0)):
        moved = repeated.withColumn("fetched_at", F.col("fetched_at") + F.make_interval(hours=F.lit(hours)))
        moved.withColumn("page_id", F.col("page_id") + hours).coalesce(1).write.parquet(f"{tmp_path}/landing/{turn}")
        stream_jobs.enrich_archive_run(spark, f"{tmp_path}/landing/*", small, str(tmp_path))
        rows = S.read_stream(spark, f"{tmp_path}/out/rows", spark.read.parquet(f"{tmp_path}/out/rows").schema)
        S.run_available(S.start_price_monitor(spark, rows, [(37.7, -122.4), (37.8, -122.3)], f"{tmp_path}/monitor", f"{tmp_path}/ck-monitor"))
    want = ING.ingest_table(ING.enriched_posts(repeated, quotes))
    assert spark.read.parquet(f"{tmp_path}/out/rows").count() == 3 * want.count() > 0
    assert sorted(S.read_ingest_rows(spark, f"{tmp_path}/out").select("id", "ts").collect()) == sorted(want.select("id", "ts").collect())
    framed = S.read_framed_posts(spark, f"{tmp_path}/out").select("id", F.get_json_object("record", "$.timestamp").alias("t"))
    assert sorted(framed.collect()) == sorted(want.select("id", iso_timestamp("ts").alias("t")).collect())
    fares = S.fare_rows(want, [(37.7, -122.4), (37.8, -122.3)]).groupBy(*S.FARE_GROUP).agg(
        F.count("high"), F.min("high"), F.avg("high"), F.max("high"))
    assert sorted(map(str, S.read_price_monitor(spark, f"{tmp_path}/monitor").toPandas().round(9).values.tolist())) == sorted(
        map(str, fares.toPandas().round(9).values.tolist()))


def test_known_posts_add_no_rows(spark, small, tmp_path):
    """A page that lands again brings no new copy, so its batch writes nothing."""
    pages = read_table(spark, small, "search_pages").limit(20)
    counts = []
    for turn in range(2):
        pages.coalesce(1).write.parquet(f"{tmp_path}/landing/{turn}")
        stream_jobs.enrich_archive_run(spark, f"{tmp_path}/landing/*", small, str(tmp_path))
        counts.append(spark.read.parquet(f"{tmp_path}/out/rows").count())
    assert counts[0] == counts[1] > 0


def test_batch_folders_get_few_files(spark, tmp_path):
    """Stateful streams run without adaptive execution; their folders must not get a file from every task."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(0, 800, 1, 16).selectExpr("string(id) AS value", "id % 20 AS hour")
        S.write_batch_partition(rows, f"{tmp_path}/out", 0, "text", ("hour",))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(list(tmp_path.glob("out/*/*/part-*"))) <= 20 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.text(f"{tmp_path}/out").count() == 800


def test_small_files_share_a_batch_and_small_batches_change_nothing(spark, small, tmp_path, monkeypatch):
    read_table(spark, small, "search_pages").repartitionByRange(20, F.desc("fetched_at")).write.parquet(f"{tmp_path}/landing")
    found = []
    for name in ("one", "many"):
        stream_jobs.enrich_archive_run(spark, f"{tmp_path}/landing", small, f"{tmp_path}/{name}")
        found.append(sorted(map(str, S.read_ingest_rows(spark, f"{tmp_path}/{name}/out").collect())))
        monkeypatch.setattr(S, "BYTES_PER_BATCH", 1)
    assert found[0] == found[1]
    assert len(list(tmp_path.glob("one/out/rows/batch=*"))) == 1 < len(list(tmp_path.glob("many/out/rows/batch=*")))
