"""Records and quotes must be whole JSON objects; exports and run ids come back unchanged."""

from pyspark.sql import functions as F

from farelens.operators import quotes as Q
from farelens.plans import jobs, transform
from farelens.sources import archive, stored
from farelens.sources.tables import read_table


def test_text_after_an_object_spoils_only_its_own_record(spark):
    # Deliberately damaged bodies, made up for the test.
    end = r"\$0$"
    bodies = [f'{{"id":1}} oops{end}{{"id":2}}{end}', f'{{"id":3}}}}{end}{{"id":4,"text":"a\\{end}b"}}{end}',
              f'{{"id":5}},{{"id":6}}{end}', f'{{"id":7}}] , [{{}}{end}', f'{{"id":8,"id":9}}{end}', f' {{"id":10}} \n{end}']
    chunks = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    rows = archive.split_records(chunks).withColumn("id", archive.field("$.id", "bigint")).orderBy("n", "record_no").collect()
    assert [(r["n"], r["corrupt"], r["id"]) for r in rows] == [
        (0, True, None), (0, False, 2), (1, True, None), (1, False, 4), (2, True, None), (3, True, None), (4, False, 9), (5, False, 10)]


def test_quote_bodies_must_be_whole(spark):
    bodies = ['{"prices":[]}', '{"prices":[]} trailing}', '{"prices":[]', '[{"prices":[]}]', None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "request_id long, status int, body string")
    usable = Q.with_prices(rows).where("prices is not null").select("request_id").collect()
    assert [r[0] for r in usable] == [0]


def test_exported_rows_come_back_value_by_value(spark, small):
    got = jobs.name_columns(spark, small)
    want = transform.labelled_table(transform.cluster_archive(read_table(spark, small, "archive_records")))
    assert want.where(F.col("text").contains("\r")).count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_run_ids_stay_text(spark, tmp_path):
    frame = spark.createDataFrame([(1,)], "a int")
    for run in ("007", "8"):
        frame.withColumn("run_id", F.lit(run)).write.mode("append").partitionBy("run_id").parquet(stored.table_path(str(tmp_path), "t"))
    assert [r["run_id"] for r in stored.scan_table(spark, str(tmp_path), "t", run_id="007").collect()] == ["007"]
    assert stored.scan_table(spark, str(tmp_path), "t").count() == 2


def test_quote_reports_keep_their_laws(spark, small):
    coverage = jobs.trip_quote_coverage(spark, small).collect()
    assert sum(r["posts"] for r in coverage) == jobs.ingest_posts_with_quotes(spark, small).count()
    assert all(r["quoted"] <= r["posts"] and (r["requests"] or not r["quoted"]) for r in coverage)
    for r in jobs.quoted_surge_by_cluster(spark, small).collect():
        assert r["surged"] <= r["n"] and (r["n"] == 0) == (r["avg_multiplier"] is None)


def test_surge_multipliers_are_taken_as_sent(spark, small):
    from farelens.operators import reports

    body = ('{"prices":[{"display_name":"X","surge_multiplier":1.0},{"display_name":"X","surge_multiplier":2.5},'
            '{"display_name":"POOL","surge_multiplier":"3"},{"display_name":"TAXI","surge_multiplier":9},{"display_name":"XL","surge_multiplier":2}]}')
    rows = spark.createDataFrame([(1, body, 0.0, 0.0), (2, body, 9.0, 9.0), (3, body, None, 1.0)],
                                 "post_id long, body string, start_latitude double, start_longitude double")
    got = sorted(tuple(r) for r in reports.quoted_surge(reports.quoted_prices(rows, [(0.0, 0.0), (8.0, 8.0)])).fillna(-1).collect())
    assert got == sorted((c, *x) for c in (0, 1) for x in [("POOL", 0, 0, -1.0, -1.0), ("X", 1, 1, 2.5, 2.5), ("XL", 1, 1, 2.0, 2.0)])
