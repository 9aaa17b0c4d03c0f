"""Streaming jobs over the input folder: each starts a checkpointed stream
with an availableNow trigger, waits for it, and returns its sink's content.

The input tables are read as file streams (landed files up to a bounded size per
micro-batch), so the same code runs unchanged against a landing folder that keeps growing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import kmeans, nearest, reports
from farelens.session import new_work_dir
from farelens.sources.tables import read_table
from farelens.streaming import streams as S


def _table_path(folder: str, name: str) -> str:
    """Path of a table as a stream source, be it one file or a folder of files.

    A stream takes a single file only if the path is a pattern, so the last
    letter is written as one.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _page_stream(spark: SparkSession, landing: str) -> DataFrame:
    return S.read_stream(spark, landing, spark.read.parquet(landing).schema)


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post elements with an id, read from the page stream into a file sink."""
    work = new_work_dir(spark, "stream-posts")
    S.run_available(S.start_post_stream(_page_stream(spark, _table_path(folder, "search_pages")), f"{work}/out", f"{work}/ck"))
    return spark.read.parquet(f"{work}/out").select("page_id", "position", "fetched_at", "id")


def dedupe_stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post id once, from its earliest copy, over the page stream."""
    work = new_work_dir(spark, "stream-dedupe")
    S.run_available(S.start_dedupe_stream(spark, _page_stream(spark, _table_path(folder, "search_pages")), f"{work}/out", f"{work}/ck"))
    return S.read_keyed_rows(spark, f"{work}/out", "id", S.COPY_ORDER, latest=False).select(
        "id", "page_id", "position", "fetched_at")


def enrich_archive_run(spark: SparkSession, landing: str, quotes_folder: str, work: str) -> None:
    """Run (or resume) the streaming enrich-and-archive over landed page files."""
    responses = read_table(spark, quotes_folder, "quote_responses")
    q = S.start_enrich_archive(spark, _page_stream(spark, landing), responses, f"{work}/out", f"{work}/ck")
    S.run_available(q)


def stream_enrich_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's content after the streaming ingest."""
    work = new_work_dir(spark, "stream-ingest")
    enrich_archive_run(spark, _table_path(folder, "search_pages"), folder, work)
    return S.read_ingest_rows(spark, f"{work}/out")


def lookup_fares_stream_static(spark: SparkSession, folder: str) -> DataFrame:
    """The post stream joined once per accepted post to the static quotes."""
    work = new_work_dir(spark, "stream-lookup")
    enrich_archive_run(spark, _table_path(folder, "search_pages"), folder, work)
    rows = S.read_ingest_rows(spark, f"{work}/out")
    return rows.select("id", "fares", F.size("fares").cast("int").alias("n_products"))


def stream_price_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fares per area and product over the archived post stream."""
    work = new_work_dir(spark, "stream-monitor")
    fit = S.frozen_archive_fit(read_table(spark, folder, "archive_records"))
    enrich_archive_run(spark, _table_path(folder, "search_pages"), folder, work)
    rows_schema = spark.read.parquet(f"{work}/out/rows").schema
    rows_stream = S.read_stream(spark, f"{work}/out/rows", rows_schema)
    S.run_available(S.start_price_monitor(spark, rows_stream, fit.centres_deg, f"{work}/monitor", f"{work}/ck-monitor"))
    return S.read_price_monitor(spark, f"{work}/monitor")


def surge_map_run(spark: SparkSession, pages: str, responses: str, work: str) -> None:
    """Run (or resume) the post stream and the quote stream over their landed files."""
    both = [S.start_keyed_stream(
        spark, rows, key, order, latest, partial(lambda out, batch, batch_id: S.write_batch_partition(batch, out, batch_id), f"{work}/{name}"),
        f"{work}/ck-{name}") for name, rows, key, order, latest in (
            ("posts", S.located_posts(_page_stream(spark, pages)), "id", S.COPY_ORDER, False),
            ("quotes", S.quoted_entries(_page_stream(spark, responses)), "post_id", S.QUOTE_ORDER, True))]
    for query in both:
        S.run_available(query)


def read_surge_map(spark: SparkSession, work: str, centres: DataFrame, centres_deg: list[tuple[float, float]]) -> DataFrame:
    """The map over all posts and quotes that have arrived so far."""
    posts = kmeans.assign_degrees(S.read_keyed_rows(spark, f"{work}/posts", "id", S.COPY_ORDER, latest=False), centres_deg)
    quotes = S.read_keyed_rows(spark, f"{work}/quotes", "post_id", S.QUOTE_ORDER, latest=True)
    return reports.surge_map(posts.select("id", F.col("fetched_at").alias("ts"), "cluster"),
                             quotes.select("post_id", "entries"), centres)


def stream_surge_map(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when prices surge, from the post stream and the quote stream."""
    work = new_work_dir(spark, "stream-surge")
    fit = S.frozen_archive_fit(read_table(spark, folder, "archive_records"))
    surge_map_run(spark, _table_path(folder, "search_pages"), _table_path(folder, "quote_responses"), work)
    return read_surge_map(spark, work, nearest.centroid_map(spark, fit, read_table(spark, folder, "gazetteer")), fit.centres_deg)


def stream_label_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive chunks labelled with frozen centres as they land."""
    work = new_work_dir(spark, "stream-label")
    chunks = read_table(spark, folder, "archive_records")
    fit = S.frozen_archive_fit(chunks)
    stream = S.read_stream(spark, _table_path(folder, "archive_records"), chunks.schema)
    S.run_available(S.start_label_archive(spark, stream, fit, f"{work}/out", f"{work}/ck"))
    return spark.read.parquet(f"{work}/out/labelled").select("path", "byte_offset", "record_no", "id", "cluster")
