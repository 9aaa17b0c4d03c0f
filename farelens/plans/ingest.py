"""Batch ingest: searched posts -> validated, stamped, enriched, archived."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.constants import SEARCH_CENTRE, SEARCH_RADIUS_KM
from farelens.operators import posts as P
from farelens.operators import quotes as Q
from farelens.operators import records as R
from farelens.session import materialize
from farelens.sources.framed_json import write_framed_json
from farelens.sources.keyed import read_if_stored

INGEST_COLUMNS = ["id", "ts", "screen_name", "text", "latitude", "longitude", "fares"]


def enriched_posts(pages: DataFrame, responses: DataFrame, centre=SEARCH_CENTRE,
                   radius_km: float = SEARCH_RADIUS_KM, after: int | None = None) -> DataFrame:
    """Accepted posts (one per id, past `after` if given) with ts, their element struct and folded fares."""
    accepted = P.accepted_posts(pages, centre, radius_km).withColumn("ts", F.col("fetched_at"))
    if after is not None:
        accepted = accepted.where(F.col("id") > after)
    return Q.enrich_with_quotes(accepted, Q.folded_quotes(responses))


def ingest_table(enriched: DataFrame, more: list[str] = []) -> DataFrame:
    """The ingest result: id, ts, screen_name, text, latitude, longitude, fares, and more columns if named."""
    coords = F.col("post.geo.coordinates")
    return enriched.select(
        "id", "ts", F.col("post.user.screen_name").alias("screen_name"), F.col("post.text").alias("text"),
        F.get(coords, 0).alias("latitude"), F.get(coords, 1).alias("longitude"), "fares", *more)


def archive_records(enriched: DataFrame) -> DataFrame:
    """id, ts and the framed-safe JSON text of each merged record."""
    merged = R.with_merged(enriched)
    return merged.select("id", "ts", R.frame_safe(R.encode_json(F.col("merged"))).alias("record"))


def ingest_posts_with_quotes(spark: SparkSession, pages: DataFrame, responses: DataFrame, archive_dir: str,
                             cursor_dir: str, previous_cursor: int = -1) -> DataFrame:
    """Validate, stamp, enrich and archive; store the resume cursor.

    The enriched posts are computed once and reused by the archive write, the
    cursor and the returned table. Rejected posts are never archived.
    """
    enriched = materialize(enriched_posts(pages, responses))
    write_framed_json(archive_records(enriched), archive_dir)
    P.advance_cursor(enriched, previous_cursor).coalesce(1).write.mode("append").parquet(cursor_dir)
    return ingest_table(enriched)


RUN_ROWS = ("id bigint, ts timestamp, screen_name string, text string, latitude double, longitude double, "
            "fares map<string, struct<low: double, high: double>>, load string")


def resume_ingest(spark: SparkSession, pages: DataFrame, responses: DataFrame, store: str) -> int:
    """Archive the accepted posts past the stored cursor; returns the number of this run, from 1.

    Every load writes its own folders. The run's cursor names the load and is
    written last, so a run that fails halfway leaves nothing that readers see,
    and the next one starts from the same cursor.
    """
    runs = read_if_stored(spark, f"{store}/cursors")
    last = runs.orderBy(F.desc("run")).first() if runs is not None else None
    run, after = (last["run"] + 1, last["cursor"]) if last else (1, None)
    load = f"load-{uuid.uuid4().hex}"
    enriched = materialize(enriched_posts(pages, responses, after=after))
    write_framed_json(archive_records(enriched), f"{store}/archive/{load}")
    (ingest_table(enriched).withColumn("load", F.lit(load)).write.mode("append").partitionBy("load")
     .parquet(f"{store}/rows"))
    (P.advance_cursor(enriched, -1 if after is None else after)
     .select(F.lit(run).alias("run"), "cursor", F.lit(load).alias("load"))
     .write.mode("append").parquet(f"{store}/cursors"))
    return run


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """run and the ingest columns of every post that finished runs archived."""
    runs = spark.read.parquet(f"{store}/cursors").select("run", "load")
    return (spark.read.schema(RUN_ROWS).parquet(f"{store}/rows").join(F.broadcast(runs), "load")
            .select("run", *INGEST_COLUMNS))
