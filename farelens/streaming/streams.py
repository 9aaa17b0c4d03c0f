"""Structured Streaming forms of the ingest and labelling jobs.

Sources are file streams over landing folders of Parquet files, read in
bounded micro-batches (``maxBytesPerTrigger``) with a checkpoint, so a
stopped query resumes where it left off. Sinks are either Spark's
exactly-once file sink, or ``foreachBatch`` writers that put each batch in
its own ``batch=<id>`` partition with dynamic overwrite: a batch replayed
after a failure rewrites its own partition instead of duplicating rows.
Errors in a sink propagate and stop the query; nothing is dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.constants import PRODUCTS, SEARCH_CENTRE, SEARCH_RADIUS_KM
from farelens.functions.timefmt import hour_start, parse_utc
from farelens.operators import kmeans, posts as P, quotes as Q
from farelens.operators.observations import observations
from farelens.plans import ingest as ING
from farelens.session import materialize, new_work_dir
from farelens.sources import keyed
from farelens.sources.framed_json import utc_date_hour
from farelens.sources.framed_json import RECORD_TERMINATOR


#: Rows of one landed file: a stream that follows takes whole files.
ROWS_PER_FILE = 100_000
#: Size of the files that a micro-batch takes. Each batch has a fixed cost, so many small files make one batch.
BYTES_PER_BATCH = 256 << 20
#: Of several copies of a post the first in this order counts.
COPY_ORDER = ["fetched_at", "page_id", "position"]


def read_stream(spark: SparkSession, landing: str, schema: T.StructType, max_bytes: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, at most max_bytes of files a batch, or one larger file.

    The writer that lands the files bounds their rows (``maxRecordsPerFile``).
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes or BYTES_PER_BATCH).parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish; re-raise any sink error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                          partition_by: tuple[str, ...] = (), ranged: bool = False, **options) -> None:
    """Write one micro-batch under batch=<id>, replacing only that batch's
    partitions if the batch is replayed.

    Rows are first ranged by the folders they go to, unless they are already, so that a folder gets few
    files and a large one is still written by several tasks. A rebalance hint
    would do nothing here: stateful streams run without adaptive execution.
    """
    if partition_by and not ranged:
        df = df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))
    w = (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch"))
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


# ---- post stream -----------------------------------------------------------

def post_elements(pages: DataFrame) -> DataFrame:
    """Stateless: page_id, position, fetched_at, id of elements with an id."""
    flat = P.flatten_pages(pages, ("id",))
    return flat.where(F.col("post.id").isNotNull()).select(
        "page_id", "position", "fetched_at", F.col("post.id").alias("id"))


def start_post_stream(pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Flattened post elements into an exactly-once Parquet file sink."""
    return (post_elements(pages).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_keyed_stream(spark: SparkSession, rows: DataFrame, key: str, order: list[str], latest: bool,
                       write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Keep the row that counts for every key of a stream, and write it whenever it changes.

    That row is the first in `order`, or the last if `latest`. Checkpointed
    state holds it with no watermark, so no row is ever too late. `write` gets
    only the keys whose row is new in the batch: its work depends on the batch
    and not on all that came before. Readers take the row that counts from
    those written, with `read_keyed_rows`.
    """
    fields = [c for c in rows.columns if c != key]
    # Of rows that are equal in order the one that arrived first stays.
    age = F.unix_micros("arrived") * F.lit(-1 if latest else 1)
    by = (F.max_by if latest else F.min_by)(F.struct(*fields, "arrived"), F.struct(*order, age))
    # Spark fixes the current time once a batch, and a batch run again after a failure keeps it.
    best = rows.where(F.col(key).isNotNull()).withColumn("arrived", F.current_timestamp()).groupBy(key).agg(by.alias("best"))
    changed = best.where(F.col("best.arrived") == F.current_timestamp()).select(key, *[f"best.{c}" for c in fields])
    with state_on_disk(spark):
        return (changed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which holds more keys than memory does."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_keyed_rows(spark: SparkSession, path: str, key: str, order: list[str], latest: bool) -> DataFrame:
    """One row per key of what a keyed stream has written so far."""
    return keyed.best_per_key(spark.read.parquet(path), key, order, latest).drop("batch")


def start_dedupe_stream(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep each post id once, from its earliest copy, over the whole stream."""
    return start_keyed_stream(spark, post_elements(pages), "id", COPY_ORDER, False,
                              lambda batch, batch_id: write_batch_partition(batch, out, batch_id), checkpoint)


# ---- enrich and archive ----------------------------------------------------

def accepted_elements(pages: DataFrame, centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Stateless: id, the fields that order its copies, and the post of every element that passes all checks."""
    return P.flatten_pages(pages).where(P.is_accepted_element(centre, radius_km)).select(
        F.col("post.id").alias("id"), *COPY_ORDER, "post")


def start_enrich_archive(spark: SparkSession, pages: DataFrame, responses: DataFrame, out: str,
                         checkpoint: str, centre=SEARCH_CENTRE,
                         radius_km: float = SEARCH_RADIUS_KM) -> StreamingQuery:
    """Validate, stamp, enrich with static quotes and archive each new post.

    Keyed state knows the copy of each post that is archived, so a batch
    handles its own posts only. They are joined to the folded quotes (a static
    table, folded once and stored in order of the posts, so that a batch reads
    only the quotes between its first and last post) and appended as framed JSON
    records under dt/hour/batch folders and as Parquet rows. A late page may bring an earlier copy of an
    archived post, which is archived too: `read_ingest_rows` and
    `read_framed_posts` return the earliest copy of each id.
    """
    quotes = new_work_dir(spark, "quotes")
    # Ranging rows reads them twice, so they are folded before.
    materialize(Q.folded_quotes(responses)).repartitionByRange("post_id").sortWithinPartitions("post_id").write.parquet(quotes)
    folded = spark.read.parquet(quotes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = batch.withColumn("ts", F.col("fetched_at")).persist()
        first, last = posts.agg(F.min("id"), F.max("id")).first()
        enriched = Q.enrich_with_quotes(posts, folded.where(F.col("post_id").between(first, last))).persist()
        try:
            dt, hour = utc_date_hour("ts")
            # Ranging rows reads them twice, so the texts are made afterwards.
            ranged = enriched.withColumns({"dt": dt, "hour": hour}).repartitionByRange("dt", "hour", F.xxhash64("id"))
            write_batch_partition(ING.archive_records(ranged).select(F.col("record").alias("value"), dt, hour),
                                  f"{out}/archive", batch_id, "text", ("dt", "hour"), ranged=True, lineSep=RECORD_TERMINATOR)
            rows = ING.ingest_table(enriched, COPY_ORDER)
            write_batch_partition(rows.repartition(rows.count() // ROWS_PER_FILE + 1), f"{out}/rows", batch_id)
        finally:
            enriched.unpersist()
            posts.unpersist()

    return start_keyed_stream(spark, accepted_elements(pages, centre, radius_km), "id", COPY_ORDER, False, handle, checkpoint)


def read_ingest_rows(spark: SparkSession, out: str) -> DataFrame:
    """The ingest rows the enrich stream archived, one per post id."""
    return read_keyed_rows(spark, f"{out}/rows", "id", COPY_ORDER, latest=False).select(*ING.INGEST_COLUMNS)


def read_framed_posts(spark: SparkSession, out: str) -> DataFrame:
    """id and record text of the framed archive, one per post id.

    An earlier copy of a post has an earlier timestamp, or the same one and a later batch.
    """
    lines = spark.read.option("lineSep", RECORD_TERMINATOR).text(f"{out}/archive").where(F.col("value") != "")
    posts = lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("record"),
                         parse_utc(F.get_json_object("value", "$.timestamp")).alias("ts"), (-F.col("batch")).alias("turn"))
    return keyed.best_per_key(posts, "id", ["ts", "turn"], latest=False).select("id", "record")


# ---- live fare monitor -----------------------------------------------------

def fare_rows(ingest_rows: DataFrame, centres_deg: list[tuple[float, float]], products=PRODUCTS) -> DataFrame:
    """Archived posts labelled with frozen centres, one row per analysed fare."""
    lab = kmeans.assign_degrees(ingest_rows, centres_deg)
    ex = lab.select("ts", "cluster", F.explode("fares").alias("product", "v"))
    return ex.where(F.col("product").isin(list(products))).select(
        hour_start("ts").alias("window_start"), "cluster", "product", F.col("v.high").alias("high"))


FARE_GROUP = ["window_start", "cluster", "product"]


def start_price_monitor(spark: SparkSession, ingest_stream: DataFrame, centres_deg: list[tuple[float, float]], out: str,
                        checkpoint: str, products=PRODUCTS) -> StreamingQuery:
    """Count the fares of archived posts per hour, area, product and price.

    Checkpointed state holds the archived copies of each post: mostly one, and
    one more whenever a late page brought an earlier copy. When that happens
    the fares of the copy that counted before are taken back out. Every batch
    appends only the counts it changes.
    """
    rows = kmeans.assign_degrees(ingest_stream, centres_deg)
    fares = F.filter(F.map_entries("fares"), lambda e: e["key"].isin(list(products)))
    copy = F.struct(*COPY_ORDER, hour_start("ts").alias("window_start"), "cluster", F.transform(
        fares, lambda e: F.struct(e["key"].alias("product"), e["value"]["high"].alias("high"))).alias("fares"),
        F.current_timestamp().alias("arrived"))
    copies = rows.select("id", copy.alias("copy")).groupBy("id").agg(F.collect_list("copy").alias("copies"))
    before = F.array_min(F.filter("copies", lambda c: c["arrived"] != F.current_timestamp()))
    changes = copies.select(F.array_min("copies").alias("now"), before.alias("before")).where("before is null or now <> before")
    both = F.array(F.struct(F.lit(1).alias("change"), F.col("now").alias("copy")), F.struct(F.lit(-1).alias("change"), F.col("before").alias("copy")))
    changes = changes.select(F.inline(both)).where("copy is not null").select(
        "change", "copy.window_start", "copy.cluster", F.inline("copy.fares"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*FARE_GROUP, "high").agg(F.sum("change").alias("n")).where("n <> 0")
        write_batch_partition(counts, out, batch_id)

    with state_on_disk(spark):
        return (changes.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_price_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Hourly high-fare summaries per area and product over the posts archived so far."""
    counts = spark.read.parquet(out).groupBy(*FARE_GROUP, "high").agg(F.sum("n").alias("n")).where("n > 0")
    n = F.sum(F.when(F.col("high").isNotNull(), F.col("n")).otherwise(0))
    return counts.groupBy(*FARE_GROUP).agg(
        n.alias("n"), F.min("high").alias("min_high"), F.try_divide(F.sum(F.col("high") * F.col("n")), n).alias("avg_high"),
        F.max("high").alias("max_high"))


# ---- live surge map --------------------------------------------------------

def located_posts(pages: DataFrame) -> DataFrame:
    """Accepted posts with their point and the fields that order their copies."""
    return accepted_elements(pages).select("id", *COPY_ORDER, F.get("post.geo.coordinates", 0).alias("latitude"),
                                           F.get("post.geo.coordinates", 1).alias("longitude"))


QUOTE_ORDER = ["requested_at", "request_id"]


def quoted_entries(responses: DataFrame) -> DataFrame:
    """The prices of every usable response, and the fields that order responses."""
    return Q.with_prices(responses).where(F.col("prices").isNotNull()).select(
        "post_id", *QUOTE_ORDER, Q.surge_prices(F.col("body")).alias("entries"))


# ---- archive labelling -----------------------------------------------------

def start_label_archive(spark: SparkSession, chunks: DataFrame, fit: kmeans.KMeansFit, out: str,
                        checkpoint: str) -> StreamingQuery:
    """Split, parse, keep complete observations and label them with frozen
    centres as archive chunks land; corrupt records go to quarantine."""
    from farelens.sources import archive as A

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = A.split_records(batch).select(
            "path", "byte_offset", "record_no", "corrupt", F.when(F.col("corrupt"), F.col("raw")).alias("raw"), A.observation_row())
        # Only what the two tables need is kept between them, not whole records.
        recs = recs.where(F.col("corrupt") | A.complete_mask()).select(
            "path", "byte_offset", "record_no", "corrupt", "raw", "id",
            F.get("coordinates", 0).alias("latitude"), F.get("coordinates", 1).alias("longitude")).persist()
        try:
            write_batch_partition(recs.where("corrupt").select("path", "byte_offset", "record_no", "raw"),
                                  f"{out}/quarantine", batch_id)
            obs = recs.where("not corrupt").select("path", "byte_offset", "record_no", "id", "latitude", "longitude")
            lab = kmeans.assign_micro(obs, fit).select("path", "byte_offset", "record_no", "id", "cluster")
            write_batch_partition(lab, f"{out}/labelled", batch_id)
        finally:
            recs.unpersist()

    return (chunks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def frozen_archive_fit(archive_chunks: DataFrame) -> kmeans.KMeansFit:
    """The archive's k-means fit, computed once and then frozen."""
    return kmeans.fit_lloyd(observations(archive_chunks))
