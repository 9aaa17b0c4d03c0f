"""Runnable jobs of the fare study, one per report or operator.

Each job takes a SparkSession and the folder holding the input tables
(``search_pages``, ``quote_responses``, ``archive_records``, ``gazetteer``
as Parquet) and returns a lazy DataFrame. Jobs that store tables write them
under a fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.constants import K_CLUSTERS, PRODUCTS, SEARCH_RADIUS_KM
from farelens.functions.text import ascii_replace as _ascii
from farelens.functions.text import strip_newlines as _strip
from farelens.functions.timefmt import hour_start, iso_timestamp as _iso, parse_utc
from farelens.operators import forecast, kmeans, nearest, posts as P, quotes as Q, records as R, reports, words
from farelens.operators.observations import observations
from farelens.plans import history as HIST
from farelens.plans import ingest as ING
from farelens.plans import refresh as REF
from farelens.plans import transform as TR
from farelens.session import materialize, new_work_dir
from farelens.sources import all_fields
from farelens.sources import archive as A
from farelens.sources import stored
from farelens.sources import framed_json as FJ
from farelens.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---- archive scans -----------------------------------------------------------

def scan_json_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The framed archive as one table of records, corrupt ones flagged."""
    return A.scan_archive(_t(spark, folder, "archive_records"))


def scan_archive_period(spark: SparkSession, folder: str, prefix: str = "2024/02/") -> DataFrame:
    """Archive records delivered into the folders of one period."""
    chunks = A.period_chunks(_t(spark, folder, "archive_records"), prefix)
    return A.scan_archive(chunks).select("path", "byte_offset", "record_no", "id", "corrupt")


def archive_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine corrupt records into their own folder and list them from it."""
    out = new_work_dir(spark, "quarantine")
    stored.write_quarantine(A.corrupt_records(_t(spark, folder, "archive_records")), out)
    return spark.read.parquet(stored.table_path(out, "quarantine")).select("path", "byte_offset", "record_no", "raw")


def load_archive_with_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Store every field of every record in one typed table, corrupt records apart, and report the fields."""
    store = new_work_dir(spark, "fields")
    parsed = f"{store}/parsed"
    A.split_records(_t(spark, folder, "archive_records")).write.parquet(parsed)
    records = spark.read.parquet(parsed)
    stored.write_quarantine(records.where("corrupt").select("path", "byte_offset", "record_no", "raw"), store)
    fields = all_fields.infer_fields(records)
    if not fields.fields:
        return spark.createDataFrame([], f"{all_fields.REPORT}, filled long, first_delivered timestamp, last_delivered timestamp")
    all_fields.typed_records(records, fields).write.parquet(f"{store}/records")
    return all_fields.field_report(spark.read.parquet(f"{store}/records"), fields)


def erase_account(spark: SparkSession, folder: str, account: str = "citypulse_relay") -> DataFrame:
    """The archive without one account's posts; observations and quarantine are stored anew from it."""
    store = new_work_dir(spark, "erased")
    A.erase_account(_t(spark, folder, "archive_records"), account).write.parquet(f"{store}/archive_records")
    left = spark.read.parquet(f"{store}/archive_records")
    TR.transform_archive(spark, left, store, "erased")
    return left.select("path", "byte_offset", "body")


def project_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest time, text, the product pairs and the point of every record."""
    return A.project_observations(A.split_records(_t(spark, folder, "archive_records")))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """The complete observations the clustering and reports use."""
    obs = A.drop_incomplete(A.project_observations(A.split_records(_t(spark, folder, "archive_records"))))
    return obs.select("path", "byte_offset", "record_no", "id")


def archive_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered into a later hour folder than their own ingest hour."""
    recs = A.split_records(_t(spark, folder, "archive_records")).where(~F.col("corrupt"))
    ts = parse_utc(A.field("$.timestamp", "string"))
    p = F.col("path")
    folder_text = F.concat_ws("", F.substring(p, 1, 4), F.lit("-"), F.substring(p, 6, 2), F.lit("-"),
                              F.substring(p, 9, 2), F.lit("T"), F.substring(p, 12, 2), F.lit(":00:00"))
    df = recs.select("path", "byte_offset", "record_no", A.field("$.id", "bigint").alias("id"),
                     hour_start(ts).alias("record_hour"), parse_utc(folder_text).alias("folder_hour"))
    df = df.where(F.col("record_hour").isNotNull() & (F.col("folder_hour") > F.col("record_hour")))
    lag = (F.unix_micros("folder_hour") - F.unix_micros("record_hour")) / F.lit(3_600_000_000)
    return df.withColumn("lag_hours", F.floor(lag).cast("int"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids held by more than one archive record, and whether copies agree.

    Copies are compared through two 64-bit hashes of the canonical JSON of the
    parsed VARIANT (keys sorted, spacing dropped), so only numbers are shuffled
    and combined map-side.
    """
    chunks = _t(spark, folder, "archive_records")
    recs = A.split_records(chunks).where(~F.col("corrupt"))
    df = recs.select(A.field("$.id", "bigint").alias("id"), F.to_json("rec").alias("canon"), "delivered_at")
    df = df.select("id", "delivered_at", F.xxhash64("canon").alias("h1"), F.xxhash64(F.lit(1), "canon").alias("h2"))
    g = df.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), 
        ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"),
        F.min("delivered_at").alias("first_delivered"), F.max("delivered_at").alias("last_delivered"))
    return g.where(F.col("copies") > 1).select(
        "id", "copies", "identical", "first_delivered", "last_delivered")


# ---- clustering --------------------------------------------------------------

def _clustered(spark: SparkSession, folder: str) -> TR.ClusteredArchive:
    return TR.cluster_archive(_t(spark, folder, "archive_records"))


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic k-means fit: cluster, n, latitude, longitude."""
    obs = observations(_t(spark, folder, "archive_records"))
    return kmeans.fit_lloyd(obs).fit_table(spark)


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted centres as a table with explicit cluster ids."""
    obs = observations(_t(spark, folder, "archive_records"))
    return kmeans.fit_lloyd(obs).centroids(spark)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation with its nearest centre."""
    ca = TR.cluster_archive(_t(spark, folder, "archive_records"),
                            columns=("path", "byte_offset", "record_no", "id", "latitude", "longitude"))
    return ca.labelled.select("path", "byte_offset", "record_no", "id", "cluster")


def kmeans_fit_mllib(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """MLlib k-means (random start from a seed) and the size of each cluster."""
    from farelens.session import materialize

    obs = materialize(observations(_t(spark, folder, "archive_records")).select("latitude", "longitude"))
    centres = kmeans.fit_mllib(obs, seed=seed)
    labelled = kmeans.assign_degrees(obs, centres)
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    cents = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(centres)],
                                  "cluster int, latitude double, longitude double")
    return cents.join(F.broadcast(sizes), "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "latitude", "longitude")


def cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squared degree distances per cluster."""
    ca = TR.cluster_archive(_t(spark, folder, "archive_records"), columns=("id", "latitude", "longitude"))
    return kmeans.cluster_cost(ca.labelled, ca.fit)


def assign_new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Newly ingested posts labelled with the archive's frozen centres."""
    fit = kmeans.fit_lloyd(observations(_t(spark, folder, "archive_records")))
    return _posts_in_areas(spark, folder, fit).select("id", "cluster", "distance_deg")


def refresh_areas_with_new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The areas fitted again with the new posts that list every analysed product, numbers kept."""
    listed = F.array_size(F.array_intersect(F.map_keys("fares"), F.lit(list(PRODUCTS)))) == len(PRODUCTS)
    posts = ING.ingest_table(_enriched(spark, folder)).where(listed)
    return REF.refresh_areas(spark, observations(_t(spark, folder, "archive_records")), posts, new_work_dir(spark, "refresh"), "new")


def words_in_surges(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each word occurs in posts whose quote carries a surge multiplier."""
    # Ids are unique already. Said here, it lets Spark leave out the join with the fares, which nothing below reads.
    posts = ING.ingest_table(_enriched(spark, folder)).select("id", "text").dropDuplicates(["id"])
    multipliers = F.transform(Q.surge_prices(F.col("body")), lambda e: e["multiplier"])
    # As a plain column the multiplier would be parsed again by the filter on it. A generator of one row keeps that above it.
    multiplier = F.explode_outer(F.array(F.array_max(F.array_compact(multipliers)))).alias("multiplier")
    quoted = posts.join(Q.latest_usable(_quotes(spark, folder)), F.col("id") == F.col("post_id")).select("text", multiplier)
    return words.words_in_surges(quoted.where("multiplier is not null").select("text", (F.col("multiplier") > 1).alias("surged")))


def _posts_in_areas(spark: SparkSession, folder: str, fit: kmeans.KMeansFit) -> DataFrame:
    posts = P.accepted_table(P.accepted_posts(_t(spark, folder, "search_pages")))
    return kmeans.assign_degrees(posts.select("id", "latitude", "longitude"), fit.centres_deg, dist="distance_deg")


def quoted_surge_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """The quote service's own surge multiplier per area and product."""
    return reports.quoted_surge(_quoted_prices(spark, folder))


def surge_index_check(spark: SparkSession, folder: str) -> DataFrame:
    """How far fares lie above their usual level at each multiplier that the quote service reports."""
    return reports.surge_index_check(_quoted_prices(spark, folder))


def _quoted_prices(spark: SparkSession, folder: str) -> DataFrame:
    fit = kmeans.fit_lloyd(observations(_t(spark, folder, "archive_records")))
    return reports.quoted_prices(Q.latest_usable(_t(spark, folder, "quote_responses")), fit.centres_deg)


def trip_quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts per area and number of quote requests, and how many got a usable quote."""
    fit = kmeans.fit_lloyd(observations(_t(spark, folder, "archive_records")))
    return reports.quote_coverage(_posts_in_areas(spark, folder, fit), Q.with_prices(_t(spark, folder, "quote_responses")))


# ---- stored tables -----------------------------------------------------------

def _transformed(spark: SparkSession, folder: str, run_id: str = "run1"):
    store = new_work_dir(spark, "store")
    ca, audit = TR.transform_archive(spark, _t(spark, folder, "archive_records"), store, run_id)
    return store, ca, audit


def transform_archive_to_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Batch transform; returns the labelled observations as stored."""
    store, _, _ = _transformed(spark, folder)
    return stored.scan_table(spark, store, "observations", TR.LABELLED_COLUMNS, run_id="run1")


def append_table(spark: SparkSession, folder: str, run_id: str = "run1") -> DataFrame:
    """The stored observations of one run, read back by column name."""
    store, _, _ = _transformed(spark, folder, run_id)
    return stored.scan_table(spark, store, "observations", ["run_id", *TR.LABELLED_COLUMNS], run_id=run_id)


def audit_write(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, status and time of each table load of the transform."""
    store, _, _ = _transformed(spark, folder)
    return stored.read_audit(spark, store, "run1")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation row, all runs, columns by name."""
    store, _, _ = _transformed(spark, folder)
    return stored.scan_table(spark, store, "observations", ["run_id", *TR.LABELLED_COLUMNS])


def replace_view(spark: SparkSession, folder: str) -> DataFrame:
    """Plain views over the stored tables, recreated on every call."""
    store, _, _ = _transformed(spark, folder)
    return stored.replace_views(spark, store)


def export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled observations as tab-separated lines, read back from the files."""
    ca = _clustered(spark, folder)
    out = new_work_dir(spark, "export")
    stored.export_delimited(TR.labelled_table(ca), out)
    return stored.read_delimited_lines(spark, out)


def name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines read back and named by the writer's own column order."""
    ca = _clustered(spark, folder)
    table = TR.labelled_table(ca)
    out = new_work_dir(spark, "export")
    stored.export_delimited(table, out)
    return stored.parse_delimited_lines(stored.read_delimited_lines(spark, out), table.schema)


def upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations merged into a table keyed by post id, then read back."""
    from farelens.sources import keyed

    chunks = _t(spark, folder, "archive_records")
    target = new_work_dir(spark, "keyed")
    keyed.merge_observations(spark, keyed.observation_versions(chunks), target)
    return keyed.read_keyed(spark, target)


# ---- places ------------------------------------------------------------------

def label_nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest gazetteer place of each cluster centre."""
    fit = kmeans.fit_lloyd(observations(_t(spark, folder, "archive_records")))
    return nearest.nearest_place_to_centres(_t(spark, folder, "gazetteer"), fit.centres_deg)


def centroid_map(spark: SparkSession, folder: str) -> DataFrame:
    """One marker per cluster centre, named by its nearest place's road."""
    fit = kmeans.fit_lloyd(observations(_t(spark, folder, "archive_records")))
    return nearest.centroid_map(spark, fit, _t(spark, folder, "gazetteer"))


def nearest_road_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted post with the nearest named road within 2 km."""
    posts = P.accepted_table(P.accepted_posts(_t(spark, folder, "search_pages")))
    return nearest.nearest_road_per_post(posts, _t(spark, folder, "gazetteer"), 2.0)


# ---- fare reports ------------------------------------------------------------

def _fares(spark: SparkSession, folder: str):
    """Fares with their area, and the fit. Only the columns that reports use are kept between the two."""
    ca = TR.cluster_archive(_t(spark, folder, "archive_records"), columns=("id", "ts", *PRODUCTS, "latitude", "longitude"))
    return reports.unpivot_products(ca.labelled), ca.fit


def _fares_without_area(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(_t(spark, folder, "archive_records"))
    return reports.unpivot_products(obs.withColumn("cluster", F.lit(None).cast("int")))


def unpivot_products(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation and analysed product."""
    return _fares(spark, folder)[0]


def price_vs_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every (time, high fare) point per product."""
    return reports.price_vs_time(_fares_without_area(spark, folder))


def price_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Every (cluster, high fare) point per product."""
    return reports.price_by_cluster(_fares(spark, folder)[0])


def price_summary_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """High-fare summary per UTC hour and product."""
    return reports.price_summary_by_time(_fares_without_area(spark, folder))


def price_summary_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: each product's high-fare range in each area, with its centre."""
    fares, fit = _fares(spark, folder)
    return reports.price_summary_by_cluster(fares, fit.centres_deg)


def surge_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean high fare over the area's overall mean."""
    return reports.surge_index(_fares(spark, folder)[0])


def top_surge_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the three well-observed area-hours with the highest surge."""
    return reports.top_surge_hours(reports.surge_index(_fares(spark, folder)[0]))


def fare_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """High-fare summary per product and UTC hour of day, all days pooled."""
    return reports.fare_by_hour_of_day(_fares_without_area(spark, folder))


def fare_spread_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Mean width of the quoted fare range per area and product."""
    return reports.fare_spread_by_cluster(_fares(spark, folder)[0])


def fare_quantiles_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the high fare per area and product."""
    return reports.fare_quantiles_by_cluster(_fares(spark, folder)[0])


def product_availability_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records per area that list each analysed product with a fare."""
    recs = A.project_observations(A.split_records(_t(spark, folder, "archive_records")))
    df = recs.select("id", F.get("coordinates", 0).alias("latitude"), F.get("coordinates", 1).alias("longitude"),
                     A.complete_mask().alias("complete"), *[F.get(p, 1).isNotNull().alias(p) for p in PRODUCTS])
    # The areas are fitted to complete observations only; every record with a point is counted.
    df = materialize(df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    df = kmeans.assign_degrees(df, kmeans.fit_lloyd(df.where("complete")).centres_deg)
    agg = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("records"),
                                    *[F.count_if(F.col(p)).alias(p) for p in PRODUCTS])
    stacked = F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("listed")) for p in PRODUCTS])
    out = agg.select("cluster", "records", F.inline(stacked))
    return out.select("cluster", "product", "records", F.col("listed").cast("bigint").alias("listed"),
                      (F.col("listed") / F.col("records")).alias("share"))


def analyse_fares_report(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis job: transform, views over the stored tables, chart tables and
    the centroid map, then the per-area fare summary from the same fit."""
    store, ca, _ = _transformed(spark, folder)
    stored.replace_views(spark, store)
    labelled = spark.table("observations").where(F.col("run_id") == "run1")
    return _report(spark, labelled, ca.fit, _t(spark, folder, "gazetteer")).drop("road")


def _report(spark: SparkSession, labelled: DataFrame, fit: kmeans.KMeansFit, places: DataFrame) -> DataFrame:
    """Store the chart tables and return the fares per area, with the area's road."""
    fares = reports.unpivot_products(labelled)
    charts = new_work_dir(spark, "charts")
    reports.price_vs_time(fares).write.parquet(f"{charts}/price_vs_time")
    reports.price_by_cluster(fares).write.parquet(f"{charts}/price_by_cluster")
    nearest.centroid_map(spark, fit, places).write.parquet(f"{charts}/centroid_map")
    roads = spark.read.parquet(f"{charts}/centroid_map").select("cluster", "road")
    return reports.price_summary_by_cluster(fares, fit.centres_deg).join(F.broadcast(roads), "cluster", "left").select(
        "cluster", "latitude", "longitude", "road", "product", "n", "min_high", "avg_high", "max_high")


# ---- search pages ------------------------------------------------------------

def _pages(spark, folder):
    return _t(spark, folder, "search_pages")


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post element of every search page."""
    return P.post_fields(P.flatten_pages(_pages(spark, folder), ("id", "user", "text", "geo")))


FLATTEN_PAGES_SQL = """SELECT page_id, fetched_at, position, post.id AS id, post.user.screen_name AS screen_name,
       post.text AS text, CAST(len(post.geo.coordinates) AS INTEGER) AS n_coordinates,
       post.geo.coordinates[1] AS latitude, post.geo.coordinates[2] AS longitude
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
"""


def filter_geotagged(spark: SparkSession, folder: str) -> DataFrame:
    """Elements with a geo object and a non-empty coordinate list."""
    flat = P.flatten_pages(_pages(spark, folder), ("id", "geo"))
    return flat.where(P.is_geotagged()).select("page_id", "position", F.col("post.id").alias("id"))


GEOTAGGED_POSTS_SQL = """SELECT page_id, position, post.id AS id
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE post.geo IS NOT NULL AND post.geo.coordinates IS NOT NULL AND len(post.geo.coordinates) > 0
"""


def filter_valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Elements with a usable id, author name and text."""
    flat = P.flatten_pages(_pages(spark, folder), ("id", "user", "text"))
    return flat.where(P.is_valid_post()).select("page_id", "position", F.col("post.id").alias("id"))


VALID_POSTS_SQL = """SELECT page_id, position, post.id AS id
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE post.id IS NOT NULL AND post.id <> 0 AND post.user IS NOT NULL
  AND post.user.screen_name IS NOT NULL AND post.user.screen_name <> ''
  AND post.text IS NOT NULL AND post.text <> ''
"""


def filter_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Elements within 85 km of the search centre, with their distance."""
    flat = P.flatten_pages(_pages(spark, folder), ("id", "geo"))
    return flat.where(P.in_radius()).select("page_id", "position", F.col("post.id").alias("id"),
                                            P.distance_from_centre().alias("distance_km"))


POSTS_IN_RADIUS_SQL = """SELECT page_id, position, id, distance_km FROM (
  SELECT page_id, position, post.id AS id, post.geo.coordinates AS c,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(post.geo.coordinates[1]) - radians(37.773972)) / 2), 2)
           + cos(radians(37.773972)) * cos(radians(post.geo.coordinates[1]))
             * pow(sin((radians(post.geo.coordinates[2]) - radians(-122.431297)) / 2), 2)))) AS distance_km
  FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages))
WHERE len(c) >= 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL AND distance_km <= 85.0
"""


def extract_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude of every element with coordinates."""
    flat = P.flatten_pages(_pages(spark, folder), ("geo",))
    coords = F.col("post.geo.coordinates")
    return flat.where(coords.isNotNull() & (F.size(coords) > 0)).select(
        "page_id", "position", F.get(coords, 0).alias("latitude"), F.get(coords, 1).alias("longitude"))


POST_COORDINATES_SQL = """SELECT page_id, position, post.geo.coordinates[1] AS latitude, post.geo.coordinates[2] AS longitude
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE post.geo.coordinates IS NOT NULL AND len(post.geo.coordinates) > 0
"""


def strip_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Post texts with every line feed removed."""
    flat = P.flatten_pages(_pages(spark, folder), ("text",)).where(F.col("post.text").isNotNull())
    return flat.select("page_id", "position", _strip(F.col("post.text")).alias("text_out"))


POST_TEXT_WITHOUT_LINE_FEEDS_SQL = """SELECT page_id, position, replace(post.text, chr(10), '') AS text_out
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE post.text IS NOT NULL
"""


def ascii_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Post texts with each non-ASCII code point replaced by '?'."""
    flat = P.flatten_pages(_pages(spark, folder), ("text",)).where(F.col("post.text").isNotNull())
    return flat.select("page_id", "position", _ascii(F.col("post.text")).alias("text_ascii"))


POST_TEXT_ASCII_SQL = """SELECT page_id, position, regexp_replace(post.text, '[^\\x00-\\x7F]', '?', 'g') AS text_ascii
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE post.text IS NOT NULL
"""


def format_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each point rendered as the search-area text 'lat,lon,85km'."""
    flat = P.flatten_pages(_pages(spark, folder), ("geo",)).where(P.has_point())
    return flat.select("page_id", "position", P.geocode_text(SEARCH_RADIUS_KM).alias("geocode"))


POINT_GEOCODE_TEXT_SQL = """SELECT page_id, position,
       printf('%.6f,%.6f,85km', post.geo.coordinates[1], post.geo.coordinates[2]) AS geocode
FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
WHERE len(post.geo.coordinates) >= 2 AND post.geo.coordinates[1] IS NOT NULL
  AND post.geo.coordinates[2] IS NOT NULL
"""


def post_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Searched posts counted by the first check they fail."""
    return P.rejection_counts(_pages(spark, folder))


def advance_cursor(spark: SparkSession, folder: str, previous: int = -1) -> DataFrame:
    """The resume cursor after the accepted posts."""
    return P.advance_cursor(P.accepted_elements(_pages(spark, folder)), previous)


def page_since_id(spark: SparkSession, folder: str, cursor: int = -1, n: int = 100) -> DataFrame:
    """The first n post ids past the cursor."""
    return P.page_since_id(_pages(spark, folder), cursor, n)


FIRST_IDS_PAST_CURSOR_SQL = """SELECT id, page_id, fetched_at, screen_name FROM (
  SELECT post.id AS id, page_id, fetched_at, post.user.screen_name AS screen_name,
         row_number() OVER (PARTITION BY post.id ORDER BY fetched_at, page_id, position) AS rn
  FROM (SELECT page_id, fetched_at, CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
             unnest(statuses) AS post FROM search_pages)
  WHERE post.id IS NOT NULL AND post.id > -1)
WHERE rn = 1 ORDER BY id LIMIT 100
"""


def stamp_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts stamped with their page's fetch time."""
    acc = P.accepted_posts(_pages(spark, folder))
    return P.stamp_ingest_time(acc, F.col("fetched_at")).select("id", "ts")


def build_quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One zero-length trip quote request per accepted post."""
    return P.build_quote_requests(P.accepted_table(P.accepted_posts(_pages(spark, folder))))


# ---- quotes ------------------------------------------------------------------

def _quotes(spark, folder):
    return _t(spark, folder, "quote_responses")


def decode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per price entry of usable quote responses."""
    return Q.decode_quotes(_quotes(spark, folder))


DECODED_QUOTES_SQL = """SELECT request_id, CAST(pos - 1 AS INTEGER) AS pos,
       json_extract_string(e, '$.display_name') AS display_name,
       TRY_CAST(json_extract_string(e, '$.low_estimate') AS DOUBLE) AS low_estimate,
       TRY_CAST(json_extract_string(e, '$.high_estimate') AS DOUBLE) AS high_estimate
FROM (SELECT request_id, generate_subscripts(prices, 1) AS pos, unnest(prices) AS e FROM (
  SELECT request_id, CAST(json_extract(body, '$.prices') AS JSON[]) AS prices
  FROM quote_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.prices') = 'ARRAY'))
"""


def latest_quote_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """The response that counts for each post."""
    return Q.latest_quote_per_post(_quotes(spark, folder))


WINNING_QUOTE_SQL = """WITH winners AS (
  SELECT post_id, request_id, requested_at, body,
         row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM quote_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.prices') = 'ARRAY'),
counts AS (SELECT post_id, count(*) AS n_responses FROM quote_responses GROUP BY post_id)
SELECT w.post_id, w.request_id, w.requested_at, c.n_responses,
       (SELECT count(DISTINCT e ->> 'display_name')
        FROM unnest(CAST(json_extract(w.body, '$.prices') AS JSON[])) AS t(e)
        WHERE e ->> 'display_name' IS NOT NULL AND e ->> 'display_name' <> '') AS n_products
FROM winners w JOIN counts c USING (post_id)
WHERE w.rn = 1
"""


def fold_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """One fare pair per (post, product) of the winning response."""
    return Q.fold_quotes_long(_quotes(spark, folder))


FOLDED_QUOTES_SQL = """WITH winners AS (
  SELECT post_id, body,
         row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM quote_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.prices') = 'ARRAY'),
entries AS (
  SELECT post_id, generate_subscripts(prices, 1) AS pos, unnest(prices) AS e
  FROM (SELECT post_id, CAST(json_extract(body, '$.prices') AS JSON[]) AS prices FROM winners WHERE rn = 1)),
named AS (
  SELECT post_id, pos, e ->> 'display_name' AS product,
         TRY_CAST(e ->> 'low_estimate' AS DOUBLE) AS low, TRY_CAST(e ->> 'high_estimate' AS DOUBLE) AS high,
         row_number() OVER (PARTITION BY post_id, e ->> 'display_name' ORDER BY pos DESC) AS last_first
  FROM entries
  WHERE e ->> 'display_name' IS NOT NULL AND e ->> 'display_name' <> '')
SELECT post_id, product, low, high FROM named WHERE last_first = 1
"""


def fare_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Fare pairs packed into arrays and unpacked again."""
    folded = Q.fold_quotes_long(_quotes(spark, folder))
    packed = folded.withColumn("pair", Q.fare_pair("low", "high"))
    return packed.select("post_id", "product", "pair", F.get("pair", 0).alias("low_back"),
                         F.get("pair", 1).alias("high_back"))


def iso_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Request times as ISO-8601 text."""
    return _quotes(spark, folder).select("request_id", _iso("requested_at").alias("iso"))


REQUEST_TIME_ISO_SQL = """SELECT request_id,
       strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(requested_at) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_us(requested_at) % 1000000 AS VARCHAR), 6, '0') END AS iso
FROM quote_responses
"""


def _enriched(spark, folder):
    return ING.enriched_posts(_pages(spark, folder), _quotes(spark, folder))


def enrich_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts with their folded fares (empty map when none)."""
    return _enriched(spark, folder).select("id", "fares", F.size("fares").cast("int").alias("n_products"))


def pivot_products(spark: SparkSession, folder: str) -> DataFrame:
    """The eight analysed products as [low, high] columns per accepted post."""
    return Q.pivot_products(_enriched(spark, folder))


def merge_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merged post-and-fare records, one row per (id, field)."""
    return R.merged_fields(R.with_merged(_enriched(spark, folder)))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records as JSON object texts."""
    merged = R.with_merged(_enriched(spark, folder))
    return merged.select("id", R.encode_json(F.col("merged")).alias("json"))


def write_framed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records appended as framed JSON into date and hour folders,
    listed back from the files."""
    out = new_work_dir(spark, "archive")
    FJ.write_framed_json(ING.archive_records(_enriched(spark, folder)), out)
    back = FJ.read_framed_json(spark, out)
    return back.select(F.get_json_object("record", "$.id").cast("bigint").alias("id"), "dt",
                       F.col("hour").cast("int").alias("hour"), "record")


def ingest_posts_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest: accepted posts with fares; archive and cursor stored."""
    work = new_work_dir(spark, "ingest")
    return ING.ingest_posts_with_quotes(spark, _pages(spark, folder), _quotes(spark, folder),
                                        f"{work}/archive", f"{work}/cursor")


def build_fare_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archived and newly ingested posts in one stored table, each post once, with every quoted product."""
    target = new_work_dir(spark, "history")
    HIST.merge_history(spark, HIST.archived_posts(_t(spark, folder, "archive_records")), target)
    HIST.merge_history(spark, HIST.ingested_posts(_enriched(spark, folder)), target)
    return HIST.read_history(spark, target)


def forecast_fares(spark: SparkSession, folder: str) -> DataFrame:
    """What each product should cost at every new post's point and time, learned from the archive, beside its quoted fare."""
    sums = materialize(forecast.fare_sums(observations(_t(spark, folder, "archive_records")), PRODUCTS))
    products = F.explode(F.array(*map(F.lit, PRODUCTS))).alias("product")
    posts = ING.ingest_table(_enriched(spark, folder)).select("id", "ts", "latitude", "longitude", "fares", products)
    posts = posts.withColumn("quoted_high", F.try_element_at("fares", F.col("product"))["high"]).drop("fares")
    return forecast.forecast(posts, sums).select("id", "product", "forecast_high", "quoted_high")


def append_named_columns(spark: SparkSession, folder: str) -> DataFrame:
    """New posts with their fares appended to the stored observations, before they have an area."""
    store, _, _ = _transformed(spark, folder)
    enriched = _enriched(spark, folder)
    posts = ING.ingest_table(enriched).select(
        F.lit("new").alias("run_id"), "id", "ts", "latitude", "longitude", _strip("text").alias("text"),
        *Q.product_pairs())
    stored.append_named_columns(posts, store, "observations")
    return stored.scan_table(spark, store, "observations", ["run_id", *TR.LABELLED_COLUMNS])


def run_study_on_new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study on new posts: ingest, archive, areas, stored tables, chart tables and fares by area."""
    work = new_work_dir(spark, "study")
    ING.ingest_posts_with_quotes(spark, _pages(spark, folder), _quotes(spark, folder), f"{work}/archive", f"{work}/cursor")
    ca, _ = TR.transform_archive(spark, FJ.framed_chunks(spark, f"{work}/archive"), work, "new")
    labelled = stored.scan_table(spark, work, "observations", run_id="new")
    return _report(spark, labelled, ca.fit, _t(spark, folder, "gazetteer"))


def lookup_with_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Each quote request sent to an address service, with retries and errors."""
    from farelens.operators import providers as PR

    reqs = P.build_quote_requests(P.accepted_table(P.accepted_posts(_pages(spark, folder))))
    return PR.lookup_with_provider(reqs, PR.GeocodeTextClient, lambda c, r: c.describe(r), PR.ADDRESS_SCHEMA)
