"""Searched posts: flattening pages, validity checks, de-duplication.

A search page lists posts newest first. Posts are checked in the order the
ingest applies its checks; an id found on several pages is accepted once,
from the copy on the earliest fetched page (then lowest page id, then first
position), so the result never depends on the order pages arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.constants import SEARCH_CENTRE, SEARCH_RADIUS_KM, SEAT_COUNT
from farelens.functions.geo import format_geocode, haversine_km, within_box


def flatten_pages(pages: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per post element of each page, with page_id, fetched_at and position.

    The element is kept as the struct column ``post``; empty lists give no
    rows. If fields are named, the struct holds only these and the scan reads
    no others.
    """
    posts = F.arrays_zip(*[F.col(f"statuses.{f}").alias(f) for f in fields]) if fields else F.col("statuses")
    return pages.select("page_id", "fetched_at", F.posexplode(posts).alias("position", "post")).withColumn(
        "position", F.col("position").cast("int"))


def post_fields(flat: DataFrame) -> DataFrame:
    """The flattened elements with their fields as plain columns."""
    coords = F.col("post.geo.coordinates")
    return flat.select(
        "page_id", "fetched_at", "position",
        F.col("post.id").alias("id"),
        F.col("post.user.screen_name").alias("screen_name"),
        F.col("post.text").alias("text"),
        F.when(coords.isNotNull(), F.size(coords)).cast("int").alias("n_coordinates"),
        F.get(coords, 0).alias("latitude"),
        F.get(coords, 1).alias("longitude"),
    )


def is_geotagged() -> Column:
    """A geo object with a non-empty coordinate list."""
    coords = F.col("post.geo.coordinates")
    return F.col("post.geo").isNotNull() & coords.isNotNull() & (F.size(coords) > 0)


def is_valid_post() -> Column:
    """Usable id, author and text: NULL, 0 and '' all fail; no trimming."""
    p = "post."
    return (
        F.col(p + "id").isNotNull() & (F.col(p + "id") != 0)
        & F.col(p + "user").isNotNull()
        & F.col(p + "user.screen_name").isNotNull() & (F.col(p + "user.screen_name") != "")
        & F.col(p + "text").isNotNull() & (F.col(p + "text") != "")
    )


def has_point() -> Column:
    """At least two coordinates, the first two non-NULL."""
    coords = F.col("post.geo.coordinates")
    return (coords.isNotNull() & (F.size(coords) >= 2)
            & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull())


def distance_from_centre(centre=SEARCH_CENTRE) -> Column:
    coords = F.col("post.geo.coordinates")
    return haversine_km(F.lit(centre[0]), F.lit(centre[1]), F.get(coords, 0), F.get(coords, 1))


def in_radius(centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> Column:
    """Within radius_km of the fixed centre (inclusive), box test first."""
    coords = F.col("post.geo.coordinates")
    box = within_box(F.get(coords, 0), F.get(coords, 1), centre, radius_km)
    return has_point() & box & (distance_from_centre(centre) <= radius_km)


def is_accepted_element(centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> Column:
    return is_geotagged() & is_valid_post() & in_radius(centre, radius_km)


def earliest_copy(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep, per key, the copy from the earliest fetched page, then lowest page
    id, then first position. One shuffle on the key; no copy is lost."""
    order = Window.partitionBy(key).orderBy("fetched_at", "page_id", "position")
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def accepted_posts(pages: DataFrame, centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """One row per accepted post id: its chosen element with page context.

    Columns: page_id, fetched_at, position, post (the element struct), id.
    """
    flat = flatten_pages(pages).where(is_accepted_element(centre, radius_km))
    return earliest_copy(flat.withColumn("id", F.col("post.id")))


def accepted_table(accepted: DataFrame) -> DataFrame:
    """id, ts, screen_name, text, latitude, longitude of accepted posts.

    ts is the fetched_at of the page holding the copy used: the ingest clock.
    """
    coords = F.col("post.geo.coordinates")
    return accepted.select(
        "id", F.col("fetched_at").alias("ts"),
        F.col("post.user.screen_name").alias("screen_name"), F.col("post.text").alias("text"),
        F.get(coords, 0).alias("latitude"), F.get(coords, 1).alias("longitude"),
    )


def stamp_ingest_time(df: DataFrame, clock: Column, out: str = "ts") -> DataFrame:
    """Stamp rows with an ingest time taken from a supplied clock column."""
    return df.withColumn(out, clock)


def rejection_reason(centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> Column:
    """The first validation check an element fails, or NULL when it passes all."""
    p = "post."
    coords = F.col(p + "geo.coordinates")
    return (
        F.when(F.col(p + "geo").isNull(), "no_geo")
        .when(F.col(p + "id").isNull() | (F.col(p + "id") == 0), "bad_id")
        .when(F.col(p + "user").isNull(), "no_user")
        .when(F.col(p + "user.screen_name").isNull() | (F.col(p + "user.screen_name") == ""), "no_screen_name")
        .when(F.col(p + "text").isNull() | (F.col(p + "text") == ""), "no_text")
        .when(coords.isNull() | (F.size(coords) == 0), "no_coordinates")
        .when(~has_point(), "bad_point")
        .when(distance_from_centre(centre) > radius_km, "outside_radius")
    )


def rejection_counts(pages: DataFrame, centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Count elements by the first check they fail; repeats of an accepted id
    count as 'repeat', the chosen copies as 'accepted'.

    Every id that passes all checks is accepted once, so 'accepted' is the
    number of distinct passing ids and 'repeat' the other passing elements.
    Both come from one aggregation with map-side partial counts; no row is
    ordered or gathered per id.
    """
    flat = flatten_pages(pages, ("id", "user", "text", "geo")).select(rejection_reason(centre, radius_km).alias("reason"),
                                       F.col("post.id").alias("id"))
    failed = flat.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("posts"))
    passing = flat.where(F.col("reason").isNull()).agg(
        F.count(F.lit(1)).alias("elements"), F.count_distinct("id").alias("ids"))
    passed = passing.select(F.inline(F.array(
        F.struct(F.lit("accepted").alias("reason"), F.col("ids").alias("posts")),
        F.struct(F.lit("repeat").alias("reason"), (F.col("elements") - F.col("ids")).alias("posts")),
    ))).where(F.col("posts") > 0)
    return failed.unionByName(passed)


def advance_cursor(accepted: DataFrame, previous: int = -1) -> DataFrame:
    """The resume cursor: the largest accepted id, or the previous cursor.

    ``accepted`` may hold several copies of an id; the maximum is the same.
    """
    return accepted.agg(F.coalesce(F.max("id"), F.lit(previous).cast("bigint")).alias("cursor"))


def accepted_elements(pages: DataFrame, centre=SEARCH_CENTRE, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Every element that passes all checks, copies included, with its id."""
    flat = flatten_pages(pages, ("id", "user", "text", "geo")).where(is_accepted_element(centre, radius_km))
    return flat.withColumn("id", F.col("post.id"))


def page_since_id(pages: DataFrame, cursor: int = -1, n: int = 100) -> DataFrame:
    """At most n distinct post ids above the cursor, smallest first, whatever
    their validity; each from its earliest copy.

    The n smallest distinct ids are found first (a per-partition top-n then
    a merge of n rows each); only the copies of those ids are then ordered,
    through a broadcast semi-join of at most n keys.
    """
    flat = flatten_pages(pages, ("id", "user")).where(F.col("post.id") > F.lit(cursor))
    flat = flat.withColumn("id", F.col("post.id"))
    first_ids = flat.select("id").distinct().orderBy("id").limit(n)
    chosen = flat.join(F.broadcast(first_ids), "id", "left_semi")
    firsts = earliest_copy(chosen)
    return firsts.select("id", "page_id", "fetched_at", F.col("post.user.screen_name").alias("screen_name")) \
        .orderBy("id")


def build_quote_requests(posts: DataFrame, seats: int = SEAT_COUNT) -> DataFrame:
    """One zero-length trip request per post, at its point, for a fixed seat count."""
    return posts.select(
        "id",
        F.col("latitude").alias("start_latitude"), F.col("longitude").alias("start_longitude"),
        F.col("latitude").alias("end_latitude"), F.col("longitude").alias("end_longitude"),
        F.lit(seats).cast("int").alias("seat_count"),
    )


def geocode_text(radius_km: float = SEARCH_RADIUS_KM) -> Column:
    coords = F.col("post.geo.coordinates")
    return format_geocode(F.get(coords, 0), F.get(coords, 1), radius_km)
