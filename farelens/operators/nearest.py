"""Nearest named place lookups on a sphere.

* ``nearest_place_to_centres``: the k cluster centres are a bounded handful,
  so each place computes its distance to every centre in one row-local
  expression and a single global aggregation keeps the nearest per centre.
  No join and no pairs table.
* ``nearest_road_within``: both sides are large. Points and places meet in a
  latitude-band / longitude-cell grid whose cells are at least the search
  distance wide, so only places in the 3 x 3 neighbouring cells are compared.
  Posts are first collapsed to distinct points (a venue shared by many posts
  becomes one row), and the per-point result is joined back on the point.
  Where places crowd, nearby ones are searched first, on a finer grid; cells
  that hold a large share of all points are dealt to many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.constants import EARTH_RADIUS_KM
from farelens.functions.geo import haversine_km
from farelens.operators.kmeans import KMeansFit
from farelens.session import materialize


def nearest_place_to_centres(places: DataFrame, centres_deg: list[tuple[float, float]],
                             radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """cluster, place_id, road, distance_km of the nearest place to each centre.

    Every place counts, with or without a road; ties go to the lower place_id.
    """
    aggs = []
    for i, (clat, clon) in enumerate(centres_deg):
        d = haversine_km(F.lit(clat), F.lit(clon), F.col("latitude"), F.col("longitude"), radius_km)
        best = F.min_by(F.struct(F.col("place_id"), F.col("road"), d.alias("distance_km")),
                        F.struct(d, F.col("place_id")))
        aggs.append(best.alias(f"c{i}"))
    if not aggs:
        raise ValueError("no centres")
    row = places.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(i).alias("cluster"), F.col(f"c{i}").alias("p")) for i in range(len(aggs))])
    return row.select(F.inline(stacked)).select(
        "cluster", F.col("p.place_id").alias("place_id"), F.col("p.road").alias("road"),
        F.col("p.distance_km").alias("distance_km"))


def centroid_map(spark: SparkSession, fit: KMeansFit, places: DataFrame) -> DataFrame:
    """cluster, latitude, longitude of each centre and the road of its nearest place."""
    names = nearest_place_to_centres(places, fit.centres_deg)
    return fit.centroids(spark).join(names.select("cluster", "road"), "cluster", "left").select(
        "cluster", "latitude", "longitude", "road")


def _band_height_deg(max_km: float, radius_km: float) -> float:
    return math.degrees(max_km / radius_km) * 1.01


def _band_cells(band: Column, h: float, max_km: float, radius_km: float) -> Column:
    """Number of longitude cells in a latitude band: each at least as wide
    as the largest longitude span max_km can cover from inside the band."""
    lo = band * F.lit(h)
    hi = lo + F.lit(h)
    worst = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    ang = max_km / radius_km
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(worst))
    span = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(1.01)
    cells = F.floor(F.lit(360.0) / span)
    return F.when((ratio >= 1.0) | (worst >= 90.0), F.lit(1)).otherwise(F.greatest(cells, F.lit(1))).cast("long")


def _cell(lon: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / cells)).cast("long"), cells)


def nearest_road_within(points: DataFrame, places: DataFrame, max_km: float,
                        radius_km: float = EARTH_RADIUS_KM, busy_cells: int = 1000) -> DataFrame:
    """For each distinct (latitude, longitude) of ``points``, the nearest place
    within max_km: latitude, longitude, place_id, road, distance_km.

    Points with no place in reach are kept with NULLs. Ties go to the lower
    place_id. Places are replicated into the 3 x 3 neighbouring cells; each
    point lives in exactly one cell, so the per-point minimum reuses the
    join's partitioning. A cell with over one in `busy_cells` of all points is
    cut into parts of about that many, each with its own copy of the places.
    """
    h = _band_height_deg(max_km, radius_km)
    pts = points.select("latitude", "longitude").distinct()
    pband = F.floor(F.col("latitude") / F.lit(h)).cast("long")
    pts = pts.withColumn("band", pband).withColumn("cell", _cell(F.col("longitude"), _band_cells(F.col("band"), h, max_km, radius_km)))

    cells = materialize(pts.groupBy("band", "cell").agg(F.count(F.lit(1)).alias("n")))
    share = (cells.agg(F.sum("n")).first()[0] or 0) / busy_cells
    busy = F.broadcast(cells.where(F.col("n") > max(share, 1)).select("band", "cell", F.ceil(F.col("n") / max(share, 1)).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    pts = pts.join(busy, ["band", "cell"], "left").withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), parts)).drop("parts")

    own_band = F.floor(F.col("p_lat") / F.lit(h)).cast("long")
    # Places sharing one exact point can only ever win as the lowest id among
    # them, so each point keeps just that place before the replication.
    pl = places.groupBy(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")).agg(
        F.min_by(F.struct("place_id", "road"), F.col("place_id")).alias("_p"))
    pl = pl.select(F.col("_p.place_id").alias("place_id"), F.col("_p.road").alias("road"), "p_lat", "p_lon")
    pl = pl.withColumn("band", F.explode(F.array(own_band - 1, own_band, own_band + 1)))
    cells = _band_cells(F.col("band"), h, max_km, radius_km)
    mid = _cell(F.col("p_lon"), cells)
    pl = pl.withColumn("cell", F.explode(F.array_distinct(F.array(
        F.pmod(mid - 1, cells), mid, F.pmod(mid + 1, cells)))))

    pl = pl.join(busy, ["band", "cell"], "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")

    # Least distances alone are summed up by hash as the pairs are made. Keeping the place beside them would sort
    # all pairs, on disk. Only the places at the least distance are then looked up, with room for rounding.
    in_cell, point = ["band", "cell", "part"], ["band", "cell", "part", "latitude", "longitude"]
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"), radius_km)
    least = pts.join(pl, in_cell, "left").groupBy(*point).agg(F.min(F.when(d <= F.lit(max_km), d)).alias("_least"))
    near = least.alias("a").join(pl.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in in_cell] + [
        d <= F.col("_least") * (1 + 1e-9) + 1e-9, d <= F.lit(max_km)], "left")
    best = F.min_by(F.struct("place_id", "road", d.alias("distance_km")), F.when(F.col("place_id").isNotNull(), F.struct(d, "place_id")))
    per_point = near.groupBy(*[F.col(f"a.{c}") for c in point]).agg(best.alias("b"))
    return per_point.select("latitude", "longitude", F.col("b.place_id").alias("place_id"),
                            F.col("b.road").alias("road"), F.col("b.distance_km").alias("distance_km"))


def search_distances(places: DataFrame, max_km: float, radius_km: float = EARTH_RADIUS_KM, crowd: int = 250) -> list[float]:
    """Distances to search one after the other: as many steps as the cell with most places needs.

    Each step is four times the one before and ends at max_km, so that the cells
    of the first hold about `crowd` places at most.
    """
    h = _band_height_deg(max_km, radius_km)
    band = F.floor(F.col("latitude") / F.lit(h)).cast("long")
    cell = _cell(F.col("longitude"), _band_cells(band, h, max_km, radius_km))
    most = places.groupBy(band, cell).count().agg(F.max("count")).first()[0] or 0
    steps = math.ceil(math.log(most / crowd, 16)) if most > crowd else 0
    return [max_km / 4 ** i for i in range(steps, -1, -1)]


def nearest_road_by_steps(points: DataFrame, places: DataFrame, max_km: float, radius_km: float = EARTH_RADIUS_KM,
                          crowd: int = 250) -> DataFrame:
    """The result of `nearest_road_within`, with fewer pairs compared where places crowd.

    A place found within a short distance is the nearest of all, so only the
    other points are searched again further out.
    """
    done = None
    for km in search_distances(places, max_km, radius_km, crowd):
        found = materialize(nearest_road_within(points, places, km, radius_km))
        points = found.where("place_id is null")
        near = found.where("place_id is not null")
        done = near if done is None else done.unionByName(near)
    return done.unionByName(points)


def nearest_road_per_post(posts: DataFrame, places: DataFrame, max_km: float = 2.0,
                          radius_km: float = EARTH_RADIUS_KM, busy_points: int = 1000) -> DataFrame:
    """id, place_id, road, distance_km of the nearest named road within max_km.

    A point that holds over one in `busy_points` of all posts would send them
    all to one task. There are fewer than `busy_points` of these, so they are
    broadcast; the posts of all other points are joined by a shuffle.
    """
    located = posts.select("id", "latitude", "longitude")
    point = ["latitude", "longitude"]
    counts = materialize(located.groupBy(*point).agg(F.count(F.lit(1)).alias("posts")))
    share = (counts.agg(F.sum("posts")).first()[0] or 0) / busy_points
    busy = counts.where(F.col("posts") > share).select(*point)
    per_point = nearest_road_by_steps(counts, places.where(F.col("road").isNotNull()), max_km, radius_km)
    at_busy = located.join(F.broadcast(per_point.join(F.broadcast(busy), point)), point)
    elsewhere = located.join(F.broadcast(busy), point, "left_anti").join(per_point, point, "left")
    return at_busy.unionByName(elsewhere).select("id", "place_id", "road", "distance_km")
