"""k-means clustering of post locations.

Two fits are offered:

* ``fit_lloyd``: a deterministic Lloyd's algorithm on integer micro-degrees.
  Points are first collapsed to distinct locations with a weight (a map-side
  combined aggregation, so a venue shared by millions of posts costs one
  row), then each move is one aggregation over those weighted points that
  returns only k sums to the driver. Sums are exact integers, so the result
  does not depend on partitioning or on the order of rows.
* ``fit_mllib``: Spark MLlib's KMeans with a random start from a seed.

Assignment is a row-local expression over the k frozen centres, so labelling
any number of rows needs neither a join nor a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.constants import K_CLUSTERS, K_MOVES
from farelens.session import materialize


def micro(c) -> Column:
    """Degrees as integer micro-degrees, rounded half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(1e6)).cast("bigint")


def nearest_centre(x: Column, y: Column, centres: list[tuple[float, float]]) -> Column:
    """struct(d2, cluster) of the centre nearest to (x, y).

    The distance is dx*dx + dy*dy in doubles; ties go to the lower cluster,
    and a missing point to the first one.
    """
    if not centres:
        raise ValueError("no centres")
    distances = []
    for cx, cy in centres:
        dx = x - F.lit(float(cx))
        dy = y - F.lit(float(cy))
        distances.append(dx * dx + dy * dy)
    least = F.array_min(F.array(*distances))
    first = F.array_position(F.array(*distances), least).cast("int") - 1
    return F.struct(least.alias("d2"), F.coalesce(first, F.lit(0)).alias("cluster"))


@dataclass(frozen=True)
class KMeansFit:
    """Fitted centres in micro-degrees, with the last assignment's sizes."""

    centres_e6: tuple[tuple[float, float], ...]
    sizes: tuple[int, ...]
    moves: int

    @property
    def centres_deg(self) -> list[tuple[float, float]]:
        return [(x / 1e6, y / 1e6) for x, y in self.centres_e6]

    def centroids(self, spark: SparkSession) -> DataFrame:
        """The centres as a small table: cluster, latitude, longitude."""
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("latitude", T.DoubleType(), False),
            T.StructField("longitude", T.DoubleType(), False),
        ])
        rows = [(i, lat, lon) for i, (lat, lon) in enumerate(self.centres_deg)]
        return spark.createDataFrame(rows, schema)

    def fit_table(self, spark: SparkSession) -> DataFrame:
        """cluster, n, latitude, longitude of the fit."""
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("latitude", T.DoubleType(), False),
            T.StructField("longitude", T.DoubleType(), False),
        ])
        rows = [(i, int(n), lat, lon) for i, ((lat, lon), n) in enumerate(zip(self.centres_deg, self.sizes))]
        return spark.createDataFrame(rows, schema)


def weighted_points(obs: DataFrame, lat: str = "latitude", lon: str = "longitude", id_col: str = "id") -> DataFrame:
    """Distinct micro-degree points with their weight and smallest id."""
    pts = obs.select(micro(lat).alias("x"), micro(lon).alias("y"), F.col(id_col).alias("id"))
    return pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("first_id"))


#: Coordinates are summed in three parts of so many bits. Each sum fits 64 bits for up to 2**41 observations.
PART_BITS = 22


def _parts(c: str) -> list[Column]:
    """An integer as three parts, lowest first; the highest carries the sign."""
    low = F.lit((1 << PART_BITS) - 1)
    return [F.col(c).bitwiseAND(low), F.shiftright(c, PART_BITS).bitwiseAND(low), F.shiftright(c, 2 * PART_BITS)]


def _move(weighted: DataFrame, centres: list[tuple[float, float]]) -> dict[int, tuple[int, int, int]]:
    label = nearest_centre(F.col("x").cast("double"), F.col("y").cast("double"), centres)["cluster"]
    sums = [F.sum(part * F.col("w")).alias(f"{c}{i}") for c in ("x", "y") for i, part in enumerate(_parts(c))]
    rows = weighted.withColumn("cluster", label).groupBy("cluster").agg(*sums, F.sum("w").alias("n")).collect()
    whole = lambda r, c: sum(r[f"{c}{i}"] << (i * PART_BITS) for i in range(3))
    return {r["cluster"]: (whole(r, "x"), whole(r, "y"), r["n"]) for r in rows}


def fit_lloyd(obs: DataFrame, k: int = K_CLUSTERS, moves: int = K_MOVES,
              lat: str = "latitude", lon: str = "longitude", id_col: str = "id",
              start: tuple[tuple[float, float], ...] | None = None) -> KMeansFit:
    """Deterministic Lloyd's k-means on micro-degree points.

    Start: the given centres, or the first k distinct points in (id, latitude,
    longitude) order, NULL ids last. Each move puts a centre at the exact mean of its points;
    an empty cluster keeps its centre. Moves stop early once the centres no
    longer change, since later moves could not change them either.
    """
    # Every move reads all points, so they are also kept in memory, as far as they fit.
    weighted = materialize(weighted_points(obs, lat, lon, id_col)).persist()
    try:
        first = start or (
            weighted.orderBy(F.col("first_id").asc_nulls_last(), "x", "y").limit(k).select("x", "y").collect()
        )
        if not first:
            raise ValueError("k-means needs at least one observation")
        centres = [(float(x), float(y)) for x, y in first]
        done = 0
        sizes = None
        for _ in range(moves):
            sums = _move(weighted, centres)
            new = []
            for i, c in enumerate(centres):
                if i in sums:
                    sx, sy, n = sums[i]
                    new.append((float(Fraction(sx, n)), float(Fraction(sy, n))))
                else:
                    new.append(c)
            done += 1
            if new == centres:
                # The sums just taken are the assignment to the final centres.
                sizes = sums
                break
            centres = new
        if sizes is None:
            sizes = _move(weighted, centres)
        return KMeansFit(tuple(centres), tuple(sizes.get(i, (0, 0, 0))[2] for i in range(len(centres))), done)
    finally:
        weighted.unpersist()


def assign_micro(obs: DataFrame, fit: KMeansFit, lat: str = "latitude", lon: str = "longitude",
                 out: str = "cluster") -> DataFrame:
    """Label rows with the nearest centre by squared micro-degree distance."""
    best = nearest_centre(micro(lat).cast("double"), micro(lon).cast("double"), list(fit.centres_e6))
    return obs.withColumn(out, best["cluster"])


def assign_degrees(df: DataFrame, centres_deg: list[tuple[float, float]], lat: str = "latitude",
                   lon: str = "longitude", out: str = "cluster", dist: str | None = None) -> DataFrame:
    """Label rows with the nearest centre by squared difference in degrees."""
    best = nearest_centre(F.col(lat), F.col(lon), centres_deg)
    df = df.withColumn("_best", best).withColumn(out, F.col("_best.cluster"))
    if dist:
        df = df.withColumn(dist, F.sqrt(F.col("_best.d2")))
    return df.drop("_best")


def cluster_cost(labelled: DataFrame, fit: KMeansFit, lat: str = "latitude", lon: str = "longitude",
                 cluster: str = "cluster") -> DataFrame:
    """Within-cluster sum of squared degree distances, one row per cluster.

    Each row finds its centre by index in the k frozen centres, so no join
    is needed; the sums are combined map-side.
    """
    table = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in fit.centres_deg])
    centre = F.get(table, F.col(cluster))
    sq = F.pow(F.col(lat) - centre["lat"], 2) + F.pow(F.col(lon) - centre["lon"], 2)
    return labelled.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("cost"))


def fit_mllib(obs: DataFrame, k: int = K_CLUSTERS, max_iter: int = K_MOVES, seed: int = 1,
              lat: str = "latitude", lon: str = "longitude") -> list[tuple[float, float]]:
    """MLlib KMeans with random start, on plain degrees; returns distinct centres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = obs.select(array_to_vector(F.array(F.col(lat), F.col(lon))).alias("features"))
    feats = materialize(feats)
    try:
        if feats.limit(1).count() == 0:
            raise ValueError("k-means needs at least one observation")
        model = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, featuresCol="features").fit(feats)
    finally:
        feats.unpersist()
    centres: list[tuple[float, float]] = []
    for c in model.clusterCenters():
        pt = (float(c[0]), float(c[1]))
        if pt not in centres:
            centres.append(pt)
    return centres
