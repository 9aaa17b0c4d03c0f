"""Fare reports over labelled observations.

Every report starts from the long fares table (one row per observation and
analysed product) and aggregates with partial, map-side combined
aggregation, so hot areas or hours never gather their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.constants import PRODUCTS
from farelens.functions.timefmt import hour_start
from farelens.operators import kmeans, quotes


def unpivot_products(labelled: DataFrame, products=PRODUCTS) -> DataFrame:
    """One row per (observation, product): id, ts, cluster, product, low, high."""
    pairs = F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("pair")) for p in products])
    return labelled.select("id", "ts", "cluster", F.inline(pairs)).select(
        "id", "ts", "cluster", "product",
        F.get("pair", 0).alias("low"), F.get("pair", 1).alias("high"),
    )


def price_vs_time(fares: DataFrame) -> DataFrame:
    """Every (time, high fare) point per product: the fare-against-time chart."""
    return fares.select("product", "ts", "high")


def price_by_cluster(fares: DataFrame) -> DataFrame:
    """Every (cluster, high fare) point per product: the fare-by-area chart."""
    return fares.select("product", "cluster", "high")


def _high_stats(high: str = "high") -> list[Column]:
    return [
        F.count(high).alias("n"),
        F.min(high).alias("min_high"),
        F.avg(high).alias("avg_high"),
        F.max(high).alias("max_high"),
    ]


def price_summary_by_time(fares: DataFrame) -> DataFrame:
    """High-fare count, min, mean and max per UTC hour and product."""
    return fares.groupBy(hour_start("ts").alias("window_start"), "product").agg(*_high_stats())


def price_summary_by_cluster(fares: DataFrame, centres_deg: list[tuple[float, float]]) -> DataFrame:
    """High-fare range per area and product, with the area's centre.

    The centre comes from a row-local lookup in the k frozen centres, so the
    64-row result needs no join.
    """
    stats = fares.groupBy("cluster", "product").agg(*_high_stats())
    table = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in centres_deg])
    centre = F.get(table, F.col("cluster"))
    return stats.select(
        "cluster", centre["lat"].alias("latitude"), centre["lon"].alias("longitude"),
        "product", "n", "min_high", "avg_high", "max_high",
    )


def surge_index(fares: DataFrame) -> DataFrame:
    """Hourly mean high fare over the area's overall mean, per product and area.

    Hourly sums and counts are aggregated first; the per-area base is then a
    window over those few rows per (product, cluster), not over raw fares.
    """
    hourly = fares.groupBy("product", "cluster", hour_start("ts").alias("hour_start")).agg(
        F.count("high").alias("n"), F.sum("high").alias("_sum"))
    area = Window.partitionBy("product", "cluster")
    base_n = F.sum("n").over(area)
    base_sum = F.sum("_sum").over(area)
    mean_high = F.when(F.col("n") > 0, F.col("_sum") / F.col("n"))
    base_high = F.when(base_n > 0, base_sum / base_n)
    out = hourly.select("product", "cluster", "hour_start", "n", mean_high.alias("mean_high"),
                        base_high.alias("base_high"))
    return out.withColumn("surge_index", F.try_divide("mean_high", F.nullif("base_high", F.lit(0.0))))


def top_surge_hours(surge: DataFrame, top: int = 3, min_n: int = 5) -> DataFrame:
    """Per product, the top area-hours by surge index among well-observed hours."""
    kept = surge.where((F.col("n") >= min_n) & F.col("surge_index").isNotNull())
    order = Window.partitionBy("product").orderBy(F.col("surge_index").desc(), "hour_start", "cluster")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "product", F.col("rank").cast("int").alias("rank"), "cluster", "hour_start", "surge_index", "n")


def fare_quantiles_by_cluster(fares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the high fare per area and product."""
    q = F.percentile_approx("high", [0.5, 0.9], accuracy)
    stats = fares.where(F.col("high").isNotNull()).groupBy("cluster", "product").agg(
        F.count("high").alias("n"), q.alias("_q"))
    return stats.select("cluster", "product", "n", F.get("_q", 0).alias("p50_high"), F.get("_q", 1).alias("p90_high"))


def fare_by_hour_of_day(fares: DataFrame) -> DataFrame:
    """High-fare count, min, mean and max per product and UTC hour of day (0-23).

    The daily profile behind the surge question: all days are pooled, so a
    fixed hour of day is compared across the whole period.
    """
    day, hour = 86_400_000_000, 3_600_000_000
    hod = F.floor(F.pmod(F.unix_micros("ts"), F.lit(day)) / F.lit(hour)).cast("int")
    return fares.groupBy("product", hod.alias("hour_of_day")).agg(*_high_stats())


def fare_spread_by_cluster(fares: DataFrame) -> DataFrame:
    """Mean width of the quoted range (high - low) per area and product.

    n counts the rows where both ends are present; mean_spread is NULL when
    there are none.
    """
    both = F.col("low").isNotNull() & F.col("high").isNotNull()
    width = F.when(both, F.col("high") - F.col("low"))
    return fares.groupBy("cluster", "product").agg(
        F.count(width).alias("n"), F.avg(width).alias("mean_spread"), F.max(width).alias("max_spread"))


def quoted_prices(winning: DataFrame, centres_deg: list[tuple[float, float]]) -> DataFrame:
    """cluster, product, multiplier and high of every price in each post's winning response.

    The area is that of the response's own point; responses without two finite
    coordinates are left out.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    located = winning.where(finite("start_latitude") & finite("start_longitude")).select(
        F.col("start_latitude").alias("latitude"), F.col("start_longitude").alias("longitude"),
        quotes.surge_prices(F.col("body")).alias("entries"))
    return kmeans.assign_degrees(located, centres_deg).select("cluster", F.inline("entries"))


def quoted_surge(prices: DataFrame) -> DataFrame:
    """The service's surge multiplier per area and product, over the rows of `quoted_prices`."""
    return prices.groupBy("cluster", "product").agg(
        F.count("multiplier").alias("n"), F.count_if(F.col("multiplier") > 1).alias("surged"),
        F.avg("multiplier").alias("avg_multiplier"), F.max("multiplier").alias("max_multiplier"))


def surge_index_check(prices: DataFrame) -> DataFrame:
    """How far high fares lie above their area's mean at each multiplier the service reports.

    Fares are summed per product, area and multiplier first. The area's mean
    and each multiplier's mean ratio come from these few sums. Areas whose
    mean is 0 have no ratio and are left out.
    """
    both = prices.where(F.col("multiplier").isNotNull() & F.col("high").isNotNull())
    sums = both.groupBy("product", "cluster", "multiplier").agg(F.count(F.lit(1)).alias("n"), F.sum("high").alias("high"))
    area = Window.partitionBy("product", "cluster")
    based = sums.withColumn("base_high", F.sum("high").over(area) / F.sum("n").over(area)).where("base_high <> 0")
    return based.groupBy("product", "multiplier").agg(
        F.sum("n").alias("n"), (F.sum(F.col("high") / F.col("base_high")) / F.sum("n")).alias("avg_ratio"))


def surge_map(posts: DataFrame, prices: DataFrame, centres: DataFrame) -> DataFrame:
    """The service's multiplier per UTC hour and area, with the area's centre and road.

    `posts` has id, ts and cluster; `prices` has post_id and the entries of
    `quotes.surge_prices`; `centres` has one row per area. `latest` marks each
    area's last hour.
    """
    hourly = (posts.join(prices, posts["id"] == prices["post_id"])
              .select(hour_start("ts").alias("hour_start"), "cluster", F.inline("entries"))
              .groupBy("hour_start", "cluster")
              .agg(F.count("multiplier").alias("n"), F.avg("multiplier").alias("avg_multiplier"),
                   F.max("multiplier").alias("max_multiplier"))
              .where("n > 0"))
    last = F.max("hour_start").over(Window.partitionBy("cluster"))
    return hourly.withColumn("latest", F.col("hour_start") == last).join(F.broadcast(centres), "cluster", "left").select(
        "hour_start", "cluster", "latitude", "longitude", "road", "n", "avg_multiplier", "max_multiplier", "latest")


def quote_coverage(posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Posts per area and number of quote requests, how many were quoted, and the area's quoted share.

    `posts` has id and cluster; `responses` has post_id and prices, NULL when unusable.
    """
    asked = responses.groupBy("post_id").agg(F.count(F.lit(1)).alias("requests"), F.count("prices").alias("usable"))
    counts = (posts.join(asked, posts["id"] == asked["post_id"], "left")
              .groupBy("cluster", F.coalesce("requests", F.lit(0)).alias("requests"))
              .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("usable") > 0).alias("quoted")))
    area = Window.partitionBy("cluster")
    return counts.withColumn("cluster_share", F.sum("quoted").over(area) / F.sum("posts").over(area))
