"""Fare forecasts by place and time, learned from archived fares.

A product's expected fare is its mean, times how far fares near the point and
fares at that hour of the day lie above or below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of a grid cell in degrees, about 2 km.
CELL = 0.02


def cell_and_hour(time: str = "ts") -> list[Column]:
    """The grid cell of a row's latitude and longitude, and its UTC hour of the day."""
    hour = F.floor(F.pmod(F.unix_micros(time), F.lit(86_400_000_000)) / 3_600_000_000).cast("int")
    return [F.floor(F.col("latitude") / CELL).alias("row"), F.floor(F.col("longitude") / CELL).alias("column"), hour.alias("hour")]


def fare_sums(observations: DataFrame, products: tuple[str, ...]) -> DataFrame:
    """Number and sum of the high fares per product, grid cell and hour of the day; NULL fares are left out."""
    highs = F.array(*[F.struct(F.lit(p).alias("product"), F.get(p, 1).alias("high")) for p in products])
    return (observations.select(*cell_and_hour(), F.inline(highs)).where(F.col("high").isNotNull())
            .groupBy("product", "row", "column", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("high").alias("total")))


def forecast(wanted: DataFrame, sums: DataFrame, prior: float = 20.0) -> DataFrame:
    """`wanted` (product, ts, latitude, longitude and more) with forecast_high, NULL for products without a fare.

    Means of few fares are drawn towards the product's mean, as if `prior` more
    fares had cost just that. A place or an hour without fares changes nothing.
    """
    means = sums.groupBy("product").agg((F.sum("total") / F.sum("n")).alias("mean"))

    def factor(by: list[str], name: str) -> DataFrame:
        pooled = sums.groupBy("product", *by).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(F.broadcast(means), "product")
        drawn = F.try_divide(F.col("total") + prior * F.col("mean"), (F.col("n") + prior) * F.col("mean"))
        return pooled.select("product", *by, drawn.alias(name))

    # There is one mean for each product and 24 hours, whatever the archive's size.
    found = (wanted.select("*", *cell_and_hour())
             .join(factor(["row", "column"], "place"), ["product", "row", "column"], "left")
             .join(F.broadcast(factor(["hour"], "time")), ["product", "hour"], "left")
             .join(F.broadcast(means), "product", "left"))
    expected = F.col("mean") * F.coalesce("place", F.lit(1.0)) * F.coalesce("time", F.lit(1.0))
    return found.select(*wanted.columns, expected.alias("forecast_high"))
