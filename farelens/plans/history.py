"""One stored history of posts and fares, from the old archive and from new ingests.

Each post is held once. A newly ingested post replaces an archived one. Of
archived copies the last delivered counts, of ingested copies the one on the
earliest fetched page. So the order in which sources are merged plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.timefmt import parse_utc
from farelens.plans.ingest import INGEST_COLUMNS, ingest_table
from farelens.sources import archive, keyed

#: The copy of a post that is last in this order counts.
VERSION = ["ingested", "moment", "path", "place", "position"]
#: The JSON text of a list of two numbers or nulls.
NUMBERS = r"^\[(null|[-+.0-9E]+),(null|[-+.0-9E]+)\]$"


def listed_fares(rec: str = "rec") -> Column:
    """Every top-level field of a record that is a [low, high] pair of numbers or nulls, by its exact name."""
    fields = lambda kind: F.try_variant_get(F.col(rec), "$", f"map<string, {kind}>")
    # Text that is read as a number, and true, also make doubles, so the JSON text of the list decides.
    pair = lambda name, items, text: F.when((F.size(items) == 2) & text.rlike(NUMBERS), F.struct(
        F.get(items, 0).alias("low"), F.get(items, 1).alias("high")))
    pairs = F.map_zip_with(fields("array<double>"), fields("string"), pair)
    return F.map_filter(pairs, lambda name, found: found.isNotNull())


def archived_posts(chunks: DataFrame) -> DataFrame:
    """Archived records with a usable id, complete or not, in the columns of the ingest."""
    field = archive.field
    return archive.split_records(chunks).where(~F.col("corrupt")).select(
        field("$.id", "bigint").alias("id"), parse_utc(field("$.timestamp", "string")).alias("ts"),
        field("$.user.screen_name", "string").alias("screen_name"), field("$.text", "string").alias("text"),
        field("$.geo.coordinates[0]", "double").alias("latitude"),
        field("$.geo.coordinates[1]", "double").alias("longitude"), listed_fares().alias("fares"),
        F.lit(False).alias("ingested"), F.unix_micros("delivered_at").alias("moment"), "path",
        F.col("byte_offset").alias("place"), F.col("record_no").alias("position")).where("id <> 0")


def ingested_posts(enriched: DataFrame) -> DataFrame:
    """Enriched posts as versions in the history; an earlier copy is the later version."""
    return ingest_table(enriched, ["fetched_at", "page_id", "position"]).select(
        *INGEST_COLUMNS, F.lit(True).alias("ingested"), (-F.unix_micros("fetched_at")).alias("moment"),
        F.lit("").alias("path"), (-F.col("page_id")).alias("place"), (-F.col("position")).alias("position"))


def merge_history(spark: SparkSession, versions: DataFrame, target: str) -> None:
    """Merge posts into the stored history; merging them again changes nothing."""
    keyed.merge_keyed(spark, versions, target, "id", VERSION)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*INGEST_COLUMNS)
