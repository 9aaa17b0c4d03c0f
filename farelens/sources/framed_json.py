"""The legacy framed JSON archive format, written and read by Spark.

Each record is written as one JSON object followed by the four-character
terminator and no newline, into dt=<UTC date>/hour=<UTC hour> folders.
Writes always append, so earlier files are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.constants import RECORD_TERMINATOR

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def utc_date_hour(ts) -> tuple:
    """UTC date and hour of an instant, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_DAY))
    hour = F.floor((micros - days * F.lit(_DAY)) / F.lit(_HOUR))
    return F.date_from_unix_date(days.cast("int")).alias("dt"), hour.cast("int").alias("hour")


def write_framed_json(records: DataFrame, out_dir: str, record: str = "record", ts: str = "ts") -> None:
    """Append each record text, terminated, into its date and hour folder.

    Rows are rebalanced on (dt, hour) first, so each hour folder gets few
    files instead of one per input partition; adaptive execution splits a
    hot hour over several tasks and merges quiet ones.
    """
    dt, hour = utc_date_hour(ts)
    (records.select(F.col(record).alias("value"), dt, hour)
     .hint("rebalance", F.col("dt"), F.col("hour"))
     .write.mode("append").option("lineSep", RECORD_TERMINATOR)
     .partitionBy("dt", "hour").text(out_dir))


def read_framed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back: one row per record text, with dt and hour."""
    df = spark.read.option("lineSep", RECORD_TERMINATOR).text(path)
    return df.where(F.col("value") != "").select(F.col("value").alias("record"), "dt", "hour")


def framed_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records as chunks of one record, the form that archive.split_records takes."""
    rows = read_framed_json(spark, path)
    return rows.select(F.concat_ws("/", F.col("dt").cast("string"), F.col("hour").cast("string")).alias("path"),
                       F.lit(0).cast("long").alias("byte_offset"), F.col("record").alias("body"))
