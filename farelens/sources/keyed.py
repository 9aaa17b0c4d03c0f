"""A stored observations table keyed by post id, maintained by merges.

Re-deliveries and reruns must never duplicate rows, so each merge keeps,
per id, the copy with the latest delivered_at (then highest path,
byte_offset, record_no). The table is split by ranges of the id. Ids grow
with time, so a merge of recent rows reads and rewrites only the latest
ranges, using dynamic partition overwrite, and the number of ranges grows with
the time covered. Rows merged with stored ones are checkpointed to the shared
folder before the rewrite, so the write never reads files it replaces.
Merging the same input twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from farelens.operators.observations import observations
from farelens.session import materialize

KEYED_COLUMNS = ["id", "ts", "text", "latitude", "longitude", "path", "delivered_at", "byte_offset", "record_no"]
#: Ids hold milliseconds from bit 22 on, so one range holds the ids of one day.
IDS_PER_RANGE = 86_400_000 << 22
ORDER = ["delivered_at", "path", "byte_offset", "record_no"]


def observation_versions(chunks: DataFrame) -> DataFrame:
    """Complete observations with the delivery fields that order their copies."""
    return observations(chunks, keep=("delivered_at",)).select(*KEYED_COLUMNS)


def best_per_key(df: DataFrame, key: str, order: list[str], latest: bool = True) -> DataFrame:
    """One row per key: the one with the largest (or smallest) order tuple."""
    cols = [F.col(c).desc() if latest else F.col(c).asc() for c in order]
    w = Window.partitionBy(key).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_keyed(spark: SparkSession, new_rows: DataFrame, target: str, key: str, order: list[str],
                latest: bool = True, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Upsert rows into the keyed table at target, keeping per key the row
    with the largest (latest=True) or smallest order tuple; of equal ones the
    new row.

    Only the id ranges touched by new_rows are read and rewritten, each by
    as many tasks as its size asks for. The merge is idempotent: merging the
    same rows again changes nothing.
    """
    cols = new_rows.columns
    incoming = new_rows.where(F.col(key).isNotNull()).withColumn(
        "id_range", F.floor(F.col(key) / F.lit(ids_per_range)).cast("long"))
    current = read_if_stored(spark, target)
    if current is None:
        merged = best_per_key(incoming, key, order, latest)
    else:
        incoming = materialize(incoming)
        touched = [r["id_range"] for r in incoming.select("id_range").distinct().collect()]
        if not touched:
            return
        old = current.where(F.col("id_range").isin(touched)).select(*cols, "id_range", F.lit(not latest).alias("_turn"))
        incoming = incoming.withColumn("_turn", F.lit(latest)).unionByName(old)
        merged = materialize(best_per_key(incoming, key, [*order, "_turn"], latest).drop("_turn"))
    (merged.hint("rebalance", F.col("id_range")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_range").parquet(target))


def merge_observations(spark: SparkSession, new_rows: DataFrame, target: str) -> None:
    """Insert new ids and update changed ones in the keyed observations table."""
    merge_keyed(spark, new_rows.select(*KEYED_COLUMNS), target, "id", ORDER)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table: id, ts, text, latitude, longitude, path."""
    return spark.read.parquet(target).select("id", "ts", "text", "latitude", "longitude", "path")
