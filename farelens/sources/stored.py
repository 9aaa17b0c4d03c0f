"""Stored tables of the study: Parquet folders under one store directory.

A load writes all tables of a run, each row tagged with its run_id, and its
audit rows last, in one file. Readers only take rows of loads whose audit says
that every table is whole, so they see all tables of a load or none, also
while it runs or after it broke. Rows are read back by column name. Delimited
export uses its own quoting so every value, including a text equal to the NULL
marker, survives a round trip.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.constants import NULL_MARKER
from farelens.functions.timefmt import iso_timestamp, parse_utc
from farelens.sources import keyed


def table_path(store_dir: str, table: str) -> str:
    return f"{store_dir.rstrip('/')}/{table}"


AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("seconds", T.DoubleType(), False),
])
#: Folders that hold text; left to itself, Spark takes the folder of run 007 for the number 7.
FOLDERS = ("run_id", "load")


def store_run(tables: dict[str, DataFrame], store_dir: str, run_id: str | None) -> list[tuple]:
    """Append the tables of one run as a unit; returns one audit tuple (table_name, rows, status, seconds) each.

    Without a run_id the rows bring their own. The rows are counted while they
    are written. If a table fails, this is recorded and the error raised, and
    no table of this load becomes visible. The load can then be run again.
    """
    load, audits = uuid.uuid4().hex, []
    try:
        for name, rows in tables.items():
            start, seen = time.monotonic(), Observation(f"rows_{name}")
            tagged = rows if run_id is None else rows.withColumn("run_id", F.lit(run_id))
            tagged = tagged.withColumn("load", F.lit(load)).observe(seen, F.count(F.lit(1)).alias("rows"))
            tagged.write.mode("append").partitionBy(*FOLDERS).parquet(table_path(store_dir, name))
            audits.append((name, int(seen.get["rows"]), "ok", time.monotonic() - start))
    except Exception:
        audits.append((name, None, "failed", time.monotonic() - start))
        raise
    finally:
        if audits:
            audit = next(iter(tables.values())).sparkSession.createDataFrame(audits, AUDIT_SCHEMA)
            audit.withColumn("load", F.lit(load)).withColumn("run_id", F.lit(run_id).cast("string")).coalesce(1).write.mode(
                "append").partitionBy("run_id").parquet(table_path(store_dir, "audit"))
    return audits


def append_table(df: DataFrame, store_dir: str, table: str, run_id: str) -> int:
    """Append rows tagged with run_id to one table; returns their number. Any failure raises."""
    return store_run({table: df}, store_dir, run_id)[0][1]


#: Types that a column of another type takes without loss.
NARROWER = {"bigint": {"tinyint", "smallint", "int"}, "int": {"tinyint", "smallint"}, "double": {"float", "int", "smallint", "tinyint"}}


def append_named_columns(rows: DataFrame, store_dir: str, table: str) -> None:
    """Append rows to the columns of a stored table that have their names; its other columns are NULL.

    Raises before anything is written if the table lacks a column or holds
    another type in it, or if no run_id is given.
    """
    held = {f.name: f.dataType.simpleString() for f in scan_table(rows.sparkSession, store_dir, table).schema}
    given = {f.name: f.dataType.simpleString() for f in rows.schema}
    wrong = [f"{name} {kind}" for name, kind in given.items()
             if name not in held or kind != held[name] and kind not in NARROWER.get(held[name], ())]
    if wrong or "run_id" not in given or len(given) < len(rows.columns):
        raise ValueError(f"{table} cannot take these columns: {', '.join(wrong or rows.columns)}")
    full = rows.select(*[(F.col(f"`{name}`") if name in given else F.lit(None)).cast(kind).alias(name)
                         for name, kind in held.items()])
    store_run({table: full}, store_dir, None)


def read_audit(spark: SparkSession, store_dir: str, run_id: str | None = None) -> DataFrame:
    return scan_table(spark, store_dir, "audit", ["table_name", "rows", "status", "seconds"], run_id)


def finished_loads(spark: SparkSession, store_dir: str) -> list[str]:
    """The loads whose tables are all whole."""
    audit = keyed.read_if_stored(spark, table_path(store_dir, "audit"))
    if audit is None:
        return []
    whole = audit.groupBy("load").agg(F.bool_and(F.col("status") == "ok").alias("whole")).where("whole")
    return [r["load"] for r in whole.collect()]


def scan_table(spark: SparkSession, store_dir: str, table: str, columns: list[str] | None = None,
               run_id: str | None = None, loads: list[str] | None = None) -> DataFrame:
    """Read a stored table in parallel, optionally one run (pruned by folder).

    Only finished loads are read. To read several tables at the same state,
    pass the same `loads` for each.
    """
    found = spark.read.parquet(table_path(store_dir, table)).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in FOLDERS else f for f in found])
    df = spark.read.schema(schema).parquet(table_path(store_dir, table))
    if "load" in df.columns and table != "audit":
        df = df.where(F.col("load").isin(finished_loads(spark, store_dir) if loads is None else loads)).drop("load")
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select(*columns) if columns else df


def rows_per_run(spark: SparkSession, store_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """run_id, table_name, rows: what a reader finds in the stored tables, all read at one state."""
    loads = finished_loads(spark, store_dir)
    found = spark.createDataFrame([], "run_id string, table_name string, rows long")
    for name in tables if loads else ():
        rows = scan_table(spark, store_dir, name, loads=loads).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
        found = found.unionByName(rows.select("run_id", F.lit(name).alias("table_name"), "rows"))
    return found


def write_quarantine(corrupt: DataFrame, store_dir: str) -> None:
    """Append corrupt archive records, raw text and origin, to their own folder."""
    corrupt.write.mode("append").parquet(table_path(store_dir, "quarantine"))


def replace_views(spark: SparkSession, store_dir: str, tables=("centroids", "observations")) -> DataFrame:
    """Drop and recreate one plain view per stored table; count rows through each."""
    rows = []
    for name in tables:
        spark.catalog.dropTempView(name)
        scan_table(spark, store_dir, name).createOrReplaceTempView(name)
        rows.append((name, spark.sql(f"SELECT count(*) AS n FROM `{name}`").first()["n"]))
    schema = T.StructType([T.StructField("view_name", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


# ---- delimited export -------------------------------------------------------

def _field_text(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(col)
    return iso_timestamp(col) if isinstance(dtype, T.TimestampType) else col.cast("string")


def _encode_text(text: Column, marker: str) -> Column:
    needs_quotes = (
        text.contains("\t") | text.contains('"') | text.contains("\n") | text.contains("\r")
        | (text == F.lit(marker)) | text.startswith(" ") | text.endswith(" ") | (text == F.lit(""))
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit(marker)).when(needs_quotes, quoted).otherwise(text)


def to_delimited_lines(df: DataFrame, marker: str = NULL_MARKER) -> DataFrame:
    """Encode rows as tab-separated lines: no header, no index.

    NULL becomes the marker; arrays become JSON text; a field holding a tab,
    quote, line break, edge space, nothing, or exactly the marker is quoted
    with doubled inner quotes.
    """
    # The texts are columns of their own, so that each is made once and not for every test of it.
    texts = df.select(*[_field_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    return texts.select(F.concat_ws("\t", *[_encode_text(F.col(c), marker) for c in texts.columns]).alias("line"))


def export_delimited(df: DataFrame, out_dir: str, marker: str = NULL_MARKER) -> None:
    """Write the tab-separated lines as text files in one output folder."""
    to_delimited_lines(df, marker).write.mode("errorifexists").text(out_dir)


def read_delimited_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported lines. Only a line feed ends one: fields may hold carriage returns."""
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))


_FIELD_RE = '("[^"]*(?:""[^"]*)*"|[^\\t"]*)(?:\\t|$)'


def parse_delimited_lines(lines: DataFrame, schema: T.StructType, marker: str = NULL_MARKER,
                          line: str = "line") -> DataFrame:
    """Decode tab-separated lines back into typed columns named by schema order."""
    parts = F.regexp_extract_all(F.col(line), F.lit(_FIELD_RE), 1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        unquoted = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
        text = F.when(raw.startswith('"'), unquoted).when(raw == F.lit(marker), F.lit(None)).otherwise(raw)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            value = F.from_json(text, f.dataType)
        elif isinstance(f.dataType, T.TimestampType):
            value = parse_utc(text)
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return lines.select(*cols)
