"""Merged post-and-fare records as open JSON objects.

A merged record holds every top-level field of a post, its ingest
timestamp as ISO text, and one [low, high] key per quoted product; on a
shared key the fare side wins. The record is kept as a map from field name
to the field's JSON text, so unknown product names survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.constants import RECORD_TERMINATOR
from farelens.functions.timefmt import iso_timestamp

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_text(c: Column, dtype: T.DataType) -> Column:
    """The JSON text of one value of any type; NULL becomes 'null'."""
    if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)):
        text = F.to_json(c, _KEEP_NULLS)
    elif isinstance(dtype, T.StringType):
        text = json_string(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    elif isinstance(dtype, T.TimestampType):
        text = json_string(iso_timestamp(c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def json_string(c: Column) -> Column:
    """A string value quoted and escaped as a JSON string."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, 2, F.length(arr) - 2)


def merged_record(post_col: str, post_type: T.StructType, ts: Column, fares: Column) -> Column:
    """map<string,string> field -> JSON text of the merged record."""
    keys, values = [], []
    for f in post_type.fields:
        keys.append(F.lit(f.name))
        values.append(json_text(F.col(f"{post_col}.{f.name}"), f.dataType))
    keys.append(F.lit("timestamp"))
    values.append(json_text(ts, T.TimestampType()))
    own = F.map_from_arrays(F.array(*keys), F.array(*values))
    fare_json = F.transform_values(fares, lambda k, v: F.to_json(F.array(v["low"], v["high"])))
    kept_own = F.map_filter(own, lambda k, v: ~F.array_contains(F.map_keys(fares), k))
    return F.map_concat(kept_own, fare_json)


def with_merged(enriched_posts: DataFrame, post_col: str = "post", ts: str = "ts",
                fares: str = "fares") -> DataFrame:
    post_type = enriched_posts.schema[post_col].dataType
    return enriched_posts.withColumn("merged", merged_record(post_col, post_type, F.col(ts), F.col(fares)))


def merged_fields(with_merged_df: DataFrame) -> DataFrame:
    """One row per (id, field): value as JSON text."""
    return with_merged_df.select("id", F.explode("merged").alias("field", "value"))


def encode_json(merged: Column) -> Column:
    """The merged record as one JSON object text; null fields kept as null."""
    parts = F.transform(F.map_entries(merged), lambda e: F.concat(json_string(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def frame_safe(json: Column) -> Column:
    """Escape every '$' as \\u0024 so a record never holds the terminator.

    '$' can only occur inside JSON strings, where the escape is equivalent.
    """
    return F.replace(json, F.lit("$"), F.lit("\\u0024"))
