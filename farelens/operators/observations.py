"""Archive observations as the clustering and fare reports use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.constants import PRODUCTS
from farelens.functions.text import strip_newlines
from farelens.functions.timefmt import parse_utc
from farelens.sources import archive


def observations(chunks: DataFrame, products=PRODUCTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete observations of the archive, one row per record, repeats kept.

    Columns: path, byte_offset, record_no, the chunk columns named in keep, id,
    ts (UTC instant), text, the product pairs, latitude, longitude. Corrupt
    records are left out.
    """
    projected = archive.project_observations(archive.split_records(chunks), products, keep)
    return typed(archive.drop_incomplete(projected, products), products, keep)


def typed(complete: DataFrame, products=PRODUCTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete projected records with their time as an instant and their point as two columns."""
    return complete.select(
        "path", "byte_offset", "record_no", *keep, "id",
        parse_utc("timestamp").alias("ts"),
        "text",
        *products,
        F.get("coordinates", 0).alias("latitude"),
        F.get("coordinates", 1).alias("longitude"),
    )


def cleaned_for_export(obs: DataFrame) -> DataFrame:
    """Observations with every line feed removed from their text."""
    return obs.withColumn("text", strip_newlines("text"))
