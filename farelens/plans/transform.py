"""Batch transform: archive -> complete observations -> k areas -> stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.constants import K_CLUSTERS, K_MOVES, PRODUCTS
from farelens.operators import kmeans
from farelens.operators.observations import cleaned_for_export, observations, typed
from farelens.session import materialize
from farelens.sources import archive, stored


@dataclass
class ClusteredArchive:
    """The labelled observations of one archive and the fit that labelled them."""

    labelled: DataFrame
    fit: kmeans.KMeansFit


LABELLED_COLUMNS = ["id", "ts", "text", *PRODUCTS, "latitude", "longitude", "cluster"]


def cluster_archive(chunks: DataFrame, k: int = K_CLUSTERS, moves: int = K_MOVES,
                    products=PRODUCTS, columns: tuple[str, ...] | None = None) -> ClusteredArchive:
    """Parse the archive once, fit k areas and label every observation.

    The parsed observations, or only the named columns of them, are written to
    the shared checkpoint folder, so the JSON is parsed once for both the fit
    and the labelling. Only the k centres reach the driver.
    """
    obs = cleaned_for_export(observations(chunks, products))
    return cluster_observations(materialize(obs.select(*columns) if columns else obs), k, moves)


def cluster_observations(obs: DataFrame, k: int = K_CLUSTERS, moves: int = K_MOVES) -> ClusteredArchive:
    """Fit k areas to observations and label each; they are read twice."""
    fit = kmeans.fit_lloyd(obs, k, moves)
    return ClusteredArchive(kmeans.assign_micro(obs, fit), fit)


def labelled_table(ca: ClusteredArchive, products=PRODUCTS) -> DataFrame:
    """The labelled observations in the stored column order."""
    return ca.labelled.select("id", "ts", "text", *products, "latitude", "longitude", "cluster")


def transform_archive(spark: SparkSession, chunks: DataFrame, store_dir: str, run_id: str,
                      k: int = K_CLUSTERS, moves: int = K_MOVES) -> tuple[ClusteredArchive, DataFrame]:
    """Run the whole batch transform and store its tables under store_dir.

    Writes: corrupt records to their quarantine folder, then as one unit the
    centroids with cluster and run_id, the labelled observations with run_id and
    one audit row per table. Returns the clustering and the audit.
    The archive is parsed once, into its corrupt records and its complete ones.
    """
    parsed = archive.split_records(chunks).select(
        "path", "byte_offset", "record_no", "corrupt", F.when(F.col("corrupt"), F.col("raw")).alias("raw"),
        archive.observation_row())
    parsed = materialize(parsed.where(F.col("corrupt") | archive.complete_mask()))
    stored.write_quarantine(parsed.where("corrupt").select("path", "byte_offset", "record_no", "raw"), store_dir)
    ca = cluster_observations(cleaned_for_export(typed(parsed.where("not corrupt"))), k, moves)
    audits = stored.store_run(run_tables(spark, ca), store_dir, run_id)
    return ca, spark.createDataFrame(audits, stored.AUDIT_SCHEMA)


def run_tables(spark: SparkSession, ca: ClusteredArchive) -> dict[str, DataFrame]:
    """The tables that a run stores, in the order of their loads."""
    return {"centroids": ca.fit.centroids(spark), "observations": labelled_table(ca)}


def tables_of_run(spark: SparkSession, chunks: DataFrame) -> dict[str, DataFrame]:
    """The tables of one load over an archive; none if it holds no complete observation."""
    obs = materialize(cleaned_for_export(observations(chunks)))
    return {} if obs.isEmpty() else run_tables(spark, cluster_observations(obs))
