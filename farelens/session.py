"""Session helpers: shared work folders and lineage cuts.

Jobs that store tables or cut lineage need a folder every executor can
reach. They use the folder the cluster names in ``spark.checkpoint.dir``. A
session without that setting uses a folder in its SQL warehouse, which all
executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, made known to the SparkContext."""
    context = spark.sparkContext._jsc.sc()
    if not context.getCheckpointDir().isDefined():
        named = spark.conf.get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(named or f"{warehouse}/farelens-checkpoints")
    return context.getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/farelens-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage, for rows that later steps read many times.

    The rows go to the shared checkpoint folder, so they survive lost
    executors. Spark removes them once nothing refers to them any more if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def take_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let this session read JSON objects that repeat a key; the last value counts.

    Spark's VARIANT parser refuses such objects otherwise.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to all cores before CPU-heavy parsing.

    A scan has no more tasks with rows than its files have row groups, and these
    are often few and large. Parsing costs far more than the shuffle of the raw
    rows. ``farelens.parse.partitions`` is the number of tasks, by default four
    for each core; 0 leaves the rows where they are. Streams pass unchanged.

    The dealt rows are counted with ``observe``, which keeps the optimizer from
    pushing later filters (which may hold the parse itself) below the shuffle.
    """
    session = df.sparkSession
    tasks = int(session.conf.get("farelens.parse.partitions", None) or 4 * session.sparkContext.defaultParallelism)
    if df.isStreaming or tasks == 0:
        return df
    return df.repartition(tasks).observe(f"spread_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
