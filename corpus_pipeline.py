"""From raw documents to the shards of a training corpus, in five stages.

Each stage takes the documents that the one before kept, written as Parquet
and read again, and returns documents with the same columns. The last adds
each document's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import decontaminate, language, mixing, sharding, simhash
from farelens.session import new_work_dir
from farelens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: missing texts and texts without a letter.

    All others stay, also if no document has a label to learn from. Rows that
    repeat are judged alike.
    """
    return language.label_languages(docs).where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; NULL is an empty text."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item; without items all stay."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("contamination.spans") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some several times, so that the sources' words meet their target weights."""
    return mixing.mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return sharding.shard_rows(docs, "doc_id", sharding.even_tree())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("place_in_shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is read from the last stage's files."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
