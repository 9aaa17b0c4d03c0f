"""Language identification on held-out texts."""

import os

from pyspark.sql import functions as F

from farelens.llm import language
from farelens.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = language.label_languages(docs).where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    right, rows = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert rows > 100 and right >= 0.97 * rows


def test_texts_without_letters_are_unknown(spark):
    rows = [(i, "der die das und" if i % 2 else "the and of with", "de" if i % 2 else "en") for i in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "", None), (92, "12 + $", "de"), (93, "und die", None)],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.label_languages(docs).collect()}
    assert [got[i] for i in (90, 91, 92, 93, 1, 2)] == ["und", "und", "und", "de", "de", "en"]
