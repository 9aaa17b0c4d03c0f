"""Every operator on empty tables, on rows of NULLs, and on tables with nulls and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelens.llm import chat, decontaminate, html_text, language, mixing, neighbours, pii, sharding, simhash, warc
from farelens.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def archived(spark, rows, tmp_path):
    pages = rows.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))
    warc.write_archive(pages, str(tmp_path / "a"))
    return warc.read_archive(spark, str(tmp_path / "a"))


OPERATORS = {
    "pii": lambda s, d, t: d.select(pii.personal_data(F.col("text"))),
    "mix": lambda s, d, t: mixing.mix(d),
    "html": lambda s, d, t: d.select(html_text.main_text_of(F.col("text"))),
    "simhash": lambda s, d, t: simhash.near_duplicates(d),
    "one of each": lambda s, d, t: simhash.keep_one_of_each(d),
    "chat": lambda s, d, t: chat.read_conversations(chat.format_conversations(d, "doc_id", "n_chars", "lang", "text"), "doc_id"),
    "vectors": lambda s, d, t: neighbours.link_vectors(d.select("doc_id", F.lit(None).cast("array<float>").alias("v")), "doc_id", "v"),
    "shards": lambda s, d, t: sharding.shard_rows(d, "doc_id", sharding.even_tree()),
    "leaks": lambda s, d, t: decontaminate.find_contamination(d, d, item_key="doc_id"),
    "warc": archived,
    "language": lambda s, d, t: language.label_languages(d),
}
#: Two turns without a key are one conversation; the other operators return a row for each.
FEWER = {"chat": 1}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, tmp_path, name):
    empty, nulls = tmp_path / "empty", tmp_path / "nulls"
    assert OPERATORS[name](spark, spark.createDataFrame([], DOCS), empty).count() == 0
    rows = spark.createDataFrame([(None,) * 5] * 2, DOCS)
    assert OPERATORS[name](spark, rows, nulls).count() == FEWER.get(name, 2)


def test_pipeline_on_odd_rows(spark, odd):
    docs = read_table(spark, odd, "documents")
    placed = corpus_pipeline.run(spark, odd).cache()
    assert placed.columns == docs.columns + ["shard", "slot"] and 0 < placed.count() <= 3 * docs.count()
    assert placed.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")).count() == 0


def test_documents_stay_if_no_language_can_be_learned(spark, small):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "more words", None), (3, "½ ² ①", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, small).collect()) == [1, 2]
