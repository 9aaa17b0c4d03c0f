"""Chart tables, quote requests, words in surges and refreshed areas, against plain Python."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelens.operators import posts, quotes, reports, words
from farelens.operators.kmeans import fit_lloyd
from farelens.plans import jobs


@pytest.fixture(scope="module")
def fares(spark):
    at = lambda h, m: datetime(2024, 1, 1, h, m)
    rows = [(1, at(9, 59), 0, "X", 1.0, 5.0), (2, at(10, 0), 0, "X", 1.0, 7.0), (3, at(10, 59), 1, "X", None, None),
            (3, at(10, 59), 1, "XL", 2.0, None), (4, at(10, 30), 1, "X", 1.0, 9.0), (4, at(10, 30), 1, "X", 1.0, 9.0)]
    return spark.createDataFrame(rows, "id long, ts timestamp, cluster int, product string, low double, high double")


def test_points_with_and_without_a_fare(fares):
    by_time = [tuple(r) for r in reports.price_vs_time(fares).collect()]
    assert len(by_time) == 6 and by_time.count(("X", datetime(2024, 1, 1, 10, 30), 9.0)) == 2
    assert sum(high is None for _, _, high in by_time) == 2
    by_cluster = Counter(tuple(r) for r in reports.price_by_cluster(fares).collect())
    assert by_cluster == {("X", 0, 5.0): 1, ("X", 0, 7.0): 1, ("X", 1, None): 1, ("XL", 1, None): 1, ("X", 1, 9.0): 2}


def test_hours_end_before_the_next_begins(fares):
    got = {(r["window_start"].hour, r["product"]): tuple(r)[2:] for r in reports.price_summary_by_time(fares).collect()}
    assert got == {(9, "X"): (1, 5.0, 5.0, 5.0), (10, "X"): (3, 7.0, pytest.approx(25 / 3), 9.0), (10, "XL"): (0, None, None, None)}


def test_fare_pairs_keep_nulls(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (1.0, None), (None, None)], "low double, high double")
    assert [r[0] for r in rows.select(quotes.fare_pair("low", "high")).collect()] == [[1.0, 2.0], [None, 2.0], [1.0, None], [None, None]]


def test_requests_start_and_end_at_the_post(spark):
    rows = spark.createDataFrame([(5, 37.5, -122.25), (6, -1.0, 2.0)], "id long, latitude double, longitude double")
    assert sorted(tuple(r) for r in posts.build_quote_requests(rows).collect()) == [
        (5, 37.5, -122.25, 37.5, -122.25, 2), (6, -1.0, 2.0, -1.0, 2.0, 2)]


def test_words_in_surges(spark):
    # Made-up posts.
    rows = [("Rain rain, taxi!", True), ("taxi_2 HTTP://lnk.example/rain?x taxi", False), ("na\u0308ive \u65e5\u672c 42", False), ("", False), (None, True)]
    got = {r["word"]: tuple(r)[1:] for r in words.words_in_surges(spark.createDataFrame(rows, "text string, surged boolean")).collect()}
    want = {}
    for text, surged in rows:
        plain = re.sub("https?://[^ \t\n\r]*", "", (text or "").lower())
        letters = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in plain)
        for word in set(letters.split()):
            n, s = want.get(word, (0, 0))
            want[word] = (n + 1, s + surged)
    assert got == {w: (n, s, pytest.approx(s / n / (2 / 5))) for w, (n, s) in want.items()}
    calm = words.words_in_surges(spark.createDataFrame([("taxi", False)], "text string, surged boolean"))
    assert [tuple(r) for r in calm.collect()] == [("taxi", 1, 0, None)]
    assert words.words_in_surges(spark.createDataFrame([], "text string, surged boolean")).collect() == []


def test_posts_are_read_once_for_their_words(spark):
    """The posts may be the outcome of long work, such as joins and parsing."""
    read = spark.sparkContext.accumulator(0)
    surged = F.udf(lambda n: read.add(1) or n % 2 == 0, "boolean")
    found = words.words_in_surges(spark.range(20).select(F.lit("taxi").alias("text"), surged("id").alias("surged")))
    assert [tuple(r) for r in found.collect()] == [("taxi", 20, 10, 1.0)] and read.value == 20


def test_quotes_are_read_once_for_words_in_surges(spark, small, monkeypatch):
    """The posts come with fares, which the words don't need."""
    plans, found = [], words.words_in_surges
    monkeypatch.setattr(words, "words_in_surges", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or found(rows))
    assert jobs.words_in_surges(spark, small).count() > 0
    assert plans[0].count("requested_at") > 0 and plans[0].count("CollectMetrics") == 1
