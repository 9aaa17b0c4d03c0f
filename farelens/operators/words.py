"""Which words people use when prices surge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.session import materialize


def words(text: Column) -> Column:
    """The different words of a text in lower case: runs of letters and combining marks, outside of links."""
    plain = F.regexp_replace(F.lower(text), "https?://[^ \\t\\n\\r]*", "")
    return F.array_distinct(F.regexp_extract_all(plain, F.lit("[\\p{L}\\p{M}]+"), F.lit(0)))


def words_in_surges(posts: DataFrame) -> DataFrame:
    """word, posts, surged and lift over posts with a text and a flag `surged`.

    `lift` is how much more often posts with the word are surged than all posts.
    The posts are read once: a NULL beside the words of each counts the post
    itself. Only the counts, one row per word, are stored.
    """
    counted = F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), words(F.col("text"))))
    counts = materialize(posts.select(counted.alias("word"), "surged").groupBy("word").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("surged").alias("surged")))
    total = counts.where("word is null").select(F.col("posts").alias("all"), F.col("surged").alias("all_surged"))
    lift = (F.col("surged") / F.col("posts")) / (F.col("all_surged") / F.col("all"))
    return counts.where("word is not null").join(F.broadcast(total)).select(
        "word", "posts", "surged", F.when(F.col("all_surged") > 0, lift).alias("lift"))
